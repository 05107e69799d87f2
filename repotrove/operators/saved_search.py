"""Running recorded search texts on the index.

A text holds terms parted by spaces, such as ``language:"jupyter notebook" stars:>=10 sort:stars``.  All
terms must hold.  They are read with Spark's own functions, so any number of searches runs in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrove.operators.index import current_index
from repotrove.session import materialise

VALUE = r'(?:"[^"]+"|[^ "]+)'
TERM = rf"(?:(?:language|topic):{VALUE}|(?:archived|fork):(?:true|false)|stars:(?:[<>]=?)?[0-9]{{1,18}}|sort:stars)"
READABLE = rf"^ *{TERM}(?: +{TERM})* *$"
ANY_LANGUAGE = "*"
# Into about so many blocks the ordered index is cut, to tell where each search has enough matches.
BLOCKS = 2048


def is_readable() -> Column:
    return F.coalesce(F.col("query_string").rlike(READABLE), F.lit(False))


def unreadable_searches(search_runs: DataFrame) -> DataFrame:
    """The runs whose text has no term, or one that is not known."""
    return search_runs.where(~is_readable())


def _values(kind: str) -> Column:
    """The values of all terms of a kind, without quotes, in lower case."""
    own = F.filter("_terms", lambda t: t.startswith(f"{kind}:"))
    return F.transform(own, lambda t: F.lower(F.replace(F.substring(t, len(kind) + 2, 1 << 30), F.lit('"'), F.lit(""))))


def _stars_fit(term: Column) -> Column:
    """Whether a row's stars fit a value such as ``>=10``."""
    number, stars = F.regexp_extract(term, "[0-9]+", 0).cast("long"), F.col("stars")
    return (
        F.when(term.startswith(">="), stars >= number).when(term.startswith("<="), stars <= number)
        .when(term.startswith(">"), stars > number).when(term.startswith("<"), stars < number).otherwise(stars == number)
    )


def run_saved_searches(search_runs: DataFrame, repo_metadata: DataFrame) -> DataFrame:
    """(run_id, project, position, key, clone_url): the first ``max(head, 0)`` matches of every readable run.

    Matches are ordered by stars descending, then owner, name, URL and repo_id.  NULL never matches.
    Runs that ask for a language meet only the rows of that language.  The index is put in this order once;
    then the matches are counted by blocks of it, and only those up to the block that completes a run are ranked.
    """
    runs = search_runs.where(is_readable()).withColumn("_terms", F.regexp_extract_all("query_string", F.lit(rf"(?:[^ :]+:{VALUE})"), F.lit(0)))
    runs = runs.select(
        "run_id", "project", F.greatest("head", F.lit(0)).alias("_head"), *[_values(k).alias(f"_{k}") for k in ("language", "topic", "archived", "fork", "stars")])
    runs = runs.withColumn("_asked", F.coalesce(F.get("_language", F.lit(0)), F.lit(ANY_LANGUAGE)))
    columns = ["repo_id", "owner_login", "name", "ssh_url", "stars", "archived", "is_fork", "topics"]
    order = [F.desc("stars"), "owner_login", "name", "ssh_url", "repo_id"]
    parts = int(repo_metadata.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = current_index(repo_metadata.select(*columns, "language", "crawled_at")).select(*columns, F.lower("language").alias("_own"))
    found = materialise(found, "current-index")  # read twice: to find the bounds of the parts, then to fill them
    found = found.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    found = materialise(found, "ordered-index")
    found = found.withColumn("_block", F.shiftright("_place", (found.count() // BLOCKS).bit_length()))
    found = found.withColumn("_asked", F.explode(F.array_distinct(F.array(F.coalesce("_own", F.lit(ANY_LANGUAGE)), F.lit(ANY_LANGUAGE)))))
    fits = (
        F.forall("_language", lambda v: v == F.col("_own"))
        & F.forall("_topic", lambda v: F.exists("topics", lambda t: F.lower(t) == v))
        & F.forall("_archived", lambda v: v == F.col("archived").cast("string"))
        & F.forall("_fork", lambda v: v == F.col("is_fork").cast("string"))
        & F.forall("_stars", _stars_fit)
    )
    counted = found.join(runs, "_asked").where(fits).groupBy("run_id", "_block").agg(F.count("*").alias("_n"), F.max("_head").alias("_head"))
    so_far = F.sum("_n").over(Window.partitionBy("run_id").orderBy("_block"))
    last = counted.withColumn("_before", so_far - F.col("_n")).where("_before < _head").groupBy("run_id").agg(F.max("_block").alias("_last"))
    runs = materialise(runs.join(last, "run_id"), "last-blocks")  # once written, their size tells Spark how to join them
    best = Window.partitionBy("run_id").orderBy("_place")
    return (
        found.join(runs, "_asked").where("_block <= _last").where(fits)
        .withColumn("position", F.row_number().over(best)).where("position <= _head")
        .select("run_id", "project", F.col("position").cast("long").alias("position"), F.col("owner_login").alias("repository_owner"),
                F.col("name").alias("repository_name"), F.col("ssh_url").alias("clone_url"))
    )
