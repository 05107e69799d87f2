"""Random samples of the repository index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrove.operators.index import current_index


def study_sample(repo_metadata: DataFrame, size: int, seed: int) -> DataFrame:
    """Exactly ``size`` repositories, or all if there are fewer, with the index's mix of languages.

    The population is the latest observation of each repository that is not archived.  A language
    (ignoring case; none is one of its own) gets its share of the sample, rounded down, and the places left
    go to the largest remainders.  Within a language the lowest hashes of ``repo_id`` and ``seed`` are drawn,
    so rows in any order give the same sample.  ``weight`` is how many repositories each drawn one stands for.
    """
    population = current_index(repo_metadata).where("not archived").withColumn("_language", F.lower("language"))
    counts = population.groupBy("_language").agg(F.count("*").alias("_n"))
    everyone = Window.partitionBy(F.lit(0))  # over one row per language
    total = F.sum("_n").over(everyone)
    counts = counts.withColumn("_total", total).withColumn("_size", F.least("_total", F.lit(size)))
    counts = counts.withColumns({"_share": F.expr("_size * _n div _total"), "_rest": F.col("_size") * F.col("_n") % F.col("_total")})
    by_rest = everyone.orderBy(F.desc("_rest"), "_language")
    left = F.col("_size") - F.sum("_share").over(everyone)
    quotas = (
        counts.withColumns({"_place": F.row_number().over(by_rest), "_left": left})
        .select(F.col("_language").alias("_of"), "_n", (F.col("_share") + (F.col("_place") <= F.col("_left")).cast("int")).alias("_quota"))
    )
    drawn = Window.partitionBy("_language").orderBy(F.xxhash64("repo_id", F.lit(seed)), "repo_id")
    return (
        population.select("repo_id", "owner_login", "name", "language", "stars", "_language")
        .withColumn("_position", F.row_number().over(drawn)).where(F.col("_position") <= size)  # cuts each partition before the shuffle
        .join(quotas, F.col("_language").eqNullSafe(F.col("_of"))).where("_position <= _quota")
        .select("repo_id", "owner_login", "name", "language", "stars", (F.col("_n") / F.col("_quota")).alias("weight"))
    )
