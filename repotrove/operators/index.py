"""Reductions of the repository index: preset matches, their counts and rankings, and the
latest observation of each repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotrove.functions.presets import PRESETS, SEARCH_ORDER, Preset, preset_condition, sort_columns
from repotrove.operators.search import search_condition, search_repositories

MATCH_COLUMNS = ["repo_id", "owner_login", "name", "ssh_url", "language", "stars", "archived", "crawled_at"]


def search_matches(repo_metadata: DataFrame, preset: Preset) -> DataFrame:
    """Every index row a preset matches, before ranking and limits; repeats stay."""
    return repo_metadata.where(preset_condition(preset)).select(*MATCH_COLUMNS)


def _with_preset(repo_metadata: DataFrame, presets: dict[str, Preset]) -> DataFrame:
    """Index rows paired with each preset they match (a row may match several presets)."""
    labels = F.array(*[F.when(preset_condition(p), F.lit(name)) for name, p in presets.items()])
    return repo_metadata.withColumn(
        "project", F.explode(F.filter(labels, lambda x: x.isNotNull()))
    )


def preset_frame(spark: SparkSession, presets: dict[str, Preset]) -> DataFrame:
    return spark.createDataFrame([(name,) for name in presets], "project STRING")


def match_counts(repo_metadata: DataFrame, presets: dict[str, Preset] | None = None) -> DataFrame:
    """Per preset: matching rows (repeats included) and distinct repositories among them."""
    presets = presets or PRESETS
    counts = (
        _with_preset(repo_metadata.select("owner_login", "name", "language", "archived"), presets)
        .groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_distinct("owner_login", "name").alias("repositories"),
        )
    )
    return preset_frame(repo_metadata.sparkSession, presets).join(counts, "project", "left").select(
        "project",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("repositories", F.lit(0)).cast("bigint").alias("repositories"),
    )


def search_total(repo_metadata: DataFrame, project: str, condition: str | None = None) -> DataFrame:
    """One row (project, query_string, matches): the rows a search matches, repeats included."""
    _, query_string = search_condition(project, condition)
    found = search_repositories(repo_metadata, project, condition)
    return found.agg(F.count(F.lit(1)).alias("matches")).select(F.lit(project).alias("project"), F.lit(query_string).alias("query_string"), "matches")


def top_per_preset(repo_metadata: DataFrame, n: int = 100, presets: dict[str, Preset] | None = None) -> DataFrame:
    """Positions 1..n of each preset's matches in search order, side by side.

    The filter on the row number lets Spark cut each partition to its own top ``n`` per
    preset before the shuffle, so one large preset never lands whole in one task.
    """
    presets = presets or PRESETS
    cols = ["repo_id", "owner_login", "name", "stars", "ssh_url", "crawled_at", "language", "archived"]
    w = Window.partitionBy("project").orderBy(*sort_columns(SEARCH_ORDER))
    return (
        _with_preset(repo_metadata.select(*cols), presets)
        .withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= n)
        .select("project", "position", "repo_id", "owner_login", "name", "stars")
    )


def current_index(repo_metadata: DataFrame) -> DataFrame:
    """The latest observation of each repository (by repo_id, which survives renames).

    An aggregation rather than a window: each partition keeps its own latest row per
    repo_id before the shuffle.
    """
    cols = repo_metadata.columns
    return (
        repo_metadata.groupBy("repo_id")
        .agg(F.max_by(F.struct(*cols), F.col("crawled_at")).alias("latest"))
        .select("latest.*")
    )


def latest_of_key(repo_metadata: DataFrame, *values: Column) -> DataFrame:
    """(key, values) from the latest observation under each (owner, name); a tie goes to the larger repo_id."""
    return (
        repo_metadata.groupBy(F.col("owner_login").alias("repository_owner"), F.col("name").alias("repository_name"))
        .agg(F.max_by(F.struct(*values), F.struct("crawled_at", "repo_id")).alias("_last"))
        .select("repository_owner", "repository_name", "_last.*")
    )


def renamed_repositories(repo_metadata: DataFrame, repositories: DataFrame) -> DataFrame:
    """Repositories (by repo_id) the index saw under two or more (owner, name) keys.

    ``current_owner``/``current_name`` is the key of the latest crawl (a tie goes to the
    greatest key by code point); ``tracked_names`` lists, as sorted 'owner/name' strings,
    the keys of this repo_id that the catalog tracks.  A tracked key that is not the
    current one points at a checkout under an old name.

    Each (repo_id, key) is reduced to its latest sighting before the shuffle on repo_id,
    and a repo_id carries only its own few names, so no group grows with the index.
    """
    sightings = repo_metadata.groupBy("repo_id", "owner_login", "name").agg(F.max("crawled_at").alias("seen_at"))
    tracked = repositories.select(
        F.col("repository_owner").alias("owner_login"), F.col("repository_name").alias("name")
    ).distinct().withColumn("is_tracked", F.lit(True))
    labelled = sightings.join(tracked, ["owner_login", "name"], "left")
    key_text = F.concat(F.col("owner_login"), F.lit("/"), F.col("name"))
    per_id = labelled.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.max_by(F.struct("owner_login", "name"), F.struct("seen_at", "owner_login", "name")).alias("current"),
        F.array_sort(F.collect_list(F.when(F.col("is_tracked"), key_text))).alias("tracked_names"),
    )
    return per_id.where(F.col("name_count") >= 2).select(
        "repo_id",
        F.col("name_count").cast("bigint").alias("name_count"),
        F.col("current.owner_login").alias("current_owner"),
        F.col("current.name").alias("current_name"),
        "tracked_names",
    )


def outdated_names(repo_metadata: DataFrame) -> DataFrame:
    """(key, new_owner, new_name, new_url) for each key that no repository has any more.

    A key belongs to the repo_id last seen under it (a tie goes to the larger one) and leads
    to that repo_id's latest name and URL.  Observations without repo_id, owner or name are
    ignored.
    """
    seen = repo_metadata.where("repo_id is not null and owner_login is not null and name is not null")
    latest = seen.groupBy("repo_id").agg(F.max(F.struct("crawled_at", "owner_login", "name", "ssh_url")).alias("now")).select(
        "repo_id", F.col("now.owner_login").alias("new_owner"), F.col("now.name").alias("new_name"), F.col("now.ssh_url").alias("new_url")
    )
    in_use = latest.select(F.col("new_owner").alias("owner_login"), F.col("new_name").alias("name"))
    old = (
        seen.groupBy("owner_login", "name").agg(F.max_by("repo_id", F.struct("crawled_at", "repo_id")).alias("repo_id"))
        .join(in_use, ["owner_login", "name"], "left_anti")
    )
    return old.join(latest, "repo_id").select(
        F.col("owner_login").alias("repository_owner"), F.col("name").alias("repository_name"), "new_owner", "new_name", "new_url"
    )
