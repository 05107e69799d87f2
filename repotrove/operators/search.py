"""Searching the repository index and shaping hits into staging rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrove.functions.columns import ntz_literal
from repotrove.functions.presets import SEARCH_ORDER, preset_condition, preset_for, sort_columns


def search_condition(project: str, condition: str | Column | None = None) -> tuple[Column, str]:
    """The filter and the recorded search text of a search.

    A condition is a Spark SQL expression over the index's columns and is recorded as
    given.  Without one, the project's preset applies; a project without a preset is an
    error, raised before any data is touched.
    """
    if condition is None:
        preset = preset_for(project)
        return preset_condition(preset), preset.query_string
    if isinstance(condition, Column):
        return condition, str(condition)
    return F.expr(condition), condition


def search_repositories(repo_metadata: DataFrame, project: str = "python", condition: str | Column | None = None) -> DataFrame:
    """Index rows matching a search; every observation counts, repeats included."""
    predicate, _ = search_condition(project, condition)
    return repo_metadata.where(predicate)


def top_repositories(df: DataFrame, head: int = 5000, order: list[tuple[str, bool]] | None = None) -> DataFrame:
    """The first ``max(head, 0)`` rows in search order (a top-k: each partition keeps its own
    top ``head`` before they are merged)."""
    order = order or SEARCH_ORDER
    return df.orderBy(*sort_columns(order, present=df.columns)).limit(max(int(head), 0))


def reject_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fail the job on a row with a NULL key part; tables here cannot enforce keys."""
    has_null = None
    for k in keys:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    message = F.lit(f"NULL in key ({', '.join(keys)})")
    return df.where(F.when(has_null, F.raise_error(message)).otherwise(F.lit(True)))


def keep_last(df: DataFrame, keys: list[str], order: list[tuple[str, bool]]) -> DataFrame:
    """One row per key: the one that comes last in ``order``, which is what writing the rows
    one by one with replace-on-conflict leaves behind.  NULL keys fail the job."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order, reverse=True, present=df.columns))
    return (
        reject_null_keys(df, keys)
        .withColumn("_position_from_last", F.row_number().over(w))
        .where(F.col("_position_from_last") == 1)
        .drop("_position_from_last")
    )


def tag_hits(hits: DataFrame, project: str, query_string: str, run_ts: dt.datetime | str) -> DataFrame:
    """Index rows as staging rows of one search run."""
    return hits.select(
        F.lit(project).alias("project"),
        F.col("owner_login").alias("repository_owner"),
        F.col("name").alias("repository_name"),
        F.lit(query_string).alias("query_string"),
        ntz_literal(run_ts).alias("query_timestamp"),
        F.col("ssh_url").alias("clone_url"),
    )


def stage_hits(
    repo_metadata: DataFrame,
    project: str,
    run_ts: dt.datetime | str,
    condition: str | Column | None = None,
    head: int = 5000,
) -> DataFrame:
    """Search, keep the top ``head`` rows, collapse repeated repositories to the last one, tag.

    ``head`` counts rows before repeats collapse, so fewer than ``head`` rows may remain.
    """
    _, query_string = search_condition(project, condition)
    top = top_repositories(search_repositories(repo_metadata, project, condition), head)
    last = keep_last(top, ["owner_login", "name"], SEARCH_ORDER)
    return tag_hits(last, project, query_string, run_ts)


def usable_hits(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Hits within their run's head; hits with a NULL owner or name still use up a place."""
    return (
        hits.join(runs.select("run_id", "project", "query_string", "head"), "run_id", "inner")
        .where(F.col("hit_rank") <= F.greatest(F.col("head"), F.lit(0)))
        .where(F.col("owner_login").isNotNull() & F.col("name").isNotNull())
    )


def stage_runs(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Staging rows for every recorded run: within head, the highest-ranked hit per repository.

    A later hit of the same repository replaces an earlier one.  The reduction is an
    aggregation, so repeated hits are combined before the shuffle.
    """
    last = (
        usable_hits(hits, runs)
        .groupBy("run_id", "owner_login", "name")
        .agg(
            F.max_by(
                F.struct("project", "query_string", "fetched_at", "ssh_url"), F.col("hit_rank")
            ).alias("hit")
        )
    )
    return last.select(
        "run_id",
        F.col("hit.project").alias("project"),
        F.col("owner_login").alias("repository_owner"),
        F.col("name").alias("repository_name"),
        F.col("hit.query_string").alias("query_string"),
        F.col("hit.fetched_at").alias("query_timestamp"),
        F.col("hit.ssh_url").alias("clone_url"),
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """The run with the latest start; a tie goes to the larger run_id."""
    return runs.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()).limit(1)


def unusable_hits(hits: DataFrame, runs: DataFrame) -> DataFrame:
    """Hits that cannot be staged: a NULL owner or name, or a run that was never recorded."""
    known = runs.select("run_id").distinct().withColumn("_known_run", F.lit(True))
    return (
        hits.join(known, "run_id", "left")
        .where(
            F.col("owner_login").isNull()
            | F.col("name").isNull()
            | F.col("_known_run").isNull()
        )
        .select(*hits.columns)
    )
