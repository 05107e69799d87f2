"""What the recorded searches tell about the past of each project."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrove.operators.search import usable_hits


def membership_history(search_runs: DataFrame, hits: DataFrame) -> DataFrame:
    """One row for each time a repository was in a project: from the first of a series of runs that
    return it to the project's next run that does not.

    A project's runs are ordered by start, then run_id.  ``left_at`` is NULL if the series reaches the
    last run.  A run counts the hits within its head, so one without any ends every membership.  A
    repository has at most one row per run, so no group grows with the number of hits.
    """
    in_order = Window.partitionBy("project").orderBy("started_at", "run_id")
    runs = search_runs.select(
        "run_id", "started_at", F.row_number().over(in_order).alias("_number"), F.lead("started_at").over(in_order).alias("_next"))
    returned = (
        usable_hits(hits, search_runs).select("run_id", "project", F.col("owner_login").alias("repository_owner"), F.col("name").alias("repository_name"))
        .distinct().join(runs, "run_id")
    )
    key = ["project", "repository_owner", "repository_name"]
    # within a series, both numbers grow by one with every run
    series = F.col("_number") - F.row_number().over(Window.partitionBy(*key).orderBy("_number"))
    return (
        returned.withColumn("_series", series).groupBy(*key, "_series").agg(
            F.min_by("run_id", "_number").alias("first_run_id"),
            F.min_by("started_at", "_number").alias("entered_at"),
            F.max_by("_next", "_number").alias("left_at"),
            F.count("*").alias("runs"))
        .drop("_series")
    )
