"""Streaming jobs that keep derived tables current as the logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrove.session import new_work_location
from repotrove.sources.catalog import Catalog
from repotrove.sources.tables import read_table, table_path
from repotrove.streaming import jobs as streams


def retry_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry status kept current while the attempt log streams in."""
    out = new_work_location(spark, "retry-stream")
    return streams.retry_status_stream(
        spark, table_path(tables_dir, "fetch_attempts"), f"{out}/first_attempts.parquet", f"{out}/checkpoint"
    )


def last_pulled_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last pull times of the catalog kept current while successful attempts stream in."""
    catalog = Catalog.branch(spark, tables_dir, "pulled-stream")
    return streams.last_pulled_stream(
        spark,
        catalog,
        table_path(tables_dir, "fetch_attempts"),
        f"{catalog.location}/latest_success.parquet",
        f"{catalog.location}/checkpoint",
    )


def stage_all_runs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows per run kept current while the hits stream in."""
    out = new_work_location(spark, "runs-stream")
    return streams.stage_runs_stream(
        spark,
        table_path(tables_dir, "hits"),
        read_table(spark, tables_dir, "search_runs"),
        f"{out}/run_hits.parquet",
        f"{out}/checkpoint",
    )
