"""Jobs that load raw tables into clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrove.session import new_work_location
from repotrove.sources import ingest
from repotrove.sources.tables import read_table, table_path
from repotrove.streaming import jobs as streams


def ingest_repo_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the index snapshot with its declared schema into a clean index table."""
    out = new_work_location(spark, "ingest-index")
    return ingest.ingest_repo_metadata(
        spark, table_path(tables_dir, "repo_metadata"), f"{out}/repo_metadata.parquet", f"{out}/quarantine.parquet"
    )


def load_index_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge successive crawls of the index into one that also tells which repositories have disappeared."""
    out = new_work_location(spark, "load-snapshots")
    return ingest.load_index_snapshots(spark, table_path(tables_dir, "index_snapshots"), f"{out}/index", f"{out}/quarantine")


def ingest_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the hits that can be staged; quarantine the rest."""
    out = new_work_location(spark, "ingest-hits")
    return ingest.ingest_hits(
        spark,
        table_path(tables_dir, "hits"),
        read_table(spark, tables_dir, "search_runs"),
        f"{out}/hits.parquet",
        f"{out}/quarantine.parquet",
    )


def ingest_fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the attempt log to a new clean log, one row per attempt."""
    out = new_work_location(spark, "ingest-attempts")
    return ingest.ingest_fetch_attempts(
        spark, table_path(tables_dir, "fetch_attempts"), f"{out}/fetch_attempts.parquet", f"{out}/quarantine.parquet"
    )


def ingest_fetch_attempts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the attempt log into a new clean log, exactly once per attempt."""
    out = new_work_location(spark, "ingest-attempts-stream")
    return streams.ingest_attempts_stream(
        spark,
        table_path(tables_dir, "fetch_attempts"),
        f"{out}/fetch_attempts.parquet",
        f"{out}/quarantine.parquet",
        f"{out}/checkpoint",
    )
