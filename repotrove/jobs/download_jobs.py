"""Jobs that plan downloads and follow the fetcher's attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrove.operators import fetch, manifest
from repotrove.plans import downloads
from repotrove.sources.catalog import Catalog
from repotrove.sources.tables import read_table

RUN_TS = "2027-01-01 00:00:00"
# The moment a retry is judged due for the retry report.
RETRY_AS_OF = "2026-07-01 00:00:00"
# The moment a stopped download run is resumed.
RESUME_AS_OF = "2027-01-01 00:00:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def reconcile_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan project 'python''s downloads and stamp last pull times from successful fetches."""
    return downloads.reconcile_downloads(
        Catalog.branch(spark, tables_dir, "reconcile"),
        "python",
        _read(spark, tables_dir, "path_listing"),
        _read(spark, tables_dir, "fetch_attempts"),
        update=True,
    )


def reconcile_downloads_no_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan project 'python''s downloads without updating checkouts; nothing is written."""
    return downloads.reconcile_downloads(
        Catalog(spark, tables_dir), "python", _read(spark, tables_dir, "path_listing"), update=False
    )


def fetch_plan_all_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan downloads for every project at once."""
    return downloads.fetch_plan_all_projects(Catalog(spark, tables_dir), _read(spark, tables_dir, "path_listing"))


def fetch_actions_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, how many tracked repositories need each download action."""
    return downloads.fetch_actions_by_project(Catalog(spark, tables_dir), _read(spark, tables_dir, "path_listing"))


def assign_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share out every outstanding clone among 16 fetch workers, evenly by size."""
    return downloads.assign_fetches(
        Catalog(spark, tables_dir), _read(spark, tables_dir, "path_listing"), _read(spark, tables_dir, "repo_metadata"), workers=16
    )


def refresh_python_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search and stage the 'python' preset, add it to the catalog, plan its downloads."""
    return downloads.refresh_project(
        Catalog.branch(spark, tables_dir, "refresh"),
        _read(spark, tables_dir, "repo_metadata"),
        _read(spark, tables_dir, "path_listing"),
        RUN_TS,
        "python",
    )


def download_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repositories to fetch for the project literally named 'project'."""
    catalog = Catalog(spark, tables_dir).require()
    return fetch.download_worklist(catalog.read("projects"), catalog.read("repositories"), "project")


def checkout_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each checkout path of the catalog is a git checkout, a directory or missing."""
    return fetch.checkout_state(Catalog(spark, tables_dir).require().read("repositories"), _read(spark, tables_dir, "path_listing"))


def stamp_last_pulled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each repository's latest successful fetch time to the catalog."""
    return downloads.stamp_catalog(Catalog.branch(spark, tables_dir, "stamp"), _read(spark, tables_dir, "fetch_attempts"))


def retry_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry status of every attempted repository: three tries, waits of 60 and 120 s."""
    return fetch.retry_status(_read(spark, tables_dir, "fetch_attempts"), max_retries=3, initial_delay=60)


def retry_status_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry status under five tries with waits doubling from 30 s."""
    return fetch.retry_status(_read(spark, tables_dir, "fetch_attempts"), max_retries=5, initial_delay=30)


def retry_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose failed clone is due for a retry at the report time."""
    status = fetch.retry_status(_read(spark, tables_dir, "fetch_attempts"), max_retries=3, initial_delay=60)
    return fetch.retries_due(status, RETRY_AS_OF)


def pending_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a stopped download run of project 'python' still has to do when resumed."""
    return downloads.pending_fetches(
        Catalog(spark, tables_dir), "python", _read(spark, tables_dir, "fetch_attempts"), RESUME_AS_OF
    )


def retry_exhausted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose clone used up its three tries, with the last attempt's time,
    worker and error message."""
    return fetch.exhausted_report(_read(spark, tables_dir, "fetch_attempts"), max_retries=3)


def retry_exhausted_by_worker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch worker: repositories it left with spent retries, and its most common last error."""
    return fetch.exhausted_by_worker(_read(spark, tables_dir, "fetch_attempts"), max_retries=3)


def plan_incremental_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkouts whose repository has new commits since the last pull."""
    catalog = Catalog(spark, tables_dir).require()
    return fetch.outdated_checkouts(
        catalog.read("projects"), catalog.read("repositories"), _read(spark, tables_dir, "path_listing"), _read(spark, tables_dir, "repo_metadata"))


def source_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the downloaded repositories, with its repository and licence."""
    return manifest.source_files(
        _read(spark, tables_dir, "path_listing"), Catalog(spark, tables_dir).require().read("repositories"), _read(spark, tables_dir, "repo_metadata"))
