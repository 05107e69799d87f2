"""Jobs that create, check and change the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrove.plans import catalog as plans
from repotrove.session import new_work_location
from repotrove.sources.catalog import Catalog
from repotrove.sources.tables import read_table


def init_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the missing catalog tables in ``tables_dir`` (none, if all three exist), register
    them for SQL and report each table's row count.  Existing rows are never touched."""
    catalog = Catalog(spark, tables_dir)
    return plans.init_catalog(catalog, database=catalog.database)


def catalog_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the three required tables ``tables_dir`` holds."""
    return plans.catalog_presence(spark, Catalog(spark, tables_dir))


def add_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add staging to the catalog with checkouts under ./scratch; pull state is reset."""
    return plans.add_staged(Catalog.branch(spark, tables_dir, "add-staged"), basepath="./scratch")


def add_staged_keep_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add staging to the catalog, keeping the pull state of repositories already tracked."""
    return plans.add_staged(Catalog.branch(spark, tables_dir, "add-staged"), basepath="./scratch", keep_state=True)


def add_staged_custom_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add staging with a base path that ends in a slash and holds a quote, pasted as is."""
    return plans.add_staged(Catalog.branch(spark, tables_dir, "add-staged"), basepath="/data/it's/")


def sync_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh staged members and prune memberships of every project from staging."""
    return plans.sync_catalog(Catalog.branch(spark, tables_dir, "sync"))


def sync_catalog_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync with staging, pruning only the memberships of project 'python'."""
    return plans.sync_catalog(Catalog.branch(spark, tables_dir, "sync"), project="python")


def sync_catalog_keep_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync with staging, keeping pull state and checkout paths of refreshed repositories."""
    return plans.sync_catalog(Catalog.branch(spark, tables_dir, "sync"), keep_state=True)


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete repositories no project holds; return the repositories that remain."""
    return plans.clean_catalog(Catalog.branch(spark, tables_dir, "clean"))


def mirror_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync, add under ./scratch, then clean, so the catalog mirrors staging exactly."""
    return plans.mirror_staging(Catalog.branch(spark, tables_dir, "mirror"), basepath="./scratch")


def sync_and_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync with staging, then delete the repositories the sync left without a project."""
    return plans.sync_and_clean(Catalog.branch(spark, tables_dir, "sync-clean"))


def rebuild_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a lost catalog, in a new place, from all recorded searches and the fetch log."""
    hits, runs, attempts = (read_table(spark, tables_dir, name) for name in ("hits", "search_runs", "fetch_attempts"))
    return plans.rebuild_catalog(Catalog(spark, new_work_location(spark, "rebuilt")), hits, runs, attempts)


def follow_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move memberships and repositories from names the index has since changed to the current ones."""
    return plans.follow_renames(Catalog.branch(spark, tables_dir, "renames"), read_table(spark, tables_dir, "repo_metadata"))
