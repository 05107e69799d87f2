"""Read-only checks and previews of the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from repotrove.operators import audit
from repotrove.schemas import MEMBERSHIP_KEY, REPO_KEY
from repotrove.sources.catalog import Catalog
from repotrove.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog(spark, tables_dir).require()


def catalog_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated primary keys in the three catalog tables."""
    catalog = _catalog(spark, tables_dir)
    keys = {"projects": MEMBERSHIP_KEY, "repositories": REPO_KEY, "query_results": MEMBERSHIP_KEY}
    return reduce(
        DataFrame.unionByName,
        [audit.key_problems(catalog.read(name), name, k) for name, k in keys.items()],
    )


def dangling_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships pointing at no tracked repository."""
    c = _catalog(spark, tables_dir)
    return audit.dangling_memberships(c.read("projects"), c.read("repositories"))


def staging_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories staged under several projects and the URL adding them keeps."""
    return audit.staging_conflicts(_catalog(spark, tables_dir).read("query_results"))


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repositories cleaning would delete."""
    c = _catalog(spark, tables_dir)
    return audit.orphan_report(c.read("repositories"), c.read("projects"))


def stale_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The memberships syncing would remove."""
    c = _catalog(spark, tables_dir)
    return audit.stale_memberships(c.read("projects"), c.read("query_results"))


def clone_url_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked repositories whose clone URL syncing would change."""
    c = _catalog(spark, tables_dir)
    return audit.clone_url_changes(c.read("query_results"), c.read("projects"), c.read("repositories"))


def unadded_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged results that are not yet members of their project."""
    c = _catalog(spark, tables_dir)
    return audit.unadded_staged(c.read("query_results"), c.read("projects"))


def untracked_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Git checkouts on disk that no tracked repository points to or contains."""
    return audit.untracked_checkouts(read_table(spark, tables_dir, "path_listing"), _catalog(spark, tables_dir).read("repositories"))


def shared_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories held by two or more projects."""
    return audit.shared_repositories(_catalog(spark, tables_dir).read("projects"))


def project_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, tracked, with a path and pulled, per project."""
    c = _catalog(spark, tables_dir)
    return audit.project_summary(c.read("projects"), c.read("repositories"))


def checkout_size_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes on the download disk under each project's checkout paths."""
    c = _catalog(spark, tables_dir)
    return audit.checkout_sizes(c.read("projects"), c.read("repositories"), read_table(spark, tables_dir, "path_listing"))


def plan_disk_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts on disk that no project needs any more, with the space that deleting them frees."""
    c = _catalog(spark, tables_dir)
    return audit.removable_checkouts(read_table(spark, tables_dir, "path_listing"), c.read("repositories"), c.read("projects"))
