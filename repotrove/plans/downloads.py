"""Download jobs: plan what to clone or pull, stamp pull times, and resume stopped runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrove.operators import fetch
from repotrove.plans.catalog import add_staged, stage_search
from repotrove.schemas import REPO_KEY
from repotrove.session import new_work_location
from repotrove.sources.catalog import Catalog

PLAN_COLUMNS = [*REPO_KEY, "repository_path", "clone_url", "state", "action"]


def reconcile_downloads(
    catalog: Catalog,
    project: str,
    path_listing: DataFrame,
    fetch_attempts: DataFrame | None = None,
    update: bool = True,
) -> DataFrame:
    """Plan the download of one project's repositories from what is on disk.

    Given the attempt log and ``update``, each planned repository's ``last_pulled`` is
    set to its latest successful fetch and written to the catalog (other rows are left
    alone).  Without ``update`` existing checkouts are skipped and nothing is written.
    """
    catalog.require()
    repositories = catalog.read("repositories")
    worklist = fetch.download_worklist(catalog.read("projects"), repositories, project)
    if update and fetch_attempts is not None:
        relevant = fetch_attempts.join(worklist.select(*REPO_KEY), REPO_KEY, "left_semi")
        repositories = catalog.write("repositories", fetch.apply_stamps(repositories, fetch.latest_success(relevant)))
    worklist = fetch.download_worklist(catalog.read("projects"), repositories, project, extra=("last_pulled",))
    return fetch.fetch_plan(worklist, path_listing, update).select(*PLAN_COLUMNS, "last_pulled")


def fetch_plan_all_projects(catalog: Catalog, path_listing: DataFrame, update: bool = True) -> DataFrame:
    """Plan downloads for every project at once: one row per membership with a
    repositories row (nothing is written)."""
    catalog.require()
    worklist = fetch.all_worklists(catalog.read("projects"), catalog.read("repositories"))
    return fetch.fetch_plan(worklist, path_listing, update).select("project", *PLAN_COLUMNS)


def fetch_actions_by_project(catalog: Catalog, path_listing: DataFrame, update: bool = True) -> DataFrame:
    """How many of each project's tracked repositories need each download action."""
    plan = fetch_plan_all_projects(catalog, path_listing, update)
    return plan.groupBy("project", "action").agg(F.count(F.lit(1)).alias("repositories"))


def assign_fetches(catalog: Catalog, path_listing: DataFrame, repo_metadata: DataFrame, workers: int = 16) -> DataFrame:
    """Share out the outstanding clones of all projects among fetch workers, evenly by size.

    The clones are written to the work folder first, as sharing them out reads them twice."""
    catalog.require()
    clones = fetch.outstanding_clones(catalog.read("projects"), catalog.read("repositories"), path_listing, repo_metadata)
    path = new_work_location(catalog.spark, "clones")
    clones.write.parquet(path)
    return fetch.share_out(catalog.spark.read.schema(clones.schema).parquet(path), workers)


def refresh_project(
    catalog: Catalog,
    repo_metadata: DataFrame,
    path_listing: DataFrame,
    run_ts: dt.datetime | str,
    project: str = "python",
    condition: str | Column | None = None,
    head: int = 5000,
    basepath: str = "./scratch",
) -> DataFrame:
    """Search and stage, add the staged hits to the catalog, then plan the project's downloads."""
    stage_search(catalog, repo_metadata, run_ts, project, condition, head)
    add_staged(catalog, basepath)
    worklist = fetch.download_worklist(catalog.read("projects"), catalog.read("repositories"), project)
    return fetch.fetch_plan(worklist, path_listing, update=True).select(*PLAN_COLUMNS)


def pending_fetches(
    catalog: Catalog,
    project: str,
    fetch_attempts: DataFrame,
    as_of: dt.datetime | str,
    max_retries: int = 3,
    initial_delay: int = 60,
) -> DataFrame:
    """After a stopped run, what is still to do for a project: members never attempted and
    those whose retry is due, so a restart neither repeats finished work nor skips any."""
    catalog.require()
    worklist = fetch.download_worklist(catalog.read("projects"), catalog.read("repositories"), project)
    return fetch.pending_fetches(worklist, fetch_attempts, as_of, max_retries, initial_delay)


def stamp_catalog(catalog: Catalog, fetch_attempts: DataFrame) -> DataFrame:
    """Write each repository's latest successful fetch time to the catalog."""
    catalog.require()
    return catalog.write("repositories", fetch.stamp_last_pulled(catalog.read("repositories"), fetch_attempts))
