"""Creating the catalog, checking it, and the jobs that change its three tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrove.functions.columns import conform
from repotrove.operators import curate
from repotrove.operators.index import outdated_names
from repotrove.operators.search import stage_hits, stage_runs, latest_run, unusable_hits
from repotrove.schemas import CATALOG_STATE, CATALOG_TABLES
from repotrove.session import materialise
from repotrove.sources.catalog import Catalog


def init_catalog(catalog: Catalog, database: str | None = None) -> DataFrame:
    """Create whichever tables are missing, keep every existing row, and report row counts.

    Nothing is ever emptied or dropped, so a second run changes nothing.  With
    ``database`` the tables are also registered for SQL, which a new session repeats to
    attach the same tables, rows intact.
    """
    catalog.create_missing()
    if database:
        catalog.register(database)
    return table_counts(catalog)


def table_counts(catalog: Catalog) -> DataFrame:
    """(table_name, row_count) for the three tables, computed in one job."""
    counts = [
        catalog.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in CATALOG_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def catalog_presence(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """(table_name, present) for each required table at the catalog's location."""
    return spark.createDataFrame(list(catalog.presence().items()), "table_name STRING, present BOOLEAN")


def catalog_state(projects: DataFrame, repositories: DataFrame) -> DataFrame:
    """Both tables as one frame: a row per membership and a row per repository, each tagged
    with its table's name and NULL in the other table's columns."""
    return conform(projects.withColumn("table_name", F.lit("projects")), CATALOG_STATE).unionByName(
        conform(repositories.withColumn("table_name", F.lit("repositories")), CATALOG_STATE)
    )


def stage_search(
    catalog: Catalog,
    repo_metadata: DataFrame,
    run_ts: dt.datetime | str,
    project: str = "python",
    condition: str | Column | None = None,
    head: int = 5000,
) -> DataFrame:
    """Search the index and replace all of staging with the top hits, whatever project it
    held.  An unknown preset fails before staging is touched."""
    catalog.require()
    return catalog.write("query_results", stage_hits(repo_metadata, project, run_ts, condition, head))


def stage_latest_run(catalog: Catalog, hits: DataFrame, search_runs: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Replace staging with the latest recorded run's hits; hits with a NULL owner or name
    are written to ``quarantine`` (they still count toward the run's head)."""
    catalog.require()
    run = latest_run(search_runs)
    run_hits = hits.join(run.select("run_id"), "run_id", "left_semi")
    if quarantine:
        within_head = run_hits.join(run.select("run_id", "head"), "run_id").where(
            F.col("hit_rank") <= F.greatest(F.col("head"), F.lit(0))
        ).select(*hits.columns)
        unusable_hits(within_head, run).write.mode("overwrite").parquet(quarantine)
    return catalog.write("query_results", stage_runs(run_hits, run).drop("run_id"))


def add_staged(catalog: Catalog, basepath: str = "./scratch", keep_state: bool = False) -> DataFrame:
    """Add staging to the catalog: its memberships, and per staged key a repositories row
    with the latest staged URL and a checkout path under ``basepath``.

    An existing row is replaced whole, so pull state is reset unless ``keep_state``.
    Staging is left as it is; a second run gives the same state.
    """
    catalog.require()
    staged = catalog.read("query_results")
    new_projects, new_repositories = curate.add_staged_rows(
        catalog.read("projects"), catalog.read("repositories"), staged, basepath, keep_state
    )
    projects = catalog.write("projects", new_projects)
    repositories = catalog.write("repositories", new_repositories)
    return catalog_state(projects, repositories)


def sync_catalog(catalog: Catalog, project: str | None = None, keep_state: bool = False) -> DataFrame:
    """Reconcile the catalog with staging.

    First, each staged repository that is a member of its staged project gets a fresh
    repositories row with the staged URL (pull state and path reset unless
    ``keep_state``).  Then memberships staging no longer holds are removed: in every
    project when ``project`` is None (so a project missing from staging loses all its
    members), else in that project only.  No membership is added and orphans stay
    until ``clean_catalog``.
    """
    catalog.require()
    staged = catalog.read("query_results")
    repositories = catalog.write(
        "repositories",
        curate.refresh_tracked(catalog.read("repositories"), staged, catalog.read("projects"), keep_state),
    )
    projects = catalog.write("projects", curate.prune_memberships(catalog.read("projects"), staged, project))
    return catalog_state(projects, repositories)


def clean_catalog(catalog: Catalog) -> DataFrame:
    """Delete repositories no project holds and return the repositories that remain.
    No checkout on disk is touched."""
    catalog.require()
    return catalog.write("repositories", curate.drop_orphans(catalog.read("repositories"), catalog.read("projects")))


def mirror_staging(catalog: Catalog, basepath: str = "./scratch") -> DataFrame:
    """Make the catalog mirror staging, as sync (every project), add and clean in turn would.

    What they leave does not depend on the old catalog, so it is staging added to an empty one,
    and each table is written once."""
    catalog.require()
    nothing = F.lit(False)
    new_projects, new_repositories = curate.add_staged_rows(
        catalog.read("projects").where(nothing), catalog.read("repositories").where(nothing), catalog.read("query_results"), basepath, False
    )
    return catalog_state(catalog.write("projects", new_projects), catalog.write("repositories", new_repositories))


def sync_and_clean(catalog: Catalog, project: str | None = None, keep_state: bool = False) -> DataFrame:
    """Routine maintenance: sync with staging, then delete what the sync left orphaned."""
    sync_catalog(catalog, project, keep_state)
    repositories = clean_catalog(catalog)
    return catalog_state(catalog.read("projects"), repositories)


def stage_all_runs(hits: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Staging rows of every recorded run at once, keyed by run (nothing is written)."""
    return stage_runs(hits, search_runs)


def rebuild_catalog(
    catalog: Catalog, hits: DataFrame, search_runs: DataFrame, fetch_attempts: DataFrame, basepath: str = "./scratch"
) -> DataFrame:
    """Fill all three tables again from the recorded searches and the fetch log, replacing
    whatever they hold; staging gets the latest run."""
    catalog.create_missing()
    new_projects, new_repositories = curate.recorded_catalog(hits, search_runs, fetch_attempts, basepath)
    projects = catalog.write("projects", new_projects)
    repositories = catalog.write("repositories", new_repositories)
    stage_latest_run(catalog, hits, search_runs)
    return catalog_state(projects, repositories)


def follow_renames(catalog: Catalog, repo_metadata: DataFrame) -> DataFrame:
    """Move memberships and repositories from names the index has since changed to the
    current ones.  A second run changes nothing, nor does one after a killed run lose anything."""
    catalog.require()
    moves = materialise(outdated_names(repo_metadata), "renames")  # both tables need them
    new_projects, new_repositories = curate.follow_renames(catalog.read("projects"), catalog.read("repositories"), moves)
    return catalog_state(catalog.write("projects", new_projects), catalog.write("repositories", new_repositories))
