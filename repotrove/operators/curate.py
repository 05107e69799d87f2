"""Merging staged search results into the catalog and reconciling it with staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrove.functions.columns import conform
from repotrove.operators.fetch import apply_stamps, latest_success
from repotrove.operators.search import usable_hits
from repotrove.schemas import MEMBERSHIP_KEY, PROJECTS, REPO_KEY, REPOSITORIES

STATE_COLUMNS = ["last_pulled", "cleaned", "repository_path"]


def derive_path(df: DataFrame, basepath: str = "./scratch") -> DataFrame:
    """Add ``repository_path`` = base path, '/', owner, '/', name, pasted as is.

    Nothing is normalised (a trailing slash gives '//'), quotes are ordinary characters,
    and a NULL part gives a NULL path.
    """
    return df.withColumn(
        "repository_path",
        F.concat(F.lit(basepath), F.lit("/"), F.col("repository_owner"), F.lit("/"), F.col("repository_name")),
    )


def latest_staged(staged: DataFrame) -> DataFrame:
    """One row per repository key: the clone URL of its latest staged row.

    Ties on query_timestamp go to the greatest project by code point, then to the greatest
    URL.  An aggregation, so each partition reduces its rows before the shuffle.
    """
    return staged.groupBy(*REPO_KEY).agg(
        F.max_by(F.col("clone_url"), F.struct("query_timestamp", "project", "clone_url")).alias("clone_url")
    )


def add_memberships(projects: DataFrame, staged: DataFrame) -> DataFrame:
    """Set union of the memberships and the staged (project, key) rows; each row once."""
    return conform(projects, PROJECTS).unionByName(conform(staged, PROJECTS)).distinct()


def members_among(projects: DataFrame, staged: DataFrame) -> DataFrame:
    """The staged (project, key) triples that are already memberships.

    The membership table is filtered by the staged triples, not the other way round, so
    when staging is small Spark broadcasts it and never shuffles the memberships.
    """
    triples = staged.select(*MEMBERSHIP_KEY).distinct()
    return projects.select(*MEMBERSHIP_KEY).join(triples, MEMBERSHIP_KEY, "left_semi").distinct()


def upsert_repositories(repositories: DataFrame, incoming: DataFrame, keep_state: bool = False) -> DataFrame:
    """Replace or insert one repositories row per key of ``incoming`` (which must be unique
    on the key); other rows are kept as they are.

    Columns ``incoming`` lacks are NULL in the replaced rows, or, with ``keep_state``,
    keep the old row's values (NULL for a new key).
    """
    keys = incoming.select(*REPO_KEY)
    kept = repositories.join(keys, REPO_KEY, "left_anti")
    fresh = incoming
    if keep_state:
        carried = [c for c in REPOSITORIES.fieldNames() if c not in incoming.columns]
        if carried:
            old = repositories.join(keys, REPO_KEY, "left_semi").select(*REPO_KEY, *carried)
            fresh = incoming.join(old, REPO_KEY, "left")
    return conform(kept, REPOSITORIES).unionByName(conform(fresh, REPOSITORIES))


def refresh_tracked(repositories: DataFrame, staged: DataFrame, projects: DataFrame, keep_state: bool = False) -> DataFrame:
    """Give each staged repository that is already a member of its staged project a fresh
    repositories row carrying the staged clone URL.

    Only the key and URL are supplied, so pull state and checkout path become NULL unless
    ``keep_state`` keeps them.  Staged rows that are not memberships are ignored.
    """
    qualifying = staged.join(members_among(projects, staged), MEMBERSHIP_KEY, "left_semi")
    return upsert_repositories(repositories, latest_staged(qualifying), keep_state)


def prune_memberships(projects: DataFrame, staged: DataFrame, project: str | None = None) -> DataFrame:
    """Remove memberships the staged search no longer returns.

    With no ``project`` every project is pruned, so a project absent from staging loses
    all its members and empty staging empties the table.  With a project, only its
    memberships are pruned.
    """
    survivors = members_among(projects, staged)
    if project is None:
        return survivors
    in_scope = F.col("project").eqNullSafe(F.lit(project))
    others = projects.where(~in_scope).select(*MEMBERSHIP_KEY)
    return survivors.where(in_scope).unionByName(others).distinct()


def drop_orphans(repositories: DataFrame, projects: DataFrame) -> DataFrame:
    """Keep the repositories that belong to at least one project; rows keep all values."""
    return repositories.join(projects.select(*REPO_KEY), REPO_KEY, "left_semi")


def add_staged_rows(
    projects: DataFrame,
    repositories: DataFrame,
    staged: DataFrame,
    basepath: str = "./scratch",
    keep_state: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """New (projects, repositories) after adding staging: every staged membership, and per
    staged key one row with the latest staged URL and the checkout path under ``basepath``."""
    new_projects = add_memberships(projects, staged)
    incoming = derive_path(latest_staged(staged), basepath)
    new_repositories = upsert_repositories(repositories, incoming, keep_state)
    return new_projects, new_repositories


def recorded_catalog(hits: DataFrame, runs: DataFrame, fetch_attempts: DataFrame, basepath: str = "./scratch") -> tuple[DataFrame, DataFrame]:
    """The memberships and repositories rows that all recorded searches and the fetch log speak for.

    A repository's clone URL is that of its last hit, by the run's start, run_id and rank;
    ``last_pulled`` is its latest successful fetch.
    """
    found = (
        usable_hits(hits, runs).join(runs.select("run_id", "started_at"), "run_id")
        .withColumnsRenamed({"owner_login": "repository_owner", "name": "repository_name"})
    )
    last_hit = F.struct("started_at", "run_id", "hit_rank", "ssh_url")
    tracked = found.groupBy(*REPO_KEY).agg(F.max_by("ssh_url", last_hit).alias("clone_url"))
    repositories = apply_stamps(conform(derive_path(tracked, basepath), REPOSITORIES), latest_success(fetch_attempts))
    return conform(found, PROJECTS).distinct(), repositories


def follow_renames(projects: DataFrame, repositories: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with old keys replaced as ``moves`` (key, new_owner, new_name, new_url) says.

    A row already under the new key wins over the moved ones; of these the greatest old
    key stays.  A moved row gets the new URL and keeps its pull state and path, since its
    checkout stays where it is.
    """
    is_moved = F.col("new_owner").isNotNull()
    owner, name = F.coalesce("new_owner", "repository_owner"), F.coalesce("new_name", "repository_name")
    members = projects.join(moves, REPO_KEY, "left").select("project", owner.alias("repository_owner"), name.alias("repository_name"))
    row = F.struct(
        (~is_moved).alias("stays"), F.col("repository_owner").alias("old_owner"), F.col("repository_name").alias("old_name"),
        "last_pulled", "cleaned", F.when(is_moved, F.col("new_url")).otherwise(F.col("clone_url")).alias("clone_url"), "repository_path",
    )
    tracked = (
        repositories.join(moves, REPO_KEY, "left")
        .select(owner.alias("repository_owner"), name.alias("repository_name"), row.alias("row"))
        .groupBy(*REPO_KEY).agg(F.max("row").alias("row")).select(*REPO_KEY, "row.*")
    )
    return members.distinct(), conform(tracked, REPOSITORIES)
