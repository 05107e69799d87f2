"""Read-only checks and previews of the catalog: what a job would change, and what is broken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrove.operators.curate import derive_path, latest_staged, members_among
from repotrove.schemas import MEMBERSHIP_KEY, REPO_KEY


def dangling_memberships(projects: DataFrame, repositories: DataFrame) -> DataFrame:
    """Memberships whose key has no repositories row; downloads skip them silently."""
    return (
        projects.select(*MEMBERSHIP_KEY)
        .join(repositories.select(*REPO_KEY), REPO_KEY, "left_anti")
        .select(*MEMBERSHIP_KEY)
    )


def orphan_report(repositories: DataFrame, projects: DataFrame) -> DataFrame:
    """The repositories rows cleaning would delete: no project holds their key."""
    return repositories.join(projects.select(*REPO_KEY), REPO_KEY, "left_anti")


def stale_memberships(projects: DataFrame, staged: DataFrame) -> DataFrame:
    """Memberships a sync would remove: staging does not hold the same (project, key)."""
    return (
        projects.select(*MEMBERSHIP_KEY)
        .distinct()
        .join(staged.select(*MEMBERSHIP_KEY), MEMBERSHIP_KEY, "left_anti")
        .select(*MEMBERSHIP_KEY)
    )


def unadded_staged(staged: DataFrame, projects: DataFrame) -> DataFrame:
    """Staged rows that are not yet memberships of their project (sync ignores them)."""
    return staged.join(members_among(projects, staged), MEMBERSHIP_KEY, "left_anti").select(
        *MEMBERSHIP_KEY, "clone_url"
    )


def staging_conflicts(staged: DataFrame) -> DataFrame:
    """Keys staged under two or more projects, with the URL adding them would keep."""
    return (
        staged.groupBy(*REPO_KEY)
        .agg(
            F.count_distinct("project").alias("projects"),
            F.count_distinct("clone_url").alias("clone_urls"),
            F.max_by(F.col("clone_url"), F.struct("query_timestamp", "project")).alias("winning_clone_url"),
        )
        .where(F.col("projects") >= 2)
        .select(*REPO_KEY, "projects", "clone_urls", "winning_clone_url")
    )


def clone_url_changes(staged: DataFrame, projects: DataFrame, repositories: DataFrame) -> DataFrame:
    """Tracked repositories whose clone URL a sync would change (a NULL old URL counts)."""
    qualifying = staged.join(members_among(projects, staged), MEMBERSHIP_KEY, "left_semi")
    new = latest_staged(qualifying).withColumnRenamed("clone_url", "new_clone_url")
    old = repositories.select(*REPO_KEY, F.col("clone_url").alias("old_clone_url"))
    return (
        old.join(new, REPO_KEY, "inner")
        .where(~F.col("old_clone_url").eqNullSafe(F.col("new_clone_url")))
        .select(*REPO_KEY, "old_clone_url", "new_clone_url")
    )


def shared_repositories(projects: DataFrame) -> DataFrame:
    """Keys held by two or more distinct projects, with the sorted project labels."""
    return (
        projects.groupBy(*REPO_KEY)
        .agg(F.array_sort(F.collect_set("project")).alias("projects"))
        .withColumn("project_count", F.size("projects").cast("bigint"))
        .where(F.col("project_count") >= 2)
        .select(*REPO_KEY, "project_count", "projects")
    )


def project_summary(projects: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per project: members, how many are tracked, have a checkout path, have been pulled.

    Grouping by project is skewed (one project may hold most memberships), but the
    counts combine within each partition before the shuffle.
    """
    tracked = repositories.select(
        *REPO_KEY,
        F.lit(True).alias("tracked"),
        F.col("repository_path").isNotNull().alias("has_path"),
        F.col("last_pulled").isNotNull().alias("was_pulled"),
    )
    # a repeated membership row is still one membership
    joined = projects.select(*MEMBERSHIP_KEY).distinct().join(tracked, REPO_KEY, "left")
    return joined.groupBy("project").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("tracked").alias("tracked"),
        F.count(F.when(F.col("has_path"), True)).alias("with_path"),
        F.count(F.when(F.col("was_pulled"), True)).alias("pulled"),
    )


def key_problems(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Repeated and NULL-containing key values of one table, with their row counts."""
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(has_null).alias("has_null"),
    )
    problems = counted.select(
        *keys,
        "row_count",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("row_count") > 1, F.lit("duplicate_key")),
                    F.when(F.col("has_null"), F.lit("null_key")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("problem"),
    )
    project = F.col("project") if "project" in keys else F.lit(None).cast("string")
    return problems.select(
        F.lit(table_name).alias("table_name"),
        project.alias("project"),
        "repository_owner",
        "repository_name",
        "problem",
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def _prefix(parts: Column, depth) -> Column:
    return F.array_join(F.slice(parts, 1, depth), "/")


def _depths(paths: DataFrame, path: str) -> Column:
    """The depths at which ``path`` of any row lies, as one sorted array; empty without rows."""
    return paths.agg(F.sort_array(F.collect_set(F.size(F.split(F.col(path), "/", -1))))).scalar()


def _checkouts(path_listing: DataFrame) -> DataFrame:
    """(checkout): every listed path that holds a '.git'."""
    return path_listing.where(F.col("path").endswith("/.git")).select(F.expr("left(path, length(path) - 5)").alias("checkout")).distinct()


def _files_below(path_listing: DataFrame, depths: Column) -> DataFrame:
    """(repository_path, files, bytes) of the files strictly below each folder at one of ``depths``."""
    parts, depth = F.split(F.col("path"), "/", -1), F.col("_depth")
    return (
        path_listing.where(F.col("kind") == "file")
        .withColumn("_depth", F.explode(depths))
        .where(depth < F.size(parts))
        .select(_prefix(parts, depth).alias("repository_path"), F.coalesce(F.col("size_bytes"), F.lit(0)).alias("size_bytes"))
        .groupBy("repository_path")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def untracked_checkouts(path_listing: DataFrame, repositories: DataFrame) -> DataFrame:
    """Git checkouts on disk that are neither a tracked path nor below one.

    A checkout P is tracked when some repository_path equals P or is a prefix of P that
    ends just before a '/'.  Instead of comparing every checkout with every path, each
    checkout is cut to the depths that tracked paths have and matched by an equi-join, so
    parent folders that many checkouts share reach the join only where a tracked path can lie.
    """
    checkouts = _checkouts(path_listing)
    tracked_paths = repositories.select("repository_path").where(F.col("repository_path").isNotNull()).distinct()
    parts = F.split(F.col("checkout"), "/", -1)
    candidates = (
        checkouts.withColumn("_depth", F.explode(_depths(tracked_paths, "repository_path")))
        .where(F.col("_depth") <= F.size(parts))
        .select("checkout", _prefix(parts, F.col("_depth")).alias("repository_path"))
    )
    covered = candidates.join(tracked_paths, "repository_path", "left_semi").select("checkout")
    return checkouts.join(covered, "checkout", "left_anti").select(F.col("checkout").alias("path"))


def checkout_sizes(projects: DataFrame, repositories: DataFrame, path_listing: DataFrame) -> DataFrame:
    """Per project: its distinct checkout paths, and the files and bytes the disk listing
    holds under them (strictly below a path: ``path`` starts with it plus '/').

    A file under two nested checkouts of one project counts once.  Paths compare exactly.

    The listing is the large side, and one checkout may hold a large share of it.  It is
    reduced first: each file contributes only its prefixes at the depths checkout paths
    actually have (a handful of distinct depths), and files are counted per prefix with a map-side aggregation, so a hot
    checkout becomes one row before any shuffle.  Only those per-prefix totals meet the
    checkout paths, whose nested members are dropped in favour of their outermost one.
    """
    members = projects.select(*MEMBERSHIP_KEY).distinct()
    paths = (
        members.join(repositories.select(*REPO_KEY, "repository_path"), REPO_KEY, "inner")
        .where(F.col("repository_path").isNotNull())
        .select("project", "repository_path")
        .distinct()
    )
    path_parts = F.split(F.col("repository_path"), "/", -1)
    depth = F.col("_depth")
    per_prefix = _files_below(path_listing, _depths(paths, "repository_path"))

    ancestors = paths.select(
        "project",
        "repository_path",
        F.explode(F.sequence(F.lit(1), F.size(path_parts))).alias("_depth"),
    ).where(depth < F.size(path_parts)).select("project", "repository_path", _prefix(path_parts, depth).alias("ancestor"))
    nested = ancestors.join(
        paths.select("project", F.col("repository_path").alias("ancestor")), ["project", "ancestor"], "left_semi"
    ).select("project", "repository_path")
    outermost = paths.join(nested, ["project", "repository_path"], "left_anti")

    sizes = outermost.join(per_prefix, "repository_path", "inner").groupBy("project").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes")
    )
    counts = paths.groupBy("project").agg(F.count(F.lit(1)).alias("checkout_paths"))
    return counts.join(sizes, "project", "left").select(
        "project",
        F.col("checkout_paths").cast("bigint").alias("checkout_paths"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def removable_checkouts(path_listing: DataFrame, repositories: DataFrame, projects: DataFrame, basepath: str = "./scratch") -> DataFrame:
    """(path, files, size_bytes): the checkouts no project needs, with what deleting them frees.

    A member needs its ``repository_path`` or, without one, the path that adding it would
    give.  A checkout that is such a path, lies below one or has one below it stays.  Of
    nested removable checkouts only the outermost is listed.  Nothing is deleted.
    """
    members = derive_path(projects.select(*REPO_KEY).distinct(), basepath).withColumnRenamed("repository_path", "_default")
    needed = (
        members.join(repositories.select(*REPO_KEY, "repository_path"), REPO_KEY, "left")
        .select(F.coalesce("repository_path", "_default").alias("repository_path"))
        .where("repository_path is not null").distinct()
    )
    depths = _depths(_checkouts(path_listing), "checkout")

    def folders_above(paths: DataFrame, path: str) -> DataFrame:
        parts = F.split(F.col(path), "/", -1)
        return (
            paths.withColumn("_depth", F.explode(depths)).where(F.col("_depth") < F.size(parts))
            .select(F.col(path).alias("_below"), _prefix(parts, F.col("_depth")).alias("path"))
        )

    removable = untracked_checkouts(path_listing, needed).join(
        folders_above(needed, "repository_path").select("path").distinct(), "path", "left_anti"
    )
    nested = folders_above(removable, "path").join(removable, "path", "left_semi").select(F.col("_below").alias("path"))
    sizes = _files_below(path_listing, depths).withColumnRenamed("repository_path", "path")
    return removable.join(nested, "path", "left_anti").join(sizes, "path", "left").select(
        "path", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), F.coalesce("bytes", F.lit(0)).cast("bigint").alias("size_bytes")
    )
