"""Download planning: work lists, checkout states, fetch actions, pull stamps and retries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrove.functions.columns import ntz_literal
from repotrove.operators.index import latest_of_key
from repotrove.schemas import REPO_KEY

# Outcomes a fetch attempt can have.  git_error is the only one worth retrying.
OUTCOMES = ["ok", "git_error", "not_found", "bad_credentials"]
RETRYABLE = "git_error"


def download_worklist(projects: DataFrame, repositories: DataFrame, project: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The key, checkout path and clone URL (and ``extra`` repositories columns) of each
    member of ``project`` that has a repositories row; members without one drop out.

    The label is compared exactly, as a literal, so a project named like a column is
    just a label.
    """
    members = projects.where(F.col("project") == F.lit(project)).select(*REPO_KEY).distinct()
    return members.join(
        repositories.select(*REPO_KEY, "repository_path", "clone_url", *extra), REPO_KEY, "inner"
    )


def all_worklists(projects: DataFrame, repositories: DataFrame) -> DataFrame:
    """``download_worklist`` of every project at once: one row per membership with a
    repositories row, so a repository in several projects appears once per project."""
    members = projects.select("project", *REPO_KEY).distinct()
    return members.join(repositories.select(*REPO_KEY, "repository_path", "clone_url"), REPO_KEY, "inner")


def checkout_state(paths: DataFrame, path_listing: DataFrame) -> DataFrame:
    """(repository_path, state) for each distinct non-NULL path in ``paths``.

    'git' if the listing holds ``path + '/.git'`` (file or directory), else 'not_git' if it
    holds the path itself, else 'missing'.  Paths compare exactly.  Each listed path says
    that it exists and, when it ends in '/.git', that its parent is a checkout, so a
    join and one aggregation on the path decide every state.

    The listing (every file on the download disk) is the large side: it is first
    semi-joined with the wanted paths, which Spark broadcasts when they are few (one
    project's checkouts), so the listing itself is never shuffled then.  Only the
    aggregated facts of wanted paths travel back to them.
    """
    path = F.col("path")
    is_marker = path.endswith("/.git")
    facts = path_listing.select(
        F.inline(
            F.when(
                is_marker,
                F.array(
                    F.struct(path.alias("repository_path"), F.lit(False).alias("is_git")),
                    F.struct(F.expr("left(path, length(path) - 5)").alias("repository_path"), F.lit(True).alias("is_git")),
                ),
            ).otherwise(F.array(F.struct(path.alias("repository_path"), F.lit(False).alias("is_git"))))
        )
    )
    wanted = paths.select("repository_path").where(F.col("repository_path").isNotNull()).distinct()
    seen = (
        facts.join(wanted, "repository_path", "left_semi")
        .groupBy("repository_path")
        .agg(F.max("is_git").alias("has_git"))
    )
    reduced = wanted.join(seen, "repository_path", "left")
    return reduced.select(
        "repository_path",
        F.when(F.col("has_git"), F.lit("git"))
        .when(F.col("has_git").isNotNull(), F.lit("not_git"))
        .otherwise(F.lit("missing"))
        .alias("state"),
    )


def plan_fetch(worklist: DataFrame, states: DataFrame, update: bool = True) -> DataFrame:
    """Add ``state`` and ``action``: a checkout is pulled (or skipped when not updating), a
    plain directory is cloned into, a missing path is cloned, a NULL path is reported.

    Rows without a path bypass the join, where they would all share one key."""
    known = (
        worklist.where("repository_path is not null").join(states, "repository_path", "left")
        .withColumn("state", F.coalesce("state", F.lit("missing")))
        .withColumn(
            "action",
            F.when(F.col("state") == "git", F.lit("pull" if update else "skip"))
            .when(F.col("state") == "not_git", F.lit("clone_into"))
            .otherwise(F.lit("clone")),
        )
    )
    pathless = worklist.where("repository_path is null")
    return known.unionByName(pathless.withColumns({"state": F.lit(None).cast("string"), "action": F.lit("no_path")}))


def fetch_plan(worklist: DataFrame, path_listing: DataFrame, update: bool = True) -> DataFrame:
    """``plan_fetch`` with the states of the work list's own paths."""
    return plan_fetch(worklist, checkout_state(worklist, path_listing), update)


def outstanding_clones(projects: DataFrame, repositories: DataFrame, path_listing: DataFrame, repo_metadata: DataFrame) -> DataFrame:
    """Repositories of any project whose checkout path holds no git checkout yet, with the size the
    index last saw (a tie goes to the larger repo_id; NULL if it has none).

    Rows without a path drop out.  Only the markers of checkouts are read from the disk listing.
    """
    path = F.col("path")
    checkouts = path_listing.where(path.endswith("/.git")).select(F.expr("left(path, length(path) - 5)").alias("repository_path"))
    sizes = repo_metadata.groupBy(F.col("owner_login").alias("repository_owner"), F.col("name").alias("repository_name")).agg(
        F.max_by("size_kb", F.struct("crawled_at", "repo_id")).alias("size_kb")
    )
    return (
        repositories.where("repository_path is not null")
        .join(projects.select(*REPO_KEY), REPO_KEY, "left_semi")
        .join(checkouts, "repository_path", "left_anti")
        .join(sizes, REPO_KEY, "left")
        .select(*REPO_KEY, "repository_path", "clone_url", "size_kb")
    )


def share_out(clones: DataFrame, workers: int = 16, slices: int = 4096) -> DataFrame:
    """Add ``worker`` ('fetch-00', 'fetch-01', ...) so that no worker has more than an equal share of
    all kilobytes plus one repository.

    Think of the repositories laid end to end, each as long as its size, and the line cut into one
    stretch per worker: a repository goes to the worker in whose stretch it begins.  The line is
    summed in ``slices`` of repositories with like hashes, so only the slices' totals meet in one task.
    Unknown sizes count as 0.
    """
    size = F.coalesce("size_kb", F.lit(0))
    sliced = clones.withColumn("_slice", F.pmod(F.xxhash64(*REPO_KEY), F.lit(slices)))
    totals = sliced.groupBy("_slice").agg(F.sum(size).alias("_kb"))
    starts = totals.select(
        "_slice",
        (F.sum("_kb").over(Window.orderBy("_slice")) - F.col("_kb")).alias("_start"),
        F.sum("_kb").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    before = Window.partitionBy("_slice").orderBy(*REPO_KEY, "size_kb").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("_before", F.coalesce(F.sum(size).over(before), F.lit(0))).join(starts, "_slice")
    stretch = F.expr(f"(_start + _before) * {workers} div nullif(_total, 0)")
    number = F.least(F.coalesce(stretch, F.pmod("_slice", F.lit(workers))), F.lit(workers - 1))
    return placed.select(*clones.columns, F.format_string("fetch-%02d", number).alias("worker"))


def latest_success(fetch_attempts: DataFrame) -> DataFrame:
    """(key, last_ok_at): the latest attempted_at of each key's successful fetches."""
    return (
        fetch_attempts.where(F.col("outcome") == "ok")
        .groupBy(*REPO_KEY)
        .agg(F.max("attempted_at").alias("last_ok_at"))
    )


def stamp_last_pulled(repositories: DataFrame, fetch_attempts: DataFrame, update: bool = True) -> DataFrame:
    """Set ``last_pulled`` of each repository with a successful fetch to the latest one,
    replacing the old value even if it was later; everything else stays as it is."""
    if not update:
        return repositories
    return apply_stamps(repositories, latest_success(fetch_attempts))


def apply_stamps(repositories: DataFrame, stamps: DataFrame) -> DataFrame:
    """Replace ``last_pulled`` from (key, last_ok_at) rows; keys without a row are ignored."""
    cols = repositories.columns
    joined = repositories.join(stamps.select(*REPO_KEY, "last_ok_at"), REPO_KEY, "left")
    return joined.select(
        *[
            F.coalesce(F.col("last_ok_at"), F.col("last_pulled")).alias("last_pulled") if c == "last_pulled" else F.col(c)
            for c in cols
        ]
    )


def first_attempts(fetch_attempts: DataFrame, max_retries: int = 3, extra: tuple[str, ...] = ()) -> DataFrame:
    """The first ``max_retries`` distinct attempts of each key, with their 1-based position
    (and the ``extra`` attempt columns).

    Only known outcomes count.  Copies of an attempt share (attempted_at, attempt_id), so
    a dense rank gives them one position and they collapse.  The filter on the rank lets
    Spark keep only each partition's first few attempts per key before the shuffle, so a
    repository with millions of attempts costs no more than one with three.
    """
    w = Window.partitionBy(*REPO_KEY).orderBy(
        F.col("attempted_at").asc_nulls_first(), F.col("attempt_id").asc_nulls_first()
    )
    return (
        fetch_attempts.where(F.col("outcome").isin(OUTCOMES))
        .select(*REPO_KEY, "attempted_at", "attempt_id", "outcome", *extra)
        .withColumn("position", F.dense_rank().over(w))
        .where(F.col("position") <= max_retries)
    )


def retry_status_from_first(first: DataFrame, max_retries: int = 3, initial_delay: int = 60) -> DataFrame:
    """Reduce each key's first attempts to (attempts, status, next_attempt_at).

    The first ok, not_found or bad_credentials decides.  Otherwise, after m straight
    git_error outcomes the status is 'retry', due ``initial_delay * 2^(m-1)`` seconds after
    the m-th, or 'exhausted' once m reaches ``max_retries``.
    """
    deciding = F.when(F.col("outcome") != RETRYABLE, F.struct("position", "outcome"))
    reduced = first.groupBy(*REPO_KEY).agg(
        F.min(deciding).alias("decided"),
        F.max("position").alias("tried"),
        F.max_by(F.col("attempted_at"), F.col("position")).alias("last_at"),
    )
    decided = F.col("decided").isNotNull()
    retry = ~decided & (F.col("tried") < max_retries)
    wait = (F.lit(int(initial_delay)) * F.pow(F.lit(2), F.col("tried") - 1)).cast("bigint")
    return reduced.select(
        *REPO_KEY,
        F.when(decided, F.col("decided.position")).otherwise(F.col("tried")).cast("bigint").alias("attempts"),
        F.when(decided, F.col("decided.outcome"))
        .when(retry, F.lit("retry"))
        .otherwise(F.lit("exhausted"))
        .alias("status"),
        F.when(retry, F.timestamp_add("SECOND", wait, F.col("last_at"))).alias("next_attempt_at"),
    )


def retry_status(fetch_attempts: DataFrame, max_retries: int = 3, initial_delay: int = 60) -> DataFrame:
    """Each attempted repository's retry status under a policy of ``max_retries`` tries with
    waits doubling from ``initial_delay`` seconds."""
    return retry_status_from_first(first_attempts(fetch_attempts, max_retries), max_retries, initial_delay)


def retries_due(status: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Statuses of repositories whose retry is due at ``as_of``."""
    return status.where((F.col("status") == "retry") & (F.col("next_attempt_at") <= ntz_literal(as_of)))


def pending_fetches(worklist: DataFrame, fetch_attempts: DataFrame, as_of: dt.datetime | str, max_retries: int = 3, initial_delay: int = 60) -> DataFrame:
    """What a restarted download run still has to do: members never attempted, and those
    whose retry is due at ``as_of``.  Decided, exhausted and not-yet-due ones drop out."""
    relevant = fetch_attempts.join(worklist.select(*REPO_KEY), REPO_KEY, "left_semi")
    status = retry_status(relevant, max_retries, initial_delay)
    joined = worklist.join(status, REPO_KEY, "left")
    keep = F.col("status").isNull() | (
        (F.col("status") == "retry") & (F.col("next_attempt_at") <= ntz_literal(as_of))
    )
    return joined.where(keep).select(
        *REPO_KEY,
        "repository_path",
        "clone_url",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "status",
    )


def exhausted_report(fetch_attempts: DataFrame, max_retries: int = 3) -> DataFrame:
    """Repositories whose clone used up its tries: the first ``max_retries`` known attempts
    all ended in git_error.  Each comes with the time, worker and message of the last of
    those attempts, which is where an operator starts looking.

    Like ``retry_status``, only each key's first attempts travel to the reduction, so a
    repository with a long failing history costs no more than one with three attempts.
    """
    first = first_attempts(fetch_attempts, max_retries, extra=("worker", "message"))
    reduced = first.groupBy(*REPO_KEY).agg(
        F.max("position").alias("tried"),
        F.count(F.when(F.col("outcome") != RETRYABLE, True)).alias("decided"),
        F.max_by(F.struct("attempted_at", "worker", "message"), F.col("position")).alias("last"),
    )
    return reduced.where((F.col("decided") == 0) & (F.col("tried") >= max_retries)).select(
        *REPO_KEY,
        F.col("tried").cast("bigint").alias("attempts"),
        F.col("last.attempted_at").alias("last_attempted_at"),
        F.col("last.worker").alias("last_worker"),
        F.col("last.message").alias("last_message"),
    )


def exhausted_by_worker(fetch_attempts: DataFrame, max_retries: int = 3) -> DataFrame:
    """Per worker that made the last attempt of an exhausted repository: how many such
    repositories it has, and its most common last error message (NULL messages aside; a
    tie goes to the smallest message by code point), to spot a broken fetcher.

    Messages are counted per (worker, message) first, an aggregation that combines map
    side and spreads a busy worker over many keys; each worker then keeps one row.
    """
    per_message = (
        exhausted_report(fetch_attempts, max_retries)
        .groupBy(F.col("last_worker").alias("worker"), F.col("last_message").alias("message"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranking = F.when(F.col("message").isNotNull(), F.struct((-F.col("n")).alias("rank"), F.col("message")))
    return per_message.groupBy("worker").agg(
        F.sum("n").cast("bigint").alias("exhausted"),
        F.min_by(F.col("message"), ranking).alias("top_message"),
        F.max(F.when(F.col("message").isNotNull(), F.col("n"))).cast("bigint").alias("top_message_count"),
    )


def outdated_checkouts(projects: DataFrame, repositories: DataFrame, path_listing: DataFrame, repo_metadata: DataFrame) -> DataFrame:
    """Checkouts of members whose repository may have commits that the last pull did not fetch.

    Listed are those never pulled, pulled before the index last saw a push, or unknown to the index.  A
    repository is followed by its repo_id, so a push under a new name counts for a checkout under the old one.
    """
    members = repositories.join(projects.select(*REPO_KEY).distinct(), REPO_KEY, "left_semi")
    checkouts = path_listing.where(F.col("path").endswith("/.git")).select(F.expr("left(path, length(path) - 5)").alias("repository_path")).distinct()
    pushes = repo_metadata.groupBy("repo_id").agg(F.max_by("pushed_at", "crawled_at").alias("pushed_at"))
    return (
        members.join(checkouts, "repository_path", "left_semi")
        .join(latest_of_key(repo_metadata, F.col("repo_id")), REPO_KEY, "left").join(pushes, "repo_id", "left")
        .where("last_pulled is null or pushed_at is null or last_pulled < pushed_at")
        .select(*REPO_KEY, "repository_path", "clone_url", "last_pulled", "pushed_at")
    )
