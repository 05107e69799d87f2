"""Operators on small rows built here, odd rows included, checked against plain Python
versions of the same rules (brute force) or against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from repotrove.functions.presets import UnknownPreset
from repotrove.operators import audit, curate, fetch, search
from repotrove.schemas import FETCH_ATTEMPTS, PATH_LISTING, PROJECTS, QUERY_RESULTS, REPO_METADATA, REPOSITORIES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def rows_of(df, *cols):
    """The rows' values of ``cols``, sorted with NULL before any value."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


# ---------------------------------------------------------------- retry policy


def brute_retry_status(log, max_retries, initial_delay):
    """Each key's status, attempt by attempt in time order, as the fetcher would live it."""
    by_key = {}
    for a in log:
        if a["outcome"] in fetch.OUTCOMES:
            by_key.setdefault((a["repository_owner"], a["repository_name"]), {})[a["attempt_id"]] = a
    result = {}
    for key, attempts in by_key.items():
        ordered = sorted(attempts.values(), key=lambda a: (a["attempted_at"], a["attempt_id"]))[:max_retries]
        for position, a in enumerate(ordered, start=1):
            if a["outcome"] != "git_error":
                result[key] = (position, a["outcome"], None)
                break
        else:
            m = len(ordered)
            if m < max_retries:
                due = ordered[-1]["attempted_at"] + dt.timedelta(seconds=initial_delay * 2 ** (m - 1))
                result[key] = (m, "retry", due)
            else:
                result[key] = (m, "exhausted", None)
    return sorted((k[0], k[1], *v) for k, v in result.items())


def random_log(seed, keys=300):
    rng = random.Random(seed)
    outcomes = ["ok", "git_error", "git_error", "git_error", "not_found", "bad_credentials", None, "timeout"]
    log, next_id = [], 1
    for k in range(keys):
        owner, name = f"owner{k % 17}", f"repo{k}"
        for _ in range(rng.choice([1, 1, 2, 3, 4, 6, 9])):
            # several attempts may share a time; attempt_id then orders them
            at = T0 + dt.timedelta(seconds=rng.choice([0, 30, 30, 90, 400, 4000]))
            row = {
                "attempt_id": next_id,
                "repository_owner": owner,
                "repository_name": name,
                "attempted_at": at,
                "outcome": rng.choice(outcomes),
                "clone_url": f"git@example.test:{owner}/{name}.git",
                "repository_path": f"./scratch/{owner}/{name}",
                "worker": f"w{rng.randint(1, 3)}",
                "message": None,
                "logged_at": at,
            }
            next_id += 1
            log.append(row)
            if rng.random() < 0.15:
                log.append(dict(row))  # an exact copy, as a re-sent log line gives
    rng.shuffle(log)
    return log


@pytest.mark.parametrize("seed,max_retries,initial_delay", [(1, 3, 60), (2, 5, 30), (3, 1, 10)])
def test_retry_status_equals_brute_force(spark, seed, max_retries, initial_delay):
    log = random_log(seed)
    df = spark.createDataFrame([Row(**r) for r in log], FETCH_ATTEMPTS)
    got = rows_of(
        fetch.retry_status(df, max_retries, initial_delay),
        "repository_owner", "repository_name", "attempts", "status", "next_attempt_at",
    )
    assert got == brute_retry_status(log, max_retries, initial_delay)


def test_retry_status_hot_repository(spark):
    """One repository with most of the log still reduces to the first attempts only."""
    log = [
        {"attempt_id": i, "repository_owner": "hot", "repository_name": "repo", "attempted_at": T0 + dt.timedelta(seconds=i),
         "outcome": "git_error", "clone_url": "u", "repository_path": "p", "worker": "w", "message": None, "logged_at": T0}
        for i in range(1, 5001)
    ]
    df = spark.createDataFrame([Row(**r) for r in log], FETCH_ATTEMPTS).repartition(8)
    got = rows_of(fetch.retry_status(df), "repository_owner", "attempts", "status", "next_attempt_at")
    assert got == [("hot", 3, "exhausted", None)]


# ---------------------------------------------------------------- search and staging


def meta(owner, name, stars, language="Python", archived=False, repo_id=1, crawled=0, url=None):
    return Row(
        repo_id=repo_id, owner_login=owner, name=name, ssh_url=url or f"git@example.test:{owner}/{name}.git",
        language=language, stars=stars, forks=0, archived=archived, is_fork=False, description=None, topics=None,
        license=None, default_branch="main", size_kb=1, created_at=T0, pushed_at=T0,
        crawled_at=T0 + dt.timedelta(days=crawled),
    )


@pytest.fixture
def index(spark):
    rows = [
        meta("a", "one", 50, repo_id=1),
        meta("a", "one", 50, repo_id=1, crawled=1, url="git@example.test:a/one-renamed.git"),
        meta("b", "two", 40, language="PYTHON", repo_id=2),
        meta("c", "three", 40, language="python ", repo_id=3),  # trailing space: not the preset language
        meta("d", "four", 30, archived=True, repo_id=4),
        meta("e", "five", None, repo_id=5),
        meta("f", "six", 45, language=None, repo_id=6),
        meta("g", "seven", 20, language="Java", repo_id=7),
    ]
    return spark.createDataFrame(rows, REPO_METADATA)


def test_stage_hits_orders_collapses_and_counts_head_before_collapse(spark, index):
    staged = search.stage_hits(index, "python", T0, head=3)
    # top three rows: a/one (two observations, both 50 stars) and b/two; a/one collapses
    got = rows_of(staged, "project", "repository_owner", "repository_name", "clone_url", "query_timestamp")
    assert got == [
        ("python", "a", "one", "git@example.test:a/one.git", T0),
        ("python", "b", "two", "git@example.test:b/two.git", T0),
    ]
    everything = rows_of(search.stage_hits(index, "python", T0), "repository_owner")
    assert everything == [("a",), ("b",), ("e",)]


@pytest.mark.parametrize("head", [0, -5])
def test_stage_hits_non_positive_head_stages_nothing(spark, index, head):
    assert search.stage_hits(index, "python", T0, head=head).count() == 0


def test_unknown_preset_fails_before_reading(spark, index):
    with pytest.raises(UnknownPreset):
        search.stage_hits(index, "rust", T0)
    condition = "language = 'Java' AND stars >= 10"
    staged = search.stage_hits(index, "rust", T0, condition=condition)
    assert rows_of(staged, "project", "repository_name", "query_string") == [("rust", "seven", condition)]


def test_keep_last_rejects_null_keys(spark):
    df = spark.createDataFrame([("a", None, 1)], "owner_login STRING, name STRING, stars BIGINT")
    with pytest.raises(Exception, match="NULL in key"):
        search.keep_last(df, ["owner_login", "name"], [("stars", False)]).collect()


def test_stage_runs_keeps_highest_ranked_hit_within_head(spark):
    runs = spark.createDataFrame(
        [(1, "p", "q1", T0, 3), (2, "p", "q2", T0, 0)], "run_id BIGINT, project STRING, query_string STRING, started_at TIMESTAMP_NTZ, head BIGINT"
    )
    hits = spark.createDataFrame(
        [
            (1, 1, 10, "a", "x", "u1", T0),
            (1, 2, 11, None, "y", "u2", T0),  # no owner: uses up a place, never staged
            (1, 3, 10, "a", "x", "u3", T0),  # same repository, later rank wins
            (1, 4, 12, "b", "z", "u4", T0),  # beyond head
            (2, 1, 13, "c", "w", "u5", T0),  # head 0
            (9, 1, 14, "d", "v", "u6", T0),  # unknown run
        ],
        "run_id BIGINT, hit_rank BIGINT, repo_id BIGINT, owner_login STRING, name STRING, ssh_url STRING, fetched_at TIMESTAMP_NTZ",
    )
    got = rows_of(search.stage_runs(hits, runs), "run_id", "repository_owner", "repository_name", "clone_url")
    assert got == [(1, "a", "x", "u3")]
    unusable = rows_of(search.unusable_hits(hits, runs), "run_id", "hit_rank")
    assert unusable == [(1, 2), (9, 1)]


# ---------------------------------------------------------------- catalog changes


def test_derive_path_pastes_parts_as_they_are(spark):
    df = spark.createDataFrame([("o", "n"), ("o", None)], "repository_owner STRING, repository_name STRING")
    got = rows_of(curate.derive_path(df, "/data/it's here/"), "repository_name", "repository_path")
    assert got == [(None, None), ("n", "/data/it's here//o/n")]


def test_upsert_replaces_whole_row_or_keeps_state(spark):
    old = spark.createDataFrame(
        [("o", "kept", T0, 1, "u0", "p0"), ("o", "hit", T0, 1, "old-url", "old-path")], REPOSITORIES
    )
    incoming = spark.createDataFrame([("o", "hit", "new-url"), ("o", "new", "u2")], "repository_owner STRING, repository_name STRING, clone_url STRING")
    cols = ["repository_name", "last_pulled", "cleaned", "clone_url", "repository_path"]
    assert rows_of(curate.upsert_repositories(old, incoming), *cols) == [
        ("hit", None, None, "new-url", None),
        ("kept", T0, 1, "u0", "p0"),
        ("new", None, None, "u2", None),
    ]
    assert rows_of(curate.upsert_repositories(old, incoming, keep_state=True), *cols) == [
        ("hit", T0, 1, "new-url", "old-path"),
        ("kept", T0, 1, "u0", "p0"),
        ("new", None, None, "u2", None),
    ]


def test_labels_are_literals_not_sql(spark):
    """Project labels with quotes, spaces or a column's name are compared as plain text."""
    projects = spark.createDataFrame(
        [("data viz", "o", "a"), ("it's", "o", "b"), ("project", "o", "c"), ("other", "o", "d"), ("other", "o", "d")],
        PROJECTS,
    )
    staged = spark.createDataFrame(
        [("it's", "o", "b", "q", T0, "u")], QUERY_RESULTS
    )
    repos = spark.createDataFrame([("o", n, None, None, f"u{n}", f"./scratch/o/{n}") for n in "abcd"], REPOSITORIES)
    assert rows_of(fetch.download_worklist(projects, repos, "project"), "repository_name") == [("c",)]
    assert rows_of(fetch.download_worklist(projects, repos, "it's"), "repository_name") == [("b",)]
    pruned = curate.prune_memberships(projects, staged, "data viz")
    assert rows_of(pruned, "project", "repository_name") == [("it's", "b"), ("other", "d"), ("project", "c")]
    every = curate.prune_memberships(projects, staged)
    assert rows_of(every, "project", "repository_name") == [("it's", "b")]
    # a repeated membership row is one membership
    assert rows_of(audit.stale_memberships(projects, staged), "project") == [("data viz",), ("other",), ("project",)]


def test_drop_orphans_keeps_rows_whole(spark):
    repos = spark.createDataFrame([("o", "a", T0, 3, "ua", "pa"), ("o", "b", None, None, "ub", None)], REPOSITORIES)
    projects = spark.createDataFrame([("x", "o", "a"), ("y", "o", "a")], PROJECTS)
    assert rows_of(curate.drop_orphans(repos, projects), "repository_name", "last_pulled", "cleaned") == [("a", T0, 3)]


# ---------------------------------------------------------------- download planning


def test_checkout_state_and_plan(spark):
    listing = spark.createDataFrame(
        [
            ("/d/o/git", "dir", 0, T0),
            ("/d/o/git/.git", "dir", 0, T0),
            ("/d/o/plain", "dir", 0, T0),
            ("/d/o/file/.git", "file", 0, T0),  # a '.git' file (a worktree) also marks a checkout
            ("/d/o/plain/.gitignore", "file", 0, T0),
        ],
        PATH_LISTING,
    )
    worklist = spark.createDataFrame(
        [("o", n, p, "u") for n, p in [("g", "/d/o/git"), ("p", "/d/o/plain"), ("f", "/d/o/file"), ("m", "/d/o/missing"), ("n", None)]],
        "repository_owner STRING, repository_name STRING, repository_path STRING, clone_url STRING",
    )
    got = rows_of(fetch.fetch_plan(worklist, listing), "repository_name", "state", "action")
    assert got == sorted(
        [("g", "git", "pull"), ("p", "not_git", "clone_into"), ("f", "git", "pull"), ("m", "missing", "clone"), ("n", None, "no_path")],
        key=lambda r: r[0],
    )
    no_update = rows_of(fetch.fetch_plan(worklist, listing, update=False), "repository_name", "action")
    assert ("g", "skip") in no_update and ("p", "clone_into") in no_update


def test_untracked_checkouts_equals_brute_force(spark):
    rng = random.Random(7)
    dirs = [f"/d/{a}/{b}" for a in "xyz" for b in range(6)] + [f"/d/{a}/{b}/sub" for a in "xy" for b in range(3)]
    listed = [p + "/.git" for p in dirs if rng.random() < 0.7] + dirs
    tracked = [p for p in dirs if rng.random() < 0.4] + ["/d/x", None]
    listing = spark.createDataFrame([(p, "dir", 0, T0) for p in listed], PATH_LISTING)
    repos = spark.createDataFrame([("o", f"n{i}", None, None, "u", p) for i, p in enumerate(tracked)], REPOSITORIES)
    checkouts = {p[: -len("/.git")] for p in listed if p.endswith("/.git")}
    paths = [t for t in tracked if t is not None]
    want = sorted((c,) for c in checkouts if not any(c == t or c.startswith(t + "/") for t in paths))
    got = audit.untracked_checkouts(listing, repos)
    assert rows_of(got, got.columns[0]) == want


def test_stamp_last_pulled_uses_latest_success_only(spark):
    repos = spark.createDataFrame([("o", "a", T0, None, "u", "p"), ("o", "b", T0, None, "u", "p")], REPOSITORIES)
    log = [
        Row(attempt_id=1, repository_owner="o", repository_name="a", attempted_at=T0 + dt.timedelta(hours=1), outcome="ok",
            clone_url="u", repository_path="p", worker="w", message=None, logged_at=T0),
        Row(attempt_id=2, repository_owner="o", repository_name="a", attempted_at=T0 + dt.timedelta(hours=2), outcome="git_error",
            clone_url="u", repository_path="p", worker="w", message="boom", logged_at=T0),
        Row(attempt_id=3, repository_owner="o", repository_name="b", attempted_at=T0 - dt.timedelta(hours=1), outcome="ok",
            clone_url="u", repository_path="p", worker="w", message=None, logged_at=T0),
    ]
    attempts = spark.createDataFrame(log, FETCH_ATTEMPTS)
    got = rows_of(fetch.stamp_last_pulled(repos, attempts), "repository_name", "last_pulled")
    assert got == [("a", T0 + dt.timedelta(hours=1)), ("b", T0 - dt.timedelta(hours=1))]
    assert rows_of(fetch.stamp_last_pulled(repos, attempts, update=False), "repository_name", "last_pulled") == [("a", T0), ("b", T0)]


def test_checkout_sizes_equals_brute_force(spark):
    """Nested checkouts, a base path with '//', a file named like a checkout, NULL sizes."""
    rng = random.Random(11)
    dirs = ["/d/o/a", "/d/o/a/vendor/b", "/d//o/c", "/d/o/e", "/d/o/ab"]
    listing = [("/d/o/a", "file", 5, T0)]  # a file where a checkout path is: not below it
    for d in dirs:
        for i in range(rng.randint(0, 6)):
            listing.append((f"{d}/f{i}", "file", rng.choice([None, 1, 10, 100]), T0))
        listing.append((f"{d}/sub", "dir", None, T0))
    members = [("p", "o", "a"), ("p", "o", "b"), ("q", "o", "b"), ("q", "o", "c"), ("q", "o", "e"), ("r", "o", "x")]
    paths = {"a": "/d/o/a", "b": "/d/o/a/vendor/b", "c": "/d//o/c", "e": None, "x": "/d/o/x"}
    repos = spark.createDataFrame([("o", n, None, None, "u", p) for n, p in paths.items()], REPOSITORIES)
    projects = spark.createDataFrame(members, PROJECTS)
    files = [(p, s or 0) for p, kind, s, _ in listing if kind == "file"]
    want = []
    for project in sorted({m[0] for m in members}):
        mine = {paths[n] for q, _, n in members if q == project and paths[n] is not None}
        if not mine:
            continue
        under = [(f, s) for f, s in files if any(f.startswith(c + "/") for c in mine)]
        want.append((project, len(mine), len(under), sum(s for _, s in under)))
    got = audit.checkout_sizes(projects, repos, spark.createDataFrame(listing, PATH_LISTING))
    assert rows_of(got, "project", "checkout_paths", "files", "bytes") == want


@pytest.mark.parametrize("seed,max_retries", [(4, 3), (5, 2)])
def test_exhausted_report_equals_brute_force(spark, seed, max_retries):
    log = random_log(seed)
    for row in log:
        row["message"] = f"error on {row['worker']}" if row["outcome"] == "git_error" else None
    df = spark.createDataFrame([Row(**r) for r in log], FETCH_ATTEMPTS)
    want = []
    spent = {(o, n) for o, n, _, status, _ in brute_retry_status(log, max_retries, 60) if status == "exhausted"}
    for owner, name in sorted(spent):
        mine = {a["attempt_id"]: a for a in log if (a["repository_owner"], a["repository_name"]) == (owner, name)
                and a["outcome"] in fetch.OUTCOMES}
        last = sorted(mine.values(), key=lambda a: (a["attempted_at"], a["attempt_id"]))[max_retries - 1]
        want.append((owner, name, max_retries, last["attempted_at"], last["worker"], last["message"]))
    got = rows_of(
        fetch.exhausted_report(df, max_retries),
        "repository_owner", "repository_name", "attempts", "last_attempted_at", "last_worker", "last_message",
    )
    assert got == want and want


def test_exhausted_by_worker_ties_and_null_messages(spark):
    def spent(owner, worker, message):
        return [
            Row(attempt_id=hash((owner, i)) & 0xFFFFFF, repository_owner=owner, repository_name="r",
                attempted_at=T0 + dt.timedelta(minutes=i), outcome="git_error", clone_url="u", repository_path="p",
                worker=worker if i == 2 else "early", message=message if i == 2 else "first tries", logged_at=T0)
            for i in range(3)
        ]
    log = spent("a", "w1", "zeta") + spent("b", "w1", "alpha") + spent("c", "w1", None) + spent("d", "w2", None)
    got = rows_of(fetch.exhausted_by_worker(spark.createDataFrame(log, FETCH_ATTEMPTS)), "worker", "exhausted", "top_message", "top_message_count")
    # w1: 'alpha' and 'zeta' tie once each, the smaller wins; w2 only has NULL messages
    assert got == [("w1", 3, "alpha", 1), ("w2", 1, None, None)]


def test_checkout_sizes_count_files_below_a_path_without_a_slash(spark):
    projects = spark.createDataFrame([("p", "o", "mono")], "project string, repository_owner string, repository_name string")
    repositories = spark.createDataFrame([("o", "mono", "mono")], "repository_owner string, repository_name string, repository_path string")
    listing = spark.createDataFrame([("mono/a.txt", "file", 5), ("monolith/b.txt", "file", 7)], "path string, kind string, size_bytes long")
    assert [tuple(r) for r in audit.checkout_sizes(projects, repositories, listing).collect()] == [("p", 1, 1, 5)]


def test_a_file_that_lacks_a_column_or_changes_a_type_fails_the_read(spark, scratch):
    from repotrove.sources.tables import SchemaMismatch, read_checked

    schema = spark.createDataFrame([], "a long, b string").schema
    for name, other in (("missing", "a long"), ("retyped", "a int, b string")):
        folder = f"{scratch}/{name}"
        spark.createDataFrame([(1, "x")], schema).write.parquet(folder)
        assert read_checked(spark, folder, schema).count() == 1
        spark.createDataFrame([], other).write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatch):
            read_checked(spark, folder, schema)
