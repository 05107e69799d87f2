"""Sync, download planning, restarts and quarantines, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from repotrove.plans import catalog as plans
from repotrove.plans import downloads
from repotrove.schemas import FETCH_ATTEMPTS, HITS, PATH_LISTING, PROJECTS, QUERY_RESULTS, REPO_METADATA, REPOSITORIES, SEARCH_RUNS
from repotrove.sources import ingest
from repotrove.sources.catalog import Catalog


def hour(n):
    return dt.datetime(2026, 5, 1, n)


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def repository(name, **more):
    return dict(repository_owner="o", repository_name=name) | more


@pytest.fixture
def catalog(spark, scratch):
    """Project x holds a (staged again), b (not staged), e (path unknown) and f (untracked); project y holds
    a, b and c.  Staging has a and d for x."""
    made = Catalog(spark, os.path.join(scratch, "catalog"))
    made.create_missing()
    members = [("x", "a"), ("x", "b"), ("x", "e"), ("x", "f"), ("y", "a"), ("y", "b"), ("y", "c")]
    made.write("projects", table(spark, PROJECTS, *[repository(n, project=p) for p, n in members]))
    made.write("repositories", table(spark, REPOSITORIES, *[
        repository(n, last_pulled=hour(1), cleaned=1, clone_url=f"old/{n}", repository_path=None if n == "e" else f"disk/{n}") for n in "abcde"
    ]))
    made.write("query_results", table(spark, QUERY_RESULTS, *[
        repository(n, project="x", query_string="q", query_timestamp=hour(2), clone_url=f"new/{n}") for n in "ad"
    ]))
    return made


def repositories(catalog):
    return {r.repository_name: tuple(r)[2:] for r in catalog.read("repositories").collect()}


@pytest.mark.parametrize("project,left", [
    (None, {("x", "a")}),
    ("x", {("x", "a"), ("y", "a"), ("y", "b"), ("y", "c")}),
    ("y", {("x", "a"), ("x", "b"), ("x", "e"), ("x", "f")}),
    ("project", {("x", "a"), ("x", "b"), ("x", "e"), ("x", "f"), ("y", "a"), ("y", "b"), ("y", "c")}),
])
@pytest.mark.parametrize("keep_state", [False, True])
def test_sync_prunes_the_named_project_and_refreshes_staged_members(catalog, project, left, keep_state):
    before = repositories(catalog)
    plans.sync_catalog(catalog, project, keep_state)
    assert {(r.project, r.repository_name) for r in catalog.read("projects").collect()} == left
    # d is staged but no member of x, so only a is refreshed
    refreshed = (hour(1), 1, "new/a", "disk/a") if keep_state else (None, None, "new/a", None)
    assert repositories(catalog) == before | {"a": refreshed}


@pytest.fixture
def log(spark):
    tries = [("a", 3, "ok"), ("a", 5, "ok"), ("a", 6, "git_error"), ("b", 2, "git_error"), ("c", 9, "ok"), ("e", 4, "not_found")]
    return table(spark, FETCH_ATTEMPTS, *[repository(n, attempt_id=i, attempted_at=hour(h), outcome=o) for i, (n, h, o) in enumerate(tries)])


@pytest.mark.parametrize("update", [True, False])
def test_reconcile_plans_members_and_writes_only_when_updating(spark, catalog, log, update):
    listing = table(spark, PATH_LISTING, dict(path="disk/a/.git"), dict(path="disk/b"), dict(path="disk/c/.git"))
    before, files = repositories(catalog), {f: os.stat(f"{catalog.location}/{f}").st_mtime_ns for f in os.listdir(catalog.location)}
    found = downloads.reconcile_downloads(catalog, "x", listing, log, update)
    pulled = hour(5) if update else hour(1)
    assert {(r.repository_name, r.state, r.action, r.last_pulled) for r in found.collect()} == {
        ("a", "git", "pull" if update else "skip", pulled), ("b", "not_git", "clone_into", hour(1)), ("e", None, "no_path", hour(1))}
    # c was fetched too, but is no member of x
    assert repositories(catalog) == before | {"a": (pulled, 1, "old/a", "disk/a")}
    if not update:
        assert files == {f: os.stat(f"{catalog.location}/{f}").st_mtime_ns for f in os.listdir(catalog.location)}


def test_a_restart_repeats_nothing_finished_and_skips_nothing_due(catalog, log):
    todo = lambda project, at, tries=log: {
        (r.repository_name, r.attempts, r.status) for r in downloads.pending_fetches(catalog, project, tries, at).collect()}
    assert todo("x", hour(2)) == set()  # b's next try is due a minute after its first
    assert todo("x", hour(3)) == todo("y", hour(3)) == {("b", 1, "retry")}
    assert todo("x", hour(3), log.where("repository_name != 'e'")) == {("b", 1, "retry"), ("e", 0, None)}


def test_quarantines_hold_exactly_what_cannot_be_used(spark, scratch):
    index = [dict(repo_id=i, owner_login=o, name=n) for i, (o, n) in enumerate([("o", "a"), ("", "b"), (None, "c"), ("o", ""), ("o", None), (" ", "d")])]
    table(spark, REPO_METADATA, *index, index[0], index[1]).write.parquet(f"{scratch}/index")
    kept = ingest.ingest_repo_metadata(spark, f"{scratch}/index", f"{scratch}/index-clean", f"{scratch}/index-bad")
    assert sorted(r.repo_id for r in kept.collect()) == [0, 5]
    assert sorted(r.repo_id for r in spark.read.parquet(f"{scratch}/index-bad").collect()) == [1, 1, 2, 3, 4]

    hits = [dict(run_id=r, hit_rank=k, owner_login=o, name="n") for r, k, o in [(1, 1, "o"), (1, 2, None), (2, 1, "o")]]
    table(spark, HITS, *hits).write.parquet(f"{scratch}/hits")
    runs = table(spark, SEARCH_RUNS, dict(run_id=1))
    kept = ingest.ingest_hits(spark, f"{scratch}/hits", runs, f"{scratch}/hits-clean", f"{scratch}/hits-bad")
    assert [(r.run_id, r.hit_rank) for r in kept.collect()] == [(1, 1)]
    assert sorted((r.run_id, r.hit_rank) for r in spark.read.parquet(f"{scratch}/hits-bad").collect()) == [(1, 2), (2, 1)]

    outcomes = ["ok", None, "exploded", "git_error"]
    table(spark, FETCH_ATTEMPTS, *[dict(attempt_id=i, outcome=o) for i, o in enumerate(outcomes)]).write.parquet(f"{scratch}/log")
    for _ in range(2):  # a second load adds nothing
        kept = ingest.ingest_fetch_attempts(spark, f"{scratch}/log", f"{scratch}/log-clean", f"{scratch}/log-bad")
        assert sorted(r.attempt_id for r in kept.collect()) == [0, 3]
        assert sorted(r.attempt_id for r in spark.read.parquet(f"{scratch}/log-bad").collect()) == [1, 2]
