"""Rebuilding the catalog, following renames and planning disk cleanup, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from repotrove.operators import audit
from repotrove.operators.index import outdated_names
from repotrove.plans import catalog as plans
from repotrove.schemas import FETCH_ATTEMPTS, HITS, PATH_LISTING, PROJECTS, REPO_METADATA, REPOSITORIES, SEARCH_RUNS
from repotrove.sources.catalog import Catalog


def day(n):
    return dt.datetime(2026, 5, n)


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def state(df):
    return {(r.table_name, r.project, r.repository_owner, r.repository_name, r.last_pulled, r.clone_url, r.repository_path) for r in df.collect()}


def test_rebuild_takes_last_hit_within_head_and_latest_success(spark, scratch):
    runs = table(spark, SEARCH_RUNS, dict(run_id=1, project="x", started_at=day(2), head=2), dict(run_id=2, project="y", started_at=day(1), head=9))
    hits = table(
        spark, HITS,
        dict(run_id=1, hit_rank=1, owner_login=None, name="gone", ssh_url="u0"),
        dict(run_id=1, hit_rank=2, owner_login="a", name="r", ssh_url="late run"),
        dict(run_id=1, hit_rank=3, owner_login="b", name="r", ssh_url="beyond head"),
        dict(run_id=2, hit_rank=7, owner_login="a", name="r", ssh_url="early run"),
        dict(run_id=3, hit_rank=1, owner_login="c", name="r", ssh_url="unknown run"),
    )
    log = table(spark, FETCH_ATTEMPTS, *[
        dict(attempt_id=i, repository_owner="a", repository_name="r", attempted_at=day(i), outcome=o) for i, o in enumerate(["ok", "ok", "git_error"], 1)
    ])
    catalog = Catalog(spark, f"{scratch}/catalog")
    assert state(plans.rebuild_catalog(catalog, hits, runs, log)) == {
        ("projects", "x", "a", "r", None, None, None),
        ("projects", "y", "a", "r", None, None, None),
        ("repositories", None, "a", "r", day(2), "late run", "./scratch/a/r"),
    }
    assert [r.clone_url for r in catalog.read("query_results").collect()] == ["late run"]


def test_renames_merge_rows_and_a_second_run_changes_nothing(spark, scratch):
    seen = [(1, "a", "old", 1), (1, "a", "older", 2), (1, "a", "new", 3), (2, "b", "was", 1), (2, "b", "is", 2), (3, "b", "was", 5), (4, "c", "p", 1), (4, "c", "q", 2)]
    index = table(spark, REPO_METADATA, *[dict(repo_id=i, owner_login=o, name=n, ssh_url=f"{o}/{n}", crawled_at=day(d)) for i, o, n, d in seen])
    catalog = Catalog(spark, f"{scratch}/catalog")
    catalog.create_missing()
    keys = [("a", "old"), ("a", "older"), ("b", "was"), ("c", "p"), ("c", "q"), ("z", "unseen")]
    catalog.write("projects", table(spark, PROJECTS, *[dict(project="x", repository_owner=o, repository_name=n) for o, n in keys]))
    catalog.write("repositories", table(spark, REPOSITORIES, *[
        dict(repository_owner=o, repository_name=n, clone_url="kept", repository_path=f"at/{n}", last_pulled=day(4)) for o, n in keys
    ]))
    expected = {("projects", "x", o, n, None, None, None) for o, n in [("a", "new"), ("b", "was"), ("c", "q"), ("z", "unseen")]} | {
        ("repositories", None, "a", "new", day(4), "a/new", "at/older"),  # the greater of two old names
        ("repositories", None, "b", "was", day(4), "kept", "at/was"),  # another repository has this name now
        ("repositories", None, "c", "q", day(4), "kept", "at/q"),  # the row already there wins
        ("repositories", None, "z", "unseen", day(4), "kept", "at/unseen"),
    }
    assert state(plans.follow_renames(catalog, index)) == expected
    assert state(plans.follow_renames(catalog, index)) == expected


def test_both_tables_share_one_search_for_renames(spark, scratch, monkeypatch):
    table(spark, REPO_METADATA, *[dict(repo_id=1, owner_login="a", name=n, crawled_at=day(d)) for d, n in enumerate(["old", "new"], 1)]).write.parquet(f"{scratch}/index")
    catalog, read = Catalog(spark, f"{scratch}/catalog"), []
    catalog.create_missing()
    catalog.write("projects", table(spark, PROJECTS, dict(project="x", repository_owner="a", repository_name="old")))
    write = catalog.write
    monkeypatch.setattr(catalog, "write", lambda name, df: read.extend(df.inputFiles()) or write(name, df))
    assert state(plans.follow_renames(catalog, spark.read.parquet(f"{scratch}/index"))) == {("projects", "x", "a", "new", None, None, None)}
    assert read and not [f for f in read if f"{scratch}/index" in f]


def test_outdated_names_with_repeated_and_incomplete_observations(spark):
    seen = [
        (1, "a", "old", "u1", 1), (1, "a", "old", None, 2), (1, "a", "new", None, 3), (1, "a", "new", "u3", 3), (1, "a", "new", "u3", 3),
        (2, "b", "both", "u", 4), (3, "b", "both", "u", 4), (2, "b", "two", "u2", 5), (3, "b", "three", None, 5),  # the larger repo_id held the name
        (4, "c", "undated", "u", None), (4, "c", "dated", "u4", 1), (5, "d", "x", "ux", None), (5, "d", "y", "uy", None),
        (6, "e", "tie1", "t1", 2), (6, "e", "tie2", "t2", 2),
        (None, "a", "new", "u", 9), (7, None, "n", "u", 9), (7, "f", "f1", "u", 1), (7, "f", None, "u", 8), (7, "f", "f2", "u7", 2),
    ]
    index = table(spark, REPO_METADATA, *[dict(repo_id=i, owner_login=o, name=n, ssh_url=u, crawled_at=d and day(d)) for i, o, n, u, d in seen])
    assert sorted(tuple(r) for r in outdated_names(index).collect()) == [
        ("a", "old", "a", "new", "u3"), ("b", "both", "b", "three", None), ("c", "undated", "c", "dated", "u4"),
        ("d", "x", "d", "y", "uy"), ("e", "tie1", "e", "tie2", "t2"), ("f", "f1", "f", "f2", "u7"),
    ]
    assert outdated_names(index.limit(0)).collect() == []


def test_cleanup_spares_needed_checkouts_and_those_around_them(spark):
    checkouts = ["d/free", "d/free/sub", "d/freedom", "d/needed", "d/needed/sub", "d/around", "./scratch/a/new", "solo"]
    files = [("d/free/x", 3), ("d/free/sub/y", 4), ("d/free/z", None), ("solo/one", 5), ("d/needed/x", 9)]
    listing = table(spark, PATH_LISTING, *[dict(path=f"{c}/.git", kind="dir") for c in checkouts], *[dict(path=p, kind="file", size_bytes=s) for p, s in files])
    members = table(spark, PROJECTS, *[dict(project="x", repository_owner="a", repository_name=n) for n in ["needed", "inner", "new"]])
    tracked = table(
        spark, REPOSITORIES,
        dict(repository_owner="a", repository_name="needed", repository_path="d/needed"),
        dict(repository_owner="a", repository_name="inner", repository_path="d/around/inner"),
        dict(repository_owner="a", repository_name="orphan", repository_path="solo"),
    )
    found = {tuple(r) for r in audit.removable_checkouts(listing, tracked, members).collect()}
    assert found == {("d/free", 3, 7), ("d/freedom", 0, 0), ("solo", 1, 5)}
    assert audit.removable_checkouts(listing.limit(0), tracked, members).count() == 0
