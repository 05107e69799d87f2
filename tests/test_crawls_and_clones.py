"""Merging crawls of the index, and sharing out clones, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from repotrove.operators import fetch
from repotrove.schemas import INDEX_SNAPSHOTS, PATH_LISTING, PROJECTS, REPO_METADATA, REPOSITORIES
from repotrove.sources import ingest


def month(n):
    return dt.datetime(2026, n, 1)


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_crawls_merge_the_same_in_any_order_and_repeatedly(spark, scratch):
    crawls = {
        1: [(1, "a", "old"), (2, "a", "lost"), (3, "a", "back"), (4, "", "never")],
        2: [(1, "a", "new"), (1, "a", "new"), (5, None, "x")],
        3: [(1, "a", None), (3, "a", "back")],
        4: [(6, "a", "")],  # nothing usable, yet the crawl was made
    }
    for n, found in crawls.items():
        table(spark, INDEX_SNAPSHOTS, *[dict(repo_id=i, owner_login=o, name=x, snapshot_at=month(n)) for i, o, x in found]).coalesce(1).write.parquet(f"{scratch}/raw/{n}")
    expected = {(1, "new", month(1), month(2), True), (2, "lost", month(1), month(1), True), (3, "back", month(1), month(3), True)}
    for orders, order in enumerate([["*"], [4, 3, 2, 1], [2, 1, 2, 4, 3, 1]]):
        out = f"{scratch}/{orders}"
        for load, part in enumerate(order):
            index = ingest.load_index_snapshots(spark, f"{scratch}/raw/{part}", f"{out}/index", f"{out}/rejected")
        assert {(r.repo_id, r.name, r.first_seen_at, r.last_seen_at, r.gone) for r in index.collect()} == expected
        assert index.count() == 3
        assert spark.read.parquet(f"{out}/rejected/v{load}").count() == 4


def test_a_repository_of_the_newest_crawl_is_not_gone(spark, scratch):
    rows = [dict(repo_id=i, owner_login="a", name="r", snapshot_at=month(n)) for i, n in [(1, 1), (1, 3), (2, 2)]]
    table(spark, INDEX_SNAPSHOTS, *rows).write.parquet(f"{scratch}/raw")
    index = ingest.load_index_snapshots(spark, f"{scratch}/raw", f"{scratch}/index", f"{scratch}/rejected")
    assert {(r.repo_id, r.gone) for r in index.collect()} == {(1, False), (2, True)}


def test_outstanding_clones_lack_a_checkout_and_take_the_latest_size(spark):
    names = ["new", "cloned", "plain", "pathless", "unwanted"]
    repositories = table(spark, REPOSITORIES, *[
        dict(repository_owner="a", repository_name=n, clone_url=f"u/{n}", repository_path=None if n == "pathless" else f"d/{n}") for n in names
    ])
    members = table(spark, PROJECTS, *[dict(project=p, repository_owner="a", repository_name=n) for p, n in itertools.product("xy", names[:4])])
    listing = table(spark, PATH_LISTING, dict(path="d/cloned/.git"), dict(path="d/plain"), dict(path="d/new/vendor/.git"), dict(path="d/new/.gitignore"))
    index = table(spark, REPO_METADATA, *[
        dict(repo_id=i, owner_login="a", name="new", size_kb=s, crawled_at=month(n)) for i, s, n in [(1, 9, 1), (1, 5, 2), (2, 7, 2)]
    ])
    found = {tuple(r) for r in fetch.outstanding_clones(members, repositories, listing, index).collect()}
    assert found == {("a", "new", "d/new", "u/new", 7), ("a", "plain", "d/plain", "u/plain", None)}


@pytest.mark.parametrize("largest", [0, 10, 1_000_000])
@pytest.mark.parametrize("count", [0, 1, 5, 3000])
def test_no_worker_gets_more_than_its_share_and_one_repository(spark, largest, count):
    draw = random.Random(count + largest)
    sizes = [draw.choice([None, 0, draw.randint(0, largest), largest]) for _ in range(count)]
    clones = spark.createDataFrame([("o", str(i), s) for i, s in enumerate(sizes)], "repository_owner string, repository_name string, size_kb long")
    shared = fetch.share_out(clones, workers=16, slices=64).collect()
    assert sorted((int(r.repository_name), r.size_kb) for r in shared) == list(enumerate(sizes))
    assert {r.worker for r in shared} <= {f"fetch-{n:02d}" for n in range(16)}
    load = Counter()
    for r in shared:
        load[r.worker] += r.size_kb or 0
    assert max(load.values(), default=0) <= sum(load.values()) / 16 + max((s or 0 for s in sizes), default=0)
    if count == 3000:
        assert max(Counter(r.worker for r in shared).values()) < 3000 / 8
