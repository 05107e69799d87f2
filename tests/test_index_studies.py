"""Samples, saved searches, membership histories, imports and file lists on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from repotrove.operators import saved_search, suggest
from repotrove.operators.history import membership_history
from repotrove.operators.manifest import source_files
from repotrove.operators.sample import study_sample
from repotrove.operators.saved_search import run_saved_searches, unreadable_searches
from repotrove.operators.suggest import suggest_members
from repotrove.plans.catalog import init_catalog
from repotrove.plans.imports import import_catalogs
from repotrove.schemas import HITS, PATH_LISTING, REPO_METADATA, REPOSITORIES, SEARCH_RUNS
from repotrove.session import materialise
from repotrove.sources.catalog import Catalog

DAY = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def rows(spark, schema, *found):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in found], schema)


@pytest.fixture(scope="module")
def index(spark):
    """Made-up repositories: 60 % of one language in two spellings, some archived, some seen twice."""
    rng, found = random.Random(2), []
    for i in range(1000):
        language = ("Python" if i % 2 else "python") if i % 10 < 6 else (None if i % 10 < 8 else f"L{i % 7}")
        repo = {"repo_id": i, "owner_login": f"o{i % 9}", "name": f"n{i}", "ssh_url": f"u{i}", "language": language, "stars": rng.randint(0, 30),
                "archived": i % 11 == 0, "is_fork": i % 3 == 0, "topics": None if i % 4 else ["Web", f"t{i % 5}"], "crawled_at": DAY(1)}
        found += [repo, repo | {"crawled_at": DAY(0), "language": "Old", "archived": not repo["archived"]}] if i % 5 == 0 else [repo]
    return rows(spark, REPO_METADATA, *found)


def test_a_sample_has_the_mix_of_languages(index):
    population = {r.repo_id: (r.language or "").lower() for r in index.where("crawled_at > '2026-01-01' and not archived").collect()}
    drawn = study_sample(index, 150, 7).collect()
    assert len({r.repo_id for r in drawn}) == len(drawn) == 150 and {r.repo_id for r in drawn} <= population.keys()
    for language in set(population.values()):
        size = sum(v == language for v in population.values())
        own = [r for r in drawn if (r.language or "").lower() == language]
        assert abs(len(own) - 150 * size / len(population)) < 1
        assert all(r.weight == size / len(own) for r in own)
    again = {r.repo_id for r in study_sample(index.repartition(7), 150, 7).collect()}
    assert again == {r.repo_id for r in drawn} != {r.repo_id for r in study_sample(index, 150, 8).collect()}
    assert {r.repo_id: r.weight for r in study_sample(index, 5000, 7).collect()} == dict.fromkeys(population, 1.0)
    assert study_sample(index.where("false"), 5, 7).collect() == []


SEARCHES = {
    'language:PYTHON archived:false sort:stars': lambda r: (r.language or "").lower() == "python" and not r.archived,
    'topic:web  topic:"t4" fork:true': lambda r: "Web" in (r.topics or []) and "t4" in r.topics and r.is_fork,
    "stars:>=10 stars:<12": lambda r: r.stars in (10, 11),
    "stars:>28 ": lambda r: r.stars > 28,
    "stars:<=9 language:l6": lambda r: r.stars <= 9 and r.language == "L6",
    "stars:7 archived:true": lambda r: r.stars == 7 and r.archived,
    'topic:"a language:python"': lambda r: False,
    "sort:stars": lambda r: True,
}
UNREADABLE = ["", "  ", None, "python", "language:", 'language:"c', "size:>3", "stars:many", "language:python sort:forks", "archived:maybe"]


def test_saved_searches_equal_a_plain_filter(spark, index):
    texts = [*SEARCHES, *UNREADABLE]
    runs = rows(spark, SEARCH_RUNS, *[{"run_id": i, "project": "p", "query_string": t, "started_at": DAY(0), "head": 25} for i, t in enumerate(texts)],
                {"run_id": 99, "project": "p", "query_string": "sort:stars", "started_at": DAY(0), "head": -3})
    current = index.where("crawled_at > '2026-01-01'").collect()
    want = []
    for i, fits in enumerate(SEARCHES.values()):
        best = sorted((r for r in current if fits(r)), key=lambda r: (-r.stars, r.owner_login, r.name))[:25]
        want += [(i, "p", place, r.owner_login, r.name, r.ssh_url) for place, r in enumerate(best, 1)]
    assert sorted(tuple(r) for r in run_saved_searches(runs, index).collect()) == want
    assert len({w[0] for w in want}) == len(SEARCHES) - 1
    assert sorted(r.run_id for r in unreadable_searches(runs).collect()) == list(range(len(SEARCHES), len(texts)))


def plain_suggestions(projects, current, top):
    """The order that the rule gives, worked out one project and repository at a time."""
    out = []
    topics_of = lambda r: {t.lower() for t in r.topics or []}
    for project in {p for p, *_ in projects}:
        held = {(o, n) for p, o, n in projects if p == project}
        members = [r for r in current if (r.owner_login, r.name) in held]
        share = lambda rows, has: sum(map(has, rows)) / len(rows)
        scored = []
        for r in current if members else []:
            if r.archived or (r.owner_login, r.name) in held:
                continue
            language = share(members, lambda m: (m.language or "").lower() == (r.language or "").lower())
            more = [share(members, lambda m: t in topics_of(m)) - share(current, lambda m: t in topics_of(m)) for t in topics_of(r)]
            known = [m for m in more if m > 0]
            fit = math.log(language + 0.01) + 2 * (1 - math.prod(1 - 0.99 * m for m in known)) if language or known else -math.inf
            scored.append((-round(fit, 9) if fit > -math.inf else math.inf, -r.stars, r.repo_id))
        out += [(project, place, repo) for place, (*_, repo) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_suggestions_resemble_the_members(spark, index):
    current = index.where("crawled_at > '2026-01-01'").collect()
    key = lambda r: (r.owner_login, r.name)
    python = [("python", *key(r)) for r in current if (r.language or "").lower() == "python"][:60]
    rare = [("rare", *key(r)) for r in current if r.language == "L6"][:25]
    projects = [*python, *python[:5], *rare, *[("mixed", *key(r)) for r in current[::40]], ("unknown", "no", "body")]
    table = spark.createDataFrame(projects, "project string, repository_owner string, repository_name string")
    found = suggest_members(table, index).collect()
    assert sorted((r.project, r.position, r.repo_id) for r in found) == plain_suggestions(projects, current, 100)
    languages = {r.repo_id: (r.language or "").lower() for r in current}
    assert all(languages[r.repo_id] == "python" for r in found if r.project == "python")
    assert len(found) == 300  # the rare language alone has fewer to suggest
    assert suggest_members(table, index.where("repo_id < 30")).where("project = 'python'").count() < 30


def moved_rows(found):
    """How many rows the shuffles of a result wrote while it was computed."""
    found.collect()
    plan, rows = [found._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plan.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            plan.append(node.plan())
        if name == "ShuffleExchangeExec":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        plan += [children.apply(i) for i in range(children.size())]
    return rows


def test_a_few_searches_leave_the_index_where_it_is(spark, index):
    runs = rows(spark, SEARCH_RUNS, *[{"run_id": i, "project": "p", "query_string": t, "started_at": DAY(0), "head": 5} for i, t in enumerate(["sort:stars", None, "fork:true"])])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")  # more than the searches have, less than the index has
    try:
        found = run_saved_searches(runs, index)
        assert moved_rows(found) < 200  # of 1,000 repositories
        twice = run_saved_searches(runs.union(runs), index).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for run in (0, 2):  # a run that is recorded twice finds each repository twice, within the same number of rows
        once = [r.repository_name for r in sorted(found.collect(), key=lambda r: r.position) if r.run_id == run]
        again = [r.repository_name for r in sorted(twice, key=lambda r: r.position) if r.run_id == run]
        assert len(once) == 5 and again == [once[i // 2] for i in range(5)]


def test_searches_and_suggestions_move_only_what_they_may_return(spark, index, monkeypatch):
    moved = []
    for module in (saved_search, suggest):  # what is written on the way counts as well
        monkeypatch.setattr(module, "materialise", lambda df, label: moved.append(moved_rows(df)) or materialise(df, label))
    runs = rows(spark, SEARCH_RUNS, *[{"run_id": i, "project": "p", "query_string": "sort:stars", "started_at": DAY(0), "head": 5} for i in range(40)])
    assert moved_rows(run_saved_searches(runs, index)) < 40 * 20  # of 40,000 matches
    moved.clear()
    members = [(f"p{i}", r.owner_login, r.name) for i in range(40) for r in index.where("language = 'Python'").limit(10).collect()]
    table = spark.createDataFrame(members, "project string, repository_owner string, repository_name string")
    assert moved_rows(suggest_members(table, index, top=5)) + sum(moved) < 10_000  # of about 20,000 pairs of a project and a repository


def test_repositories_enter_leave_and_come_back(spark):
    runs = rows(spark, SEARCH_RUNS, *[{"run_id": 10 - i, "project": "p", "started_at": DAY(i), "head": 0 if i == 3 else 2} for i in range(5)],
                {"run_id": 20, "project": "q", "started_at": DAY(2), "head": 5})
    hit = lambda run, rank, name, owner="o": {"run_id": run, "hit_rank": rank, "owner_login": owner, "name": name, "fetched_at": DAY(0)}
    hits = rows(spark, HITS, hit(10, 1, "a"), hit(10, 2, "b"), hit(9, 1, "a"), hit(9, 2, "a"), hit(9, 3, "b"), hit(8, 1, "b"), hit(8, 2, "x", None),
                hit(7, 1, "a"), hit(6, 2, "a"), hit(20, 1, "a"), hit(77, 1, "a"))
    found = membership_history(runs, hits)
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted([
        ("p", "o", "a", 10, DAY(0), DAY(2), 2), ("p", "o", "a", 6, DAY(4), None, 1), ("p", "o", "b", 10, DAY(0), DAY(1), 1),
        ("p", "o", "b", 8, DAY(2), DAY(3), 1), ("q", "o", "a", 20, DAY(2), None, 1)], key=str)


def test_files_belong_to_the_innermost_checkout(spark, index):
    paths = ["/r/a/.git/HEAD", "/r/a/x.py", "/r/a/.gitignore", "/r/a/lib/y.py", "/r/a/vendor/z/w.py", "/r/a/vendor/z/.git", "/r/ab/no.py", "/r/b/c.py"]
    listing = rows(spark, PATH_LISTING, *[{"path": p, "kind": "file", "size_bytes": len(p)} for p in paths],
                   *[{"path": p, "kind": "dir"} for p in ("/r/a/.git", "/r/a/lib", "/r/b")])
    repositories = rows(spark, REPOSITORIES, *[{"repository_owner": "o", "repository_name": n, "repository_path": p} for n, p in
                                               (("a", "/r/a"), ("a2", "/r/a"), ("b", "/r/b"), ("none", None))])
    found = source_files(listing, repositories, index)
    assert sorted((r.repository_name, r.file_path, r.size_bytes) for r in found.collect()) == [
        (n, f, 5 + len(f)) for n in ("a", "a2") for f in (".gitignore", "lib/y.py", "x.py")]


def test_imports_in_any_order_give_one_catalog(spark, scratch):
    # made up for the test, with times and keys that cannot be used
    projects = [("p", "o", "a"), ("p", "o", "a"), ("q", "o", "a"), (None, "o", "a"), ("q", "o", "b")]
    repositories = [("o", "a", None, None, "u", "x"), ("o", "a", "2026-02-03T04:05:06.5", "1", "u", "x"), ("o", "b", "yesterday", None, "u", "x"),
                    ("o", None, None, None, "u", "x"), ("o", "a", "2025-02-03T04:05:06", "0", "old", "x")]
    make = lambda found, names: spark.createDataFrame(found, ", ".join(f"{n} string" for n in names))
    columns = ["project", "repository_owner", "repository_name"], [f.name for f in REPOSITORIES]
    results = []
    for step, parts in enumerate(([slice(None)], [slice(2, None), slice(0, 2), slice(0, 4)])):
        catalog = Catalog(spark, os.path.join(scratch, f"catalog{step}"))
        init_catalog(catalog)
        for i, part in enumerate(parts):
            quarantine = os.path.join(scratch, f"quarantine{step}{i}")
            state = import_catalogs(catalog, make(projects[part], columns[0]), make(repositories[part], columns[1]), quarantine)
        results.append(sorted((tuple(r) for r in state.collect()), key=str))
    pulled = dt.datetime(2026, 2, 3, 4, 5, 6, 500000)
    assert results[0] == results[1] == sorted([
        *[("projects", p, "o", n, None, None, None, None) for p, n in (("p", "a"), ("q", "a"), ("q", "b"))],
        ("repositories", None, "o", "a", pulled, 1, "u", "x")], key=str)
    rejected = spark.read.parquet(os.path.join(scratch, "quarantine00", "repositories.parquet"))
    assert {(r.repository_name, r.last_pulled) for r in rejected.collect()} == {("b", "yesterday"), (None, None)}
