"""The catalog commands on a catalog of their own: the lifecycle cases (exists, init, add,
clean), and the rules every change keeps (idempotence, unique keys, sync never adds a
membership, clean leaves no orphan, results that do not depend on partitioning), plus a
check that no job's plan holds a Python function or a Cartesian product."""

from __future__ import annotations

import contextlib
import datetime as dt
import inspect
import io
import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from repotrove.jobs import audit_jobs, catalog_jobs, download_jobs, ingest_jobs, search_jobs, stream_jobs
from repotrove.operators import fetch, search
from repotrove.plans import catalog as plans
from repotrove.schemas import PROJECTS, QUERY_RESULTS, REPOSITORIES
from repotrove.sources.catalog import Catalog, CatalogMissing
from repotrove.sources.tables import read_table

T0 = dt.datetime(2026, 5, 1, 8, 30, 0)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def keyed(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def catalog(spark, scratch):
    return Catalog(spark, os.path.join(scratch, "catalog"))


def test_exists_only_with_all_three_tables(spark, catalog):
    assert not catalog.exists()
    with pytest.raises(CatalogMissing):
        plans.clean_catalog(catalog)
    spark.createDataFrame([], PROJECTS).write.parquet(catalog.path("projects"))
    assert catalog.presence() == {"projects": True, "repositories": False, "query_results": False}
    assert not catalog.exists()
    plans.init_catalog(catalog)
    assert catalog.exists()


def test_init_twice_keeps_rows(spark, catalog):
    assert rows(plans.init_catalog(catalog)) == [("projects", 0), ("query_results", 0), ("repositories", 0)]
    catalog.write("projects", spark.createDataFrame([("p", "o", "n")], PROJECTS))
    assert rows(plans.init_catalog(catalog)) == [("projects", 1), ("query_results", 0), ("repositories", 0)]


def test_clean_keeps_only_held_repositories(spark, catalog):
    plans.init_catalog(catalog)
    catalog.write("projects", spark.createDataFrame([("p", "o", "held")], PROJECTS))
    catalog.write(
        "repositories",
        spark.createDataFrame([("o", "held", T0, 1, "u1", "x/o/held"), ("o", "loose", None, None, "u2", None)], REPOSITORIES),
    )
    assert keyed(plans.clean_catalog(catalog), "repository_name", "last_pulled") == [("held", T0)]


def test_add_puts_each_key_in_both_tables(spark, catalog):
    plans.init_catalog(catalog)
    staged = spark.createDataFrame(
        [("p", "o", "a", "q", T0, "git@example.test:o/a.git"), ("p", "o", "b", "q", T0, "git@example.test:o/b.git")],
        QUERY_RESULTS,
    )
    catalog.write("query_results", staged)
    plans.add_staged(catalog, basepath="/srv/checkouts")
    assert keyed(catalog.read("projects"), "project", "repository_name") == [("p", "a"), ("p", "b")]
    assert keyed(catalog.read("repositories"), "repository_name", "repository_path", "clone_url") == [
        ("a", "/srv/checkouts/o/a", "git@example.test:o/a.git"),
        ("b", "/srv/checkouts/o/b", "git@example.test:o/b.git"),
    ]


# ---------------------------------------------------------------- rules over the odd tables


def branch(spark, data_root, label):
    return Catalog.branch(spark, os.path.join(data_root, "odd"), label)


def state(catalog):
    return rows(catalog.read("projects")), rows(catalog.read("repositories"))


def unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


@pytest.mark.parametrize("command", ["add", "sync", "clean", "mirror"])
def test_commands_are_idempotent_and_keep_keys_unique(spark, data_root, command):
    catalog = branch(spark, data_root, f"idem-{command}")
    run = {
        "add": lambda: plans.add_staged(catalog),
        "sync": lambda: plans.sync_catalog(catalog),
        "clean": lambda: plans.clean_catalog(catalog),
        "mirror": lambda: plans.mirror_staging(catalog),
    }[command]
    run()
    first = state(catalog)
    run()
    assert state(catalog) == first
    if command != "clean":  # clean only deletes, so repeated rows it was given stay repeated
        assert unique(catalog.read("projects"), ["project", "repository_owner", "repository_name"])
        assert unique(catalog.read("repositories"), ["repository_owner", "repository_name"])


def test_sync_never_adds_a_membership(spark, data_root):
    catalog = branch(spark, data_root, "sync-adds")
    before = set(rows(catalog.read("projects").distinct()))
    plans.sync_catalog(catalog)
    assert set(rows(catalog.read("projects"))) <= before


def test_clean_leaves_no_orphan(spark, data_root):
    catalog = branch(spark, data_root, "orphans")
    plans.sync_and_clean(catalog)
    repos, projects = catalog.read("repositories"), catalog.read("projects")
    assert repos.join(projects, ["repository_owner", "repository_name"], "left_anti").count() == 0


@pytest.mark.parametrize("parts", [1, 7, 31])
def test_results_do_not_depend_on_partitioning(spark, data_root, parts):
    tables = os.path.join(data_root, "odd")
    attempts = read_table(spark, tables, "fetch_attempts")
    expected = rows(fetch.retry_status(attempts))
    assert rows(fetch.retry_status(attempts.repartition(parts))) == expected
    meta = read_table(spark, tables, "repo_metadata")
    assert rows(search.stage_hits(meta.repartition(parts), "python", T0)) == rows(search.stage_hits(meta, "python", T0))


# ---------------------------------------------------------------- plans

JOB_MODULES = [audit_jobs, catalog_jobs, download_jobs, ingest_jobs, search_jobs, stream_jobs]
JOBS = sorted(
    (name, fn)
    for module in JOB_MODULES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "InPandas"]


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="extended")
    assert "Physical Plan" in text.getvalue()
    return text.getvalue()


@pytest.fixture
def written_plans(monkeypatch):
    """The plans of all tables written during a test: a job's result is often only a scan of what it wrote."""
    plans_seen, write = [], DataFrameWriter.parquet

    def parquet(writer, *args, **options):
        plans_seen.append(plan_of(writer._df))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return plans_seen


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plans_have_no_python_function_or_cartesian_product(spark, data_root, written_plans, name, job):
    result = plan_of(job(spark, os.path.join(data_root, "odd")))
    for plan in [*written_plans, result]:
        assert not [word for word in FORBIDDEN if word in plan], plan


def test_a_cartesian_product_in_a_written_table_is_seen(catalog, written_plans):
    plans.init_catalog(catalog)
    projects = catalog.read("projects")
    catalog.write("projects", projects.hint("shuffle_replicate_nl").crossJoin(projects.select(F.lit(1))).select(projects.columns))
    assert [plan for plan in written_plans if "CartesianProduct" in plan]


class Stopped(Exception):
    """Stands in for a process that dies."""


@pytest.mark.parametrize("writes_before", [0, 1, 2])
@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_a_write_that_stops_midway_leaves_all_old_or_all_new_rows(spark, catalog, monkeypatch, writes_before, moves):
    from repotrove.sources import catalog as store

    plans.init_catalog(catalog)
    old = [("p", "o", "old")]
    for _ in range(writes_before + 1):  # by other processes, whose files this one must not delete
        Catalog(spark, catalog.location).write("projects", spark.createDataFrame(old, PROJECTS))
    made = []

    def stopping(session, source, target):
        if len(made) == moves:
            raise Stopped
        made.append(target)
        real_move(session, source, target)

    real_move = store.move
    monkeypatch.setattr(store, "move", stopping)
    grown = catalog.read("projects").unionByName(spark.createDataFrame([("p", "o", "new")], PROJECTS))
    with contextlib.suppress(Stopped):
        Catalog(spark, catalog.location).write("projects", grown)
    monkeypatch.undo()
    found = rows(Catalog(spark, catalog.location).require().read("projects"))
    assert found in (old, [("p", "o", "new"), *old])
    # the catalog is whole again: the next write goes through
    assert rows(Catalog(spark, catalog.location).write("projects", spark.createDataFrame(old, PROJECTS))) == old


def test_a_handle_leaves_no_copy_of_what_it_wrote_itself(spark, catalog):
    plans.init_catalog(catalog)
    for name in ("a", "b", "c"):
        catalog.write("projects", spark.createDataFrame([("p", "o", name)], PROJECTS))
    assert sorted(os.listdir(catalog.location)) == ["projects.parquet", "query_results.parquet", "repositories.parquet"]


def test_registered_tables_are_read_by_name_and_never_replace_another(spark, catalog):
    from repotrove.sources.catalog import NameTaken

    plans.init_catalog(catalog)
    catalog.write("projects", spark.createDataFrame([("p", "o", "a")], PROJECTS))
    database = f"test_{uuid.uuid4().hex}"
    catalog.register(database)
    Catalog(spark.newSession(), catalog.location).register(database)
    assert rows(spark.table(f"{database}.projects")) == [("p", "o", "a")]
    other = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {other}")
    spark.range(3).write.saveAsTable(f"{other}.projects")
    with pytest.raises(NameTaken):
        catalog.register(other)
    assert spark.table(f"{other}.projects").count() == 3


@pytest.mark.parametrize("missing", ["projects", "repositories", "query_results"])
def test_jobs_that_read_the_catalog_fail_without_one_of_its_tables(spark, data_root, scratch, missing):
    for table in os.listdir(os.path.join(data_root, "odd")):
        if table != f"{missing}.parquet":
            os.symlink(os.path.join(data_root, "odd", table), os.path.join(scratch, table))
    needs = [download_jobs.checkout_state, download_jobs.fetch_plan_all_projects, download_jobs.pending_fetches, search_jobs.index_renames,
             search_jobs.stage_search_python, audit_jobs.checkout_size_by_project, audit_jobs.project_summary, audit_jobs.plan_disk_cleanup,
             catalog_jobs.follow_renames, catalog_jobs.sync_catalog, catalog_jobs.add_staged, catalog_jobs.clean_catalog,
             catalog_jobs.mirror_staging]
    before = sorted(os.listdir(scratch))
    for job in needs:
        with pytest.raises(CatalogMissing):
            job(spark, scratch)
    assert sorted(os.listdir(scratch)) == before
