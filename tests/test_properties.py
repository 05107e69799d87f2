"""Properties of composed commands on generated catalogs (Hypothesis): after sync, add and
clean the catalog mirrors staging exactly, whatever it held before."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repotrove.plans import catalog as plans
from repotrove.schemas import PROJECTS, QUERY_RESULTS, REPOSITORIES
from repotrove.sources.catalog import Catalog

T0 = dt.datetime(2026, 6, 1)
PROJECT_LABELS = st.sampled_from(["python", "java", "data viz", "it's", "project"])
KEYS = st.tuples(st.sampled_from(["o1", "o2"]), st.sampled_from(["a", "b", "c", "d"]))

memberships = st.lists(st.tuples(PROJECT_LABELS, KEYS), max_size=12)
staged_rows = st.lists(
    st.tuples(PROJECT_LABELS, KEYS, st.integers(0, 3), st.sampled_from(["u1", "u2", "u3"])), max_size=12
)
tracked = st.lists(st.tuples(KEYS, st.sampled_from(["u0", "u9"]), st.booleans()), max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(memberships, staged_rows, tracked)
def test_mirror_makes_the_catalog_equal_staging(spark, members, staged, repos):
    catalog = Catalog(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "catalog"))
    plans.init_catalog(catalog)
    catalog.write("projects", spark.createDataFrame([(p, o, n) for p, (o, n) in members], PROJECTS))
    repo_rows = {}
    for (o, n), url, pulled in repos:
        repo_rows[(o, n)] = (o, n, T0 if pulled else None, None, url, f"./old/{o}/{n}")
    catalog.write("repositories", spark.createDataFrame(list(repo_rows.values()), REPOSITORIES))
    stage = [(p, o, n, "q", T0 + dt.timedelta(hours=h), url) for p, (o, n), h, url in staged]
    catalog.write("query_results", spark.createDataFrame(stage, QUERY_RESULTS))

    plans.mirror_staging(catalog, basepath="/base")

    want_members = sorted({(p, o, n) for p, o, n, *_ in stage})
    latest = {}
    for p, o, n, _, ts, url in stage:  # the latest staged row wins, ties to the greatest project, then URL
        if (o, n) not in latest or (ts, p, url) > latest[(o, n)][0]:
            latest[(o, n)] = ((ts, p, url), url)
    want_repos = sorted((o, n, url, f"/base/{o}/{n}") for (o, n), (_, url) in latest.items())
    got_members = sorted(tuple(r) for r in catalog.read("projects").collect())
    got_repos = sorted(
        (r.repository_owner, r.repository_name, r.clone_url, r.repository_path)
        for r in catalog.read("repositories").collect()
    )
    assert got_members == want_members
    assert got_repos == want_repos
