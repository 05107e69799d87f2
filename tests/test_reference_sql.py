"""Every job with a reference SQL statement returns exactly what the statement returns,
over the sf0.01 tables and over the small tables with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from repotrove.jobs import (
    audit_jobs,
    catalog_jobs,
    download_jobs,
    ingest_jobs,
    reference_sql,
    reference_sql_names,
    search_jobs,
)

from .compare import assert_same

MODULES = [audit_jobs, catalog_jobs, download_jobs, ingest_jobs, search_jobs]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    assert_same(job(name)(spark, tables), tables, reference_sql(name))
