"""Declared schemas of the catalog tables and of the tables it is fed from."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The repository key and the membership key.
REPO_KEY = ["repository_owner", "repository_name"]
MEMBERSHIP_KEY = ["project", "repository_owner", "repository_name"]

PROJECTS = _struct(("project", S), ("repository_owner", S), ("repository_name", S))

REPOSITORIES = _struct(
    ("repository_owner", S),
    ("repository_name", S),
    ("last_pulled", TS),
    ("cleaned", L),
    ("clone_url", S),
    ("repository_path", S),
)

QUERY_RESULTS = _struct(
    ("project", S),
    ("repository_owner", S),
    ("repository_name", S),
    ("query_string", S),
    ("query_timestamp", TS),
    ("clone_url", S),
)

CATALOG_TABLES = {
    "projects": PROJECTS,
    "repositories": REPOSITORIES,
    "query_results": QUERY_RESULTS,
}

LICENSE = _struct(("spdx_id", S), ("name", S))

REPO_METADATA = _struct(
    ("repo_id", L),
    ("owner_login", S),
    ("name", S),
    ("ssh_url", S),
    ("language", S),
    ("stars", L),
    ("forks", L),
    ("archived", B),
    ("is_fork", B),
    ("description", S),
    ("topics", T.ArrayType(S, True)),
    ("license", LICENSE),
    ("default_branch", S),
    ("size_kb", L),
    ("created_at", TS),
    ("pushed_at", TS),
    ("crawled_at", TS),
)

# One crawl of the index, and the index that successive crawls add up to.
INDEX_SNAPSHOTS = T.StructType([*REPO_METADATA.fields, T.StructField("snapshot_at", TS)])
SNAPSHOT_INDEX = T.StructType(
    [*REPO_METADATA.fields, *_struct(("first_seen_at", TS), ("last_seen_at", TS), ("gone", B)).fields]
)

SEARCH_RUNS = _struct(
    ("run_id", L), ("project", S), ("query_string", S), ("started_at", TS), ("head", L)
)

HITS = _struct(
    ("run_id", L),
    ("hit_rank", L),
    ("repo_id", L),
    ("owner_login", S),
    ("name", S),
    ("ssh_url", S),
    ("fetched_at", TS),
)

PATH_LISTING = _struct(("path", S), ("kind", S), ("size_bytes", L), ("modified_at", TS))

FETCH_ATTEMPTS = _struct(
    ("attempt_id", L),
    ("repository_owner", S),
    ("repository_name", S),
    ("attempted_at", TS),
    ("outcome", S),
    ("clone_url", S),
    ("repository_path", S),
    ("worker", S),
    ("message", S),
    ("logged_at", TS),
)

INPUT_TABLES = {
    "repo_metadata": REPO_METADATA,
    "search_runs": SEARCH_RUNS,
    "hits": HITS,
    "path_listing": PATH_LISTING,
    "fetch_attempts": FETCH_ATTEMPTS,
    "index_snapshots": INDEX_SNAPSHOTS,
}

ALL_TABLES = {**CATALOG_TABLES, **INPUT_TABLES}

# Rows of the table-by-table report that add, sync and clean return: one row per
# projects row and one per repositories row, with the other table's columns NULL.
CATALOG_STATE = _struct(
    ("table_name", S),
    ("project", S),
    ("repository_owner", S),
    ("repository_name", S),
    ("last_pulled", TS),
    ("cleaned", L),
    ("clone_url", S),
    ("repository_path", S),
)
