"""Streaming jobs over the fetch attempt log and the search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repotrove.operators import fetch
from repotrove.operators.search import usable_hits
from repotrove.schemas import FETCH_ATTEMPTS, HITS, REPO_KEY
from repotrove.sources.catalog import Catalog
from repotrove.sources.ingest import has_known_outcome
from repotrove.streaming.source import ChangeLog, KeyedState, append_until_caught_up, run_until_caught_up, stream_table

FIRST_ATTEMPTS = T.StructType(
    [
        T.StructField("repository_owner", T.StringType()),
        T.StructField("repository_name", T.StringType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
        T.StructField("attempt_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)

LATEST_SUCCESS = T.StructType(
    [
        T.StructField("repository_owner", T.StringType()),
        T.StructField("repository_name", T.StringType()),
        T.StructField("last_ok_at", T.TimestampNTZType()),
    ]
)

RUN_HITS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("owner_login", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("hit_rank", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("query_string", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("ssh_url", T.StringType()),
    ]
)
RUN_HIT_KEY = ["run_id", "owner_login", "name"]


def ingest_attempts_stream(spark: SparkSession, source: str, clean_log: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Append the attempt log to the clean log as it arrives, exactly once per attempt_id.

    Spark's state store remembers the attempt_ids seen, so no batch reads the log, and a replayed
    copy adds nothing.  Rows with a NULL or unknown outcome go to ``quarantine`` the same way.  Both
    tables must be written by this stream alone.
    """
    stream = stream_table(spark, source, FETCH_ATTEMPTS)
    known = has_known_outcome()
    for target, rows, progress in ((clean_log, stream.where(known), "known"), (quarantine, stream.where(~known), "unknown")):
        append_until_caught_up(rows.dropDuplicates(["attempt_id"]), target, f"{checkpoint}/{progress}")
    return spark.read.schema(FETCH_ATTEMPTS).parquet(clean_log)


def _first_n(max_retries: int):
    def combine(rows: DataFrame) -> DataFrame:
        return fetch.first_attempts(rows, max_retries).dropDuplicates([*REPO_KEY, "attempt_id"]).drop("position")

    return combine


def retry_status_stream(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    max_retries: int = 3,
    initial_delay: int = 60,
) -> DataFrame:
    """Keep every repository's retry status current while attempts stream in, late ones too.

    The state is each key's first ``max_retries`` attempts, which is all the status
    depends on: a late attempt can only push a later one out.  It stays bounded however
    many attempts a repository has, and each micro-batch ships at most ``max_retries``
    rows per key and partition before its shuffle.
    """
    combine = _first_n(max_retries)
    firsts = KeyedState(state, FIRST_ATTEMPTS, combine)
    run_until_caught_up(stream_table(spark, source, FETCH_ATTEMPTS), lambda batch, number: firsts.fold(combine(batch), number), checkpoint)
    first = fetch.first_attempts(firsts.read(spark), max_retries)
    return fetch.retry_status_from_first(first, max_retries, initial_delay)


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*REPO_KEY).agg(F.max("last_ok_at").alias("last_ok_at"))


def last_pulled_stream(spark: SparkSession, catalog: Catalog, source: str, state: str, checkpoint: str) -> DataFrame:
    """Keep the catalog's last pull times current while successful attempts stream in.

    Spark's state store holds each key's latest successful attempt, and ``state`` collects the keys
    that each micro-batch has changed.  The repositories table is written once, when the stream has
    caught up.
    """
    catalog.require()
    changes = ChangeLog(state, LATEST_SUCCESS)
    run_until_caught_up(fetch.latest_success(stream_table(spark, source, FETCH_ATTEMPTS)), changes.add, checkpoint, "update")
    return catalog.write("repositories", fetch.apply_stamps(catalog.read("repositories"), _latest(changes.read(spark))))


def _last_hit(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*RUN_HIT_KEY)
        .agg(F.max_by(F.struct(*[c for c in RUN_HITS.fieldNames() if c not in RUN_HIT_KEY]), F.col("hit_rank")).alias("h"))
        .select(*RUN_HIT_KEY, "h.*")
    )


def stage_runs_stream(spark: SparkSession, source: str, search_runs: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Shape hits into staging rows per run as they stream in (search_runs is static).

    Per run and repository the highest-ranked hit within head is kept; hits of unknown
    runs are ignored and hits without an owner or name are left out.  Spark's state store holds
    these last hits, and ``state`` collects those that each micro-batch has changed.
    """
    changes = ChangeLog(state, RUN_HITS)
    last = _last_hit(usable_hits(stream_table(spark, source, HITS), search_runs).select(*RUN_HITS.fieldNames()))
    run_until_caught_up(last, changes.add, checkpoint, "update")
    return _last_hit(changes.read(spark)).select(
        "run_id",
        "project",
        F.col("owner_login").alias("repository_owner"),
        F.col("name").alias("repository_name"),
        "query_string",
        F.col("fetched_at").alias("query_timestamp"),
        F.col("ssh_url").alias("clone_url"),
    )
