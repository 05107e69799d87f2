"""Streaming jobs end where their batch counterparts end.

Each stream is fed the whole table at once (the registered jobs), and then the same rows
cut into files that arrive out of time order, over two runs that share one checkpoint
(a stop and a restart), with a file that repeats rows already delivered.  Every variant
must finish with exactly the batch result.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from repotrove.jobs import ingest_jobs, reference_sql
from repotrove.sources.catalog import Catalog
from repotrove.streaming import jobs as streams

from .compare import assert_same

BATCH_OF = {
    "retry_status_stream": "retry_status",
    "last_pulled_stream": "stamp_last_pulled",
    "stage_all_runs_stream": "stage_all_runs",
}


def test_ingest_stream_job_equals_batch(spark, data_root):
    tables = os.path.join(data_root, "odd")
    assert_same(ingest_jobs.ingest_fetch_attempts_stream(spark, tables), tables, reference_sql("ingest_fetch_attempts"))


def _slices(source: str, folder: str, parts: int, key: str) -> list[tuple[str, object]]:
    """Cut a Parquet table into ``parts`` pieces by a hash-like spread of ``key``, so that
    each piece mixes early and late rows; return (file path, rows) in arrival order."""
    table = pq.read_table(source)
    os.makedirs(folder)
    spread = pc.bit_wise_and(pc.multiply(table[key].fill_null(0), 2654435761), 0xFFFF)
    bucket = pc.divide(pc.multiply(spread, parts), 0x10000)
    return [
        (os.path.join(folder, f"part-{i:03d}.parquet"), table.filter(pc.equal(bucket, i))) for i in range(parts)
    ]


def _deliver(pieces) -> None:
    for path, rows in pieces:
        pq.write_table(rows, path)


def _resend(piece) -> None:
    """A late file that delivers again the rows of an earlier one, as a re-sent batch would."""
    path, rows = piece
    pq.write_table(rows, path.replace(".parquet", "-resent.parquet"))


@pytest.fixture
def attempt_pieces(data_root, scratch):
    source = os.path.join(data_root, "odd", "fetch_attempts.parquet")
    return _slices(source, os.path.join(scratch, "attempts"), 6, "attempt_id")


def test_ingest_attempts_exactly_once_across_restart(spark, data_root, scratch, attempt_pieces):
    tables = os.path.join(data_root, "odd")
    folder = os.path.dirname(attempt_pieces[0][0])
    log, quarantine = os.path.join(scratch, "log"), os.path.join(scratch, "quarantine")
    checkpoint = os.path.join(scratch, "checkpoint")
    _deliver(attempt_pieces[:4])
    streams.ingest_attempts_stream(spark, folder, log, quarantine, checkpoint)
    _deliver(attempt_pieces[4:])
    _resend(attempt_pieces[1])
    result = streams.ingest_attempts_stream(spark, folder, log, quarantine, checkpoint)
    assert_same(result, tables, reference_sql("ingest_fetch_attempts"))


def test_last_pulled_across_restart(spark, data_root, scratch, attempt_pieces):
    tables = os.path.join(data_root, "odd")
    folder = os.path.dirname(attempt_pieces[0][0])
    catalog = Catalog(spark, os.path.join(scratch, "catalog"), base=Catalog(spark, tables))
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    _deliver(attempt_pieces[:2])
    streams.last_pulled_stream(spark, catalog, folder, state, checkpoint)
    _deliver(attempt_pieces[2:])
    _resend(attempt_pieces[0])
    result = streams.last_pulled_stream(spark, catalog, folder, state, checkpoint)
    assert_same(result, tables, reference_sql("stamp_last_pulled"))


def test_a_batch_writes_only_the_keys_that_it_touches(spark, data_root, scratch, attempt_pieces):
    from repotrove.session import RECOMMENDED_CONF

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, RECOMMENDED_CONF[provider])
    try:
        folder, state, checkpoint = os.path.dirname(attempt_pieces[0][0]), os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
        catalog = Catalog(spark, os.path.join(scratch, "catalog"), base=Catalog(spark, os.path.join(data_root, "odd")))
        _deliver(attempt_pieces)
        streams.last_pulled_stream(spark, catalog, folder, state, checkpoint)
        seen = set(os.listdir(state))
        _resend(attempt_pieces[3])
        streams.last_pulled_stream(spark, catalog, folder, state, checkpoint)
    finally:
        spark.conf.set(provider, before)
    fresh = [spark.read.parquet(os.path.join(state, name)).count() for name in set(os.listdir(state)) - seen]
    ok = attempt_pieces[3][1].to_pandas().query("outcome == 'ok'")
    assert sum(fresh) == len(ok[["repository_owner", "repository_name"]].drop_duplicates()) > 0


def test_stage_runs_across_restart(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    source = os.path.join(tables, "hits.parquet")
    pieces = _slices(source, os.path.join(scratch, "hits"), 5, "hit_rank")
    folder = os.path.dirname(pieces[0][0])
    runs = spark.read.parquet(os.path.join(tables, "search_runs.parquet"))
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    _deliver(pieces[:3])
    streams.stage_runs_stream(spark, folder, runs, state, checkpoint)
    _deliver(pieces[3:])
    _resend(pieces[2])
    result = streams.stage_runs_stream(spark, folder, runs, state, checkpoint)
    assert_same(result, tables, reference_sql("stage_all_runs"))


def test_state_survives_a_batch_that_dies_while_writing(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F
    from pyspark.sql.readwriter import DataFrameWriter

    from repotrove.streaming.source import KeyedState

    schema = spark.createDataFrame([], "k string, n long").schema
    new_state = lambda: KeyedState(f"{scratch}/state", schema, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    batch = lambda n: spark.createDataFrame([("a", n)], schema)
    new_state().fold(batch(1), 0)

    def dying(self, path, *args, **kwargs):
        os.makedirs(path)  # a folder that was begun but never completed
        raise OSError("the process died")

    monkeypatch.setattr(DataFrameWriter, "parquet", dying)
    with pytest.raises(OSError):
        new_state().fold(batch(2), 1)
    monkeypatch.undo()
    assert [tuple(r) for r in new_state().read(spark).collect()] == [("a", 1)]
    restarted = new_state()
    for _ in range(2):  # a batch that is run again adds nothing
        restarted.fold(batch(2), 1)
    restarted.fold(batch(4), 2)
    assert [tuple(r) for r in restarted.read(spark).collect()] == [("a", 7)]
