"""Streaming scans, and tables of state that micro-batches keep."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repotrove.sources.files import delete, names_in, path_exists

_GLOB = re.compile(r"[{}\[\]*?\\]")


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or a single file), oldest file first.

    A path without glob characters is given as a one-name glob, which the file source
    accepts for a single file as well as for a folder of files.
    """
    if not _GLOB.search(path):
        head, _, last = path.rstrip("/").rpartition("/")
        path = f"{head}/{{{last}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


class KeyedState:
    """A table of one row set per key that micro-batches keep up to date.

    Each micro-batch writes the whole next state to a folder of its own and leaves the one
    before it alone, so a batch that dies midway is simply run again.  ``combine`` maps old and
    new rows of some keys to their next rows.  States hold a few rows per key, and a batch takes
    many files, so few states are written.
    """

    def __init__(self, path: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> None:
        self.path, self.schema, self.combine = path, schema, combine
        self._made: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version}"

    def _latest(self, spark: SparkSession, before: float = float("inf")) -> int | None:
        """The newest version, older than ``before``, that was written to its end."""
        found = sorted((int(name[1:]) for name in names_in(spark, self.path)), reverse=True)
        return next((v for v in found if v < before and path_exists(spark, f"{self._folder(v)}/_SUCCESS")), None)

    def next_id(self, spark: SparkSession) -> int:
        """The id of a load that no micro-batch numbers."""
        latest = self._latest(spark)
        return 0 if latest is None else latest + 1

    def fold(self, updates: DataFrame, batch_id: int) -> None:
        """Write the state after ``updates``; running the same batch again writes the same state."""
        spark = updates.sparkSession
        rows = updates.select(*self.schema.fieldNames())
        if (before := self._latest(spark, batch_id)) is not None:
            rows = spark.read.schema(self.schema).parquet(self._folder(before)).unionByName(rows)
        self.combine(rows).select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(batch_id))
        while self._made and self._made[0] < (batch_id if before is None else before):
            delete(spark, self._folder(self._made.pop(0)))
        self._made.append(batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        latest = self._latest(spark)
        return spark.createDataFrame([], self.schema) if latest is None else spark.read.schema(self.schema).parquet(self._folder(latest))


class ChangeLog:
    """The rows that a stream's aggregation has changed, batch by batch.

    Spark's state store holds the aggregation itself; a micro-batch writes only the keys it has changed,
    to a folder of its own.  A batch that dies midway is run again and writes the same folder.
    """

    def __init__(self, path: str, schema: T.StructType) -> None:
        self.path, self.schema = path, schema

    def add(self, changes: DataFrame, batch_id: int) -> None:
        changes.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/b{batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All changes; a key has a row for every batch that changed it."""
        done = [f"{self.path}/{name}" for name in names_in(spark, self.path) if path_exists(spark, f"{self.path}/{name}/_SUCCESS")]
        return spark.read.schema(self.schema).parquet(*done) if done else spark.createDataFrame([], self.schema)


def append_until_caught_up(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append everything the source holds now to the Parquet files at ``target``, then stop.

    Spark's file sink lists the files of complete batches in the target, so each batch counts once.
    """
    (
        stream.writeStream.format("parquet").option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_until_caught_up(
    stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> None:
    """Process everything the source holds now, then stop.

    Progress is kept at ``checkpoint``; a restart resumes after the last committed
    micro-batch and replays an uncommitted one, which every handler here absorbs.
    """
    query = (
        stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
