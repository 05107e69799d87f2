"""Intermediate tables of one run, in the folder that the whole cluster shares, and the memory of its tasks."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame

from repotrove.session import materialise, new_work_location


def materialise_by(df: DataFrame, label: str, column: str) -> DataFrame:
    """Like ``materialise``, with the rows bucketed by ``column``: joining or grouping by it moves none of them."""
    spark = df.sparkSession
    table, buckets = f"work_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("compression", "zstd").bucketBy(buckets, column).saveAsTable(table, path=new_work_location(spark, label))
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay, as the table has a path of its own
    return written


def returns_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a function over a task's batches, that gives freed memory back when the task ends.

    Spark keeps Python workers for later stages, where what they hold on to would be missing.
    """
    @wraps(run)
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries keep it at all
            trim(0)

    return task
