"""Count the tokens of every document in flat token files.

Such files hold nothing but token ids, one document after the other, each closed by a separator id;
no index says where a document starts.  The files are searched in blocks, all at once.  A document may
span blocks, so a running maximum over the blocks tells each where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotrove.llm.work import materialise
from repotrove.sources.files import open_path

BLOCK_BYTES = 32 << 20


def count_tokens(spark: SparkSession, folder: str, separator: int, *, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the files in ``folder``: file, document (from 0), start, n_tokens.

    Ids are little-endian unsigned integers of ``width`` bytes.  ``start`` and ``n_tokens`` count ids and
    leave the separator out.  Two separators in a row close an empty document; ids after the last
    separator are a document of their own.  An empty file has none; a file that ends within an id fails.
    """
    block = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.col("length").alias("_bytes"))
    size = F.ceil(F.col("_bytes") / width)
    blocks = (
        files.where("_bytes > 0").select("file", F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(block).cast("long"))).alias("first"))
        .repartition("file", "first")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, first in zip(batch["file"], batch["first"]):
                system, path = open_path(file)
                with system.open_input_file(path) as stream:
                    ids = np.frombuffer(stream.read_at(block * width, first * width), f"<u{width}")
                found = np.flatnonzero(ids == separator) + first
                yield pd.DataFrame({"file": [file], "first": [first], "end": [first + len(ids)], "separators": [found]})

    found = materialise(blocks.mapInPandas(search, "file string, first long, end long, separators array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    after_last = F.element_at("separators", -1) + 1
    summary = found.select("file", "first", F.size("separators").alias("_n"), F.when(F.size("separators") > 0, after_last).alias("_after"))
    carried = summary.select(
        "file", "first", F.coalesce(F.max("_after").over(before), F.lit(0)).alias("_start"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_document"))
    start = lambda i: F.when(i == 0, F.col("_start")).otherwise(F.get("separators", i - 1) + 1)
    document = lambda end, i: F.struct((F.col("_document") + i).alias("document"), start(i).alias("start"), (end - start(i)).alias("n_tokens"))
    closed = found.join(carried, ["file", "first"]).select("file", F.inline(F.transform("separators", document)))
    last = found.groupBy("file").agg(
        F.sum(F.size("separators")).alias("document"), F.coalesce(F.max(F.when(F.size("separators") > 0, after_last)), F.lit(0)).alias("start"), F.max("end").alias("_end"))
    rest = last.where("_end > start").select("file", "document", "start", (F.col("_end") - F.col("start")).alias("n_tokens"))
    return closed.unionByName(rest)
