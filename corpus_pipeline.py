"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last keep the columns of
``documents``.  Between stages the documents are written as Parquet, so a stage reads only what its
predecessor kept and a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrove.llm import bpe, decontaminate, near_duplicates, quality_rules, secret_scan
from repotrove.llm.jobs import read
from repotrove.llm.work import materialise


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, read(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate.remove_leaks(docs, read(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blank out credentials; the documents stay."""
    return secret_scan.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian 32-bit integers."""
    encoded = bpe.encode_documents(docs)
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
