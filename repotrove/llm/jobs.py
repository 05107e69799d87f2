"""Ready-made jobs of ``(spark, tables_dir)`` over the text tables: documents, labels, pages and
benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrove.llm import bpe, collocations, decontaminate, main_text, near_duplicates, quality_model, quality_rules, secret_scan, simhash


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every benchmark item that a document contains."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a model learnt from the labelled ones."""
    return quality_model.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the credentials in every document."""
    return secret_scan.scan_documents(read(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that share most of their 5-word runs."""
    return near_duplicates.find_near_duplicates(read(spark, tables_dir, "documents"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.extract_text(read(spark, tables_dir, "pages"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as token ids and decode them again, with digests of both."""
    return bpe.token_digests(read(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed rules and by cutoffs that spare good documents."""
    return quality_rules.judge_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def link_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in four bits or fewer."""
    return simhash.link_fingerprints(read(spark, tables_dir, "documents"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the phrases of each language whose words belong together."""
    return collocations.find_collocations(read(spark, tables_dir, "documents"))
