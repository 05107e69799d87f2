"""Reading Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow.parquet import read_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from repotrove.schemas import ALL_TABLES
from repotrove.sources.files import open_path


class SchemaMismatch(ValueError):
    """Raised when files do not carry the declared columns and types."""


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under a folder of tables."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan table ``name`` under ``location`` with its declared schema (no inference)."""
    return spark.read.schema(schema or ALL_TABLES[name]).parquet(table_path(location, name))


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan ``path`` with ``schema`` after checking that every file carries exactly those columns.

    Tasks read the footer of each file and return only the files that differ, so a file with
    a missing, extra or retyped column fails the read instead of silently yielding NULLs.
    """
    expected = _shape(schema)

    def differing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file in batch["path"]:
                system, place = open_path(file)
                with system.open_input_file(place) as stream:
                    shape = _shape(from_arrow_schema(read_schema(stream), prefer_timestamp_ntz=True))
                if shape != expected:
                    found.append((file, str(shape)))
            yield pd.DataFrame(found, columns=["path", "found"])

    files = spark.read.format("binaryFile").load(path).select("path")
    wrong = files.mapInPandas(differing, "path string, found string").orderBy("path").first()
    if wrong:
        raise SchemaMismatch(f"{wrong['path']}: expected columns {expected}, found {wrong['found']}")
    return spark.read.schema(schema).parquet(path)
