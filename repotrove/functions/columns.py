"""Small column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that does not depend on the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast(T.TimestampNTZType())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order and types; missing columns become NULL."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
