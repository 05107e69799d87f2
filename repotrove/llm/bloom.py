"""A blocked Bloom filter: tells which rows can have their key in a long list, without moving them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_SET = 4
# One filter block is a 64-bit word; so many are at most 32 MB, whatever the length of the list.
MAX_BLOCKS = 1 << 20


def block_number(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks))


def block_bits(value: Column) -> Column:
    """A word with a few bits set, chosen by a hash that is independent of the block number."""
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.pmod(F.hash(value, F.lit(i)), F.lit(64))) for i in range(BITS_SET)]
    return reduce(Column.bitwiseOR, bits)


def mark_possible(rows: DataFrame, value: str, listed: DataFrame, entry: str) -> DataFrame:
    """``rows`` with a column ``_possible``: false only if ``value`` is surely not among ``listed``'s entries.

    Nulls are never listed.  A list too long for the filter lets more rows pass, so an exact join of
    the possible rows must follow; its result does not depend on the filter.
    """
    # about 16 bits for each entry until the filter has its full size
    blocks = min(MAX_BLOCKS, max(64, listed.count() // 4))
    known, own = F.col(entry), F.col(value)
    words = listed.where(known.isNotNull()).groupBy(block_number(known, blocks).alias("_block")).agg(F.bit_or(block_bits(known)).alias("_word"))
    hit = own.isNotNull() & (F.col("_word").bitwiseAND(F.col("_bits")) == F.col("_bits"))
    return (
        rows.withColumns({"_own_block": block_number(own, blocks), "_bits": block_bits(own)})
        .join(F.broadcast(words), F.col("_own_block") == F.col("_block"), "left")  # at most MAX_BLOCKS rows
        .withColumn("_possible", F.coalesce(hit, F.lit(False)))
        .drop("_own_block", "_bits", "_block", "_word")
    )
