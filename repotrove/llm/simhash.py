"""Group documents whose 64-bit SimHash fingerprints differ in at most four bits.

Fingerprints are cut into three segments.  Two that differ in four bits or fewer have a segment in which
they differ in one at most, so they agree in it once that bit is deleted.  Every segment is therefore
indexed once for each of its bits, without that bit: 64 variants of a fingerprint.

1. Equal fingerprints collapse into one.
2. Equal variants are brought together in sorted buckets, and each is compared with the next ones of its
   bucket.  That settles all but very large buckets, and links most of a large group of near copies in
   time proportional to its size.
3. In very large buckets an equality join compares what is left: fingerprints whose groups are still
   apart.  The largest group of a bucket is dealt out in blocks and only met by the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrove.llm.near_duplicates import connect
from repotrove.llm.work import materialise

RUN = 4
SEED = 42
DISTANCE = 4
# (first bit, number of bits) of each segment
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Fingerprints of its bucket that each is compared with before the join.
NEXT = 256
# Fingerprints of a bucket's largest group that one task of the join holds.
BLOCK = 20_000
# Shingles whose bits are added up at a time.
PART = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's 4-word runs, repeats included; 0 without words.

    Words are parted by ASCII white space, and A-Z count as a-z.  A text of fewer words is one run.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - RUN + 1)
    last = ends[RUN - 1 :] if len(words) > RUN else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for some in range(0, n, PART):
        ones += np.unpackbits(hashes[some : some + PART].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, print) for each row of ``docs``; ``print`` holds the 64 bits as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [key, "print"])

    return docs.select(key, F.col(text).cast("binary")).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, print long")


def variants(prints: DataFrame) -> DataFrame:
    """``prints`` 64 times, with the ``bucket`` of each variant: the deleted bit, and the rest of its segment."""
    cuts = [
        F.struct(F.lit(bit << 32).alias("tag"), F.lit(start).alias("start"), F.lit(((1 << size) - 1) & ~(1 << bit - start)).alias("rest"))
        for start, size in SEGMENTS for bit in range(start, start + size)
    ]
    rest = F.expr("shiftrightunsigned(print, cut.start)").bitwiseAND(F.col("cut.rest").cast("long"))
    # a fixed number of partitions, since a few megabytes of prints have 64 times as many variants
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    return spread.withColumn("cut", F.explode(F.array(*cuts))).withColumn("bucket", F.col("cut.tag").bitwiseOR(rest)).drop("cut")


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def first_of_group(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link for each print that ``links`` (two rows) join to a lower one: to the lowest it hangs together with."""
    prints, at = np.unique(links, return_inverse=True)
    a, b = at.reshape(links.shape)
    root = np.arange(len(prints))
    while (root[a] != root[b]).any():
        best = np.minimum(root[a], root[b])
        np.minimum.at(root, a, best)
        np.minimum.at(root, b, best)
        root = root[root]
    joined = root != np.arange(len(prints))
    return prints[joined], prints[root[joined]]


def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint with the next ``NEXT`` of its sorted bucket.

    Returns (node, root): for each one linked, the lowest that it hangs together with here, so that a
    group of near copies gives one row a member, not one a pair.  A bucket that has more than ``NEXT``
    others is reported as a row without ``root``.
    """
    prints, bucket = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        # the last rows of one batch are compared with the first ones of the next
        old = min(len(prints), NEXT + 1)
        prints = np.concatenate([prints[len(prints) - old :], batch.column("print").to_numpy()])
        bucket = np.concatenate([bucket[len(bucket) - old :], batch.column("bucket").to_numpy()])
        found, at = [], np.arange(len(prints))
        for step in range(1, NEXT + 2):
            at = at[: np.searchsorted(at, len(prints) - step)]
            at = at[bucket[at] == bucket[at + step]]
            if step > NEXT or not len(at):
                break
            fresh = at[at + step >= old]
            near = fresh[np.bitwise_count((prints[fresh] ^ prints[fresh + step]).view(np.uint64)) <= DISTANCE]
            found.append(np.stack([prints[near], prints[near + step]]))
        nodes, lowest = first_of_group(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1))
        large = np.unique(bucket[at])
        roots = pa.concat_arrays([pa.array(lowest), pa.nulls(len(large), pa.int64())])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([nodes, large])), roots], ["node", "root"])


def relabel(prints: DataFrame, links: DataFrame) -> DataFrame:
    """``prints`` with their ``label`` replaced by that of the group that ``links`` join it to."""
    joined = connect(links).select(F.col("node").alias("label"), F.col("label").alias("_group"))
    return prints.join(joined, "label", "left").select("print", F.coalesce("_group", "label").alias("label"))


def group_prints(prints: DataFrame) -> DataFrame:
    """(print, label) for each distinct fingerprint: those that hang together by links share a label."""
    alone = materialise(prints.select("print").distinct(), "prints")
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # each print is in 64 buckets, so even one that holds all prints is a small part of the rows
    in_order = variants(alone).repartition(partitions, "bucket").sortWithinPartitions("bucket", "print")
    found = materialise(in_order.mapInArrow(link_neighbours, "node long, root long").distinct(), "neighbours")
    grouped = materialise(relabel(alone.withColumn("label", F.col("print")), found.where("root is not null")), "groups")
    large = found.where("root is null").select(F.col("node").alias("bucket"))
    if large.isEmpty():
        return grouped

    # what neighbours missed: large buckets that hold more than one group
    sizes = grouped.groupBy("label").agg(F.count("*").alias("_size"))
    members = variants(grouped.join(sizes, "label")).join(large, "bucket", "left_semi")
    mixed = (
        members.groupBy("bucket").agg(F.min("label").alias("_low"), F.max("label").alias("_high"), F.count("*").alias("_rows"),
                                      F.max_by("label", "_size").alias("_main"))
        .where("_low < _high").select("bucket", "_main", F.ceil(F.col("_rows") / BLOCK).alias("_blocks"))
    )
    left = materialise(members.join(mixed, "bucket").withColumn("_block", F.pmod(F.xxhash64("print"), "_blocks")), "variants")
    others = (
        left.where("label != _main").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .select("bucket", "_block", F.col("print").alias("_print"), F.col("label").alias("_label"))
    )
    met = left.join(others, ["bucket", "_block"]).where((F.col("label") != F.col("_label")) & (distance("print", "_print") <= DISTANCE))
    missed = materialise(met.select(F.col("label").alias("node"), F.col("_label").alias("root")).distinct(), "links")
    return relabel(grouped, missed)


def link_fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, fingerprint (16 hex digits), component_id.

    ``component_id`` is the lowest key among all documents reachable over links.  Null and empty texts
    have the fingerprint zero and are linked like others.  Repeated rows all return.  Rows without a key
    are linked too; a group without any key has a null ``component_id``.  Other columns are ignored.
    """
    prints = materialise(fingerprint_texts(docs, key, text), "fingerprints")
    labels = materialise(group_prints(prints), "labels")
    lowest = prints.groupBy("print").agg(F.min(key).alias("_key")).join(labels, "print")
    groups = lowest.groupBy("label").agg(F.min("_key").alias("component_id"))
    named = labels.join(groups, "label").select("print", "component_id")
    return prints.join(named, "print").select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
