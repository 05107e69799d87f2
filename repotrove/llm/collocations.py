"""Find phrases whose words stand together more often than their parts would suggest.

1. Every task counts the one-, two- and three-word phrases of its texts in sorted order and sends them
   on in compressed slices, one for each share of all phrases.  A share's slices are added up together.
2. Frequent phrases are kept in two streams, sorted by their first and by their last words.  Merge joins
   run each stream beside the sorted counts: the first gives how often a phrase's beginning occurs, the
   second its end, and both how often longer phrases contain it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrove.llm.decontaminate import pieces
from repotrove.llm.work import materialise

LONGEST = 3
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# No phrase crosses these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(UPPER + BREAKS, UPPER.lower() + b"\n" * len(BREAKS))
# Text whose phrases are added up together.
SHARE_BYTES = 16_000_000


def number_words(texts: list[bytes | None]) -> tuple[np.ndarray, list[bytes]]:
    """All words of the texts as numbers in the order of their bytes, with -1 at breaks, and the words."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b"."]  # stands for a break, as no word holds one
    tokens = [np.fromiter(map(numbers.__getitem__, t.translate(PLAIN).replace(b"\n", b" . ").split()), np.int64) for t in texts if t]
    own = np.concatenate([part for t in tokens for part in (t, [0])]) if tokens else np.zeros(0, np.int64)
    words = sorted(numbers)
    rank = np.zeros(len(words), np.int64)
    rank[[numbers[w] for w in words]] = np.arange(len(words))
    return np.where(own == 0, -1, rank[own]), words


def count_phrases(own: np.ndarray, n_words: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """For each phrase length: the word numbers of the distinct phrases, a column a word, and their counts."""
    ids, columns = own, [np.arange(n_words)]
    yield columns, np.bincount(own[own >= 0], minlength=n_words)
    for n in range(1, LONGEST):
        whole = (ids[:-1] >= 0) & (own[n:] >= 0)
        codes, at, counts = np.unique((ids[:-1] * n_words + own[n:])[whole], return_inverse=True, return_counts=True)
        columns = [c[codes // n_words] for c in columns] + [codes % n_words]
        ids = np.full(len(whole), -1)
        ids[whole] = at
        yield columns, counts


def slices(texts: list[bytes | None], shares: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(share, phrases, counts) of the texts: sorted phrases, a line feed after each, and 32-bit numbers."""
    own, words = number_words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    inner, last = pa.array(words, pa.large_binary()), pa.array([w + b"\n" for w in words], pa.large_binary())
    pack = zstandard.ZstdCompressor(1).compress
    for columns, counts in count_phrases(own, len(words)):
        mixed = np.zeros(len(counts), np.uint64)
        for column in columns:
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[column]
        share = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(shares)).astype(np.int64)
        share[counts == 0] = shares  # the break is no word
        order = np.argsort(share, kind="stable")
        parts = [inner.take(pa.array(c[order])) for c in columns[:-1]] + [last.take(pa.array(columns[-1][order]))]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
        text, offsets = phrases.buffers()[2], np.frombuffer(phrases.buffers()[1], np.int64)
        cut = np.searchsorted(share[order], np.arange(shares + 1))
        counts = counts[order].astype("<u4")
        for i in np.flatnonzero(np.diff(cut)).tolist():
            a, b = cut[i], cut[i + 1]
            yield i, pack(memoryview(text)[offsets[a] : offsets[b]]), pack(counts[a:b].tobytes())


def frequent_phrases(docs: DataFrame, *, text: str, lang: str, at_least: int) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of up to three words that occur ``at_least`` times in a language.

    A row without a phrase, one or more for each language, counts its words.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    shares = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARE_BYTES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for batch in batches for piece in pieces(batch)):
            for name in batch.column(0).unique():
                own = batch.column(1).filter(pc.equal(batch.column(0), name)).to_pylist()
                if rows := list(slices(own, shares)):
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(rows)), *columns], ["lang", "share", "phrases", "counts"])

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        phrases = pa.array([p for packed in rows["phrases"] for p in unpack(packed).split(b"\n")[:-1]], pa.binary())
        counts = np.concatenate([np.frombuffer(unpack(packed), "<u4") for packed in rows["counts"]]).astype(np.int64)
        total = pa.table({"phrase": phrases, "n": counts}).group_by("phrase").aggregate([("n", "sum")])
        size = pc.add(pc.count_substring(total["phrase"], b" "), 1)
        words = pc.sum(total.filter(pc.equal(size, 1))["n_sum"]).as_py() or 0
        kept = total.append_column("size", size).filter(pc.greater_equal(total["n_sum"], at_least))
        found = pd.DataFrame({"lang": key[0], "phrase": [p.decode() for p in kept["phrase"].to_pylist()],
                              "size": kept["size"].to_numpy(), "n": kept["n_sum"].to_numpy()})
        return pd.concat([found, pd.DataFrame({"lang": [key[0]], "phrase": [None], "size": [0], "n": [words]})])

    sent = texts.mapInArrow(send, "lang string, share long, phrases binary, counts binary")
    return sent.repartition(shares, "lang", "share").groupBy("lang", "share").applyInPandas(add_up, "lang string, phrase string, size int, n long")


def first_words(phrase: str, k: str | int) -> Column:
    return F.expr(f"substring_index({phrase}, ' ', {k})")


def association(together: str, left: str, right: str) -> Column:
    """floor(1000000 * together^2 / (left * right)), exact for counts of up to 15 digits."""
    return F.expr(f"""(cast({together} as decimal(15)) * cast({together} as decimal(15)) * cast(1000000 as decimal(7)))
                      div (cast({left} as decimal(15)) * cast({right} as decimal(15)))""")


def find_collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", at_least: int = 10,
                      inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is weakest between, ``n`` all words of the
    language; ``score`` is a million times a * a / (l * r), rounded down.  A phrase must occur
    ``at_least`` times, and is left out if ``inside_percent`` of that or more lies in one longer phrase that
    is frequent itself.  Equal scores go by ``a``, then by phrase.

    A-Z count as a-z; spaces and tabs part words, and marks and line ends part phrases.  Null texts are
    empty, a null language is ``und``.  Repeated rows count again.  Other columns are ignored.
    """
    counts = materialise(frequent_phrases(docs, text=text, lang=lang, at_least=at_least), "phrases")
    known = counts.where("size > 0").select("lang", "phrase", "n").hint("merge")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    parts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    by_start = parts.withColumn("_first", first_words("phrase", "k")).join(
        known.select("lang", F.col("phrase").alias("_first"), F.col("n").alias("l")), ["lang", "_first"])
    by_end = by_start.withColumn("_rest", first_words("phrase", "k - size")).join(
        known.select("lang", F.col("phrase").alias("_rest"), F.col("n").alias("r")), ["lang", "_rest"])
    weakest = (
        by_end.withColumn("score", association("a", "l", "r"))
        .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
        .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    )
    longer = (
        phrases.where(F.col("size") > 2).select("lang", F.explode(F.array(first_words("phrase", "size - 1"), first_words("phrase", "1 - size"))).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    )
    free = weakest.join(longer.hint("merge"), ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (100 * F.col("_longer") < inside_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return (
        free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(words, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
