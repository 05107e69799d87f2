"""Encode texts as byte-level BPE token ids, and decode them again.

Most words of a corpus are repeats, so texts are first cut into words (pre-tokens), which never share
a token.  Each batch of documents keeps the positions of its words and sends only its distinct words
through one shuffle by word, where every distinct word of the corpus is encoded once.  The ids return
to their batches, which put them back into the places of the words.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrove.llm.work import materialise_by, returns_memory

PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS = "byte_bpe_multi_50k.tiktoken"
# Distinct words that one task remembers before it starts afresh; a forgotten word is encoded again.
REMEMBERED = 250_000
# Text of the documents that are put together in one go.
CHUNK_CHARS = 8_000_000
DOCUMENTS = -1


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(1)
def encoder(ranks: frozenset[tuple[bytes, int]]) -> tiktoken.Encoding:
    """Encodes a whole string as one word."""
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=dict(ranks), special_tokens={})


def pack(values: np.ndarray) -> bytes:
    """Small whole numbers, compressed: first all their lowest bytes, then the higher ones."""
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def index_words(keys: pd.Series, texts: pd.Series, chunk: int, slices: int) -> Iterator[tuple]:
    """A batch's documents as numbered words, then its distinct words in slices by their hash."""
    codes: defaultdict[str, int] = defaultdict()
    codes.default_factory = codes.__len__
    numbers = [np.fromiter(map(codes.__getitem__, PRE_TOKEN.findall(t or "")), np.uint32) for t in texts]
    words = [w.encode() for w in codes]
    part = np.fromiter((zlib.crc32(w) % slices for w in words), np.int64, len(words))
    yield chunk, DOCUMENTS, keys.tolist(), pack(np.array([len(n) for n in numbers])), pack(np.concatenate(numbers)), pack(part)
    order = np.argsort(part, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        own = [words[i] for i in some]
        yield chunk, int(part[some[0]]), None, pack(np.array([len(w) for w in own])), zlib.compress(b"".join(own), 1), None


def decode(tokens: bytes, table: dict[int, bytes]) -> bytes:
    """The bytes that ids stand for, looked up in the token table."""
    return b"".join(map(table.__getitem__, np.frombuffer(tokens, "<u4").tolist()))


def encode_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", ranks: dict[bytes, int] | None = None,
                     decoded: bool = False) -> DataFrame:
    """One row (key, tokens) per row of ``docs``: the ids of the whole text as little-endian 32-bit integers.

    ``numpy.frombuffer(tokens, "<u4")`` reads them.  The ids are those of tiktoken without special
    tokens.  A null or empty text has none; repeated rows all return; other columns are ignored.
    With ``decoded`` there is a third column of that name: the bytes that the ids decode to.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frozenset((ranks or read_ranks()).items()))  # a vocabulary, well below 100 MB
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()

    @returns_memory
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, part in batch.groupby(batch.iloc[:, 1].str.len().fillna(0).cumsum() // CHUNK_CHARS):
                rows = index_words(part.iloc[:, 0], part.iloc[:, 1], chunk, slices)
                yield pd.DataFrame(rows, columns=["chunk", "slice", "keys", "lengths", "data", "slices"])
                chunk += 1

    # keys pass Python as text, since a column with nulls would turn whole numbers into floats
    indexed = materialise_by(docs.select(F.col(key).cast("string"), text).mapInPandas(
        index, "chunk long, slice int, keys array<string>, lengths binary, data binary, slices binary"), "words", "chunk")

    @returns_memory
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, known = encoder(shared.value), {}
        for batch in batches:
            lengths, data = [], []
            for sizes, words in zip(batch["lengths"], batch["data"]):
                words, end = zlib.decompress(words), np.cumsum(unpack(sizes)).tolist()
                found = []
                for start, stop in zip([0, *end], end):
                    word = words[start:stop]
                    if (ids := known.get(word)) is None:
                        ids = known[word] = encoding.encode_ordinary(word.decode())
                    found.append(ids)
                lengths.append(pack(np.array([len(ids) for ids in found])))
                data.append(pack(np.array([i for ids in found for i in ids])))
                if len(known) > REMEMBERED:
                    known.clear()
            yield batch[["chunk", "slice"]].assign(lengths=lengths, data=data)

    words = indexed.where(F.col("slice") != DOCUMENTS).select("chunk", "slice", "lengths", "data")
    encoded = words.repartition("slice").mapInPandas(encode, "chunk long, slice int, lengths binary, data binary")

    def reassemble(batch: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        """Put the ids of each word where the word stands."""
        batch, words = batch.iloc[0], words.sort_values("slice")
        codes, sizes = unpack(batch["data"]), unpack(batch["lengths"])
        if len(words):
            order = np.argsort(unpack(batch["slices"]), kind="stable")  # the words as the slices hold them
            count = np.concatenate([unpack(x) for x in words["lengths"]]).astype(np.int64)
            ids = np.concatenate([unpack(x) for x in words["data"]])
            first, length = np.zeros_like(count), np.zeros_like(count)
            first[order], length[order] = np.cumsum(count) - count, count
        table = {i: token for token, i in shared.value} if decoded else {}
        tokens, end = [], np.cumsum(sizes)
        for start, stop in zip(end - sizes, end):
            own = codes[start:stop]
            if len(own):
                n = length[own]
                own = ids[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            tokens.append(own.astype("<u4").tobytes())
        out = pd.DataFrame({key: pd.Series(list(batch["keys"]), dtype=object), "tokens": tokens})
        return out.assign(decoded=[decode(t, table) for t in tokens]) if decoded else out

    batches = indexed.where(F.col("slice") == DOCUMENTS)
    return batches.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInPandas(
        reassemble, f"`{key}` string, tokens binary" + ", decoded binary" * decoded).withColumn(key, F.col(key).cast(kind))


def decode_documents(encoded: DataFrame, *, tokens: str = "tokens", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its tokens stand for, looked up in the token table."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in (ranks or read_ranks()).items()})

    @F.pandas_udf("binary")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(lambda t: decode(t, shared.value), na_action="ignore")

    return encoded.withColumn("decoded", decoded(tokens))


def token_digests(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_tokens, and the digests of its ids and of the text they decode to."""
    return encode_documents(docs, key=key, text=text, decoded=True).select(
        key, (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
