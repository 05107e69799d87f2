"""Find benchmark items that leaked into training documents.

The test items are few, the documents many; so the items are indexed and every passage of every
document is a query.  Scores are BM25, divided by what an item scores against itself: 1 means the
passage holds all its words.  The index keeps the highest score of each word per block of items.  A
passage is scored against the items of a block only if those maxima say that it could reach the
threshold, and frequent words, which cannot reach it alone, are left out until then.  What passes is
verified word by word: runs of words from both the question and the answer must stand in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrove.llm.work import materialise, returns_memory

K1, B = 1.2, 0.75
BLOCK = 8
RUN = 5
# Text of the items that are indexed, and sent to the executors, together.
INDEX_CHARS = 16_000_000
# Passages that are scored together.
CANDIDATES = 10_000
# Bytes of text that a task searches at a time.
PIECE_BYTES = 2_000_000
# Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased runs of letters and digits of each text, or single letters in scripts without spaces."""
    parted = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), UNSPACED, r" \1 ")
    plain = pc.replace_substring_regex(parted, r"[^\pL\pN]+", " ")
    return pc.split_pattern(pc.utf8_trim(plain, " "), " ")


def pieces(batch: pa.RecordBatch, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in pieces of about ``size`` bytes of text in their second column."""
    piece = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // size
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(piece)]
    for start, stop in zip(starts, starts[1:]):
        yield batch.slice(start, stop - start)


@dataclass
class Item:
    """An item's place in the list, the ids of its distinct words with their scores, and its runs of words."""

    place: int
    words: np.ndarray
    scores: np.ndarray
    parts: list[set[tuple[int, ...]]]


def runs(ids: list[int]) -> set[tuple[int, ...]]:
    return {tuple(ids[i : i + RUN]) for i in range(max(1, len(ids) - RUN + 1))}


class BlockIndex:
    """An inverted index of items of similar length, in blocks of ``BLOCK`` items."""

    def __init__(self, window: int, items: list[Item], vocabulary: int, threshold: float) -> None:
        self.window, self.threshold = window, threshold
        self.blocks = [items[i : i + BLOCK] for i in range(0, len(items), BLOCK)]
        number = np.repeat(np.arange(len(items)), [len(i.words) for i in items])
        words, scores = np.concatenate([i.words for i in items]), np.concatenate([i.scores for i in items])
        # the most frequent words, as long as they alone bring no item near the threshold
        common, from_common = np.zeros(vocabulary, bool), np.zeros(len(items))
        frequency = np.bincount(words, minlength=vocabulary)
        by_word = np.argsort(words, kind="stable")
        first = np.searchsorted(words[by_word], np.arange(vocabulary + 1))
        for word in np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency > 1)]:
            at = by_word[first[word] : first[word + 1]]
            if (from_common[number[at]] + scores[at]).max() >= 0.7 * threshold:
                break
            from_common[number[at]] += scores[at]
            common[word] = True
        self.needed = threshold - np.maximum.reduceat(from_common, np.arange(0, len(items), BLOCK)) - 1e-9
        # one cell for each word and block it occurs in: the word's score in each item of the block
        self.cells, at = np.unique(words * len(self.blocks) + number // BLOCK, return_inverse=True)
        self.scores = np.zeros((len(self.cells), BLOCK), np.float32)
        self.scores[at, number % BLOCK] = scores
        rare = ~common[self.cells // len(self.blocks)]
        self.best = self.scores[rare].max(1)
        self.block = self.cells[rare] % len(self.blocks)
        self.first = np.searchsorted(self.cells[rare] // len(self.blocks), np.arange(vocabulary + 1))

    def candidates(self, ids: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, passage, block) triples whose best possible score reaches the threshold.

        ``ids`` are the known words, ``place`` their positions in their ``doc``.  Passage p covers
        ``window`` words from position p * window / 2, so any item lies whole in one of them.
        """
        count = self.first[ids + 1] - self.first[ids]
        known = np.flatnonzero(count)
        count = count[known]
        cell = np.repeat(self.first[ids[known]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        half = np.repeat(doc[known] * (1 << 32) + place[known] // (self.window // 2) + 1, count)
        key, at = np.unique(half * len(self.blocks) + self.block[cell], return_inverse=True)
        total = np.bincount(at, self.best[cell], len(key))
        # a passage is made of two halves: add up the neighbours
        key = np.concatenate([key, key - len(self.blocks)])
        key, at = np.unique(key, return_inverse=True)
        total = np.bincount(at, np.concatenate([total, total]), len(key))
        block = key % len(self.blocks)
        passed = total >= self.needed[block]
        half = key[passed] // len(self.blocks)
        return half >> 32, (half & 0xFFFFFFFF) - 1, block[passed]


def build_indexes(questions: pa.Array, answers: pa.Array | None, threshold: float) -> tuple[list[str], list[BlockIndex]]:
    """The vocabulary of all items, and an index for each class of item lengths.

    Without ``answers`` the second half of an item stands for its answer.
    """
    asked = split_words(questions).to_pylist()
    if answers is None:
        asked, answered = zip(*[(w[: (len(w) + 1) // 2], w[(len(w) + 1) // 2 :]) for w in asked]) if asked else ((), ())
    else:
        answered = split_words(answers).to_pylist()
    both = [[x for x in (*q, *a) if x] for q, a in zip(asked, answered)]
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(word for words in both for word in words))}
    frequency = np.zeros(len(vocabulary))
    for words in both:
        frequency[[vocabulary[w] for w in set(words)]] += 1
    rarity = np.log1p((len(both) - frequency + 0.5) / (frequency + 0.5))
    mean = sum(map(len, both)) / max(1, len(both))
    classes: dict[int, list[Item]] = {}
    for number, (question, answer, words) in enumerate(zip(asked, answered, both)):
        if not words:
            continue
        ids, count = np.unique([vocabulary[w] for w in words], return_counts=True)
        scores = rarity[ids] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(words) / mean))
        if len(words) < RUN:  # one exact run, looked for in short passages
            parts, window = [runs([vocabulary[w] for w in words])], 2 * RUN
        else:
            parts = [runs([vocabulary[w] for w in part]) for part in (question, answer) if any(part)]
            window = 2 * max(32, 1 << (len(words) - 1).bit_length())
        classes.setdefault(window, []).append(Item(number, ids, scores / scores.sum(), parts))
    return list(vocabulary), [BlockIndex(w, items, len(vocabulary), threshold) for w, items in sorted(classes.items())]


def search(index: BlockIndex, ids: np.ndarray, doc: np.ndarray, place: np.ndarray, overlap: float) -> Iterator[tuple[int, int, float]]:
    """(document, item, score) for every passage that an item of ``index`` is found in."""
    where = doc * (1 << 32) + place
    docs, passages, blocks = index.candidates(ids, doc, place)
    for some in range(0, len(docs), CANDIDATES):
        d, block = docs[some : some + CANDIDATES], blocks[some : some + CANDIDATES]
        start = passages[some : some + CANDIDATES] * (index.window // 2)
        low = np.searchsorted(where, d * (1 << 32) + np.maximum(start, 0))
        high = np.searchsorted(where, d * (1 << 32) + start + index.window)
        # the distinct words of each candidate passage, then their scores in the block's items
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs = np.unique(np.repeat(np.arange(len(d)), count) * (1 << 32) + ids[at])
        number = pairs >> 32
        cell = (pairs & 0xFFFFFFFF) * len(index.blocks) + block[number]
        row = np.minimum(np.searchsorted(index.cells, cell), len(index.cells) - 1)
        hit = index.cells[row] == cell
        first = np.searchsorted(number[hit], np.arange(len(d)))  # every candidate has a hit
        scores = np.add.reduceat(index.scores[row[hit]], first) if len(d) else np.zeros((0, BLOCK))
        found, last = {}, None
        for i, column in np.argwhere(scores >= index.threshold - 1e-9):
            if i != last:  # the passage's words in their places; unknown words part the runs
                words = np.full(index.window, -1)
                words[place[low[i] : high[i]] - start[i]] = ids[low[i] : high[i]]
                words, last = words.tolist(), i
                found = {n: {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} for n in range(1, RUN + 1)}
            item = index.blocks[block[i]][column]
            if all(sum(r in found[len(r)] for r in part) >= overlap * len(part) for part in item.parts):
                yield int(d[i]), item.place, float(scores[i, column])


def find_leaks(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               question: str = "text", answer: str | None = None, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """One row (key, item_key, score) for each document and each benchmark item that it contains.

    An item is found if a passage scores ``threshold`` or more and holds at least the share ``overlap``
    of the 5-word runs of the question, and of the answer.  An item of fewer than five words is found
    where they follow each other exactly, so one of a single word is found wherever that word is used.
    In scripts without spaces each letter is a word.  Null and empty texts contain nothing.

    ``item_key`` is only reported, never compared: different texts under one key are different items and
    may give a row each, and so do items without a key.  Items equal in key and text count once; repeated
    documents are all reported.  Other columns are ignored.
    """
    spark = docs.sparkSession
    columns = [c for c in (question, answer) if c]
    item_kind = items.schema[item_key].dataType.simpleString()
    items = items.select(F.col(item_key).alias("_item"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)]).distinct()
    chars = items.agg(F.sum(sum((F.coalesce(F.length(f"_{i}"), F.lit(0)) for i in range(len(columns))), F.lit(0)))).first()[0] or 0
    shards = 1 + chars // INDEX_CHARS
    kind = docs.schema[key].dataType.simpleString()

    def leaks(shard: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("_0"), F.lit(shards)) == shard).orderBy(*items.columns).toArrow().combine_chunks()
        column = lambda name: pa.concat_arrays(table[name].chunks) if table.num_rows else pa.array([], table[name].type)
        shared = spark.sparkContext.broadcast((column("_item"), *build_indexes(column("_0"), column("_1") if answer else None, threshold)))

        @returns_memory
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, vocabulary, indexes = shared.value
            vocabulary = pa.array(vocabulary, pa.string())
            for batch in (piece for batch in batches for piece in pieces(batch, PIECE_BYTES)):
                words = split_words(batch.column(1))
                ids = pc.fill_null(pc.index_in(words.flatten(), vocabulary), -1).to_numpy()
                offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
                known = np.flatnonzero(ids >= 0)
                doc = np.searchsorted(offsets, known, "right") - 1
                found: dict[tuple[int, int], float] = {}
                for index in indexes:
                    for d, item, score in search(index, ids[known].astype(np.int64), doc, known - offsets[doc], overlap):
                        found[d, item] = max(score, found.get((d, item), 0.0))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([d for d, _ in found], pa.int64())),
                    names.take(pa.array([i for _, i in found], pa.int64())), pa.array(found.values(), pa.float64())], [key, item_key, "score"])

        return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, `{item_key}` {item_kind}, score double")

    found = leaks(0)
    for shard in range(1, shards):
        found = found.unionByName(leaks(shard))
    return found


def remove_leaks(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without a key all stay."""
    leaks = materialise(find_leaks(docs, items, key=key, text=text).select(key).distinct(), "leaks")
    return docs.join(leaks, key, "left_anti")
