"""Find stretches of text that repeat the same few words over and over.

A run is a longest possible stretch of words with a smallest period q, at least four periods long.

- Small periods are found by comparing the words with themselves, moved by the period.
- Larger periods are found from a string synchronising set at each dyadic scale t, for periods of t to
  2t - 1 words.  A position belongs to the set if its hash of t words is the lowest of the positions
  around it, which depends on nothing but the 2t words that follow.  So a run chooses the same
  positions in each of its repetitions, and the distance of a position to the next with equal context
  is the run's period.  Positions in regions already known to have a far smaller period stay out.

Every period proposed is checked word by word.  Texts are searched many at a time.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrove.llm.decontaminate import pieces

TIMES = 4
SHORTEST = 6
# Periods below this one are found by direct comparison; the first scale.
DIRECT = 8
NONE = np.uint64(np.iinfo(np.uint64).max)


def mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def stretches(same: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and one-past-last places of every longest row of true values of a given length or more."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    long = end - start >= shortest
    return start[long], end[long]


def lowest_around(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``values[i : i + width]`` for each i that has so many; ``width`` is a power of two plus 1."""
    low, span = values, 1
    while span < width - 1:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return np.minimum(low[:-1], values[span:])


def extend(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words a period apart are equal."""
    start, end, step = at, at + period, 64
    while end < len(words):
        differ = np.flatnonzero(words[end : end + step] != words[end - period : min(end + step, len(words)) - period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = min(end + step, len(words)), 2 * step
    step = 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def synchronising(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions chosen by the ``2 * scale`` words that follow them; ``periodic`` ones never count."""
    ranked = np.where(periodic, NONE, hashes)
    if len(ranked) <= scale:
        return np.zeros(0, np.int64)
    low = lowest_around(ranked, scale + 1)
    return np.flatnonzero(((low == ranked[: len(low)]) | (low == ranked[scale:])) & (low != NONE))


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, an array of word numbers, by start and period.

    No run is longer than ``longest``; several texts may stand in one array if single numbers part them.
    Runs of a single word count from four words on.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(DIRECT, longest // TIMES + 1)):
        for start, end in zip(*(x.tolist() for x in stretches(words[period:] == words[:-period], (TIMES - 1) * period))):
            found.setdefault((start, end + period), period)  # a stretch keeps its smallest period
    scale, span, hashes = DIRECT, 1, mix(words.astype(np.uint64) + np.uint64(1))
    while TIMES * scale <= longest:
        while span < scale:
            hashes = mix(hashes[:-span] * np.uint64(0x9E3779B97F4A7C15) + hashes[span:])
            span *= 2
        inside = np.zeros(len(hashes) + 1, np.int64)
        for (start, end), period in found.items():
            if TIMES * period <= scale <= end - start:
                inside[start] += 1
                inside[end - scale + 1] -= 1
        chosen = synchronising(hashes, scale, np.cumsum(inside)[:-1] > 0)
        context = mix(hashes[chosen] * np.uint64(0x9E3779B97F4A7C15) + hashes[chosen + scale])
        order = np.argsort(context, kind="stable")
        at, again = chosen[order[:-1]], chosen[order[1:]]
        period = again - at
        proposed = (context[order[1:]] == context[order[:-1]]) & (period >= scale) & (period < 2 * scale)
        reached: dict[int, int] = {}
        for i, p in sorted(zip(at[proposed].tolist(), period[proposed].tolist())):
            if i < reached.get(p, 0) or (words[i : i + p] != words[i + p : i + 2 * p]).any():
                continue
            start, end = extend(words, i, p)
            reached[p] = end - p
            if end - start >= TIMES * p:
                found.setdefault((start, end), p)
        scale *= 2
    runs = np.array(sorted((start, end - start, period) for (start, end), period in found.items()), np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def summarise(runs: list[list[int]], words: list[bytes]) -> tuple:
    """What ``collapse_runs`` returns for one text."""
    best = max(runs, key=lambda r: (r[1] * (1 << 64) // r[2], -r[0], -r[2]), default=None)
    listed = hashlib.sha256("".join(f"{start},{length},{period}\n" for start, length, period in runs).encode())
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    left = b" ".join([w for w, kept in zip(words, keep) if kept] if runs else words)
    top = (None,) * 4 if best is None else (*best, 1000 * best[1] // best[2])
    return len(runs), *top, listed.hexdigest(), hashlib.sha256(left).hexdigest(), left


COLUMNS = {
    "n_runs": pa.int64(), "start": pa.int64(), "length": pa.int64(), "period": pa.int64(), "exponent_milli": pa.int64(),
    "runs_sha256": pa.string(), "collapsed_sha256": pa.string(), "collapsed": pa.binary(),
}


def collapse_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its runs of repeated words, and the text with each run cut to one period.

    - ``n_runs``; then ``start`` (word number), ``length``, ``period`` and ``exponent_milli`` (1000 times
      length by period) of the run with the most repetitions, the first of several, or null;
    - ``runs_sha256``: digest of the lines ``start,length,period`` of all runs, by start, then period;
    - ``collapsed_sha256`` and ``collapsed``: the words left, joined by single spaces.

    Words are parted by ASCII white space and compared exactly.  A run has six words at least.  Null and
    empty texts have no words.  Repeated rows all return.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for batch in batches for piece in pieces(batch)):
            texts = [(t or b"").split() for t in batch.column(1).to_pylist()]
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            sizes = np.array([len(t) for t in texts])
            first = np.cumsum(sizes + 1) - sizes - 1
            words = np.arange(-1, -1 - int((sizes + 1).sum()), -1)  # where no word is put, a number of its own parts two texts
            for start, own in zip(first.tolist(), texts):
                words[start : start + len(own)] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
            runs = find_runs(words, int(sizes.max(initial=0)))
            runs = runs[runs[:, 1] >= SHORTEST]
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            runs[:, 0] -= first[owner]
            cut = np.searchsorted(owner, np.arange(len(texts) + 1))
            rows = [summarise(runs[a:b].tolist(), own) for a, b, own in zip(cut, cut[1:], texts)]
            values = [pa.array(column, kind) for column, kind in zip(zip(*rows), COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], [key, *COLUMNS])

    kind = docs.schema[key].dataType.simpleString()
    longs = "n_runs long, start long, length long, period long, exponent_milli long"
    found = docs.select(key, F.col(text).cast("binary")).mapInArrow(
        run, f"`{key}` {kind}, {longs}, runs_sha256 string, collapsed_sha256 string, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
