"""Counts over whole texts that quality rules and quality models are built from."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repotrove.llm.work import returns_memory

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b".,;:!?"
STOPS = b".!?"

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
    "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_stops", "longest_word",
]


def repeated_words(words: list[str]) -> tuple[int, int]:
    """Words that lie in a 3-word window found at least twice, and the number of distinct words."""
    codes: defaultdict[str, int] = defaultdict()
    codes.default_factory = codes.__len__
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    if len(ids) < 4:
        return 0, len(codes)
    # rank the first two words of each window before adding the third, so keys never overflow
    pairs = np.unique(ids[:-2] * len(codes) + ids[1:-1], return_inverse=True)[1]
    _, window, count = np.unique(pairs * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(ids), bool)
    for offset in range(3):
        covered[offset : len(ids) - 2 + offset] |= again
    return int(covered.sum()), len(codes)


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; a null text counts as empty.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage
    return.  Lines are split at line feeds; only lines with a word count as lines or copies.
    """
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    raw = text.encode("utf-8", "surrogatepass")
    among = lambda chars: len(raw) - len(raw.translate(None, chars))
    n_repeat, n_distinct = repeated_words(words)
    return (
        len(words), sum(map(len, words)), among(SYMBOLS), len(lines) - len(set(lines)), n_repeat, len(lines),
        n_distinct, among(UPPER), among(DIGITS), among(MARKS), among(STOPS), max(map(len, words), default=0),
    )


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its columns other than ``text``, then ``MEASURES`` as longs.

    A column of ``docs`` named like a measure must be dropped or renamed first.
    """
    keep = [field for field in docs.schema if field.name != text]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keep] + [f"{m} long" for m in MEASURES])

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([measure(t) for t in batch.column(text).to_pylist()], np.int64).reshape(-1, len(MEASURES))
            kept = [batch.column(f.name) for f in keep]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, values.T)], [*(f.name for f in keep), *MEASURES])

    return docs.mapInArrow(run, schema)

