"""Small tables of documents that the text operators are tested on."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int) -> str:
    """Made-up sentences that no other seed shares."""
    rng = random.Random(seed)
    out = ["".join(rng.choices("abcdefghilmnoprstuvw", k=rng.randint(2, 9))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(out))


@pytest.fixture
def make_docs(spark):
    """Documents with clashing extra columns, from (doc_id, text) pairs."""
    def make(pairs):
        rows = [(i, t, "en", 1, "x") for i, t in pairs]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, tokens string")

    return make


# null, empty and blank texts, a very long one, and rows that repeat
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word " * 300_000), (5, "a tale of two rows"), (5, "a tale of two rows")]
