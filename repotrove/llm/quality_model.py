"""A quality classifier that stays readable: a generalised additive model with pairwise interactions.

The score of a document is a sum of table entries: one table per feature, indexed by the feature's
bin, and one small grid per chosen pair of features.  The tables are learnt by boosting: the features
take turns, and each turn adds a shallow tree over the bins of one feature (then of one pair), fitted
to what the model still gets wrong.  Scoring is a few vectorised look-ups per feature.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrove.llm.measures import measure_texts
from repotrove.llm.work import materialise

FEATURES = {
    "words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "longest_word": "ln(1 + longest_word)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "distinct": "n_distinct_words / greatest(n_words, 1)",
    "copied_lines": "n_dup_lines / greatest(n_lines, 1)",
    "line_words": "n_words / greatest(n_lines, 1)",
    "upper": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "stops": "n_stops / greatest(n_words, 1)",
}


def best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best split of ordered bins in two, and the first bin of the right part."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
    cut = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[cut]), cut + 1) if len(gain) else (0.0, 0)


def small_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A value per bin from a tree of at most four leaves (a Newton step for logistic loss)."""
    _, middle = best_cut(gradient, weight)
    parts = [p for p in (slice(0, middle), slice(middle, None)) if len(gradient[p])]
    leaves = []
    for part in parts:
        _, cut = best_cut(gradient[part], weight[part])
        start = part.start
        end = part.stop if part.stop is not None else len(gradient)
        leaves += [slice(start, start + cut), slice(start + cut, end)] if cut else [slice(start, end)]
    out = np.zeros(len(gradient))
    for leaf in leaves:
        out[leaf] = gradient[leaf].sum() / (weight[leaf].sum() + 1)
    return out


def quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the cell values of a grid split once along each side, at the best pair of cuts."""
    def parts(x: np.ndarray) -> list[np.ndarray]:
        """The sums of the four parts for every pair of cuts; a cut at the end leaves a part empty."""
        both = x.cumsum(0).cumsum(1)
        top, left, total = both[:, -1:], both[-1:, :], both[-1, -1]
        return [both, top - both, left - both, total - top - left + both]

    gain = sum(g**2 / (w + 1) for g, w in zip(parts(gradient), parts(weight)))
    row, col = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.zeros(gradient.shape)
    for cell in itertools.product((slice(0, row + 1), slice(row + 1, None)), (slice(0, col + 1), slice(col + 1, None))):
        out[cell] = gradient[cell].sum() / (weight[cell].sum() + 1)
    return float(gain[row, col]), out


@dataclass
class AdditiveModel:
    """``edges`` cut each feature into bins; ``tables`` and ``grids`` hold what each bin adds to the log odds."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    grids: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, *, bins: int = 32, rounds: int = 150, pairs: int = 5, rate: float = 0.1) -> AdditiveModel:
        """Learn from rows ``x`` (one column per feature) with labels ``y`` of 0 and 1."""
        edges = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for col in x.T]
        chance = (y.sum() + 1) / (len(y) + 2)
        model = cls(edges, float(np.log(chance / (1 - chance))), [np.zeros(len(e) + 1) for e in edges])
        binned, odds = model.bins(x), np.full(len(y), model.base)
        chances = lambda: 1 / (1 + np.exp(-odds))
        for _ in range(rounds):
            for f, table in enumerate(model.tables):
                p = chances()
                step = rate * small_tree(np.bincount(binned[f], y - p, len(table)), np.bincount(binned[f], p * (1 - p), len(table)))
                table += step
                odds += step[binned[f]]

        def grid(pair: tuple[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
            p, shape = chances(), (len(model.tables[pair[0]]), len(model.tables[pair[1]]))
            cell = binned[pair[0]] * shape[1] + binned[pair[1]]
            sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
            return *quadrants(*sums), cell

        ranked = sorted(itertools.combinations(range(len(edges)), 2), key=lambda pair: -grid(pair)[0])
        for _ in range(rounds // 3):
            for pair in ranked[:pairs]:
                _, values, cell = grid(pair)
                model.grids[pair] = model.grids.get(pair, 0) + rate * values
                odds += rate * values.ravel()[cell]
        return model

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, col, "right") for e, col in zip(self.edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        at = self.bins(x)
        odds = self.base + sum(table[i] for table, i in zip(self.tables, at))
        odds = odds + sum(grid[at[a], at[b]] for (a, b), grid in self.grids.items())
        return 1 / (1 + np.exp(-odds))


def score_documents(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                    label: str = "quality", cutoff: float = 0.3, training_rows: int = 40_000) -> DataFrame:
    """One row per document: key, held_out, score (0 to 1), predicted (1 from ``cutoff`` up).

    Every fifth key by its CRC-32 is held out: its label is never read for training.  The model is
    fitted on at most ``training_rows`` of the other labelled documents, those with the lowest key
    hashes; every document is scored from its whole text and from nothing else.  A null or empty text
    is scored like any other.  Repeated rows all return, with equal scores.  Without labels every
    score is 0.5.
    """
    held_out = F.crc32(F.col(key).cast("string")) % 5 == 0
    measured = measure_texts(docs.select(key, text), text).select(
        key, F.coalesce(held_out, F.lit(False)).alias("held_out"), *[F.expr(f).cast("double").alias(n) for n, f in FEATURES.items()])
    measured = materialise(measured, "quality-features")
    known = labels.where(~held_out & F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("_label"))
    # the lowest hashes of all are among those below this bound, however many documents are labelled
    number = F.xxhash64(key)
    labelled = max(1, measured.select(key).distinct().join(known, key).count())
    share = min(1.0, (training_rows + 10 * training_rows**0.5 + 100) / labelled)
    low = number <= F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))
    sample = (
        measured.where(low).dropDuplicates([key]).join(known.where(low), key)
        .orderBy(number).limit(training_rows).select("_label", *FEATURES).toPandas()
    )
    model = AdditiveModel.fit(sample[list(FEATURES)].to_numpy(float), sample["_label"].to_numpy(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("held_out"), pa.array(score), pa.array((score >= cutoff).astype("int32"))],
                [key, "held_out", "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return measured.mapInArrow(run, f"`{key}` {kind}, held_out boolean, score double, predicted int")
