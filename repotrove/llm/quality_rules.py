"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Two fixed rules reject texts that are too short or mostly repeated.  Every further rule rejects
documents whose value of a ratio is above a cutoff.  The cutoffs are learnt per stratum (say, per
language) from labelled documents: a cutoff is accepted only if the exact binomial (Clopper-Pearson)
upper bound on the share of good documents it would reject stays below the allowed risk.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrove.llm.measures import MEASURES, measure_texts
from repotrove.llm.work import materialise

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratios between 0 and 1; high values speak against a document.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "copied_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}
STEPS = 200


def step_of(ratio: str) -> Column:
    """The ratio as a whole number of steps, rounded up."""
    return F.ceil(F.expr(ratio) * STEPS).cast("int")


def tail_probability(k: int, n: int, risk: float) -> float:
    """P(X <= k) for X binomial with ``n`` trials of chance ``risk``."""
    i = np.arange(k + 1)
    log_choose = math.lgamma(n + 1) - np.array([math.lgamma(x + 1) + math.lgamma(n - x + 1) for x in i])
    return float(min(1.0, np.exp(log_choose + i * math.log(risk) + (n - i) * math.log1p(-risk)).sum()))


def strictest_cutoff(values: np.ndarray, counts: np.ndarray, risk: float, error: float) -> int | None:
    """The lowest step ``c`` for which rejecting values above ``c`` is proven safe, or None.

    ``counts`` holds the good documents at each of ``values`` (steps of the ratio).  Cutoffs are
    tested from the laxest down, each at level ``error``, stopping at the first that fails; in a
    fixed order like this the chance of accepting any unsafe cutoff stays below ``error``.
    """
    total = int(counts.sum())
    at = np.bincount(values, counts, STEPS + 1)
    above, best = 0, None
    for cutoff in range(STEPS - 1, -1, -1):
        above += int(at[cutoff + 1])
        if above > risk * total or tail_probability(above, total, risk) > error:
            break
        best = cutoff
    return best


def learn_cutoffs(measured: DataFrame, labels: DataFrame, *, key: str, label: str, stratum: str,
                  risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row (stratum, rule, cutoff in steps) per rule that is proven safe in a stratum.

    Rejecting by all rules together costs at most ``risk`` of the good documents of every stratum,
    with probability 1 - ``error`` over all strata and rules (Bonferroni).  A stratum with too few
    labelled documents gets no rule.  Labels of a repeated key count once, the lowest one.
    """
    good = labels.groupBy(key).agg(F.min(label).alias("_label")).where("_label = 1").select(key)
    steps = F.array(*[
        F.struct(F.lit(name).alias("rule"), step_of(ratio).alias("step"))
        for name, ratio in RULES.items()
    ])
    counts = (
        measured.dropDuplicates([key]).join(good, key, "left_semi")
        .select(F.col(stratum).cast("string").alias("stratum"), F.explode(steps).alias("s"))
        .groupBy("stratum", "s.rule", "s.step").count()
    )
    counts = materialise(counts, "rule-counts")
    tests = counts.select("stratum", "rule").distinct().count()

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = strictest_cutoff(rows["step"].to_numpy(), rows["count"].to_numpy(), risk / len(RULES), error / tests)
        found = [] if cutoff is None else [(*key, cutoff)]
        return pd.DataFrame(found, columns=["stratum", "rule", "cutoff"])

    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int")


def judge_documents(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                    label: str = "quality", stratum: str = "lang", risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per document: key, the five measures that the fixed rules and ratios start from, base_failed,
    kept, broken_rule, stratum, and all other measures of its whole text.

    - ``base_failed``: under 50 words, or over half of the words in repeated 3-word windows.
    - ``broken_rule``: the first learnt rule the document breaks, else null.
    - ``kept``: neither of the two.

    A null or empty text has no words and fails.  Repeated rows are judged alike and all returned.
    A null stratum is a stratum of its own.  Without labels only the two fixed rules apply.  Other
    columns of ``docs`` are ignored.
    """
    measured = materialise(measure_texts(docs.select(key, stratum, text), text), "measures")
    cutoffs = learn_cutoffs(measured, labels, key=key, label=label, stratum=stratum, risk=risk, error=error)
    per_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs")  # one entry per rule at most
    )
    broken = F.coalesce(*[
        F.when(step_of(ratio) > F.element_at("_cutoffs", name), F.lit(name)) for name, ratio in RULES.items()
    ])
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.join(per_stratum.withColumnRenamed("stratum", "_stratum"), F.col(stratum).cast("string").eqNullSafe(F.col("_stratum")), "left")
        .withColumns({"base_failed": base_failed, "broken_rule": broken})
        .withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull())
        .select(key, *MEASURES[:5], "base_failed", "kept", "broken_rule", stratum, *MEASURES[5:])
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that ``judge_documents`` rejects.

    A repeated key stays if one of its rows does; rows without a key all stay.
    """
    judged = judge_documents(docs, labels, key=key).groupBy(key).agg(F.max("kept").alias("kept"))
    return docs.join(materialise(judged.where("not kept").select(key), "rejected"), key, "left_anti")
