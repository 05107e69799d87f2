"""Quality rules, the quality model, secrets, benchmark leaks and URL rules against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from repotrove.llm import decontaminate, quality_model, quality_rules, secret_scan, url_filter
from repotrove.llm.measures import MEASURES, measure, measure_texts

from .conftest import ODD, prose


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("text", [None, "", "a b c a b c a", "x\u00a0y z\nx\u00a0y z\n\n\n", "a a a a", "é#|<é> \x1c b", prose(1, 80) + "\n" + prose(1, 80)])
def test_measures_equal_a_plain_count(text):
    assert measure(text)[:5] == plain_measures(text)


def test_cutoffs_keep_their_promise():
    for n, k, risk in ((50, 0, 0.05), (200, 3, 0.05), (90, 2, 0.01)):
        exact = sum(comb(n, i) * Fraction(str(risk)) ** i * (1 - Fraction(str(risk))) ** (n - i) for i in range(k + 1))
        assert quality_rules.tail_probability(k, n, risk) == pytest.approx(float(exact))
    values, few, many = np.array([0, 40, 150]), np.array([30, 1, 1]), np.array([9000, 20, 2])
    assert quality_rules.strictest_cutoff(values, few, 0.01, 0.05) is None  # too few to prove anything
    assert quality_rules.strictest_cutoff(values, many, 0.01, 0.05) == 0
    assert quality_rules.strictest_cutoff(values, many, 0.002, 0.01) == 40


def test_quality_rules_judge_every_row(spark, make_docs):
    good, junk = [(i, prose(i, 90)) for i in range(100, 1500)], [(i, prose(i, 90).replace(" ", "# ")) for i in range(1500, 1540)]
    docs = make_docs(ODD + good + junk)
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in junk] + [(100, 1), (5, None)], "doc_id long, quality int")
    found = quality_rules.judge_documents(docs, labels).collect()
    assert len(found) == docs.count()
    assert {r.doc_id for r in found if not r.base_failed} == {i for i, _ in good + junk}
    kept = {r.doc_id for r in found if r.kept}
    assert len(kept & {i for i, _ in good}) >= 0.98 * len(good)
    assert not kept & {i for i, _ in junk}
    left = quality_rules.keep_good_documents(docs, labels)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept
    unlabelled = quality_rules.judge_documents(docs, labels.where("false")).where("kept").count()
    assert unlabelled == len(good + junk)  # only the fixed rules are left
    assert quality_rules.judge_documents(docs.where("false"), labels).count() == 0


def test_documents_without_a_stratum_are_one_of_their_own(spark):
    texts = [(i, prose(i, 60) if i % 2 else prose(i, 60).replace(" ", "# "), None if i % 2 else "") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = quality_rules.judge_documents(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert found.where("kept").count() >= 0.98 * len(texts)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(measure_texts(docs), labels, key="doc_id", label="quality", stratum="lang")
    strict = {r.stratum: r.cutoff for r in cutoffs.where("rule = 'symbol_share'").collect()}
    assert strict[None] < strict[""]  # marks are usual only where the language is empty


def test_the_training_sample_is_the_same_at_any_number_of_partitions(spark, make_docs):
    docs = make_docs([(i, prose(i, 60) if i % 3 else prose(i, 60).upper()) for i in range(3000)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scores = [{r.doc_id: r.score for r in quality_model.score_documents(docs.repartition(n), labels, training_rows=200).collect()} for n in (1, 9)]
    assert scores[0] == scores[1] and sum((s >= 0.3) == (i % 3 > 0) for i, s in scores[0].items()) > 2900


def test_quality_model_scores_documents_it_has_not_seen(spark, make_docs):
    texts = ODD + [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(".", " $$")) for i in range(10, 700)]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(10, 700)], "doc_id long, quality int")
    found = quality_model.score_documents(docs, labels).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id >= 10]
    assert len(unseen) > 90
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in unseen) >= 0.98 * len(unseen)
    assert {r.score for r in quality_model.score_documents(docs, labels.where("false")).collect()} == {0.5}


def test_pairs_learn_what_no_single_feature_tells():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.AdditiveModel.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_secrets_are_found_like_by_a_full_search(spark, make_docs):
    # made up for the test: none of these credentials is real
    body = "abcdefghij0123456789ABCDEFGHIJ"
    right = f"ghp_{body}{secret_scan.checksum(body)}"
    texts = ["password = hunter2hunter2", "TOKEN:short token: password=abcdefgh12", "\u017fecret=abcdefgh1234", "İ api-key api_key='abcd.efgh'", "AKIAABCDEFGHIJKL AKIAXX",
             "f" * 31 + " " + "0a" * 20 + "g", right, right[:-1] + ("0" if right[-1] != "0" else "1"), "secret=" + right]
    assign = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    docs = make_docs(ODD + list(enumerate(texts, 10)))
    found = {r.doc_id: r for r in secret_scan.scan_documents(docs).collect()}
    for i, text in enumerate(texts, 10):
        base = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 8]
        base += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        base += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert found[i].base_sha256 == hashlib.sha256(",".join(s for *_, s in sorted(base)).encode()).hexdigest(), text
    assert found[16].spans == "github:0:40" and found[17].spans == "" and found[1].spans == ""
    clean = {r.doc_id: r.text for r in secret_scan.redact_documents(docs).collect()}
    assert clean[10] == "[REDACTED]" and clean[18] == "[REDACTED]" and clean[1] is None and clean[5] == "a tale of two rows"


def test_leaks_are_found_wherever_they_stand(spark, make_docs):
    items = [(i, prose(i, n)) for i, n in enumerate((5, 12, 20, 33, 64, 65, 200))] + [(7, None), (8, "one two"), (3, prose(3, 33))]
    docs = [(100 + i, f"{prose(50 + i, 17 * i)} {text.upper()}! {prose(80 + i, 40)}") for i, text in items[:7]]
    half = [(200, prose(300, 50) + " " + " ".join(items[4][1].split()[:30])), (201, prose(301, 500))]
    found = decontaminate.find_leaks(make_docs(ODD + docs + half), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(100 + i, i) for i in range(7)]
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(make_docs(docs), nothing).count() == 0
    assert decontaminate.remove_leaks(make_docs(docs + half), spark.createDataFrame(items, "item_id long, text string")).count() == 2


def test_every_item_is_searched_for_whatever_its_key(spark, make_docs):
    items = [("mmlu-7", prose(1, 30)), ("mmlu-7", prose(2, 30)), (None, prose(3, 30)), (None, prose(4, 30)), ("mmlu-7", prose(1, 30))]
    docs = make_docs([(i, f"{prose(20 + i, 50)} {prose(i, 30)} {prose(30 + i, 50)}") for i in range(1, 6)])
    table = spark.createDataFrame([(*item, 1.0) for item in items], "item_id string, text string, score double")
    found = decontaminate.find_leaks(docs, table).collect()
    assert sorted((r.doc_id, r.item_id or "") for r in found) == [(1, "mmlu-7"), (2, "mmlu-7"), (3, ""), (4, "")]
    assert [r.doc_id for r in decontaminate.remove_leaks(docs, table).collect()] == [5]


def plain_leaks(docs, items, threshold, overlap):
    """Score every item against every passage: {(document, item): best score} of those found."""
    split = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    runs_of = lambda words: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    parts = [(split(q), split(a)) for q, a in items]
    both = [q + a for q, a in parts]
    mean, found = sum(map(len, both)) / len(both), {}
    for number, words in enumerate(both):
        weights = {}
        for word in set(words):
            holding, times = sum(word in other for other in both), words.count(word)
            weights[word] = np.log1p((len(both) - holding + 0.5) / (holding + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(words) / mean))
        total, window = sum(weights.values()), 64
        while window < 2 * len(words):
            window *= 2
        for doc, text in docs:
            said = split(text)
            for start in range(-window // 2, len(said), window // 2):
                passage = said[max(0, start) : start + window]
                score = sum(weights.get(w, 0) for w in set(passage)) / total
                held = {tuple(passage[i : i + 5]) for i in range(len(passage) - 4)} | {tuple(passage[i : i + n]) for n in range(1, 5) for i in range(len(passage) - n + 1)}
                if score >= threshold and all(len(runs_of(p) & held) >= overlap * len(runs_of(p)) for p in parts[number] if p):
                    found[doc, number] = max(score, found.get((doc, number), 0))
    return found


@pytest.mark.parametrize("separate", [False, True])
def test_the_index_finds_what_scoring_all_items_against_all_passages_finds(spark, make_docs, separate):
    rng = np.random.default_rng(6)
    common = prose(0, 40).replace(".", "").split()  # words that all items and documents share
    mixed = lambda seed, n: " ".join(w if rng.random() < 0.7 else rng.choice(common) for w in prose(seed, n).split())
    items = [(mixed(i, int(rng.integers(6, 60))), mixed(100 + i, int(rng.integers(5, 30)))) for i in range(40)]
    docs = []
    for i in range(160):
        question, answer = items[i % 40]
        worn = " ".join(w if rng.random() > 0.025 * (i // 40) * 2 else "worn" for w in f"{question} {answer}".split())
        docs.append((i, f"{mixed(300 + i, int(rng.integers(0, 200)))} {worn} {mixed(500 + i, 40)}"))
    if separate:
        table = spark.createDataFrame([(i, q, a) for i, (q, a) in enumerate(items)], "item_id int, text string, answer string")
        found = decontaminate.find_leaks(make_docs(docs), table, answer="answer")
        want = plain_leaks(docs, items, 0.6, 0.5)
    else:
        halves = []
        for q, a in items:
            words = f"{q} {a}".split()
            halves.append((" ".join(words[: (len(words) + 1) // 2]), " ".join(words[(len(words) + 1) // 2 :])))
        table = spark.createDataFrame([(i, f"{q} {a}") for i, (q, a) in enumerate(items)], "item_id int, text string")
        found, want = decontaminate.find_leaks(make_docs(docs), table), plain_leaks(docs, halves, 0.6, 0.5)
    got = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert got.keys() == want.keys() and 60 < len(want) < 160
    assert all(got[k] == pytest.approx(want[k], abs=1e-5) for k in want)


def test_short_items_and_scripts_without_spaces_leak_too(spark, make_docs):
    items = [(1, "Who wrote Hamlet?"), (2, "水在标准大气压下的沸点是一百摄氏度"), (3, "日本で一番高い山は富士山です。"), (4, "你好吗"), (5, "?!")]
    docs = [(i, f"{prose(i, 70)} {items[i - 1][1]} {prose(10 + i, 40)}") for i in range(1, 6)]
    docs += [(6, "我们知道" + items[1][1] + "这是常识"), (7, "Hamlet wrote who"), (8, "吗好你"), (9, "who wrote the play Hamlet")]
    found = decontaminate.find_leaks(make_docs(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4), (6, 2)]


def test_url_verdicts(spark):
    cases = {
        "https://Example.ORG/es/x?q": ("example.org", "/es/x", "example.org/es/", "block"),
        "http://a.example.org/en/1#t": ("a.example.org", "/en/1", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://b.com/de/1": ("b.com", "/de/1", "com/de/", "block"),
        "http://www.bad.net/p/?x=1": ("www.bad.net", "/p/", None, "block"),
        "http://good.net/p": ("good.net", "/p", None, "allow"),
        "no scheme/at all": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)) + [(0, next(iter(cases)))], "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/p",), ("https://bad.net/p",), (None,)], "url string")
    found = url_filter.judge_urls(pages, listed).collect()
    assert len(found) == len(cases) + 1
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == list(cases.values())[r.page_id]
    many = spark.range(20_000).selectExpr("id as page_id", "concat('http://h.net/', id) as url")
    blocked = url_filter.judge_urls(many, many.where("page_id % 7 = 0")).where("verdict = 'block'").select("page_id").collect()
    assert sorted(r.page_id for r in blocked) == list(range(0, 20_000, 7))
