"""Fingerprint groups, runs of repeated words and collocations against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from repotrove.llm import collocations, periodic_runs, simhash

from .conftest import ODD, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int]) -> dict[int, int]:
    """The lowest key that each key reaches over prints that differ in four bits or fewer."""
    lowest = {k: k for k in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and lowest[b] < lowest[a]:
                    lowest[a], moved = lowest[b], True
    return lowest


def test_fingerprint_groups_equal_all_pairs(make_docs, monkeypatch):
    rng, texts = random.Random(3), [t for _, t in ODD[:4]]
    for seed in range(12):
        words = prose(seed, 60 + 40 * seed).split()
        for _ in range(1 + 5 * (seed % 3)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Changed"
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = {(i, f"{prints[i]:016x}", c) for i, c in components(prints).items()}
    assert {tuple(r) for r in simhash.link_fingerprints(make_docs(enumerate(texts))).collect()} == want
    # only one neighbour is compared, and buckets are dealt out in many blocks: the join must find the rest
    monkeypatch.setattr(simhash, "NEXT", 1)
    monkeypatch.setattr(simhash, "BLOCK", 2)
    assert {tuple(r) for r in simhash.link_fingerprints(make_docs(enumerate(texts))).collect()} == want


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_neighbours_are_compared_across_batches(monkeypatch, size):
    monkeypatch.setattr(simhash, "NEXT", 3)
    rng = random.Random(size)
    rows = sorted((rng.randrange(60), rng.getrandbits(7)) for _ in range(200))
    rows = sorted(set(rows))
    batches = [pa.record_batch({"bucket": pa.array([b for b, _ in part], pa.int64()), "print": pa.array([p for _, p in part], pa.int64())})
               for part in (rows[i : i + size] for i in range(0, len(rows), size))]
    found = [tuple(r.values()) for batch in simhash.link_neighbours(iter(batches)) for r in batch.to_pylist()]
    near = {(p, rows[j][1]) for i, (b, p) in enumerate(rows) for j in range(i + 1, min(i + 4, len(rows))) if rows[j][0] == b and (p ^ rows[j][1]).bit_count() <= 4}
    large = {(b, None) for i, (b, _) in enumerate(rows[:-4]) if rows[i + 4][0] == b}
    assert {r for r in found if r[1] is None} == large and near and large

    def groups(links):
        lowest = {p: p for _, p in rows}
        for _ in lowest:
            for a, b in links:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        return lowest

    assert groups(near) == groups({r for r in found if r[1] is not None})


@pytest.mark.parametrize("flips", range(5))
def test_every_pattern_of_differing_bits_meets_in_a_bucket(spark, flips):
    rng = random.Random(flips)
    pairs = [(a, a ^ sum(1 << b for b in rng.sample(range(64), flips))) for a in (rng.getrandbits(64) for _ in range(200))]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v), i) for i, pair in enumerate(pairs) for v in pair], "print long, pair int")
    met = simhash.variants(prints).groupBy("pair", "bucket").count().where("count > 1").select("pair").distinct().count()
    assert met == 200


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= 4 * period:
                found.setdefault((i, end + period), period)
            i = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_search_of_all_periods():
    rng, seen = random.Random(8), 0
    for _ in range(1500):
        n, kinds = rng.choice([0, 1, 5, 60, 200, 700]), rng.choice([1, 2, 3, 1000])
        words = [rng.randrange(kinds) for _ in range(n)]
        for _ in range(rng.randrange(4) if n > 8 else 0):  # repeated passages, some of them made of repetitions
            period, start = rng.randint(1, n // 4), rng.randrange(n)
            inner = rng.randint(1, period)
            unit = [rng.randrange(kinds) for _ in range(inner)] * (period // inner + 1)
            unit[period - 1] = -5
            for i in range(start, min(n, start + rng.randint(period, 7 * period))):
                words[i] = unit[(i - start) % period]
        want = plain_runs(words)
        seen += sum(period >= periodic_runs.DIRECT for _, _, period in want)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64), n).tolist()] == want
    assert seen > 100


def test_collapsed_texts(make_docs):
    texts = {10: "so it goes " * 5 + "on", 11: "a a a a a", 12: "x y x y x y x y z z z z z z", 13: "no run here"}
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(make_docs([*ODD, *texts.items()])).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[10][1:6] == (1, 0, 15, 3, 5000) and found[10].collapsed == "so it goes on"
    assert found[11][1:6] == (0, None, None, None, None) and found[11].collapsed == "a a a a a"
    assert found[12][1:6] == (2, 8, 6, 1, 6000) and found[12].collapsed == "x y z"
    assert found[12].runs_sha256 == digest("0,8,2\n8,6,1\n") and found[12].collapsed_sha256 == digest("x y z")
    assert found[4].n_runs == 1 and found[4].collapsed == "word"
    assert all(found[i].collapsed == "" and found[i].runs_sha256 == digest("") for i in (1, 2, 3))


def plain_collocations(rows: list[tuple[str | None, str | None]], at_least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    words: Counter = Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(said)
            own.update(" ".join(said[i : i + n]) for n in (1, 2, 3) for i in range(len(said) - n + 1))
    out = []
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if " " in p and a >= at_least}
        inside = {p for p, a in kept.items() for q, b in kept.items() if q.count(" ") > p.count(" ") and f" {p} " in f" {q} " and 100 * b >= 50 * a}
        scored = []
        for phrase in kept.keys() - inside:
            said, a = phrase.split(" "), kept[phrase]
            cuts = [(own[" ".join(said[:k])], own[" ".join(said[k:])]) for k in range(1, len(said))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored), 1)]
    return sorted(out)


def test_collocations_equal_a_full_count(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["New", "york", "is", "a", "big\x01", "été", "city", "a", "the", "=", "\x1ctown"]
    text = lambda: "".join(w + rng.choice("    \t\t\n.,") for w in rng.choices(vocabulary, k=rng.randint(0, 60))) + "new york city"
    rows = [(rng.choice(["en", "en", "fr", None, "x\ny"]), text()) for _ in range(150)] + [("en", None), (None, ""), ("no words", " ")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    want = plain_collocations(rows, 4)
    for share in (collocations.SHARE_BYTES, 1000):
        monkeypatch.setattr(collocations, "SHARE_BYTES", share)
        assert sorted(tuple(r) for r in collocations.find_collocations(docs, at_least=4).collect()) == want
    assert len(want) > 100
    assert [r.rank for r in collocations.find_collocations(docs, at_least=4, top=3).where("lang = 'en'").collect()] == [1, 2, 3]


def test_patterns_of_no_rows(make_docs):
    empty = make_docs([(1, "x")]).where("false")
    assert simhash.link_fingerprints(empty).collect() == periodic_runs.collapse_runs(empty).collect() == []
    assert collocations.find_collocations(empty).collect() == []
