"""Every text operator on rows without a key, with large keys, clashing columns, and on empty tables."""

from __future__ import annotations

import pytest

from repotrove.llm import bpe, chat, decontaminate, main_text, near_duplicates, quality_model, quality_rules, secret_scan, url_filter

from .conftest import prose

LARGE = (1 << 53) + 1  # a key that a 64-bit float cannot hold
CLASHING = "n_words long, node string, kept boolean, tokens string, score double, spans string, text_id long, label int, host string, stratum string"


@pytest.fixture
def odd_docs(spark):
    texts = [(None, prose(1, 90)), (None, None), (LARGE, prose(2, 90)), (LARGE + 2, prose(2, 90)), (3, ""), (None, prose(1, 90))]
    return spark.createDataFrame([(i, t, None, *[None] * 10) for i, t in texts], f"doc_id long, text string, lang string, {CLASHING}").coalesce(1)


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(LARGE, 1), (None, 0), (3, None)], "doc_id long, quality int")


@pytest.fixture
def items(spark):
    return spark.createDataFrame([(None, "no key but enough words here"), (LARGE, prose(2, 90)), (2, None)], "item_id long, text string")


PER_ROW = {
    "rules": lambda docs, labels: quality_rules.judge_documents(docs, labels),
    "model": lambda docs, labels: quality_model.score_documents(docs, labels),
    "near duplicates": lambda docs, labels: near_duplicates.find_near_duplicates(docs),
    "secrets": lambda docs, labels: secret_scan.scan_documents(docs),
    "tokens": lambda docs, labels: bpe.token_digests(docs),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_each_row_returns_under_its_own_key(odd_docs, labels, name):
    found = [r.doc_id for r in PER_ROW[name](odd_docs, labels).collect()]
    assert sorted(found, key=str) == sorted([None, None, None, LARGE, LARGE + 2, 3], key=str)
    assert PER_ROW[name](odd_docs.where("false"), labels.where("false")).collect() == []


FILTERS = {
    "rules": (lambda docs, labels, items: quality_rules.keep_good_documents(docs, labels), [None, None, None, LARGE, LARGE + 2]),
    "near duplicates": (lambda docs, labels, items: near_duplicates.keep_one_per_group(docs), [None, None, None, 3, LARGE]),
    "leaks": (lambda docs, labels, items: decontaminate.remove_leaks(docs, items), [None, None, None, 3]),
    "secrets": (lambda docs, labels, items: secret_scan.redact_documents(docs), [None, None, None, 3, LARGE, LARGE + 2]),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_clean_rows_and_all_columns(odd_docs, labels, items, name):
    run, left = FILTERS[name]
    kept = run(odd_docs, labels, items)
    assert kept.columns == odd_docs.columns
    assert sorted([r.doc_id for r in kept.collect()], key=str) == sorted(left, key=str)
    assert run(odd_docs.where("false"), labels.where("false"), items.where("false")).collect() == []


def test_texts_without_a_key_keep_their_links(make_docs):
    words = prose(1, 90).split()
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (0, 1, 2)]
    alone = prose(2, 90)
    docs = make_docs([(7, near[0]), (None, near[1]), (None, near[1]), (None, near[2]), (None, alone), (None, f"{alone} more")])
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.class_id, r.text_id) for r in found), key=str) == sorted(
        [(7, 7, 7), *[(None, 7, None)] * 3, *[(None, None, None)] * 2], key=str)
    assert near_duplicates.keep_one_per_group(docs).count() == 6


def test_pages_and_chats_without_keys(spark):
    pages = spark.createDataFrame([(None, None, None, 1), (LARGE, "http://a.b/c", "<p>One.", 2), (None, "http://a.b/d", "<main>Two.", 3)], "page_id long, url string, html string, text int").coalesce(1)
    assert {(r.page_id, r.text) for r in main_text.extract_text(pages).collect()} == {(None, ""), (LARGE, "One."), (None, "Two.")}
    judged = url_filter.judge_urls(pages, pages.where("page_id is null")).collect()
    assert {(r.page_id, r.host, r.verdict) for r in judged} == {(None, "", "allow"), (LARGE, "a.b", "allow"), (None, "a.b", "block")}
    assert main_text.extract_text(pages.where("false")).collect() == url_filter.judge_urls(pages.where("false"), pages.where("false")).collect() == []
    events = spark.createDataFrame([(None, 1, None, "delta", None, "x", 1), (LARGE, None, 1, None, "user", None, 2)],
                                   "conv_id long, seq long, turn long, kind string, role string, text string, formatted int").coalesce(1)
    assert {(r.conv_id, r.n_turns) for r in chat.format_conversations(events).collect()} == {(None, 1), (LARGE, 1)}
    assert chat.format_conversations(events.where("false")).collect() == []
