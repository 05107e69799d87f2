"""The corpus pipeline on small tables: which documents each stage keeps, and what it does to them."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from repotrove.llm.bpe import PRE_TOKEN, read_ranks

from .conftest import prose

ITEM = prose(900, 40)
# made up for the test: no real credential
SECRET = "password = hunter2hunter2"
TEXTS = {i: prose(i, 90) for i in range(20)} | {
    20: "too short",
    21: "the same words again " * 30,
    22: prose(5, 90) + " and a few words more",
    23: prose(6, 90),
    24: f"{prose(24, 60)} {ITEM} {prose(25, 60)}",
    25: f"{prose(26, 60)} {SECRET} {prose(27, 60)}",
    26: None,
    27: "",
}


@pytest.fixture
def tables(spark, scratch):
    documents = [(i, text, "en", "made up", len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (1, prose(901, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_keeps_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = set(range(20))
    kept = [good | {22, 23, 24, 25}, good | {24, 25}, good | {25}, good | {25}, good | {25}]
    for (name, stage), left in zip(corpus_pipeline.STAGES, kept):
        before, docs = docs, stage(spark, docs, tables)
        rows = {r.doc_id: r for r in docs.collect()}
        assert rows.keys() == left, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema.names == before.schema.names
            assert all(r.text == TEXTS[i].replace(SECRET, "[REDACTED]" if name == "secret scans" else SECRET) for i, r in rows.items())
            assert all(r.n_chars == len(r.text) for r in rows.values())
    encoding = tiktoken.Encoding("test", pat_str=PRE_TOKEN.pattern, mergeable_ranks=read_ranks(), special_tokens={})
    for i, r in rows.items():
        ids = encoding.encode_ordinary(TEXTS[i].replace(SECRET, "[REDACTED]"))
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.n_tokens == len(ids)
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()} == rows.keys()
