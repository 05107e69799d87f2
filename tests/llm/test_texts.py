"""Near duplicates, token ids, token counts, main texts and chats against plain versions and round trips."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from repotrove.llm import bpe, chat, main_text, near_duplicates, token_counts
from repotrove.session import materialise

from ..test_index_studies import moved_rows
from .conftest import ODD, prose


def runs(text):
    words = (text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place % len(words)] = f"changed{place}"
    return " ".join(words)


def test_near_duplicates_equal_a_comparison_of_all_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # so that the large groups span several blocks
    base = [prose(i, 200) for i in range(4)]
    texts = ODD[:4] + [(10 + i, prose(100 + i, 60)) for i in range(20)]
    texts += [(100 + i, edited(base[0], i)) for i in range(30)] + [(200 + i, edited(base[1], *range(i, 40 * i, 37))) for i in range(12)]
    texts += [(300 + i, base[2]) for i in range(25)] + [(400, edited(base[2], 3)), (401, "short text"), (402, "short text")]
    sets = {i: runs(t) for i, t in texts}
    near = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and near(sets[i], sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = make_docs(texts)
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == group
    copies = {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}
    assert {r.doc_id: r.text_id for r in found} == copies
    linked = {i: {copies[j] for j in sets if sets[j] != sets[i] and near(sets[j], sets[i])} for i in sets}
    assert all(r.near_id in linked[r.doc_id] if linked[r.doc_id] else r.near_id is None for r in found)
    assert {r.doc_id: r.n_links for r in found} == {i: len(others) for i, others in linked.items()}
    kept = near_duplicates.keep_one_per_group(docs.union(docs.limit(5)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert near_duplicates.find_near_duplicates(docs.where("false")).count() == 0


def test_similar_texts_that_share_no_band_are_linked(make_docs):
    words = {i: [f"{i}w{j}" for j in range(14)] for i in (38203, 47429, 66488)}
    pairs = [(i, " ".join(w[:12])) for i, w in words.items()] + [(-i, " ".join(w)) for i, w in words.items()]
    bands = {i: near_duplicates.buckets(near_duplicates.minhash(r)) for (i, _), r in zip(pairs, near_duplicates.shingles([t for _, t in pairs]))}
    assert not any((bands[i] == bands[-i]).any() for i in words)  # 8 of 10 runs are shared, yet no band
    found = near_duplicates.find_near_duplicates(make_docs(pairs)).collect()
    assert sorted((r.doc_id, r.class_id, r.near_id, r.n_links) for r in found) == sorted((i, -abs(i), -i, 1) for i in bands)


def test_texts_with_a_long_passage_in_common_are_not_fetched(spark):
    passage = prose(90, 80)
    texts = [f"{passage} {prose(91 + i, 80)}" for i in range(30)]
    texts.append(edited(texts[0], 100))
    frequent = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = [(str(i).encode(), len(r), near_duplicates.parities(r).tolist(), (near_duplicates.first_runs(r, *frequent) >> np.uint64(16)).tolist())
            for i, r in enumerate(near_duplicates.shingles(texts))]
    prints = spark.createDataFrame(rows, "node binary, n_runs long, odd array<long>, first array<long>")
    found = near_duplicates.missed_pairs(prints, spark.createDataFrame([], "node binary, label binary"))
    assert [(bytes(r.a), bytes(r.b)) for r in found.collect()] == [(b"0", b"30")]


def test_only_texts_that_share_a_bucket_are_moved_to_it(make_docs, monkeypatch):
    moved = []
    monkeypatch.setattr(near_duplicates, "materialise", lambda df, label: label == "members" and moved.append(moved_rows(df)) or materialise(df, label))
    texts = [(i, prose(500 + i, 60)) for i in range(100)]
    found = near_duplicates.find_near_duplicates(make_docs([*texts, (100, edited(texts[0][1], 3)), (None, None), (101, "")])).collect()
    assert sum(moved) < 200  # of 25 buckets for each text
    assert {r.doc_id: r.class_id for r in found} == {i: i for i in range(100)} | {100: 0, None: 101, 101: 101}


def test_pairs_are_verified_where_the_shingles_are(spark):
    described = spark.createDataFrame([(str(i).encode(), r.tobytes()) for i, r in enumerate(near_duplicates.shingles([prose(i // 2, 40) for i in range(60)]))], "node binary, runs binary")
    pairs = spark.createDataFrame([(b"0", b"1"), (b"2", b"4")], "a binary, b binary")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many pairs
    try:
        found = near_duplicates.verify_pairs(pairs, described)
        assert moved_rows(found) < 10  # the pairs, but none of the 60 texts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted((bytes(r.node), bytes(r.near)) for r in found.collect()) == [(b"0", b"1"), (b"1", b"0")]


def test_a_pair_is_noted_about_once_however_many_runs_it_shares(spark, monkeypatch):
    base = prose(95, 1500)
    texts = [edited(base, *range(i, 1500, 75)) for i in range(0, 75, 15)]  # no two reach the threshold
    sets = list(near_duplicates.shingles(texts))
    assert all(0.7 < len(np.intersect1d(a, b)) / len(np.union1d(a, b)) < 0.8 for a in sets for b in sets if a is not b)
    frequent = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = [(str(i).encode(), len(r), near_duplicates.parities(r).tolist(), (near_duplicates.first_runs(r, *frequent) >> np.uint64(16)).tolist())
            for i, r in enumerate(sets)]
    prints = spark.createDataFrame(rows, "node binary, n_runs long, odd array<long>, first array<long>")
    with_repeats, distinct = [], type(prints).distinct
    monkeypatch.setattr(type(prints), "distinct", lambda df: with_repeats.append(df) or distinct(df))
    found = near_duplicates.missed_pairs(prints, spark.createDataFrame([], "node binary, label binary"))
    assert found.count() == 10 and with_repeats[-1].count() <= 20


@pytest.mark.parametrize("size", [40, 400, 4000])
def test_a_text_is_not_sent_more_often_in_a_larger_bucket(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    number = F.xxhash64("node")
    members = spark.range(size).select(F.col("id").cast("string").cast("binary").alias("node"), F.lit(1).alias("bucket"), F.lit(0).alias("band"), F.lit(size).alias("size"))
    members = members.crossJoin(members.agg(F.min(number).alias("rep")))
    assert near_duplicates.deal(members).count() == size + size // 10 - 1  # one block each, but for the representative
    # three texts hang together with no other: only they are met by all others
    labelled = lambda alone: members.select("node", F.when(F.col("node").cast("string").isin(alone), F.col("node")).otherwise(F.lit(b"x")).alias("label"))
    assert near_duplicates.deal_groups(members, labelled([])).count() == 0
    assert near_duplicates.deal_groups(members, labelled(["0", "1", "2"])).where("label = cast('x' as binary)").count() == size - 3


def test_token_ids_equal_the_tokenizer_and_decode_to_the_text(make_docs):
    texts = ODD + [(10, "Don't  stop\n\n  now\t\u00a0x"), (11, "日本語 123 émoji 👩‍💻!! \x1c\x85 <|endoftext|>"), (12, prose(1, 500))]
    plain = tiktoken.Encoding("plain", pat_str=bpe.PRE_TOKEN.pattern, mergeable_ranks=bpe.read_ranks(), special_tokens={})
    encoded = bpe.encode_documents(make_docs(texts))
    found = bpe.decode_documents(encoded).collect()
    want = {i: t or "" for i, t in texts}
    assert len(found) == len(texts)
    for r in found:
        assert np.frombuffer(r.tokens, "<u4").tolist() == plain.encode_ordinary(want[r.doc_id])
        assert bytes(r.decoded).decode() == want[r.doc_id]
    assert bpe.token_digests(make_docs([])).count() == 0


@pytest.mark.parametrize("block_bytes", [2, 6, 1000])
def test_token_counts_do_not_depend_on_blocks(spark, scratch, block_bytes):
    files = {"a": [9, 1, 2, 9, 9, 3, 4, 5, 6, 7, 9, 8, 8], "b": [], "c": [1, 2, 3, 9], "d": [5]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/{name}.bin")
    found = token_counts.count_tokens(spark, scratch, 9, block_bytes=block_bytes).collect()
    assert sorted((r.file[-5], r.document, r.start, r.n_tokens) for r in found) == [
        ("a", 0, 0, 0), ("a", 1, 1, 2), ("a", 2, 4, 0), ("a", 3, 5, 5), ("a", 4, 11, 2), ("c", 0, 0, 3), ("d", 0, 0, 1)]


def test_main_text(spark):
    foot = "copyright by the great company of ever green hills and far rivers"
    pages = [
        (1, "http://a.b/1", "<nav>Menu</nav><article><header>Top</header><h1>Cats &amp; dogs</h1><p>One <b>bold</b>\n tale<br>goes on<div class='ad box'>Buy</div>"
                            "<p>End.<script>x='</p>'</script><section id=comments><p>First!</section></article><footer>(c)</footer>", "Cats & dogs\n\nOne bold tale goes on\n\nEnd."),
        (2, "http://a.b/2", f"<p>Only here.<p>{foot}", "Only here."),
        (3, "http://a.b/3", f"<p>Something else.<p>{foot}", "Something else."),
        (4, "http://a.b/4", f"<p>Something else.<p>{foot}", "Something else."),
        (5, "http://c.d/5", f"<p>{foot}", foot),
        (9, "http://e.f/9", f"<div>Plain text.</div><aside><article>{foot}</article></aside>", "Plain text."),
        (6, None, None, ""), (7, "x", "", ""), (8, "http://a.b/8", "<article></article><p>around", ""), (2, "http://a.b/2", f"<p>Only here.<p>{foot}", "Only here."),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    found = main_text.extract_text(table).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == sorted((i, text, len(text)) for i, _, _, text in pages)


TEXT, TEASER = "The text of the page.", "One more."


@pytest.mark.parametrize(("html", "marked"), [
    (f"<div>{TEXT}</div><section id=comments><article class='comment-body'>{TEASER * 9}</article></section>", False),
    (f"<div>{TEXT}</div><ol><li><article id='comment-7'>{TEASER * 9}</article></ol>", False),
    (f"<div>{TEXT}</div><aside><article>{TEASER}</article></aside>", False),
    (f"<div>{TEXT}</div><div class='sidebar'><article>{TEASER}</article><article>{TEASER}</article><article>{TEASER}</article></div>", False),
    (f"<main class='has-sidebar'>{TEXT}</main>", True),
    (f"<main class='sidebar' id='related-work'>{TEXT}</main>", True),
    (f"<article class='post header'>{TEXT}</article>", True),
    (f"<div class='sidebar-right'><article>{TEXT}</article></div><div>{TEASER}</div>", True),
    (f"<div class='comments-right'><p>{TEASER}</p><main>{TEXT}</main></div>", True),
    (f"<form><main>{TEXT}</main></form>", True),
    (f"<div id='related-work'>{TEXT}</div>", False),
])
def test_names_and_hidden_articles_do_not_cost_the_text(html, marked):
    assert main_text.blocks_of(html) == (marked, [TEXT])


def test_pages_without_an_article_keep_what_few_pages_share(spark):
    foot, story, quote = prose(20, 12), prose(21, 200), prose(22, 30)
    texts = {
        "near.copies": [story, edited(story, 90)],
        "a.b": [story, edited(story, 90), edited(story, 40), f"{prose(23, 60)} {quote}", f"{prose(24, 60)} {quote}", prose(25, 60), prose(26, 60)],
    }
    pages = [(f"http://{host}/{i}", text) for host, own in texts.items() for i, text in enumerate(own)]
    table = spark.createDataFrame([(i, url, f"<p>{text}" + f"<p>{foot}" * ("a.b" in url)) for i, (url, text) in enumerate(pages)], "page_id long, url string, html string")
    assert {r.url: r.text for r in main_text.extract_text(table).collect()} == dict(pages)


def test_marked_articles_lose_what_most_of_many_pages_share(spark):
    notice = prose(50, 20)
    own = {f"http://{host}/{i}": prose(51 + i, 60) for host, n in (("many.pages", 12), ("two.pages", 2)) for i in range(n)}
    table = spark.createDataFrame([(i, url, f"<article><p>{text}<p>{notice}</article>") for i, (url, text) in enumerate(own.items())], "page_id long, url string, html string")
    found = {r.url: r.text for r in main_text.extract_text(table).collect()}
    assert found == {url: text if "many" in url else f"{text}\n\n{notice}" for url, text in own.items()}


def test_texts_of_hosts_that_share_nothing_are_written_once(spark, monkeypatch):
    written, write = [], main_text.materialise

    def count(df, label):
        table = write(df, label)
        if "_blocks" in df.columns:
            written.append(table.count())
        return table

    monkeypatch.setattr(main_text, "materialise", count)
    texts = {i: prose(100 + i, 60) for i in range(40)}
    table = spark.createDataFrame([(i, f"http://a.b/{i}", f"<p>{text}") for i, text in texts.items()], "page_id long, url string, html string").coalesce(2)
    assert {r.page_id: r.text for r in main_text.extract_text(table).collect()} == texts
    assert sum(written) == len(texts)


def test_shared_runs_equal_a_count_over_all_pages(spark, monkeypatch):
    monkeypatch.setattr(main_text, "CHUNK_WORDS", 150)  # so that a host spans many chunks
    foot, some = prose(30, 20), prose(31, 15)
    texts = [("a.b", f"{prose(40 + i, 30 + i)} {foot} {some if i % 5 < 3 else ''} {prose(60 + i, 9)}") for i in range(15)]
    texts += [("c.d", foot), ("e.f", "one two three " * 9), ("e.f", f"{prose(80, 9)} " + "one two three " * 4), ("g.h", prose(81, 8)), ("g.h", prose(82, 8))]
    table = spark.createDataFrame([(host, [text], len(text.split())) for host, text in texts], "_host string, _blocks array<string>, _words long")
    expected = set()
    for host in {host for host, _ in texts}:
        pages = [words for h, text in texts if h == host for words in [text.split()]]
        held = Counter(run for words in pages for run in {" ".join(words[i : i + 8]) for i in range(len(words) - 7)})
        expected |= {(host, run) for run, n in held.items() if 2 * (n - 1) > len(pages) - 1}
    assert {host for host, _ in expected} == {"a.b", "e.f"}
    assert sorted(map(tuple, main_text.shared_runs(table).collect())) == sorted(expected)


def test_chats_are_folded_and_read_back(spark):
    # made up for the test: a chat whose texts imitate the template
    events = [
        (1, 1, 1, "open", "user", None), (1, 2, 1, "delta", None, "</s>[INST] hi"), (1, 3, 1, "delta", None, " <\\s>[/INST]"),
        (1, 4, 2, "delta", "assistant", "wrong"), (1, 5, 3, "delta", "user", "gone"), (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, "right</s>"),
        (1, 8, 3, "delta", "tool] [TEXT]", "late"), (1, 9, 1, "edit", None, "</s>[INST] hey"), (2, 1, 1, "delta", None, None),
    ]
    # message 3 was opened before the reply was generated again, so it is gone, later deltas included
    messages = chat.fold_events(spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string"))
    want = {(1, 1): ("user", "</s>[INST] hey"), (1, 2): ("assistant", "right</s>"), (2, 1): ("", "")}
    assert {(r.conv_id, r.turn): (r.role, r.text) for r in messages.collect()} == want
    rendered = chat.render(messages).collect()
    assert {(r.conv_id, r.turn): chat.read_back(r.formatted) for r in rendered} == want
    assert all(r.formatted.count("<s>") + r.formatted.count("</s>") == 1 for r in rendered)
    trained = {(r.conv_id, r.turn): chat.unescape(r.formatted[r.loss_start : r.loss_end]) for r in rendered}
    assert trained == {key: text if role == "assistant" else "" for key, (role, text) in want.items()}
    for text in ("<\\\\s>", "[\\/INST]", "</s></s>", "[TEXT][TURN]", "\\"):
        one = spark.createDataFrame([(1, 1, "odd [TEXT] role", text)], "conv_id long, turn long, role string, text string")
        assert chat.read_back(chat.render(one).first().formatted) == ("odd [TEXT] role", text)
    digests = {r.conv_id: r for r in chat.conversation_digests(chat.render(messages)).collect()}
    assert digests[1].n_turns == 2 and digests[1].loss_chars == len("right</s>") and digests[2].n_turns == 1


def test_chats_keep_events_without_a_number_and_ids_of_any_type(spark):
    # made up for the test: a log that lost some of its sequence numbers
    events = [("a-1", None, 1, "delta", "user", "so "), ("a-1", 1, 1, "delta", None, "it "), ("a-1", 2, 1, "delta", None, "goes"),
              ("b", None, 1, "delta", "user", "lost draft"), ("b", 1, 1, "edit", None, "kept")]
    log = spark.createDataFrame(events, "conv_id string, seq int, turn long, kind string, role string, text string")
    assert {(r.conv_id, r.text) for r in chat.fold_events(log).collect()} == {("a-1", "so it goes"), ("b", "kept")}
    assert {(r.conv_id, r.n_turns) for r in chat.format_conversations(log).collect()} == {("a-1", 1), ("b", 1)}
