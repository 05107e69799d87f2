"""The main text of web pages.

Most pages mark their article; there the text stands in it, in others anywhere, and parts that serve the
page rather than the reader are left out.  What remains is compared with the other pages of the host: runs
of words that most of them share are boilerplate, and the rest is the page's text.  Near copies of a page
count as one page, since what they share is mostly their text.

The runs are found by sorting the suffixes of the host's joined pages, a chunk of pages at a time.  What
most of a host's pages hold, most pages of some chunk hold too.  So each chunk names only the runs that
are common in it, all chunks count those, and no word or run of the other text ever leaves its task.

Texts are moved only where they may matter.  Only pages whose MinHash values meet those of another page can be
near copies, and the pages that a task happens to hold of a host tell how common its runs can be at most.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from repotrove.llm.bloom import mark_possible
from repotrove.llm.near_duplicates import BANDS, ROWS, buckets, find_near_duplicates, minhash, shingles
from repotrove.llm.url_filter import host_of
from repotrove.llm.work import materialise

# Words of the shortest run that counts as boilerplate; a power of two, as sorting doubles the words it looks at.
RUN = 8
# Fewest marked articles of a host whose shared runs are boilerplate; fewer may quote the same.
MANY = 10
# Words of a host's pages that one task sorts at a time.
CHUNK_WORDS = 1_000_000
WITHOUT_TEXT = {"head", "script", "style", "noscript", "template", "iframe", "svg", "object", "canvas"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"} | WITHOUT_TEXT
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|nav\w*|menu|breadcrumbs?|"
    r"sidebar|header|footer|comments?|share|social|related|newsletter|subscribe|popup|modal)(?:$|[\s_-])", re.I)
# Names that tell how a page is laid out around an element, or that head a part of the text.
OTHER_NAMES = re.compile(r"(?<!\S)(?:(?:has|with|no|without)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)|related[-_]works?)(?!\S)", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])comments?(?:$|[\s_-])", re.I)
COMMENT = re.compile(r"(?<!\S)comment(?:[-_]\S+)?(?!\S)", re.I)
# How surely an element is furniture: by its name only, as readers' comments, or by its tag.
SHOWN, NAMED, COMMENTED, HIDDEN = range(4)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
SPACES = {"br", "td", "th", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Blocks(HTMLParser):
    """Collects the text blocks of a page that are not furniture, each with its place.

    A place is (wrapper, article).  Articles in an element that only its name makes furniture are kept
    apart under the number of that wrapper, as its name may speak of the page around them.
    """

    PAGE, ARTICLE = (0, 0), (0, 1)

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, tuple[int, int]]] = []  # name, and what held around it
        self.blocks: list[tuple[tuple[int, int], str]] = []
        self.parts: list[str] = []
        self.hidden, self.place = SHOWN, self.PAGE
        self.wrappers = self.articles = 0
        self.has_article = False

    def end_block(self) -> None:
        if block := " ".join("".join(self.parts).split()):
            self.blocks.append((self.place, block))
        self.parts = []

    def furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag == "form":  # some sites put the whole page into one
            return NAMED
        if tag in FURNITURE or ("hidden", None) in attrs:
            return HIDDEN
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if tag == "article":
            return COMMENTED if COMMENT.search(names) else SHOWN
        if tag in ("html", "body", "main") or not FURNITURE_NAMES.search(names := OTHER_NAMES.sub("", names)):
            return SHOWN
        return COMMENTED if COMMENTS.search(names) else NAMED

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPACES:
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        hidden, place = max(self.hidden, self.furniture(tag, attrs)), self.place
        if hidden and not self.hidden:
            self.end_block()
            self.wrappers += 1
        if tag == "main" and hidden < HIDDEN or tag == "article" and not hidden and place == self.PAGE:
            hidden, place, self.has_article = SHOWN, self.ARTICLE, True
        elif tag == "article" and hidden == NAMED:
            self.articles += 1
            hidden, place = SHOWN, (self.wrappers, self.articles)
        self.open.append((tag, self.hidden, self.place))
        self.hidden, self.place = hidden, place

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, a closing slash counts for void elements only

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                _, hidden, place = self.open[i]
                if self.hidden != hidden:
                    self.end_block()
                self.hidden, self.place = hidden, place
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)

    def text(self) -> tuple[bool, list[str]]:
        """Whether the page marks its article, and the blocks of it, or else of the page.

        A wrapped article longer than all of that is the page's article, with what its wrapper holds
        besides; shorter ones are teasers.
        """
        words: Counter[tuple[int, int]] = Counter()
        for place, block in self.blocks:
            words[place] += block.count(" ") + 1
        main = self.ARTICLE if self.has_article else self.PAGE
        longest = max((place for place in words if place[0]), key=words.__getitem__, default=main)
        if longest != main and words[longest] > words[main]:
            return True, [b for place, b in self.blocks if place[0] == longest[0] or place == self.ARTICLE]
        return self.has_article, [b for place, b in self.blocks if place == main]


def blocks_of(html: str | None) -> tuple[bool, list[str]]:
    """Whether a page marks its article, and the article's blocks, or without one all that are not furniture.

    White space is one space.
    """
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.text()


def runs_in_order(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all runs of RUN words, which begin the suffixes of the joined texts.

    Returns for each run its text, its first word there, and its place in the order, which equal runs share.
    """
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    place = np.fromiter((numbers[w] for words in texts for w in words), np.int64)
    known = 1
    while known < RUN:  # the order by some words, here and that many words on, gives the order by twice as many
        later = np.zeros_like(place)
        later[:-known] = place[known:]
        place = np.unique(place * (place.max(initial=0) + 1) + later, return_inverse=True)[1]
        known *= 2
    sizes = np.array([len(words) for words in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    word = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = word + RUN <= sizes[text]
    return text[whole], word[whole], place[whole]


def count_runs(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct run a page that holds it, its first word there, and how many pages hold it."""
    page, word, place = runs_in_order(pages)
    _, once = np.unique(place * len(pages) + page, return_index=True)  # each run once a page
    _, first, holders = np.unique(place[once], return_index=True, return_counts=True)
    return page[once[first]], word[once[first]], holders


def common_runs(pages: list[list[str]]) -> list[str]:
    """The runs that more than half of the pages hold."""
    page, word, holders = count_runs(pages)
    return [" ".join(pages[page[i]][word[i] : word[i] + RUN]) for i in np.flatnonzero(2 * holders > len(pages))]


def find_runs(pages: list[list[str]], runs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``pages`` hold one of the distinct ``runs``: the page, the first word there, and which run it is."""
    text, word, place = runs_in_order([*pages, *(run.split(" ") for run in runs)])
    own = text < len(pages)
    which = np.full(place.max(initial=0) + 1, -1)
    which[place[~own]] = np.arange(len(runs))
    found = own & (which[place] >= 0)
    return text[found], word[found], which[place[found]]


def count_holders(pages: list[list[str]], runs: list[str]) -> np.ndarray:
    """How many of ``pages`` hold each of the distinct ``runs``."""
    page, _, run = find_runs(pages, runs)
    return np.bincount(np.unique(run * len(pages) + page) // max(1, len(pages)), minlength=len(runs))


def unique_text(blocks: list[str], repeated: list[int]) -> str:
    """The blocks without the words that the runs starting at ``repeated`` cover."""
    covered = {i + j for i in repeated for j in range(RUN)}
    out, at = [], 0
    for block in blocks:
        words = block.split()
        out.append(" ".join(w for i, w in enumerate(words, at) if i not in covered))
        at += len(words)
    return "\n\n".join(b for b in out if b)


def words_of(blocks: pd.Series) -> list[list[str]]:
    return [[w for block in page for w in block.split()] for page in blocks]


def in_chunks(pages: DataFrame) -> DataFrame:
    """``pages`` with the number of their host's pages and the chunk of it they are in, dealt by a hash of the row."""
    hosts = pages.groupBy("_host").agg(F.count("*").alias("_pages"), F.greatest(F.lit(1), F.ceil(F.sum("_words") / CHUNK_WORDS)).alias("_chunks"))
    return pages.withColumn("_row", F.xxhash64(*pages.columns)).join(hosts, "_host").withColumn("_chunk", F.pmod("_row", "_chunks")).drop("_row", "_chunks")


def with_runs(pages: DataFrame, runs: DataFrame) -> PandasCogroupedOps:
    """Each chunk of ``pages`` beside all ``runs`` of its host."""
    chunks = pages.select("_host", F.col("_chunk").alias("_beside")).distinct()
    return pages.groupBy("_host", "_chunk").cogroup(runs.join(chunks, "_host").groupBy("_host", "_beside"))


def shared_runs(pages: DataFrame) -> DataFrame:
    """(_host, _run): the runs that more than half of the host's other pages hold."""
    # Spark takes text columns without rows, or made of several batches, back only as objects
    def name(chunk: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_host": chunk["_host"].iloc[0], "_run": common_runs(words_of(chunk["_blocks"]))}, dtype=object)

    def count(chunk: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        holders = count_holders(words_of(chunk["_blocks"]), runs["_run"].tolist())
        return runs[["_host", "_run"]].astype(object).assign(_holders=holders, _pages=chunk["_pages"].iloc[0] if len(chunk) else 0)

    pages = in_chunks(pages).where("_pages > 1")
    named = materialise(pages.groupBy("_host", "_chunk").applyInPandas(name, "_host string, _run string").distinct(), "common-runs")
    counted = with_runs(pages, named).applyInPandas(count, "_host string, _run string, _holders long, _pages long")
    total = counted.groupBy("_host", "_run").agg(F.sum("_holders").alias("_holders"), F.max("_pages").alias("_pages"))
    return total.where("2 * (_holders - 1) > _pages - 1").select("_host", "_run")


def bands_of(text: str) -> np.ndarray:
    """Hashes of the text's MinHash values, each value in two bands.

    Two texts of similarity 0.8 have no band in common less often than once in 300,000 pairs.
    """
    values = minhash(next(shingles(pd.Series([text]))))
    return np.concatenate([buckets(values), ~buckets(values.reshape(ROWS, BANDS).T.ravel())])


def drop_copies(pages: DataFrame) -> DataFrame:
    """(_page, _host, _blocks, _words, _bands): each text of a host once.  Only repeated ones are moved."""
    pages = pages.select(F.xxhash64("_host", "_same").alias("_page"), "_host", "_blocks", "_words", "_bands")
    repeated = materialise(pages.groupBy("_page").count().where("count > 1").select("_page"), "repeated-pages")
    marked = mark_possible(pages, "_page", repeated, "_page")
    once = materialise(marked.where("_possible").drop("_possible").dropDuplicates(["_page"]), "pages-once")
    return marked.where("not _possible").drop("_possible").unionByName(once)


def drop_near_copies(pages: DataFrame) -> DataFrame:
    """``pages`` with one page for each group of near copies on a host.  Only pages that may have some are moved."""
    bands = pages.select("_page", "_host", F.explode("_bands").alias("_band")).select("_page", F.xxhash64("_host", "_band").alias("_band"))
    met = materialise(bands.groupBy("_band").count().where("count > 1").select("_band"), "met-bands")
    similar = materialise(mark_possible(bands, "_band", met, "_band").where("_possible").join(met, "_band", "left_semi").select("_page").distinct(), "similar-pages")
    marked = mark_possible(pages.drop("_bands"), "_page", similar, "_page")
    near = materialise(marked.where("_possible").drop("_possible"), "near-pages")
    alone = marked.where("not _possible").drop("_possible")
    if near.isEmpty():
        return alone
    # each word carries its host, so that only pages of one host are near copies
    words = F.replace(F.array_join("_blocks", " "), F.lit(" "), F.concat(F.lit("@"), F.xxhash64("_host").cast("string"), F.lit(" ")))
    groups = find_near_duplicates(near.select("_page", words.alias("_text")), key="_page", text="_text", count=False)
    first = materialise(groups.where("_page = class_id").select("_page"), "first-pages")
    return alone.unionByName(near.join(first, "_page", "left_semi"))


def may_share_runs(pages: DataFrame) -> DataFrame:
    """The pages of all hosts of which some run may be in more than half of the other pages.

    The pages that a task happens to hold of a host are searched where they are.  No run is in more of the
    host's pages than the most common run of each such part, added up.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, own in batch.groupby("_host"):
                for part in np.array_split(np.arange(len(own)), -(-own["_words"].sum() // CHUNK_WORDS)):
                    *_, holders = count_runs(words_of(own["_blocks"].iloc[part]))
                    rows.append((host, len(part), holders.max(initial=0)))
            yield pd.DataFrame(rows, columns=["_host", "_n", "_most"])

    parts = pages.select("_host", "_blocks", "_words").mapInPandas(search, "_host string, _n long, _most long")
    hosts = parts.groupBy("_host").agg(F.sum("_n").alias("_n"), F.sum("_most").alias("_most"))
    many = (F.col("_n") >= MANY) | ~F.endswith("_host", F.lit("/"))
    hosts = materialise(hosts.where(many & (2 * (F.col("_most") - 1) > F.col("_n") - 1)).select("_host"), "searched-hosts")
    return mark_possible(pages, "_host", hosts, "_host").where("_possible").drop("_possible").join(hosts, "_host", "left_semi")


def without_shared_runs(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """(key, url, text) of pages: their blocks without the runs that more than half of the host's other pages hold.

    Near copies count as one page; a host that has nothing else keeps its texts whole, and one of few pages
    its marked articles.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blocks_of(page) for page in batch[html]]
            blocks = pd.Series([blocks for _, blocks in found], batch.index, object)
            # a host's marked articles are compared with each other only, as they lack what stands around them
            host = batch["_host"] + pd.Series(["/" if marked else "" for marked, _ in found], batch.index, object)
            same = blocks.map(lambda b: xxhash.xxh3_64_intdigest("\n".join(b)) - (1 << 63))
            bands = blocks.map(lambda b: bands_of(" ".join(b)))
            yield batch.drop(columns=html).assign(_host=host, _blocks=blocks, _words=[len(w) for w in words_of(blocks)], _same=same, _bands=bands)

    kind = pages.schema[key].dataType.simpleString()
    parsed = materialise(
        # keys pass Python as text, since a column with nulls would turn whole numbers into floats
        pages.select(F.col(key).cast("string"), url, html, host_of(url).alias("_host"))
        .mapInPandas(parse, f"`{key}` string, `{url}` string, _host string, _blocks array<string>, _words long, _same long, _bands array<long>"),
        "page-blocks")
    if parsed.isEmpty():
        return parsed.select(F.col(key).cast(kind), url, F.lit("").alias("text"))
    # one page stands for its copies and near copies
    chosen = drop_near_copies(drop_copies(parsed.where(F.col("_words") >= RUN)))
    searched = materialise(may_share_runs(chosen).select("_host", "_blocks", "_words"), "searched-pages")
    shared = materialise(shared_runs(searched), "shared-runs")

    def clean(chunk: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        page, word, _ = find_runs(words_of(chunk["_blocks"]), runs["_run"].tolist())
        repeated = np.split(word, np.searchsorted(page, np.arange(1, len(chunk))))
        return chunk[[key, url]].astype(object).assign(text=[unique_text(list(b), r.tolist()) for b, r in zip(chunk["_blocks"], repeated)])

    # pages of hosts that share nothing stay where they are
    hosts = shared.select("_host").distinct()
    whole = parsed.join(hosts, "_host", "left_anti").select(key, url, F.array_join("_blocks", "\n\n").alias("text"))
    rest = in_chunks(parsed.drop("_same", "_bands").join(hosts, "_host", "left_semi"))
    cleaned = whole.unionByName(with_runs(rest, shared).applyInPandas(clean, f"`{key}` string, `{url}` string, text string"))
    return cleaned.withColumn(key, F.col(key).cast(kind))


def extract_text(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: key, url, text, n_chars.

    Blocks are joined by an empty line.  A null or empty page, and one that says nothing of its own,
    has an empty text.  Repeated pages all return with the same text.  Other columns are ignored.
    """
    texts = without_shared_runs(pages, key, url, html)
    return texts.select(key, url, "text", F.length("text").cast("long").alias("n_chars"))
