"""Join documents whose sets of 5-word runs (shingles) have a Jaccard similarity of 0.8 or more.

1. Documents with equal shingle sets collapse into one text.
2. MinHash values of each text are cut into bands; texts that agree in a band meet in a bucket.
3. Within a bucket, pairs are compared a few MinHash values at a time.  A pair is dropped as soon as
   the values seen make it improbable that its similarity reaches the threshold; the pairs that remain
   are verified on the shingles themselves.
4. Linked texts form groups.
5. Texts of different groups that still reach the threshold are found exactly: with the shingles of all texts
   in one order, two such texts share one of the first fifth of theirs.  A text that has too many shingles
   to itself is no one's smaller partner, pairs that a few bits of each text prove to be unlike go at once,
   and any other pair is noted about once, however many shingles it shares.
6. All pairs of a group are compared to count each text's links.

A large bucket is dealt out in blocks.  A text goes to one block only, and meets the texts there and one
representative of the bucket, which every block holds.  That links a large group of near copies in time
proportional to its size.  Only where a large bucket still holds several groups are these compared with
each other, the smaller ones with all of the bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrove.llm.bloom import mark_possible
from repotrove.llm.work import materialise, materialise_by, returns_memory

RUN = 5
THRESHOLD = 0.8
# 25 bands of 5 values: two texts of similarity 0.8 miss each other in all bands once in 20,000 pairs.
BANDS, ROWS = 25, 5
VALUES = BANDS * ROWS
STEP = 25
TOLERANCE = 1e-4
# Texts whose shingles a task holds at a time.
TEXTS = 1000
# Texts of a bucket that are compared with each other, or with as many others, at a time.
BLOCK = 400
COLUMNS = 8192
# Frequent shingles are learnt from one text in so many, but from a fewest number of texts, and so many of them
# are kept.  They only set an order, so they change how many pairs are compared and never which are found.
SHARE, SAMPLE, FREQUENT = 16, 4000, 1 << 20
# Bits that tell most pairs of unlike texts apart before they leave the join; a multiple of 64.
PARITIES = 384
# Every text lists its shingles below this one, about as many as the first fifth, unless they are frequent.
LISTED = int(0.19 * (1 << 47)) << 16
# Two texts that share one of so many shingles before the one they meet at have met there already.
EARLIER = 4


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in portions of ``TEXTS`` rows."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch[start : start + TEXTS]


def shingles(texts: pd.Series) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's runs of five words; a shorter text is one run."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    numbers = [np.fromiter(map(known.__getitem__, (t or "").split()), np.int64) for t in texts]
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    for own in numbers:
        hashes = words[own]
        n = max(1, len(hashes) - RUN + 1) if len(hashes) else 0
        runs = np.zeros(n, np.uint64)
        for i in range(min(RUN, len(hashes))):
            runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + n]
        runs = np.sort(runs ^ (runs >> np.uint64(32)))
        yield runs[np.diff(runs, prepend=~runs[:1]) != 0]  # faster than np.unique on many short arrays


@lru_cache(1)
def multipliers() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, (VALUES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(runs: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    if not len(runs):
        return np.zeros(VALUES, np.uint32)
    lowest = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for some in range(0, len(runs), 4096):
        np.minimum(lowest, (multipliers() * runs[some : some + 4096]).min(1), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def buckets(values: np.ndarray) -> np.ndarray:
    """A hash of each band of MinHash values, for one text or several."""
    out = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for part in np.moveaxis(values.reshape(*values.shape[:-1], BANDS, ROWS), -1, 0):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + part
    return (out ^ (out >> np.uint64(32))).view(np.int64)


@lru_cache(1)
def fewest_matches() -> list[tuple[int, int]]:
    """(values compared, matches needed to go on): below that, the chance that the similarity reaches
    the threshold, given the matches and any similarity being as likely beforehand, is under TOLERANCE."""
    out, similarity = [], (np.arange(4000) + 0.5) / 4000
    for n in range(STEP, VALUES + 1, STEP):
        for matches in range(n + 1):
            log = matches * np.log(similarity) + (n - matches) * np.log1p(-similarity)
            weight = np.exp(log - log.max())
            if weight[similarity >= THRESHOLD].sum() / weight.sum() >= TOLERANCE:
                out.append((n, matches))
                break
    return out


def probable_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs (a, b) of rows are still in the running after all MinHash values."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n, needed in fewest_matches():
        columns = slice(n - STEP, n)
        matches = matches + (left[a[alive], columns] == right[b[alive], columns]).sum(1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def shared_runs(sets: list[np.ndarray], first: int) -> np.ndarray:
    """How many shingles each of the sets before ``first`` shares with each from ``first`` on."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[count[column] > 1], column[count[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((first, len(sets) - first), np.float32)
    for some in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(column, [some, some + COLUMNS])
        present = np.zeros((len(sets), min(COLUMNS, int(column[high - 1]) - some + 1)), np.float32)
        present[owner[low:high], column[low:high] - some] = 1
        total += present[:first] @ present[first:].T
    return total


def frequent_runs(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of a sample of the texts hold, and the place of each by frequency."""
    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            yield pd.DataFrame({"run": np.concatenate([np.zeros(0, np.uint64), *shingles(batch[text])]).view(np.int64)})

    sample = docs.select(text).sample(min(1.0, max(1 / SHARE, SAMPLE / max(1, docs.count()))), seed=5)
    counted = sample.mapInPandas(list_runs, "run long").groupBy("run").count().where("count > 2")
    runs = counted.orderBy(F.desc("count"), "run").limit(FREQUENT).toPandas()["run"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(runs)
    return runs[order], len(runs) - order


def first_runs(runs: np.ndarray, frequent: np.ndarray, place: np.ndarray) -> np.ndarray:
    """So many of the sorted shingles, frequent ones last, that any similar text has one of them among its own.

    Frequent ones have the top bit set.  Of the others, all below ``LISTED`` are there.
    """
    n = len(runs) - int(np.ceil(THRESHOLD * len(runs) - 1e-6)) + 1 if len(runs) else 0
    at = np.searchsorted(frequent, runs)
    known = frequent.take(at, mode="clip") == runs if len(frequent) else np.zeros(len(runs), bool)
    late, rare = at[known], runs[~known] >> np.uint64(1)
    last = frequent[late[np.argsort(place[late])]] >> np.uint64(1) | np.uint64(1 << 63)
    return np.concatenate([rare, last])[: max(n, np.searchsorted(rare, np.uint64(LISTED)))]


def parities(runs: np.ndarray) -> np.ndarray:
    """One bit for each of PARITIES parts of all possible shingles: whether the text has an odd number there.

    A shingle that only one of two texts has flips one bit, so they differ in as many shingles as bits, or more.
    """
    part = ((runs >> np.uint64(32)) * np.uint64(PARITIES)) >> np.uint64(32)
    return np.packbits(np.bincount(part.astype(np.int64), minlength=PARITIES) & 1).view(np.int64)


def find_smaller(first: DataFrame, shared: DataFrame) -> DataFrame:
    """(node): the texts that a larger one, or one of the same size, with another label may be similar to.

    Such a text has at most a ninth of its shingles to itself.  Those listed by every text that has them tell.
    """
    alone = F.count_if(~F.col("_possible") & (F.col("run") < LISTED >> 16)) / F.count("*")  # a text may have several rows
    counted = mark_possible(first, "run", shared, "run").groupBy("node", "n_runs", "n_first").agg(alone.alias("_alone"), F.max("_possible").alias("_meets"))
    return counted.where("_meets").where(F.col("_alone") * F.col("n_first") <= (1 - THRESHOLD) / (1 + THRESHOLD) * F.col("n_runs") + 1e-6).select("node")


def missed_pairs(prints: DataFrame, labels: DataFrame) -> DataFrame:
    """(a, b): all pairs of texts with different labels that may reach the threshold."""
    # only texts that have a label are moved to get it; any other is a group of its own
    marked = mark_possible(prints.select("node", "n_runs", "odd", "first"), "node", labels, "node")
    grouped = marked.where("_possible").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    known = grouped.drop("_possible").unionByName(marked.where("not _possible").drop("_possible").withColumn("label", F.col("node")))
    known = known.withColumn("label", F.shiftrightunsigned(F.xxhash64("label"), 24))
    # most shingles are in one group only, so these go before their texts are moved
    shared = known.select("label", F.explode("first").alias("run")).groupBy("run").agg(F.min("label").alias("_low"), F.max("label").alias("_high"))
    shared = materialise(shared.where("_low < _high").select("run"), "shared-runs")
    smaller = materialise(find_smaller(known.select("node", "n_runs", F.size("first").alias("n_first"), F.explode("first").alias("run")), shared), "smaller-texts")
    known = mark_possible(known, "node", smaller, "node").withColumnRenamed("_possible", "smaller")
    # a pair meets among the first fifth of the larger text's shingles and the first ninth of the smaller one's
    within = lambda part: F.col("place") <= part * F.col("n_runs") + 1e-3
    listed = known.select("*", F.posexplode("first").alias("place", "run")).where(within(1 - THRESHOLD))
    listed = listed.withColumn("smaller", F.col("smaller") & within((1 - THRESHOLD) / (1 + THRESHOLD)))
    theirs = mark_possible(listed.where("smaller").select("run"), "run", shared, "run").where("_possible")
    shared = materialise(shared.join(theirs, "run", "left_semi"), "shared-runs")
    held = mark_possible(listed, "run", shared, "run").where("_possible").withColumn("earlier", F.array(*[F.get("first", F.col("place") - i) for i in range(1, EARLIER + 1)]))
    held = held.select("run", "node", "n_runs", "odd", "label", "smaller", "place", "earlier").join(shared, "run").distinct()
    a, b = (held.select("run", *[F.col(c).alias(f"{c}_{side}") for c in held.columns if c != "run"]) for side in "ab")
    total = F.col("n_runs_a") + F.col("n_runs_b")
    common = THRESHOLD / (1 + THRESHOLD) * total - 1e-6
    unlike = sum(F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(PARITIES // 64))
    met = (
        a.where("smaller_a").join(b, "run").where("label_a != label_b and (n_runs_a < n_runs_b or n_runs_a = n_runs_b and node_a < node_b)")
        .where(F.col("n_runs_a") >= THRESHOLD * F.col("n_runs_b") - 1e-6)
        # what a text lists before the first shingle they share, the other one lacks
        .where((F.col("place_a") <= F.col("n_runs_a") - common) & (F.col("place_b") <= F.col("n_runs_b") - common))
        .where(unlike <= total - 2 * common)
        .where(~F.coalesce(F.arrays_overlap("earlier_a", "earlier_b"), F.lit(False)))
    )
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def verify_pairs(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The links (node, root, near), in both directions, among ``pairs`` (a, b)."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            yield pd.DataFrame({"node": batch["node"], "runs": [np.frombuffer(r, np.int64) for r in batch["runs"]]})

    sets = materialise_by(described.select("node", "runs").mapInPandas(unpack, "node binary, runs array<long>"), "runs", "node")
    a, b = (sets.select(F.col("node").alias(side), F.col("runs").alias(f"runs_{side}")) for side in "ab")
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    linked = pairs.join(a, "a").join(b, "b").where(common >= THRESHOLD * (F.size("runs_a") + F.size("runs_b") - common) - 1e-6)
    return linked.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("root"), F.col("b").alias("near")),
                                           F.struct(F.col("b").alias("node"), F.col("a").alias("root"), F.col("a").alias("near")))).alias("_link")).select("_link.*")


def count_block(rows: pd.DataFrame) -> pd.DataFrame:
    """(node, n_links): how many texts of the other block, or of the same, each text of two blocks is similar to."""
    low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
    rows = rows.sort_values("own")
    sets = [np.frombuffer(s, np.uint64) for s in rows["runs"]]
    size = np.array([len(s) for s in sets])
    if low == high:
        common = shared_runs(sets + sets, len(sets))
        n = (common >= THRESHOLD * (size[:, None] + size - common) - 1e-6).sum(1) - 1
    else:
        split = int((rows["own"] == low).sum())
        common = shared_runs(sets, split)
        linked = common >= THRESHOLD * (size[:split, None] + size[split:] - common) - 1e-6
        n = np.concatenate([linked.sum(1), linked.sum(0)])
    return pd.DataFrame({"node": rows["node"].to_numpy(), "n_links": n})


def count_links(labels: DataFrame, described: DataFrame) -> DataFrame:
    """(node, n_links) for the texts of each group (node, label), compared block by block."""
    blocks = labels.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
    dealt = labels.join(blocks, "label").withColumn("own", F.pmod(F.xxhash64("node"), "_blocks")).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    dealt = dealt.select("node", "label", "own", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"))
    counted = dealt.join(described.select("node", "runs"), "node").groupBy("label", "low", "high").applyInPandas(count_block, "node binary, n_links long")
    return counted.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def link_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the texts of two blocks of a bucket, or of one block with itself, unless ``label`` is equal.

    Returns (node, root, near): for each linked text the first text it hangs together with here, and one
    that it is similar to.  A pair that an earlier bucket has compared already is left out.
    """
    rows = rows.sort_values("node")
    low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
    band = int(rows["band"].iloc[0])
    own = rows["own"].to_numpy()
    rows = pd.concat([rows[own == low], rows[own == high]]) if low != high else rows
    split = int((own == low).sum()) if low != high else len(rows)
    values = np.stack([np.frombuffer(v, np.uint32) for v in rows["minhash"]])
    sets = [np.frombuffer(s, np.uint64) for s in rows["runs"]]
    kept = (rows["kept"].to_numpy()[:, None] >> np.arange(BANDS)) & 1 == 1
    keys = buckets(values)
    label = pd.factorize(rows["label"])[0]
    if low == high:
        a, b = np.triu_indices(len(rows), 1)
    else:
        a, b = (x.ravel() for x in np.meshgrid(np.arange(split), np.arange(split, len(rows)), indexing="ij"))
    a, b = a[label[a] != label[b]], b[label[a] != label[b]]
    for earlier in range(band):
        fresh = ~((keys[a, earlier] == keys[b, earlier]) & kept[a, earlier])
        a, b = a[fresh], b[fresh]
    alive = probable_pairs(values, values, a, b)
    a, b = a[alive], b[alive]
    if len(a):
        size = np.array([len(s) for s in sets])
        if low == high:
            common = shared_runs(sets + sets, len(sets))[a, b]
        else:
            common = shared_runs(sets, split)[a, b - split]
        linked = common >= THRESHOLD * (size[a] + size[b] - common) - 1e-6
        a, b = a[linked], b[linked]
    near = np.full(len(rows), -1)
    near[a], near[b] = b, a
    root = np.arange(len(rows))
    while len(a):
        best = np.minimum(root[a], root[b])
        if (root[a] == best).all() and (root[b] == best).all():
            break
        np.minimum.at(root, a, best)
        np.minimum.at(root, b, best)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node, "root": node[root], "near": node[near]})[near >= 0]


def deal(members: DataFrame) -> DataFrame:
    """``members`` with the block ``own``, and the blocks ``low`` and ``high`` that it is compared in.

    Each text has one block of its bucket; the bucket's representative ``rep`` is in all of them.
    """
    blocks, number = F.ceil(F.col("size") / BLOCK), F.xxhash64("node")
    own = F.when(number == F.col("rep"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(number, blocks)))
    return members.withColumn("own", F.explode(own)).select("node", "bucket", "band", "own", F.col("own").alias("low"), F.col("own").alias("high"), F.col("node").alias("label"))


def deal_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Like ``deal``, for those large buckets whose texts are not all of one group: (node, label) in ``labels``.

    The texts outside a bucket's largest group fill its first blocks, which are compared with all
    blocks; the blocks of the largest group are compared with those only.
    """
    large = members.where(F.col("size") > BLOCK).join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = large.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("label", "n").alias("_main"), F.max("n").alias("_most"), F.sum("n").alias("_all")).where("_most < _all")
    others, number = F.ceil((F.col("_all") - F.col("_most")) / BLOCK), F.xxhash64("node")
    blocks, is_main = others + F.ceil(F.col("_most") / BLOCK), F.col("label") == F.col("_main")
    own = F.when(is_main, others + F.pmod(number, blocks - others)).otherwise(F.pmod(number, others))
    met = F.sequence(F.lit(0).cast("long"), F.when(is_main, others).otherwise(blocks) - 1)
    return large.join(groups, "bucket").withColumns({"own": own, "_met": met}).withColumn("_other", F.explode("_met")).select(
        "node", "bucket", "band", "own", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"), "label")


def connect(edges: DataFrame) -> DataFrame:
    """(node, label) with one label per connected component of ``edges`` (node, root).

    Every node takes the smallest label around it, then the label of its label, until none changes.
    """
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    edges = materialise(both.distinct(), "edges")
    labels = materialise(edges.groupBy("node").agg(F.min("root").alias("_low")).select("node", F.least("node", "_low").alias("label")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "root"), "root").groupBy("node").agg(F.min("label").alias("_near"))
        closer = labels.join(near, "node").select("node", "label", F.least("label", "_near").alias("_next"))
        jump = labels.select(F.col("node").alias("_next"), F.col("label").alias("_far"))
        moved = materialise(closer.join(jump, "_next").select(
            "node", F.least("_next", "_far").alias("label"), (F.least("_next", "_far") != F.col("label")).alias("_moved")), "labels")
        labels = moved.select("node", "label")
        if not moved.where("_moved").limit(1).count():
            return labels


def fingerprint_of(runs: np.ndarray) -> bytes:
    return blake2b(runs.tobytes(), digest_size=16).digest()


def find_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", count: bool = True) -> DataFrame:
    """One row per row of ``docs``: key, class_id, text_id, near_id, n_links.

    - ``class_id``: the lowest key among all documents that hang together by links or equal shingles;
    - ``text_id``: the lowest key among the documents with the same shingles, which stands for their text;
    - ``near_id``: the ``text_id`` of a different text that this one is similar to, null if there is none;
    - ``n_links``: how many different texts this one is similar to; left out unless ``count``, as counting
      compares all pairs of a group.

    Words are what white space parts.  Null and empty texts have no shingles and count as copies of
    each other.  Repeated rows are copies and all return.  Rows without a key are compared like all
    others; a group that has no key at all has a null ``class_id``.  Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    frequent = frequent_runs(docs, text)

    @returns_memory
    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            nodes, bands, first, odd, sizes = [], [], [], [], []
            for runs in shingles(batch.iloc[:, 1]):
                nodes.append(fingerprint_of(runs))
                bands.append(buckets(minhash(runs)) if len(runs) else [])
                first.append((first_runs(runs, *frequent) >> np.uint64(16)).view(np.int64))  # 48 bits tell them apart well enough
                odd.append(parities(runs))
                sizes.append(len(runs))
            yield pd.DataFrame({key: batch.iloc[:, 0], "node": nodes, "buckets": bands, "first": first, "odd": odd, "n_runs": sizes})

    # keys pass Python as text, since a column with nulls would turn whole numbers into floats
    prints = docs.select(F.col(key).cast("string"), text).mapInPandas(fingerprint, f"`{key}` string, node binary, buckets array<long>, first array<long>, odd array<long>, n_runs long")
    prints = materialise(prints.withColumn(key, F.col(key).cast(kind)), "fingerprints")
    texts = materialise(prints.groupBy("node").agg(F.min(key).alias("text_id"), F.first("buckets").alias("buckets")), "texts")
    members = texts.select("node", "text_id", F.posexplode("buckets").alias("band", "bucket"))
    # most buckets hold one text only, so these go before anything but their number is moved
    repeated = materialise(members.groupBy("bucket").count().where("count > 1").select("bucket"), "repeated-buckets")
    members = materialise(mark_possible(members, "bucket", repeated, "bucket").where("_possible").drop("_possible"), "members")
    # buckets with the same texts, as two near copies share many, are needed once: in the lowest band
    shared = (
        members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("band").alias("band"), F.bit_xor(F.xxhash64("node")).alias("_all"), F.sum(F.hash("node")).alias("_sum"), F.min(F.xxhash64("node")).alias("rep"))
        .where("size > 1").groupBy("size", "_all", "_sum", "rep").agg(F.min_by("bucket", "band").alias("bucket"))
        .select("bucket", "size", "rep")
    )
    members = materialise(members.join(shared, "bucket"), "members")
    compared = F.when(F.col("size") <= BLOCK, F.expr("shiftleft(1, band)")).otherwise(0)  # buckets in which every pair meets
    wanted = materialise(members.groupBy("node", "text_id").agg(F.bit_or(compared).alias("kept")), "wanted")
    links = compare(deal(members), describe_texts(docs, wanted, key, text))
    labels = connect(links.select("node", "root"))
    apart = materialise(deal_groups(members, labels), "apart")
    if not apart.isEmpty():
        again = materialise(wanted.join(apart.select("node").distinct(), "node", "left_semi"), "wanted")
        links = links.unionByName(compare(apart, describe_texts(docs, again, key, text)))
        labels = connect(links.select("node", "root"))
    missed = materialise(missed_pairs(prints, labels), "missed-pairs")
    if not missed.isEmpty():
        nodes = missed.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        found = materialise(verify_pairs(missed, describe_texts(docs, plain(texts, nodes), key, text, hashed=False)), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            labels = connect(links.select("node", "root"))
    near = links.groupBy("node").agg(F.first("near").alias("near")).join(texts.select(F.col("node").alias("near"), F.col("text_id").alias("near_id")), "near")
    grouped = texts.select("node", "text_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    lowest = grouped.groupBy("label").agg(F.min("text_id").alias("class_id"))
    named = grouped.join(lowest, "label").join(near.select("node", "near_id"), "node", "left")
    columns = [key, "class_id", "text_id", "near_id"]
    if count:
        large = labels.join(labels.groupBy("label").agg(F.count("*").alias("_n")).where("_n > 2").select("label"), "label", "left_semi")
        counted = materialise(count_links(large, describe_texts(docs, plain(texts, large), key, text, hashed=False)), "link-counts")
        # in a group of two each text has the other one
        named = named.join(counted, "node", "left").withColumn("n_links", F.coalesce("n_links", F.col("near_id").isNotNull().cast("long")))
        columns.append("n_links")
    return prints.select(key, "node").join(named, "node").select(columns)


def plain(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``texts`` among ``nodes`` as ``describe_texts`` wants them, with no bucket that counts as compared."""
    return materialise(texts.join(nodes.select("node"), "node", "left_semi").select("node", "text_id", F.lit(0).alias("kept")), "wanted")


def compare(dealt: DataFrame, described: DataFrame) -> DataFrame:
    """The links (node, root, near) found in all blocks of all buckets."""
    return materialise(
        dealt.join(described, "node").groupBy("bucket", "low", "high").applyInPandas(link_block, "node binary, root binary, near binary"), "links")


def describe_texts(docs: DataFrame, wanted: DataFrame, key: str, text: str, hashed: bool = True) -> DataFrame:
    """(node, kept, minhash, runs) for each text ``wanted``, found in ``docs`` by its ``text_id``.

    Unless ``hashed``, ``minhash`` stays empty.
    """

    @returns_memory
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            sets = list(shingles(batch["_text"]))
            same = [fingerprint_of(s) == node for s, node in zip(sets, batch["node"])]
            yield batch[["node", "kept"]].assign(minhash=[minhash(s).tobytes() if hashed else b"" for s in sets], runs=[s.tobytes() for s in sets])[same]

    # a repeated key may stand for different texts, so the text must have the fingerprint as well
    candidates = mark_possible(docs.select(F.col(key).alias("text_id"), F.col(text).alias("_text")), "text_id", wanted, "text_id")
    found = candidates.where("_possible").select("text_id", "_text").join(wanted, "text_id").select("node", "kept", "_text")
    without_key = wanted.where("text_id is null").select("node", "kept")
    if not without_key.isEmpty():
        # no key leads to these texts, so the rows without one are searched for their fingerprints
        def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in portions(batches):
                yield batch.assign(node=[fingerprint_of(s) for s in shingles(batch["_text"])])

        named = docs.where(F.col(key).isNull()).select(F.col(text).alias("_text")).mapInPandas(name, "_text string, node binary")
        own = mark_possible(named, "node", without_key, "node").where("_possible").select("node", "_text").dropDuplicates(["node"])
        found = found.unionByName(own.join(without_key, "node"))
    return found.mapInPandas(describe, "node binary, kept int, minhash binary, runs binary").dropDuplicates(["node"])


def keep_one_per_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the lowest key.

    Rows with a repeated key and the same text become one row.  Rows without a key all stay.
    """
    groups = find_near_duplicates(docs, key=key, text=text, count=False)
    special = materialise(
        groups.groupBy(key).agg(F.max(F.col(key) == F.col("class_id")).alias("_first"), F.count("*").alias("_rows")).where("not _first or _rows > 1")
        .select(F.col(key).alias("_key"), "_first"), "repeated")
    # only documents that may go, or whose key repeats, are moved; the others stay where they are
    marked = mark_possible(docs, key, special, "_key")
    same = Window.partitionBy(key, F.xxhash64(text)).orderBy(key)
    tested = (
        marked.where("_possible").join(special, F.col(key) == F.col("_key"), "left").where("_first is null or _first")
        .withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    )
    return marked.where("not _possible").select(docs.columns).unionByName(tested.select(docs.columns))
