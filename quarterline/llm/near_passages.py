"""Passages that an earlier document holds too, but for a changed word.

1. Several min-hashes of every run of words, each a band of its own, join the
   documents that may hold near-equal runs.  Neighbouring runs mostly share
   theirs, so a document has few.
2. The documents that share a min-hash are compared: all pairs of a small group,
   and each document of a large one with the first.  Two runs are near-equal if the Jaccard similarity of their shingles is high
   enough and both begin and end with words that the other text has too.
3. Where a document is not near the first of a large group, it may still be near
   another.  So it is grouped anew, by a min-hash close by that the first one lacks, until no
   large group is left.  Each new group is a part of the old one without its first
   document.
4. Linked passages form connected components.  Each passage is also compared
   with the first of its component, which is the one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.llm.components import components
from quarterline.llm.tables import written
from quarterline.llm.words import FACTOR, mixed, shingles, word_hashes

SIMILARITY = 0.8
BANDS = 3
SMALL_GROUP = 16
SEEDS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
ROWS_AT_ONCE = 256


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    out, reach = values, 1
    while reach * 2 <= width:
        out, reach = np.minimum(out[:-reach], out[reach:]), reach * 2
    return np.minimum(out[:len(out) - (width - reach)], out[width - reach:])


def band_keys(found: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The min-hashes of all runs of `size` words, and the word where each one stands."""
    words = max(1, size // 6)
    grams, width = shingles(found, words), size - words + 1
    if len(grams) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys, places = [], []
    for seed in SEEDS:
        ranks = mixed(grams * seed)
        least = least_in_windows(ranks, width)
        # A minimum stays the same from run to run until it changes.
        least = np.unique(least[np.concatenate([[True], least[1:] != least[:-1]])])
        order = np.argsort(ranks, kind="stable")
        keys.append(least)
        places.append(order[np.searchsorted(ranks, least, sorter=order)])
    return np.concatenate(keys).view(np.int64), np.concatenate(places)


def near_runs(later: np.ndarray, earlier: np.ndarray, size: int, least: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Where near-equal runs of `size` words start in the one text and in the other.

    The texts come as hashes of their words.  Shingles are looked up at their
    first place in the earlier text; each distance that many of them have in
    common is a way to lay the texts side by side.
    """
    words = max(1, size // 10)
    b, a, width = shingles(later, words), shingles(earlier, words), size - words + 1
    starts, spots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if min(len(a), len(b)) >= width:
        missing = int(width * (1 - least) / (1 + least) + 1e-9)
        order = np.argsort(a, kind="stable")
        at = order[np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)]
        met = np.flatnonzero(a[at] == b)
        shifts, votes = np.unique(at[met] - met, return_counts=True)
        for shift in shifts[votes >= width // 4].tolist():
            first = max(0, -shift)
            n = min(len(b), len(a) - shift) - first
            if n < width:
                continue
            x, y = b[first:first + n], a[first + shift:first + shift + n]
            where = np.full(n, -1)  # the nearest place in y of every shingle of x
            for off in sorted(range(-missing, missing + 1), key=abs):
                low, high = max(0, -off), n - max(0, off)
                same = low + np.flatnonzero((x[low:high] == y[low + off:high + off]) & (where[low:high] < 0))
                where[same] = same + off
            held = np.zeros(n, bool)
            held[where[where >= 0]] = True
            run = np.flatnonzero((where[:n - width + 1] == np.arange(n - width + 1)) & (where[width - 1:] >= 0) & held[width - 1:])
            inside = np.lib.stride_tricks.sliding_window_view(where, width)[run] - run[:, None]
            run = run[((inside >= 0) & (inside < width)).sum(axis=1) >= width - missing]
            starts.append(first + run)
            spots.append(first + shift + run)
    return np.concatenate(starts), np.concatenate(spots)


def _spans(starts: np.ndarray, spots: np.ndarray, size: int) -> list[tuple[int, int, int, int]]:
    """First and last word, in both texts, of the passages that overlapping runs make up."""
    if not len(starts):
        return []
    edges = np.flatnonzero((np.diff(starts) > size) | (np.diff(starts) < 0)) + 1
    return [(int(s[0]), int(s[-1]) + size - 1, int(t.min()), int(t.max()) + size - 1)
            for s, t in zip(np.split(starts, edges), np.split(spots, edges))]


def _compared(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The near-equal runs of each pair `b`, `a`, and new keys where they are not near.

    `keys` lists what the pair has in common: the key of the group and the
    min-hash, `root`, that it grew from.
    """
    def regrouped(keys, found, other, starts):
        own, places = band_keys(found, size)
        new = ~np.isin(own, band_keys(other, size)[0])
        for k in keys:
            for place in places[own == k["root"]][:1]:
                if not ((starts <= place) & (place < starts + size)).any():
                    close = own[new & (np.abs(places - place) < size)].view(np.uint64)
                    for key in mixed(close + np.array([k["key"]]).view(np.uint64) * FACTOR).view(np.int64).tolist():
                        yield {"key": key, "root": k["root"]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                starts, spans, others = [], [], []
                for keys, later, earlier in zip(*(c.to_pylist() for c in some.columns[2:])):
                    found, other = word_hashes(later), word_hashes(earlier)
                    at, spots = near_runs(found, other, size)
                    starts.append(at)
                    spans.append([dict(zip(("b_from", "b_to", "a_from", "a_to"), s)) for s in _spans(at, spots, size)])
                    others.append(list(regrouped(keys, found, other, at)) if keys else [])
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:2], pa.array(starts, pa.list_(pa.int32())),
                     pa.array(spans, pa.list_(pa.struct([(n, pa.int32()) for n in ("b_from", "b_to", "a_from", "a_to")]))),
                     pa.array(others, pa.list_(pa.struct([("key", pa.int64()), ("root", pa.int64())])))],
                    ["b", "a", "starts", "spans", "others"])

    text = docs.select("id", "text")
    with_b = pairs.join(text.withColumnsRenamed({"id": "b", "text": "b_text"}), "b")
    return with_b.join(text.withColumnsRenamed({"id": "a", "text": "a_text"}), "a").select("b", "a", "keys", "b_text", "a_text").mapInArrow(
        run, "b bigint, a bigint, starts array<int>, spans array<struct<b_from:int,b_to:int,a_from:int,a_to:int>>, "
             "others array<struct<key:bigint,root:bigint>>")


def _first_of_components(links: DataFrame) -> DataFrame:
    """Pairs `b`, `a` of a document and the one that holds the first passage of a component.

    Linked stretches of a document that overlap are one passage.
    """
    spans = links.select("b", "a", F.explode("spans").alias("s")).select("b", "a", "s.*")
    ends = spans.select(F.col("b").alias("id"), F.col("b_from").alias("from"), F.col("b_to").alias("to")).union(
        spans.select("a", "a_from", "a_to")).groupBy("id", "from").agg(F.max("to").alias("to"))
    in_order = Window.partitionBy("id").orderBy("from")
    opens = F.coalesce(F.col("from") > F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    passages = ends.withColumn("opens", opens).withColumn("passage", F.struct("id", F.sum(F.col("opens").cast("int")).over(in_order).alias("nth")))
    passages = written(passages.select("id", "from", "passage"), "passages")
    of_b, of_a = (passages.select(F.col("id").alias(x), F.col("from").alias(f"{x}_from"), F.col("passage").alias(f"{x}_passage")) for x in "ba")
    found = components(spans.join(of_b, ["b", "b_from"]).join(of_a, ["a", "a_from"]), "a_passage", "b_passage")
    return found.select(F.col("node.id").alias("b"), F.col("component.id").alias("a")).where("a < b").distinct()


def near_equal_runs(keys: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Where documents hold runs of `size` words that are near-equal to an earlier document's.

    `keys` has a row for every `id` and `key` (see band_keys), `docs` the texts.
    Returns `id` and `starts`, with several rows for some ids.
    """
    members = keys.select("key", "id", F.col("key").alias("root"))
    links = done = texts = None
    while True:
        # Written first, so that the join reads two tables and a very common key can be split among tasks.
        groups = written(members.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
                         .where("first < last").select("key", "first", "n"), "groups")
        shared = written(members.join(groups, "key"), "shared-keys")
        small, large = shared.where(F.col("n") <= SMALL_GROUP), shared.where((F.col("n") > SMALL_GROUP) & (F.col("id") > F.col("first")))
        pairs = small.select("key", F.col("id").alias("b")).join(small.select("key", F.col("id").alias("a")), "key").where("a < b").select(
            "b", "a", F.lit(None).cast("struct<key:bigint,root:bigint>").alias("of")).union(
            large.select("id", "first", F.struct("key", "root")))
        pairs = pairs.groupBy("b", "a").agg(F.collect_set("of").alias("keys"))
        if done:  # whole texts are compared, so a pair comes again only to be grouped anew
            pairs = pairs.join(done.withColumn("known", F.lit(True)), ["b", "a"], "left").where("known IS NULL OR size(keys) > 0").drop("known")
        pairs = written(pairs, "pairs")
        if pairs.isEmpty():
            break
        if texts is None:
            texts = written(docs.select("id", "text").join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id"), "paired-texts")
        compared = written(_compared(pairs, texts, size), "compared-pairs")
        near = compared.where(F.size("starts") > 0).select("b", "a", "starts", "spans")
        links = links.union(near) if links else near
        done = (done.union(pairs.select("b", "a")) if done else pairs.select("b", "a")).distinct()
        members = compared.select(F.col("b").alias("id"), F.explode("others").alias("o")).select("o.key", "id", "o.root").distinct()
    if links is None:
        return docs.select("id", F.array().cast("array<int>").alias("starts")).limit(0)
    firsts = _first_of_components(links).join(links.select("b", "a"), ["b", "a"], "left_anti")
    firsts = written(firsts.select("b", "a", F.array().cast("array<struct<key:bigint,root:bigint>>").alias("keys")), "first-passages")
    return links.select(F.col("b").alias("id"), "starts").union(_compared(firsts, texts, size).select("b", "starts"))
