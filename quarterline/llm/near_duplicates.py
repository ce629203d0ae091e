"""Near-duplicate documents by order-aware min-hashing.

Every text is a sequence of five-word shingles, each labelled with how often
it has occurred before.  For each of several hash functions, the two labelled
shingles with the smallest hashes are taken in the order in which they stand
in the text.  Two texts share such a pair about as often as they share both
shingles in the same order, so texts that differ by a few edits nearly always
share some, while texts with the same words in another order do not.

Edits spread over a text leave few shingles whole, and both of a pair seldom.
So the smallest shingles by one more hash count as keys too, each by itself.

Texts that share a key form a group of candidates.  All are paired with the
shortest text of the group, its leader.  A pair is worth a look if the lengths
are close enough and the two sketches have more than one key in common; then the
texts are compared once, by an alignment of their words within a diagonal band.

The texts that are not near their leader may still be near each other, as where
many documents share boilerplate.  So they are grouped anew, by a key that their
leader does not have, and each new group gets its own leader, until no group is
left.  A text has one new key for each leader, so every round is smaller than the
one before.  Near duplicates are the connected components of the pairs that align
well enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.components import components
from quarterline.llm.tables import written
from quarterline.llm.words import FACTOR, mixed, shingles, word_hashes, words

SHINGLE_WORDS = 5
SKETCHES = 12
SINGLES = 24
# Two texts whose sketches share a single key are not compared, unless one is so
# short that its sketch has few keys to share.
COMMON_KEYS = 2
SHORT = 50
SIMILARITY = 0.8
ROWS_AT_ONCE = 256
SEEDS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Make each repeat of a shingle differ from the ones before it."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    repeats = ranked[1:] == ranked[:-1]
    if not repeats.any():
        return hashes
    place = np.arange(len(ranked))
    first = np.concatenate([[True], ~repeats])
    nth = place - np.maximum.accumulate(np.where(first, place, 0))
    out = np.empty_like(hashes)
    out[order] = np.where(nth > 0, mixed(ranked + nth.astype(np.uint64) * FACTOR), ranked)
    return out


def text_shingles(text: str | None) -> np.ndarray:
    """The labelled shingles; a text of fewer than five words is one shingle."""
    found = word_hashes(text)
    if not len(found):
        return np.empty(0, np.uint64)
    return labelled(shingles(found, min(SHINGLE_WORDS, len(found))))


def order_sketch(grams: np.ndarray, count: int = SKETCHES) -> np.ndarray:
    """`count` hashes of ordered pairs of minimal shingles; none without shingles."""
    if not len(grams):
        return np.empty(0, np.int64)
    picked = np.empty((2, count), np.int64)
    for k in range(count):
        ranks = grams * SEEDS[k]
        ranks ^= ranks >> np.uint64(29)
        i = j = int(ranks.argmin())
        if len(ranks) > 1:
            ranks[i] = np.uint64(0xFFFFFFFFFFFFFFFF)
            j = int(ranks.argmin())
        picked[:, k] = min(i, j), max(i, j)
    first, second = grams[picked]
    return mixed(first * FACTOR + second + np.arange(count, dtype=np.uint64)).view(np.int64)


def group_keys(grams: np.ndarray, count: int = SKETCHES) -> np.ndarray:
    """The order-aware sketch and the smallest shingles."""
    return np.concatenate([order_sketch(grams, count), np.sort(grams)[:SINGLES].view(np.int64)])


def aligned_share(left: str, right: str, least: float) -> float:
    """Words that a banded alignment matches, over the words of the longer text.

    The band is as wide as the edits that `least` allows, so every pair that
    reaches it is measured exactly.  The columns of the alignment table are
    bits of one integer, and each word of the other text updates them at once.
    """
    a, b = words(left), words(right)
    longer = max(len(a), len(b))
    if not longer:
        return 1.0
    if min(len(a), len(b)) < least * longer:
        return 0.0
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return (start + end) / longer
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    reach = int((1 - least) * longer) + 1
    full = (1 << len(a)) - 1
    band = (1 << 2 * reach + 1) - 1
    open_places = full  # a zero bit marks a step in the best alignment so far
    for j, word in enumerate(b):
        found = places.get(word, 0)
        if found:
            found &= band << j - reach if j >= reach else band >> reach - j
            met = open_places & found
            open_places = (open_places + met | open_places - met) & full
    return (start + end + len(a) - open_places.bit_count()) / longer


def _sketched(docs: DataFrame, count: int) -> DataFrame:
    """A row per text: its id, digest, number of words and keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                grams = [text_shingles(t) for t in some.column(2).to_pylist()]
                sizes = [len(g) + SHINGLE_WORDS - 1 if len(g) else 0 for g in grams]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(sizes, pa.int32()),
                     pa.array([group_keys(g, count) for g in grams], pa.list_(pa.int64()))], ["id", "digest", "size", "keys"])

    return docs.select("id", F.md5("text").alias("digest"), "text").mapInArrow(
        run, "id bigint, digest string, size int, keys array<bigint>")


def _aligned(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs `a`, `b` whose texts align."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [aligned_share(x.as_py(), y.as_py(), least) >= least for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(near, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    text = docs.select("id", "text")
    with_a = pairs.join(text.withColumnsRenamed({"id": "a", "text": "a_text"}), "a")
    return with_a.join(text.withColumnsRenamed({"id": "b", "text": "b_text"}), "b").select("a", "b", "a_text", "b_text").mapInArrow(
        run, "a bigint, b bigint")


def _links(docs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs `a`, `b` that align, among texts that share a key.

    `texts` has `id`, `size` and `keys`.  Leaders grow from round to round, by
    size and id, so the rounds end.
    """
    members = texts.select(F.explode("keys").alias("key"), "id", "size")
    of_a, of_b = (texts.select(F.col("id").alias(x), F.col("size").alias(f"{x}_size"), F.col("keys").alias(f"{x}_keys")) for x in "ab")
    short, long = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    common = F.size(F.array_intersect("a_keys", "b_keys"))
    # One key that a text has and its leader has not, the same for texts alike.
    other = F.array_min(F.transform(F.array_except("a_keys", "b_keys"), lambda k: F.xxhash64(k, "b")))
    links = done = None
    while True:
        # Written first, so that the join reads two tables and a very common key
        # can be split among tasks.
        place = F.struct("size", "id")
        leaders = written(members.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select(
            "key", F.col("first.id").alias("b")), "leaders")
        pairs = members.join(leaders, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
        pairs = written(pairs.join(done, ["a", "b"], "left_anti") if done else pairs, "pairs")
        if pairs.isEmpty():
            return links if links else pairs
        done = done.union(pairs) if done else pairs
        judged = written(pairs.join(of_a, "a").join(of_b, "b").select(
            "a", "b", F.col("a_size").alias("size"), F.xxhash64("b", F.coalesce(other, F.lit(0))).alias("key"),
            ((short >= least * long) & ((common >= COMMON_KEYS) | (short < SHORT))).alias("likely")), "judged-pairs")
        near = written(_aligned(judged.where("likely").select("a", "b"), docs, least), "near-pairs")
        links = links.union(near) if links else near
        members = judged.join(near, ["a", "b"], "left_anti").select("key", F.col("a").alias("id"), "size")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY,
                    sketches: int = SKETCHES) -> DataFrame:
    """The near-duplicate class of every document.

    Returns one row per id: the id, `class_id` (the smallest id in the class)
    and `copies` (documents in the class).  A document without near duplicates
    is a class of its own.

    Exact copies are met by a digest of their text and compared once.  Null
    texts are unknown and match nothing; empty texts are copies of each other.
    Rows with a null id are left out, and repeated rows of an id count once.
    Columns besides the two named are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketched = written(_sketched(docs.where("text is not null"), sketches), "sketches")
    # Written first as well: one text may have very many copies.
    first = written(sketched.groupBy("digest").agg(F.min("id").alias("node")), "texts")
    texts = written(sketched.join(first.select(F.col("node").alias("id"), "digest"), ["id", "digest"]).dropDuplicates(["id"]), "text-sketches")
    found = components(_links(docs, texts, least))
    classes = sketched.select("id", "digest").join(first, "digest").join(found, "node", "left").select(
        "id", F.coalesce("component", "node").alias("class_id"))
    classes = written(classes.union(docs.where("text is null").select("id", "id")).groupBy("id").agg(
        F.min("class_id").alias("class_id")), "classes")
    sizes = written(classes.groupBy("class_id").agg(F.count("*").alias("copies")), "class-sizes")
    return classes.join(sizes, "class_id").select(F.col("id").alias(id_col), "class_id", "copies")
