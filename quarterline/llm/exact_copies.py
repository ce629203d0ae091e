"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are the same after each run of white space is
replaced by one space.  A 64-bit hash of that form is the text's key.  A key
that one row holds needs nothing more.  Texts of the other keys are compared
byte for byte, in buckets that an extendible-hash directory lays out: a bucket
is all keys that start with the same bits, and one that holds too many bytes is
split by its next bit, which doubles the directory there.  So a bucket is a
range of keys that fits into a task, whatever the texts are like.

The task that owns a bucket chains the different texts of a key and compares
every text with those in its chain.  Copies are dropped as they are read, before
they travel to the owner, so a text may hold any share of all rows.

The directory and the chains are tables on shared files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.tables import written

BUCKET_BYTES = 16 << 20
DEEPEST = 62
CHAINED = "key bigint, digest string, keep_id bigint"


def normalised(text: Column | str) -> Column:
    """The text with one space for every run of ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bucket_of(key: Column, depth: int) -> Column:
    """The first `depth` bits of a key, behind a 1 that tells the depth."""
    return F.shiftrightunsigned(key, 64 - depth).bitwiseOR(F.lit(1 << depth)) if depth else F.lit(1).cast("bigint")


def directory(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The bucket of every key, such that none holds more than `bucket_bytes`.

    `keys` has `key` and the `bytes` of its text.  It starts with the depth at
    which average buckets fit; only keys of overfull buckets go on to the next
    depth.  A single key is never split.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth, placed = max(0, -(-total // bucket_bytes) - 1).bit_length(), None
    while True:
        rest = keys.withColumn("bucket", bucket_of(F.col("key"), depth))
        load = rest.groupBy("bucket").agg(((F.sum("bytes") > bucket_bytes) & (F.count("*") > 1)).alias("overfull"))
        level = written(rest.join(load, "bucket"), "directory")
        keys = level.where("overfull").select("key", "bytes")
        if depth == DEEPEST or keys.isEmpty():
            level = level.select("key", "bucket")
            return placed.union(level) if placed else level
        level = level.where("NOT overfull").select("key", "bucket")
        placed, depth = placed.union(level) if placed else level, depth + 1


def _without_copies(texts: DataFrame) -> DataFrame:
    """Each different text of a batch once, with its smallest id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least: dict[tuple, int] = {}
            for id_, *entry in zip(*(c.to_pylist() for c in batch.columns)):
                entry = tuple(entry)
                least[entry] = min(id_, least.get(entry, id_))
            if least:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least.values(), pa.int64()), *(pa.array(c, f.type) for c, f in zip(zip(*least), list(batch.schema)[1:]))],
                    batch.schema.names)

    return texts.mapInArrow(run, texts.schema)


def _chained(entries: DataFrame) -> DataFrame:
    """The different texts of every key, each with its smallest id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain = None, {}

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([key] * len(chain), pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in chain]),
                 pa.array(chain.values(), pa.int64())], ["key", "digest", "keep_id"])

        for batch in batches:
            for id_, k, text in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    if chain:
                        yield closed()
                    key, chain = k, {}
                # Finding a text in its chain compares the bytes.
                chain[text] = min(id_, chain.get(text, id_))
        if chain:
            yield closed()

    return entries.repartition("bucket").sortWithinPartitions("bucket", "key").select("id", "key", "text").mapInArrow(run, CHAINED)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES,
                 key_bits: int = 64) -> DataFrame:
    """For every document, the one that stays of all with an equal text.

    Returns the id, `keep_id` (the smallest id of the group), `group_size`,
    `kept` (whether this document stays) and `text_sha256`, the hash of the text
    with single spaces.

    Null texts count as empty and are equal to each other.  Rows with a null id
    are left out, and rows that repeat both id and text count once.  If an id
    stands beside several texts, each is a document of its own.  Other columns
    are ignored.  `key_bits` shortens the keys, which makes chains longer but
    changes no result.
    """
    text = F.col("text")
    key = F.shiftleft(F.xxhash64(text), 64 - key_bits)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), normalised(F.col(text_col)).alias("text")).where("id is not null")
    rows = written(texts.select("id", key.alias("key"), F.sha2(text.cast("binary"), 256).alias("digest"), F.octet_length(text).alias("bytes"))
                   .distinct(), "text-keys")
    shared = rows.groupBy("key").agg(F.count("*").alias("rows"), F.max("bytes").cast("bigint").alias("bytes")).where("rows > 1")
    buckets = written(directory(written(shared.select("key", "bytes"), "shared-keys"), bucket_bytes), "buckets")
    entries = texts.withColumn("key", key).join(buckets, "key").select("id", "key", "bucket", text.cast("binary").alias("text"))
    chains = written(_chained(_without_copies(entries)), "chains")
    classes = written(rows.join(chains, ["key", "digest"], "left").select("id", "digest", F.coalesce("keep_id", "id").alias("keep_id")), "copies")
    sizes = written(classes.groupBy("digest").agg(F.count("*").alias("group_size")).where("group_size > 1"), "copy-counts")
    return classes.join(sizes, "digest", "left").select(
        F.col("id").alias(id_col), "keep_id", F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (F.col("id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
