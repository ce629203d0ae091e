"""Exact deduplication, against grouping made-up texts one by one."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from quarterline.llm.exact_copies import directory, exact_copies


def grouped(rows):
    """Copies found by comparing normalised texts."""
    rows = {(d, re.sub("[\x20\x09-\x0D]+", " ", t or "")) for d, t in rows if d is not None}
    out = set()
    for d, text in rows:
        same = [x for x, other in rows if other == text]
        out.add((d, min(same), len(same), d == min(same), hashlib.sha256(text.encode()).hexdigest()))
    return out


def made_up_rows():
    pick = random.Random(7)
    texts = ["".join(pick.choice("ab \n\t ä") for _ in range(pick.randint(0, 5))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(400 + k, "one very common text") for k in range(300)]
    return rows + [(900, None), (901, ""), (902, " "), (903, "x" * 300_000), (904, "x" * 300_000), (905, "x " * 300_000),
                   (906, "twice"), (906, "twice"), (907, "two texts"), (907, "of one id"), (None, "twice")]


def test_copies_equal_grouping_by_text(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1, "k") for d, t in rows], "doc_id bigint, text string, bytes int, key string").repartition(6)
    for settings in ({}, {"key_bits": 3}, {"bucket_bytes": 40}, {"key_bits": 6, "bucket_bytes": 1}):
        found = exact_copies(docs, **settings).collect()
        assert len(found) == len(grouped(rows))
        assert {tuple(r) for r in found} == grouped(rows)


def test_overfull_buckets_are_split(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"), F.lit(10).cast("bigint").alias("bytes"))
    placed = directory(keys, 400)
    assert placed.select("key").distinct().count() == placed.count() == 3000
    sizes = placed.groupBy("bucket").count().collect()
    assert max(r["count"] for r in sizes) <= 40
    # No bucket lies inside another: every key has one place in the directory.
    names = {format(r.bucket, "b")[1:] for r in sizes}
    assert not any(n[:k] in names for n in names for k in range(len(n)))


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
