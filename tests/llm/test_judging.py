"""Toxicity, licenses, urls, shards and fingerprints, on made-up rows and held-out labels."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from quarterline.llm import fingerprints, licenses, sharding, toxicity, url_filter
from tests.conftest import data_root


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = labels.where("doc_id % 4 = 0").select("doc_id", (F.col("toxic") != 0).alias("truth"))
    judged = toxicity.judged(docs, labels.where("doc_id % 4 <> 0")).join(held_out, "doc_id")
    counts = {(r.truth, r.rejected): r["count"] for r in judged.groupBy("truth", "rejected").count().collect()}
    right, wrong, missed = counts[True, True], counts.get((False, True), 0), counts.get((True, False), 0)
    assert right / (right + missed) > 0.85
    assert right / (right + wrong) > 0.95


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text", 0.5), (2, None, 0.5), (2, "", 0.5), (None, "x", 0.5)],
                                 "doc_id bigint, text string, toxic double")
    for rows in ([], [(1, None, None)], [(1, 1, 0)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
        assert [r.rejected for r in toxicity.judged(docs, labels).collect()] == [False] * 4
        assert toxicity.without_toxic(docs, labels).count() == 4


def test_license_phrases_and_edited_notices(spark):
    mit = licenses.NOTICES[-2].text
    rows = [(1, "CC-BY cc by, All  rights\nreserved"), (2, mit.replace("copy of this", "copy of all this")), (3, None), (4, ""),
            (5, "of the software and the license to the work"), (None, "GENERAL PUBLIC LICENSE"), (6, "ccé by all rights")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n_words int")
    found = {r.doc_id: r[1:] for r in licenses.scan(docs).collect()}
    assert found[1] == (7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert found[2][1] == 0 and found[2][5] == "mit" and found[2][6] > 0.9
    assert found[3] == found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][5] == "" and found[6][:2] == (4, 0)
    assert found[None][:6] == (3, 1, 0, 0, "gpl", "gpl")
    assert licenses.scan(docs.limit(0)).collect() == []


@pytest.mark.parametrize("url, expected", [
    ("https://A.Example.NET/en/1?x#y", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://b.net/x", ("b.net", "/x", "net/", "block")),
    ("http://b.net", ("b.net", "", None, "allow")),
    ("http://notexample.com/de/1", ("notexample.com", "/de/1", None, "allow")),
    ("example.net/en/", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
    ("x://org/fr/?://net/", ("org", "/fr/", "org/fr/", "allow")),
])
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "x")], "page_id bigint, url string, host string")
    labels = spark.createDataFrame([], "page_id bigint, bad boolean")
    row = url_filter.judge(pages, labels).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected


def test_url_templates_learn_bad_branches(spark):
    urls = [(k, f"http://h.example.org/{'pills' if k % 3 == 0 else 'news'}/{k}") for k in range(600)]
    pages = spark.createDataFrame(urls, "page_id bigint, url string")
    labels = spark.createDataFrame([(k, k % 3 == 0) for k in range(0, 300)], "page_id bigint, bad boolean")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, labels).collect()}
    assert verdicts == {k: "block" if k % 3 == 0 else "allow" for k in range(600)}


def test_url_templates_learn_which_segments_vary(spark):
    # Made-up user names without digits; every user's ads are bad.
    pick = random.Random(8)
    users = ["".join(pick.choice("abcdefgh") for _ in range(8)) for _ in range(200)]
    urls = [f"http://h.example.org/{u}/{part}" for u in users for part in ("ads", "posts")] + ["http://h.example.org/about"] * 30
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(k, urls[k].endswith("ads")) for k in range(0, 100)], "page_id bigint, bad boolean")
    found = {r.path: (r.template, r.verdict) for r in url_filter.judge(pages, labels).collect()}
    assert found.pop("/about")[0] == "/about"
    assert set(found.values()) == {("/*/ads", "block"), ("/*/posts", "allow")}


def test_shards_follow_weights_and_grow_into_the_new_one_only(spark):
    tree = [leaf._replace(weight=3.0 if leaf.shard == 2 else 1.0) for leaf in sharding.even_tree(16)]
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("slot"))
    rows = sharding.placed(ids, tree).withColumn("grown", sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree)))
    counts = {}
    for r in rows.collect():
        counts.setdefault(r.shard, []).append(r.slot)
        assert r.grown in (r.shard, 16) and r["size"] == 3
    assert all(sorted(slots) == list(range(len(slots))) for slots in counts.values())
    assert abs(len(counts[2]) / 20_000 - 3 / 18) < 0.015
    odd = spark.createDataFrame([(None, None), (1, "a"), (1, "a"), (2, "")], "doc_id bigint, text string")
    assert sorted(r["size"] for r in sharding.placed(odd, tree).collect()) == [1, 1, 2, 2]
    assert sharding.placed(odd.limit(0), tree).collect() == []


def test_fingerprints_equal_a_plain_comparison(spark):
    texts = [None, "", "one\ntwo\nthree", "one\ntwo\nfour", "line\n" * 500, "\n".join(map(str, range(900))), "é🙂" * 1000, "one\ntwo\nthree"]
    rows = [(k % 5 or None, a, b, a, "x") for k, (a, b) in enumerate([(a, b) for a in texts for b in texts])]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, draft string, final string, own string")
    found = fingerprints.compare_versions(docs, {"draft": "draft", "final": "final"}, keep=["text", "draft"]).collect()
    lines = lambda t: set(re.findall(r"[^\n]{1,200}", t or ""))
    alike = lambda a, b: len(lines(a) & lines(b)) / len(lines(a) | lines(b)) if lines(a) | lines(b) else 1.0
    assert len(found) == len(rows)
    for r in found:
        assert r.near_draft == pytest.approx(alike(r.text, r.draft)) and r.near_final == 1
        assert r.fingerprint == r.final_fingerprint
        assert (r.fingerprint == r.draft_fingerprint) == (lines(r.text) == lines(r.draft))
    assert fingerprints.compare_versions(docs.limit(0), {"draft": "draft"}).collect() == []
