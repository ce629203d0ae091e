"""Ranked search, against scores worked out one by one on made-up texts."""

import math
import random
import re
from collections import Counter

from quarterline.llm.search import search, sketch, terms


def ranked(docs, items, best):
    """Every item scored against every document."""
    found = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: [x.translate(lower) for x in found.findall(t or "")]
    counts = {d: Counter(split(t)) for d, t in docs}
    size = sum(1 for c in counts.values() if c)
    total = sum(sum(c.values()) for c in counts.values())
    out = set()
    for item, text in items:
        scores = []
        for d, c in counts.items():
            norm = 100 - 25 + (25 * sum(c.values()) * size) // total
            score = 0
            for t in split(text):
                held = sum(1 for x in counts.values() if t in x)
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * held + 1)))
                score += weight * ((1000000000 * c[t]) // (1000 * c[t] + 12 * norm))
            if score > 0:
                scores.append((-score, d))
        out |= {(item, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:best], 1)}
    return out


def test_search_equals_scoring_every_document(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("aeinrstÉß") for _ in range(pick.randint(1, 3)))
    docs = [(k, " ".join(word() for _ in range(pick.randint(0, 80)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "Ae-RS_7  " * 2000), (303, docs[5][1]), (304, docs[5][1]), (305, "only here")]
    items = [(k, " ".join(word() for _ in range(12))) for k in range(8)]
    items += [(8, None), (9, "HERE here"), (10, "not-in-any-document-at-all 99999"), (11, docs[5][1])]
    table = spark.createDataFrame([(d, t, d) for d, t in docs] + [(None, "here", 0)], "doc_id bigint, text string, rank int").repartition(5)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items] + [(None, "here", 0)], "item_id bigint, text string, score int")
    for best in (3, 20):
        found = search(table, queries, best=best).collect()
        assert {tuple(r) for r in found} == ranked(docs, items, best)
        assert len(found) == len({(r.item_id, r["rank"]) for r in found})


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_repeated_ids_are_ranked_once(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a"), (2, "a b"), (3, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "b"), (1, "a")], "item_id bigint, text string")
    assert [r.doc_id for r in search(docs, items).orderBy("rank").collect()] == [1, 2]


def test_sketches_keep_the_largest_count():
    counts = Counter(terms("a a a b B c"))
    places, most = sketch(counts, {b"a": 5, b"b": 5, b"c": 1}.__getitem__)
    assert places.tolist() == [1, 5] and most.tolist() == [1, 3]
