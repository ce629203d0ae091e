"""Ranked lexical search of all documents for a set of queries.

A document's score for a query sums, over the query's terms, the weight of the
term (rarer terms weigh more) times its impact, which grows with the term's
count in the document and shrinks with the document's length.

Every document is folded into a sketch: each term hashes to one of 65,536
coordinates, and a coordinate keeps the largest count of its terms.  As impacts
grow with counts, that is the largest impact too, so a query's terms looked up
in the sketch give a score that no document exceeds.  The documents with the
highest bounds are scored first.  Their scores set a threshold for each query,
and only documents whose bound reaches it are read and scored again, in
descending order of their bounds, until no bound reaches the scores found.  The
result is exact: bounds only save work.

Queries are taken in blocks, so what travels to the tasks has a fixed bound.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.llm.tables import written

BEST = 20
QUERIES_AT_ONCE = 256
COORDINATES = 1 << 16
HELD_TERMS = 200_000
ROWS_AT_ONCE = 512
# Letters and digits of ASCII, A-Z as a-z; every byte of other characters stays.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Bounds are sums in single precision; this is more than their rounding error.
ROUNDING = 1.0001


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for a null text."""
    return (text or "").encode("utf-8").translate(TERM_BYTES).split()


def sketch(counts: Counter, hashed=xxhash.xxh3_64_intdigest) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates of a document's terms and the largest count in each."""
    places = (np.fromiter(map(hashed, counts), np.uint64, len(counts)) % np.uint64(COORDINATES)).astype(np.uint16)
    most = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), 65535).astype(np.uint16)
    order = np.lexsort((most, places))
    places, most = places[order], most[order]
    last = np.append(places[1:] != places[:-1], True)[:len(places)]
    return places[last], most[last]


def _indexed(docs: DataFrame) -> DataFrame:
    """A row per document with its length and sketch, and rows that count the
    documents holding a term, added up as far as a task's memory goes."""
    names = ["id", "length", "places", "most", "term", "holders"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]

    def holding(holders: Counter) -> pa.RecordBatch:
        none = [pa.nulls(len(holders), k) for k in kinds[:4]]
        return pa.RecordBatch.from_arrays([*none, pa.array(holders.keys(), kinds[4]), pa.array(holders.values(), kinds[5])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders: Counter = Counter()
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                rows = []
                for text in some.column(1):
                    counts = Counter(terms(text.as_py()))
                    holders.update(counts.keys())
                    rows.append((counts.total(), *(a.tobytes() for a in sketch(counts))))
                    if len(holders) > HELD_TERMS:
                        yield holding(holders)
                        holders = Counter()
                sizes, places, most = zip(*rows)
                none = [pa.nulls(len(rows), k) for k in kinds[4:]]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *(pa.array(x, k) for x, k in zip((sizes, places, most), kinds[1:4])), *none], names)
        if holders:
            yield holding(holders)

    return docs.mapInArrow(run, "id bigint, length bigint, places binary, most binary, term binary, holders bigint")


@dataclass
class Block:
    """Some queries, each with the weights of its terms, and the corpus's size."""

    ids: list[int]
    weights: list[dict[bytes, int]]
    documents: int
    all_terms: int

    def norm(self, length):
        """How much a document's length lowers its impacts."""
        return 75 + 25 * length * self.documents // self.all_terms

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """For each coordinate its row in a table of weights by query; row 0 is empty."""
        row_of, rows = np.zeros(COORDINATES, np.int64), [np.zeros(len(self.ids), np.float32)]
        for k, weights in enumerate(self.weights):
            for term, weight in weights.items():
                place = xxhash.xxh3_64_intdigest(term) % COORDINATES
                if not row_of[place]:
                    row_of[place] = len(rows)
                    rows.append(np.zeros(len(self.ids), np.float32))
                rows[row_of[place]][k] += weight
        return row_of, np.stack(rows)

    def bounds(self, batch: pa.RecordBatch, row_of: np.ndarray, table: np.ndarray) -> np.ndarray:
        """No query scores a document of the batch higher than this."""
        norms = self.norm(batch.column(1).to_numpy())
        found = np.empty((batch.num_rows, len(self.ids)), np.float32)
        for i, (places, most) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            rows = row_of[np.frombuffer(places, np.uint16)]
            used = rows > 0
            count = np.frombuffer(most, np.uint16)[used].astype(np.float32)
            count[count == 65535] = np.inf  # counts beyond are not kept
            found[i] = (1e6 / (1 + np.float32(0.012 * norms[i]) / count)) @ table[rows[used]]
        return found * np.float32(ROUNDING)

    def score(self, k: int, counts: Counter, norm: int) -> int:
        """The exact score of a document for query `k`."""
        return sum(w * (1_000_000_000 * n // (1000 * n + 12 * norm)) for t, w in self.weights[k].items() if (n := counts.get(t)))


def _highest_bounds(sketches: DataFrame, block: Block, best: int) -> DataFrame:
    """Per query, at least the `best` documents with the highest bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of, table = block.lookup()
        ids, tops = np.empty((0, len(block.ids)), np.int64), np.empty((0, len(block.ids)), np.float32)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                found = np.concatenate([tops, block.bounds(some, row_of, table)])
                of = np.concatenate([ids, np.repeat(some.column(0).to_numpy()[:, None], len(block.ids), 1)])
                order = np.argsort(-found, axis=0, kind="stable")[:best]
                ids, tops = np.take_along_axis(of, order, 0), np.take_along_axis(found, order, 0)
        query, _ = np.meshgrid(np.arange(len(block.ids)), np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.ravel(), pa.int32()), pa.array(ids.ravel()), pa.array(tops.ravel().astype(np.float64))], ["query", "id", "bound"])

    found = sketches.mapInArrow(run, "query int, id bigint, bound double").where("bound > 0").distinct()
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= best).groupBy("id").agg(
        F.collect_list("query").alias("queries"), F.collect_list("bound").alias("bounds"))


def _reaching(sketches: DataFrame, block: Block, floors: np.ndarray) -> DataFrame:
    """Every document whose bound for a query reaches the query's floor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of, table = block.lookup()
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                bounds = block.bounds(some, row_of, table)
                hit = (bounds >= floors) & (bounds > 0)
                kept = np.flatnonzero(hit.any(1))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(kept)), pa.array([np.flatnonzero(hit[i]) for i in kept], pa.list_(pa.int32())),
                     pa.array([bounds[i][hit[i]].astype(np.float64) for i in kept], pa.list_(pa.float64()))], ["id", "queries", "bounds"])

    return sketches.mapInArrow(run, "id bigint, queries array<int>, bounds array<double>")


def _scored(docs: DataFrame, wanted: DataFrame, block: Block, best: int, floors: np.ndarray) -> DataFrame:
    """Exact scores, at most `best` a query and task, highest bounds first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, tops = floors.astype(np.float64), [{} for _ in block.ids]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                ids, texts, held = some.column(0).to_pylist(), some.column(1), {}
                pairs = sorted(((bound, k, i) for i, (queries, bounds) in enumerate(zip(*(c.to_pylist() for c in some.columns[2:])))
                                for k, bound in zip(queries, bounds)), reverse=True)
                for bound, k, i in pairs:
                    if bound < least[k]:
                        continue
                    if i not in held:
                        counts = Counter(terms(texts[i].as_py()))
                        held[i] = counts, block.norm(counts.total())
                    top, score = tops[k], block.score(k, *held[i])
                    top[ids[i]] = max(score, top.get(ids[i], 0))
                    if len(top) > best:
                        del top[min(top, key=lambda d: (top[d], -d))]
                    if len(top) == best:
                        least[k] = max(least[k], min(top.values()))
        rows = [(k, d, s) for k, top in enumerate(tops) for d, s in top.items() if s > 0]
        query, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
                                         ["query", "id", "score"])

    found = docs.join(wanted, "id").select("id", "text", "queries", "bounds").mapInArrow(run, "query int, id bigint, score bigint")
    found = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return written(found.withColumn("rank", place).where(F.col("rank") <= best), "scores")


def _blocks(spark, queries: DataFrame, index: DataFrame) -> Iterator[Block]:
    """The queries that have terms, some at a time, with the weights of their terms."""
    size = index.where("length > 0").agg(F.count("*").alias("documents"), F.sum("length").alias("all_terms")).first()
    rows = queries.toLocalIterator()
    while some := [r for r, _ in zip(rows, range(QUERIES_AT_ONCE))]:
        counts = [Counter(terms(r["text"])) for r in some]
        asked = spark.createDataFrame(pa.table({"term": pa.array(set().union(*counts), pa.binary())}))
        holders = {bytes(r["term"]): r["n"] for r in
                   index.where("term is not null").join(asked, "term").groupBy("term").agg(F.sum("holders").alias("n")).collect()}
        weight = {t: math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1))) for t, n in holders.items()}
        # A term that no document holds adds nothing to any score.
        weights = [{t: n * weight[t] for t, n in c.items() if t in weight} for c in counts]
        kept = [k for k, w in enumerate(weights) if w]
        if kept:
            yield Block([some[k]["id"] for k in kept], [weights[k] for k in kept], size["documents"], size["all_terms"])


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", best: int = BEST) -> DataFrame:
    """The `best` highest-scoring documents of every query, in order.

    Returns the query's id, `rank` (from 1), the document's id and `score`, a
    positive integer.  Equal scores are ranked by ascending document id.  A
    query gets fewer rows where fewer documents share a term with it, and none
    if it has no terms.

    Null and empty texts have no terms.  Rows with a null id are left out.  A
    document whose id repeats is ranked once, by its best row, but each row
    counts in the statistics; of queries that repeat an id the one with the
    smallest text counts.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    queries = queries.select(F.col(query_id_col).cast("bigint").alias("id"), F.col(query_text_col).alias("text")).where(
        "id is not null").groupBy("id").agg(F.min("text").alias("text"))
    index = written(_indexed(docs), "search-index")
    sketches = index.where("length > 0").select("id", "length", "places", "most")
    out = None
    for block in _blocks(spark, queries, index):
        floors = np.zeros(len(block.ids))
        first = _scored(docs, _highest_bounds(sketches, block, best), block, best, floors)
        for row in first.where(F.col("rank") == best).collect():  # at most one row a query
            floors[row["query"]] = row["score"]
        scores = _scored(docs, written(_reaching(sketches, block, floors), "candidates"), block, best, floors)
        names = spark.createDataFrame(list(enumerate(block.ids)), "query int, query_id bigint")
        part = scores.join(F.broadcast(names), "query").select(
            F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
        out = part if out is None else out.union(part)
    if out is None:
        return spark.createDataFrame([], f"`{query_id_col}` bigint, rank int, `{id_col}` bigint, score bigint")
    return out
