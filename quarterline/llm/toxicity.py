"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted in a fixed order.  Each is a logistic model over
the words of a text, and also sees the probabilities of the categories before
it.  While training, these come from models that did not see the text in
question (out-of-fold predictions), so a later model learns how far to trust
an earlier one on new texts.

Features are distinct words, their first letters (inflected and invented forms
of a word share them) and runs of punctuation.  Only the features that tell
most about some category are kept.

The model is fitted on a bounded sample of labelled documents; every document
is scored over its whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.words import Recent, words

STARTS = (4, 5, 6)
TRAINING_ROWS = 12_000
FEATURES = 3_000
FOLDS = 4
THRESHOLD = 0.5
ROWS_AT_ONCE = 256
# Letters, digits and white space become spaces, other ASCII stays.
MARKS = bytes(b if 32 < b < 127 and not chr(b).isalnum() else 32 for b in range(256))


def word_features(word: bytes) -> list[str]:
    """A word and its first letters."""
    text = word.decode("utf-8", "replace")
    return [text, *(text[:k] + "*" for k in STARTS if len(text) > k)]


def features(text: str | None) -> set[str]:
    """The distinct features of a text."""
    found = {f for w in set(words(text)) for f in word_features(w)}
    return found | {m.decode() for m in set((text or "").encode().translate(MARKS).split()) if 1 < len(m) < 9}


@dataclass
class Chain:
    """Weights per feature and category, and per earlier category."""

    categories: list[str]
    places: dict[str, int]
    weights: np.ndarray  # features x categories
    bias: np.ndarray  # categories
    links: np.ndarray  # earlier x later categories

    def scorer(self):
        """A function from a text to its category probabilities."""
        known = Recent(lambda w: [i for f in word_features(w) if (i := self.places.get(f, -1)) >= 0], 60_000)

        def score(text: str | None) -> np.ndarray:
            at = {i for w in set(words(text)) for i in known[w]}
            at |= {self.places.get(m.decode(), -1) for m in set((text or "").encode().translate(MARKS).split())} - {-1}
            sums = self.weights[sorted(at)].sum(axis=0) + self.bias
            out = np.zeros(len(sums))
            for k in range(len(sums)):
                out[k] = probability(sums[k] + out[:k] @ self.links[:k, k])
            return out

        return score


def probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, labels: np.ndarray, width: int,
                 rounds: int = 150, penalty: float = 1e-5) -> np.ndarray:
    """Logistic weights for sparse binary features, dense ones and a constant.

    `rows` and `columns` list the set features.  Every weight takes steps
    scaled by its own recent gradients.
    """
    n = len(labels)
    weights = np.zeros(width + dense.shape[1] + 1)
    speed, scale = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        sums = np.bincount(rows, weights[columns], n) + dense @ weights[width:-1] + weights[-1]
        error = (probability(sums) - labels) / n
        slope = np.concatenate([np.bincount(columns, error[rows], width), error @ dense, [error.sum()]])
        slope[:-1] += penalty * weights[:-1]
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        weights -= 0.1 * (speed / (1 - 0.9 ** k)) / (np.sqrt(scale / (1 - 0.99 ** k)) + 1e-8)
    return weights


def fit_chain(found: Sequence[Sequence[int]], labels: np.ndarray, folds: np.ndarray, categories: list[str],
              places: dict[str, int]) -> Chain:
    """Fit the chain; `labels` is rows x categories with NaN where unknown."""
    width, count = len(places), len(categories)
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.array([i for f in found for i in f], np.int64)
    earlier = np.zeros((len(found), 0))
    chain = Chain(categories, places, np.zeros((width, count)), np.full(count, -30.0), np.zeros((count, count)))

    def fit(chosen: np.ndarray, k: int) -> np.ndarray | None:
        chosen = chosen & ~np.isnan(labels[:, k])
        if len(set(labels[chosen, k])) < 2:
            return None
        number = np.cumsum(chosen) - 1
        inside = chosen[rows]
        return fit_logistic(number[rows[inside]], columns[inside], earlier[chosen], labels[chosen, k], width)

    for k in range(count):
        held_out = np.zeros(len(found))
        for fold in range(FOLDS):
            weights = fit(folds != fold, k)
            if weights is not None:
                sums = np.bincount(rows, weights[columns], len(found)) + earlier @ weights[width:-1] + weights[-1]
                held_out = np.where(folds == fold, probability(sums), held_out)
        weights = fit(np.ones(len(found), bool), k)
        if weights is not None:
            chain.weights[:, k], chain.links[:k, k], chain.bias[k] = weights[:width], weights[width:-1], weights[-1]
        earlier = np.column_stack([earlier, held_out])
    return chain


def informative(counts: DataFrame, totals: dict[str, tuple[int, int]], most: int) -> list[str]:
    """The features whose presence tells most about a category.

    `counts` has a feature, and per category the documents with it that are
    and are not in the category.
    """
    def surprise(part, whole, rate):
        return F.when(part > 0, part * F.log(part / (whole * rate))).otherwise(0.0)

    scores = []
    for name, (inside, outside) in totals.items():
        if inside and outside:
            a, b = F.col(f"{name}_in").cast("double"), F.col(f"{name}_out").cast("double")
            rate = (a + b) / (inside + outside)
            scores.append(surprise(a, inside, rate) + surprise(b, outside, rate))
    if not scores:
        return []
    score = F.greatest(*scores, F.lit(0.0))
    return [r.feature for r in counts.orderBy(score.desc(), "feature").select("feature").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
          most_rows: int = TRAINING_ROWS, most_features: int = FEATURES) -> Chain:
    """Fit a chain for boolean or 0/1 columns of `labels`, in the given order.

    At most `most_rows` labelled documents are used, chosen by a hash of their
    id, and at most `most_features` features; both bound what the caller's
    side holds.  Null labels are left out for their category.  A category
    without examples of both kinds gets probability 0.
    """
    chosen = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(c) for c in categories])
    chosen = chosen.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(most_rows)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = sample.select("id", "text", *categories)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [Counter() for _ in range(2 * len(categories))]
            marks = [c.to_pylist() for c in batch.columns[2:]]
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = features(text)
                for k, mark in enumerate(marks):
                    if mark[row] is not None:
                        sides[2 * k + (not mark[row])].update(found)
            names = list(set().union(*sides))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([s[n] for n in names], pa.int64()) for s in sides)],
                ["feature", *sum(([f"{c}_in", f"{c}_out"] for c in categories), [])])

    sides = sum(([f"{c}_in", f"{c}_out"] for c in categories), [])
    counts = sample.mapInArrow(count, "feature string, " + ", ".join(f"`{s}` bigint" for s in sides))
    counts = counts.groupBy("feature").agg(*[F.sum(s).alias(s) for s in sides])
    total = sample.agg(*[F.coalesce(F.sum(e), F.lit(0)).cast("bigint") for c in categories
                         for e in (F.when(F.col(c) != 0, 1), F.when(F.col(c) == 0, 1))]).first()
    totals = {c: (total[2 * k], total[2 * k + 1]) for k, c in enumerate(categories)}
    places = {f: i for i, f in enumerate(informative(counts, totals, most_features))}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(places[f] for f in features(t) if f in places) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), *batch.columns[2:]],
                                             ["id", "found", *categories])

    id_type = sample.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(place, f"id {id_type}, found array<int>, " + ", ".join(f"`{c}` double" for c in categories))
    held = rows.withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS))).orderBy("id").collect()
    marks = np.array([[np.nan if r[c] is None else float(r[c] != 0) for c in categories] for r in held])
    return fit_chain([r.found for r in held], marks.reshape(len(held), len(categories)),
                     np.array([r.fold for r in held], np.int64), categories, places)


def score(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of every category for every document.

    Returns the id column and one column per category, named like it.  Null
    and empty texts are scored as texts without words.  Repeated rows stay.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(chain)
    rows = docs.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = shipped.value.scorer()
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                found = np.array([score_text(t) for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column(0), *(pa.array(c) for c in found.T)],
                                                 [id_col, *chain.categories])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, " + ", ".join(f"`{c}` double" for c in chain.categories))


def fitted(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain for reviewed labels with `doc_id`, `quality` and `toxic`.

    It predicts junk first, then toxicity, then toxic junk such as insulting
    spam.
    """
    junk, toxic = F.col("quality") == 0, F.col("toxic") != 0
    marks = labels.select("doc_id", junk.alias("junk"), toxic.alias("toxic"), (junk & toxic).alias("toxic_junk"))
    return train(docs, marks, ["junk", "toxic", "toxic_junk"])


def judged(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scores of every document, with `rejected` set for toxic ones."""
    return score(docs, fitted(docs, labels)).withColumn("rejected", F.col("toxic") >= threshold)


def without_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, all columns, that are not toxic."""
    chain = docs.sparkSession.sparkContext.broadcast(fitted(docs, labels))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_text = chain.value.scorer()
        toxic = chain.value.categories.index("toxic")
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                yield some.filter(pa.array([score_text(t)[toxic] < threshold for t in some.column(place).to_pylist()]))

    return docs.mapInArrow(run, docs.schema)
