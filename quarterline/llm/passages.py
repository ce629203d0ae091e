"""Removal of passages that repeat across documents.

Repeated passages start and end anywhere, often in the middle of a line, so
every run of fifty words counts as a paragraph of its own.

1. The min-hash of such a run is the smallest hash among its 25-word shingles.
   Neighbouring runs mostly share theirs, so a document has few.  Equal runs
   have equal min-hashes: joining these finds every place worth a closer look.
2. Around each shared min-hash, the runs themselves are hashed and joined,
   which verifies that all fifty words are equal.
3. In the order of document ids, the first document that holds a run keeps it;
   overlapping runs in later documents are cut out as one passage.
4. Runs that differ by a changed word are found by several min-hashes and a
   comparison of their shingles (near_passages), and cut out likewise.

Whatever is cut stands in an earlier document, in the same words or nearly so.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarterline.llm.near_passages import band_keys, least_in_windows, near_equal_runs
from quarterline.llm.tables import written
from quarterline.llm.words import shingles, word_hashes

PASSAGE_WORDS = 50
ROWS_AT_ONCE = 256
# A word in the text as written; finds the same words as `words.words`.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def min_hashes(found: np.ndarray, size: int) -> np.ndarray:
    """The distinct min-hashes of all runs of `size` words, given the hashes of the words."""
    grams = shingles(found, size // 2)
    width = size - size // 2 + 1
    if len(grams) < width:
        return np.empty(0, np.int64)
    return np.unique(least_in_windows(grams, width)).view(np.int64)


def runs_around(text: str, shared: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of `size` words with a shared min-hash."""
    found = word_hashes(text)
    least = least_in_windows(shingles(found, size // 2), size - size // 2 + 1)
    at = np.nonzero(np.isin(least.view(np.int64), shared))[0]
    return at.astype(np.int32), shingles(found, size)[at].view(np.int64)


def cut(text: str, starts: list[int], size: int) -> tuple[str, int]:
    """The text without the runs of `size` words at these places, and how many
    words that took out.  Punctuation around a passage stays."""
    spans = [m.span() for m in WORD.finditer(text)]
    gone = np.zeros(len(spans) + 1, np.int64)
    np.add.at(gone, starts, 1)
    np.add.at(gone, np.minimum(np.asarray(starts) + size, len(spans)), -1)
    gone = np.cumsum(gone[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        kept.append(text[at:spans[first][0]])
        at = spans[end - 1][1]
    return "".join([*kept, text[at:]]), int(gone.sum())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(k, ROWS_AT_ONCE)


def repeated_runs(docs: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Where each distinct text repeats runs of words of an earlier document, or nearly so.

    `docs` has columns `id`, `digest` and `text`.  Returns one row per digest:
    `first` (the smallest id with this text) and `starts` (the first words of
    its repeated runs, or null).
    """
    def hashed(batches):
        for some in _slices(batches):
            found = [word_hashes(t) for t in some.column(2).to_pylist()]
            keys = pa.array([min_hashes(f, size) for f in found], pa.list_(pa.int64()))
            bands = pa.array([band_keys(f, size)[0] for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), keys, bands], ["id", "digest", "keys", "bands"])

    def runs(batches):
        for some in _slices(batches):
            found = [runs_around(t, np.asarray(keys, np.int64), size)
                     for t, keys in zip(some.column(1).to_pylist(), some.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([f[0] for f in found], pa.list_(pa.int32())),
                 pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["id", "starts", "hashes"])

    hashes = docs.select("id", "digest", "text").mapInArrow(
        hashed, "id bigint, digest binary, keys array<bigint>, bands array<bigint>")
    texts = written(hashes.groupBy("digest").agg(
        F.min("id").alias("first"), F.min("keys").alias("keys"), F.min("bands").alias("bands")), "minhashes")
    keys = texts.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    near = keys.join(shared, "key").groupBy("id").agg(F.collect_set("key").alias("keys"))
    near = near.join(texts.select(F.col("first").alias("id"), "digest"), "id")
    places = docs.join(near, ["id", "digest"])
    found = places.select("id", "text", "keys").mapInArrow(runs, "id bigint, starts array<int>, hashes array<bigint>")
    found = written(found.select("id", F.explode(F.arrays_zip("starts", "hashes")).alias("run")).select(
        "id", F.col("run.starts").alias("start"), F.col("run.hashes").alias("hash")), "runs")
    # Written first, so that the join reads two tables and a very common run can be split among tasks.
    owners = written(found.groupBy("hash").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last"),
                     "owners")
    again = found.join(owners, "hash").where("id > owner").groupBy("id").agg(F.collect_set("start").alias("starts"))
    near = near_equal_runs(texts.select(F.col("first").alias("id"), F.explode("bands").alias("key")), docs, size)
    again = again.union(near).groupBy("id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    return texts.select("digest", "first").join(again.withColumnRenamed("id", "first"), "first", "left")


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without the passages of `size` or more words that an earlier
    document, by id, holds too, whole or with a word changed.

    Returns every row and column of `docs`, with the text shortened, and adds
    `cut_words` (0 for an unchanged text).  An exact copy of an earlier text
    loses everything if it has `size` words.  Repeats within one document stay.
    Null texts, empty texts, and rows with a null id stay as they are.  If
    `docs` has a column `cut_words`, it is replaced.
    """
    docs = docs.drop("cut_words")
    digest = F.unhex(F.md5(text_col))
    known = docs.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0))
    runs = repeated_runs(known.select(F.col(id_col).cast("bigint").alias("id"), digest.alias("digest"),
                                      F.col(text_col).alias("text")), size)
    place = docs.columns.index(text_col)
    marked = docs.withColumn("_digest", digest).join(runs.withColumnsRenamed({"digest": "_digest"}), "_digest", "left")
    marked = marked.select(*docs.columns, (F.col("first") < F.col(id_col)).alias("_copy"), F.col("starts").alias("_starts"))
    schema = StructType([*docs.schema.fields, StructField("cut_words", LongType())])

    def shorten(batches):
        for some in _slices(batches):
            *columns, copy, starts = some.columns
            texts, gone = columns[place].to_pylist(), [0] * some.num_rows
            for k, (is_copy, at) in enumerate(zip(copy.to_pylist(), starts.to_pylist())):
                if is_copy:
                    count = sum(1 for _ in WORD.finditer(texts[k]))
                    if count >= size:
                        texts[k], gone[k] = "", count
                elif at:
                    texts[k], gone[k] = cut(texts[k], at, size)
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(gone, pa.int64())], schema.names)

    return marked.mapInArrow(shorten, schema)
