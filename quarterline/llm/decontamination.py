"""Training documents that contain test items, word for word or edited.

1. Every three-word run of a test item is a possible seed.  Documents report
   where they have such runs; a small bit map of all seeds, of fixed size,
   keeps nearly everything else from being shipped.
2. Runs that are common in the documents say little.  Each item drops the
   commonest eighth of its own runs and keeps the rest as seeds, however often
   the item itself has leaked.
3. A document and an item that share enough seeds are aligned
   (Smith-Waterman, word by word).  The score is the number of equal words
   less the edits between them, over the words of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.llm.tables import written
from quarterline.llm.words import shingles, word_hashes

SEED_WORDS = 3
COMMON_SHARE = 0.125
SCORE = 0.7
MAP_BITS = 1 << 25
BUCKET_BITS = 32_768  # of Spark's bitmap aggregate
ROWS_AT_ONCE = 256


def local_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in
    the text.  A match adds 1; a mismatch, or a word too many, takes 1."""
    best, end = 0, 0
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        here = np.maximum(row - 1, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(here + places) - places
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _seed_map(seeds: DataFrame) -> np.ndarray:
    """A bit map of seed hashes: at most MAP_BITS bits reach the caller."""
    bit = F.pmod("gram", F.lit(MAP_BITS))
    parts = seeds.groupBy(F.floor(bit / BUCKET_BITS).alias("part")).agg(
        F.bitmap_construct_agg((bit % BUCKET_BITS).cast("bigint")).alias("bits")).collect()
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for part in parts:
        at = part["part"] * BUCKET_BITS // 8
        out[at:at + BUCKET_BITS // 8] = np.frombuffer(part["bits"], np.uint8)
    return out


def _grams(texts: DataFrame, bits=None) -> DataFrame:
    """Three-word runs of each text as rows (id, place, gram)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(k, ROWS_AT_ONCE)
                ids, places, grams = [], [], []
                for id_, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    found = shingles(word_hashes(text), SEED_WORDS).view(np.int64)
                    at = np.arange(len(found))
                    if bits is not None:
                        bit = found % MAP_BITS
                        at = np.flatnonzero(bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                    ids.append(np.full(len(at), id_, np.int64))
                    places.append(at)
                    grams.append(found[at])
                columns = [np.concatenate(x) for x in (ids, places, grams)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "place", "gram"])

    return texts.select("id", "text").mapInArrow(run, "id bigint, place bigint, gram bigint")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text", least: float = SCORE) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    Returns `doc_id` and `item_id` (under the given names), `score` (`least`
    to 1) and `last_word`, the place in the document where the match ends.

    Null or short texts (under three words), on either side, match nothing;
    neither do rows with a null id.  Rows that repeat an id are searched one
    by one, and the best score counts.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).dropna()
    items = items.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text")).dropna()
    grams = written(_grams(items).withColumnsRenamed({"id": "item", "place": "item_place"}), "item-grams")
    bits = spark.sparkContext.broadcast(_seed_map(grams))
    hits = written(_grams(docs, bits), "seed-hits")
    counts = hits.groupBy("gram").agg(F.count("*").alias("found"))
    of_item = Window.partitionBy("item")
    ranked = grams.join(counts, "gram").withColumn(
        "rank", F.row_number().over(of_item.orderBy(F.desc("found"), "gram", "item_place")))
    lengths = grams.groupBy("item").agg(F.count("*").alias("grams"))
    seeds = ranked.join(lengths, "item").where(F.col("rank") > F.floor(F.col("grams") * COMMON_SHARE))
    # An alignment with this score leaves at least so many seeds whole: each
    # edit breaks two runs, and the commonest ones don't count.
    needed = F.greatest(F.lit(1), F.floor(F.col("grams") * (1 - 2 * (1 - least) - COMMON_SHARE)) - 2)
    shared = hits.select("id", "gram").distinct().join(seeds.select("item", "gram", "grams"), "gram")
    pairs = shared.groupBy("id", "item", "grams").agg(F.count("*").alias("shared")).where(F.col("shared") >= needed)
    pairs = written(pairs.select("id", "item"), "candidates")
    texts = pairs.join(items.withColumnsRenamed({"id": "item", "text": "item_text"}), "item").join(docs, "id")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, ends = [], []
            for item, text in zip(batch.column(2), batch.column(3)):
                wanted = word_hashes(item.as_py())
                best, end = local_alignment(wanted, word_hashes(text.as_py()))
                scores.append(best / len(wanted))
                ends.append(end - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                                              pa.array(ends, pa.int64())], ["id", "item", "score", "last_word"])

    scored = texts.select("id", "item", "item_text", "text").mapInArrow(
        align, "id bigint, item bigint, score double, last_word bigint").where(F.col("score") >= least)
    best = scored.groupBy("id", "item").agg(F.max(F.struct("score", "last_word")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_id), "best.score", "best.last_word")
