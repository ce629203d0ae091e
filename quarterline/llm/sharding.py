"""Shards drawn from a weighted tree of regions, racks and shards.

A document descends from the root.  At every level each branch draws a number
from the hash of the document's key and the branch's name, divided by the
branch's weight, and the smallest draw wins, so a branch gets documents in
proportion to its weight.  The draws of the other branches don't depend on a
branch's weight: changing it moves documents only into or out of that branch.

New capacity joins as a region of its own.  Then no weight in the old regions
changes, and the only documents that move are those that the new region wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
ROWS_PER_BLOCK = 1_000
LEAST_BLOCKS = 64


class Leaf(NamedTuple):
    """A shard, where it stands in the tree, and its share of the documents."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Leaf]:
    """Shards 0 to `shards` - 1 of equal weight, dealt to racks and regions."""
    racks = [s // SHARDS_PER_RACK for s in range(shards)]
    return [Leaf(r // RACKS_PER_REGION, r, s) for s, r in enumerate(racks)]


def with_new_region(tree: Sequence[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, in a rack and a region of its own."""
    return [*tree, Leaf(*(1 + max(leaf[k] for leaf in tree) for k in range(3)), weight)]


def _drawn(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The branch of one level that wins the document."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))

    def draw(branch: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level} {branch}")), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / F.lit(float(weight))).alias("draw"), F.lit(branch).alias("branch"))

    return F.array_min(F.array(*[draw(b, w) for b, w in weights.items() if w > 0]))["branch"]


def shard_of(key: Column, tree: Sequence[Leaf], level: int = 0) -> Column:
    """The shard of a document with this key."""
    if level == 2:
        return _drawn(key, "shard", {leaf.shard: leaf.weight for leaf in tree})
    branches: dict[int, list[Leaf]] = {}
    for leaf in tree:
        branches.setdefault(leaf[level], []).append(leaf)
    below = {b: shard_of(key, leaves, level + 1) for b, leaves in branches.items()}
    if len(below) == 1:
        return next(iter(below.values()))
    won = _drawn(key, ("region", "rack")[level], {b: sum(x.weight for x in leaves) for b, leaves in branches.items()})
    # Only the branch that won is followed further.
    return F.element_at(F.transform(F.array(won), lambda w: F.coalesce(*[F.when(w == b, s) for b, s in below.items()])), 1)


def placed(docs: DataFrame, tree: Sequence[Leaf], id_col: str = "doc_id", text_col: str = "text",
           shard_col: str = "shard") -> DataFrame:
    """The shard of every document and its place there.

    Returns the id, `size` (UTF-8 bytes of the text plus 1), `text_crc32`, the
    shard and `slot`, which counts a shard's documents from 0 without gaps.

    The id alone decides the shard.  Repeated rows get the same shard and
    slots of their own, all rows with a null id share one shard, and a null
    text counts as an empty one.  Other columns are ignored.

    Slots are numbered in blocks of a shard, and blocks start where the ones
    before them end, so no task sorts a whole shard.
    """
    key = F.col(id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blocks = max(LEAST_BLOCKS, docs.select(id_col).count() // (ROWS_PER_BLOCK * len(tree)))
    rows = docs.select(
        key, (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias(shard_col), F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).alias("_block"))
    before = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard_col, "_block").agg(F.count("*").alias("_rows")).select(
        shard_col, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard_col, "_block").orderBy(id_col, "text_crc32", "size")
    numbered = rows.withColumn("_nth", F.row_number().over(inside) - 1)
    return numbered.join(starts, [shard_col, "_block"]).select(
        id_col, "size", "text_crc32", shard_col, (F.col("_start") + F.col("_nth")).cast("bigint").alias("slot"))
