"""The trie of conversation prefixes, with totals over its subtrees.

Conversations that begin with the same turns share the nodes of those turns, as
a cache of prompt prefixes would.  A node is named by a 128-bit hash: the hashes
of its turns, each taken with the turn's place, combined by exclusive or.  That
makes it a running aggregate, and only hashes travel, never texts.

Totals over subtrees are rolled up in bands of depth.  A node adds its own
values to its ancestors within its band and to no others.  The roots of the
bands then form a smaller trie, which is rolled up in the same way.  When its
totals are complete, each band's root adds its total to the nodes of the band
above.  So a conversation of n turns takes a number of rounds that grows with
the logarithm of n, and no node is ever copied to more than a band of ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.llm.tables import written

BAND = 16
IDS_AT_ONCE = 4096
ROOT = "named_struct('a', 0L, 'b', 0L)"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and prefix, from the empty one on: its node and the
    bytes of its last text."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
                          F.octet_length(text).cast("bigint").alias("bytes"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = hashed.withColumn("depth", F.row_number().over(in_order))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct(*(F.bit_xor(F.xxhash64("depth", "a", "b", F.lit(k))).over(so_far).alias(c) for k, c in enumerate("ab")))
    empty = conversations.select("conv_id", F.lit(0).alias("depth"), F.expr(ROOT).alias("node"), F.lit(0).cast("bigint").alias("bytes"))
    return placed.select("conv_id", "depth", node.alias("node"), "bytes").union(empty)


def _above(prefixes: DataFrame, stride: int, band: int) -> DataFrame:
    """The nodes at every `stride`th depth, each with its ancestors there up to
    the root of the band above it, and the conversations that begin with it."""
    level = F.col("depth") / stride
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, -1)
    up = F.slice(F.collect_list("node").over(before), -((level.cast("int") - 1) % band + 1), band)
    chosen = prefixes.where(F.col("depth") % stride == 0)
    chosen = chosen.withColumn("up", F.when(F.col("depth") > 0, up))
    return chosen.groupBy("node", "depth", "bytes", "up").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))


def _received(nodes: DataFrame, values: list[str]) -> DataFrame:
    """What the ancestors named in `up` get from these nodes."""
    sent = nodes.select(F.explode("up").alias("node"), *values)
    return sent.groupBy("node").agg(*(F.sum(v).alias(f"more_{v}") for v in values))


def _raised(totals: DataFrame, more: DataFrame, values: list[str]) -> DataFrame:
    return written(totals.join(more, "node", "left").select(
        "node", "depth", *(F.expr(f"{v} + coalesce(more_{v}, 0)").alias(v) for v in values)), "trie-totals")


def subtree_totals(prefixes: DataFrame, nodes: DataFrame, values: list[str], band: int = BAND) -> DataFrame:
    """For every node, the sums of `values` over it and all nodes below it.

    `nodes` has `node`, `depth`, `up` and the values; `prefixes` the nodes of
    every conversation by depth.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    stride, levels, totals = 1, [], nodes.select("node", "depth", *values)
    while True:
        step = F.col("depth") / stride
        within = nodes.select("node", "up").join(totals, "node").where(step % band != 0)
        totals = _raised(totals, _received(within, values), values)
        levels.append((totals, nodes))
        stride *= band
        if stride > deepest:
            break
        totals = totals.where(F.col("depth") % stride == 0)
        nodes = written(_above(prefixes, stride, band).select("node", "up"), "trie-bands")
    while len(levels) > 1:
        roots, _ = levels.pop()
        totals, nodes = levels.pop()
        below = roots.where("depth > 0").join(nodes.select("node", "up"), "node")
        levels.append((_raised(totals, _received(below, values), values), nodes))
    return levels[0][0]


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its conversations' ids in order, joined by commas.

    Ids are joined in parts, each of a range of ids, by many tasks.  One task
    then reads a node's parts in order, keeping only the state of the hash.
    """
    parts = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        a, b, digests = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "digest"])

    in_order = parts.repartition("node").sortWithinPartitions("node", "part").select("node.a", "node.b", "ids")
    return in_order.mapInArrow(run, "a bigint, b bigint, digest string").select(F.struct("a", "b").alias("node"), F.col("digest").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """The nodes of the trie of all conversations' turns.

    `turns` has `conv_id`, `turn`, `role` and `text`.  `conversations` lists
    every `conv_id`, for conversations without turns; without it only those in
    `turns` count.  Returns per node:

    - `conv_id`, the smallest conversation that begins with the node's turns, and
      `depth`, the number of those turns; the root has none,
    - `parent_conv_id`, the same of the node above, null for the root,
    - `n_convs`, conversations that begin with these turns; `n_children`, nodes
      right below; `n_leaves`, nodes without children in the subtree, the node
      itself included,
    - `saved_tokens`, the bytes of text that a prefix cache saves in the subtree:
      a node's last text counts once less than it has conversations,
    - `ends_sha256`, the SHA-256 of the ids of conversations that end here, in
      ascending order and joined by commas.

    Turns are ordered by `turn`, null first; turns with the same number by a hash
    of role and text, so their order in the table does not matter.  Repeated rows
    are turns of their own.  Null roles and texts are empty.  Rows with a null
    `conv_id` are left out.  Other columns are ignored.  No conversations, no nodes.
    """
    turns = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text").where("conv_id is not null")
    known = (turns if conversations is None else conversations.where("conv_id is not null")).select(F.col("conv_id").cast("bigint").alias("conv_id"))
    prefixes = written(_prefixes(turns, known.distinct()), "conversation-prefixes")
    nodes = written(_above(prefixes, 1, band), "trie-nodes")

    parent = F.element_at("up", -1)
    children = written(nodes.where("depth > 0").groupBy(parent.alias("node")).agg(F.count("*").alias("n_children")), "trie-children")
    nodes = written(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("bigint")), "n_leaves": F.col("n_children").isNull().cast("bigint"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}), "trie-nodes")
    totals = subtree_totals(prefixes, nodes, ["n_leaves", "saved_tokens"], band)

    longest = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = written(_end_digests(longest), "conversation-ends")
    parents = written(nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "trie-parents")
    named = nodes.select("node", "conv_id", "depth", "n_convs", "n_children", parent.alias("parent")).join(parents, "parent", "left")
    return named.join(totals.select("node", "n_leaves", "saved_tokens"), "node").join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
