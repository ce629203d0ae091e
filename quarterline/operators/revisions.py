"""The feed of value revisions.

A revision revises one key (dataset, category, sub_category, quarter).  The
feed delivers some revisions more than once, so every question first keeps
one delivery per revision_id: the earliest received, then the least quantity
with NULL first.  That choice is one aggregation with map-side combining.
Per-key steps run in windows partitioned by the key; a key collects one
revision per publication, so its group stays small however large the feed.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.functions.periods import quarter_index, timestamp_quarter_index

KEY = ["dataset", "category", "sub_category", "quarter"]


def chosen_deliveries(rev: DataFrame) -> DataFrame:
    """One row per revision_id: its earliest delivery (then least quantity, NULL first)."""
    pick = F.min(F.struct("received_at", "quantity", "published_at", *KEY)).alias("c")
    return (rev.groupBy("revision_id").agg(pick)
            .select("revision_id", *[F.col(f"c.{k}").alias(k) for k in KEY],
                    F.col("c.quantity").alias("quantity"), F.col("c.published_at").alias("published_at"),
                    F.col("c.received_at").alias("received_at")))


def revision_history(rev: DataFrame) -> DataFrame:
    """How often and how far each key was revised."""
    c = chosen_deliveries(rev)
    order = F.struct("published_at", "revision_id", "quantity")
    agg = c.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_revisions"), F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"), F.min(order).alias("f"), F.max(order).alias("l"),
        F.count_distinct("quantity").alias("n_values"))
    return agg.select(*KEY, "n_revisions", "first_published", "last_published",
                      F.col("f.quantity").alias("first_quantity"), F.col("l.quantity").alias("last_quantity"),
                      "n_values")


def latest_value_as_of(rev: DataFrame, as_of: dt.datetime | str = "2022-01-01 00:00:00") -> DataFrame:
    """The value each key had as known at `as_of` (UTC)."""
    c = chosen_deliveries(rev).filter(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    best = c.groupBy(*KEY).agg(F.max(F.struct("published_at", "revision_id", "quantity")).alias("b"))
    return best.select(*KEY, F.col("b.quantity").alias("quantity"), F.col("b.revision_id").alias("revision_id"),
                       F.col("b.published_at").alias("published_at"))


def duplicate_deliveries(rev: DataFrame) -> DataFrame:
    """Revisions delivered more than once, and whether the copies differ beyond received_at."""
    content = F.struct(*KEY, "quantity", "published_at")
    agg = rev.groupBy("revision_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"), F.min(content).alias("lo"), F.max(content).alias("hi"))
    return (agg.filter(F.col("n_deliveries") > 1)
            .select("revision_id", "n_deliveries", "first_received", "last_received",
                    (~F.col("lo").eqNullSafe(F.col("hi"))).alias("content_differs")))


def revision_size_by_age(rev: DataFrame) -> DataFrame:
    """Mean and largest change between consecutive revisions by age in quarters."""
    c = chosen_deliveries(rev)
    w = Window.partitionBy(*KEY).orderBy("published_at", "revision_id")
    prev = F.lag("quantity").over(w)
    steps = c.select("dataset", "quarter", "published_at", "quantity", prev.alias("prev"))
    steps = steps.filter(F.col("quantity").isNotNull() & F.col("prev").isNotNull())
    age = (timestamp_quarter_index("published_at") - quarter_index("quarter")).cast("int")
    change = F.abs(F.col("quantity") - F.col("prev"))
    return (steps.select("dataset", age.alias("age"), change.alias("abs_change"))
            .filter(F.col("age").isNotNull())
            .groupBy("dataset", "age")
            .agg(F.count(F.lit(1)).alias("n_changes"), F.avg("abs_change").alias("mean_abs_change"),
                 F.max("abs_change").alias("max_abs_change")))


_OOO_SCHEMA = T.StructType([T.StructField("revision_id", T.LongType()), T.StructField("newer_count", T.LongType())])


def _newer_counts(pub: np.ndarray, rec: np.ndarray) -> np.ndarray:
    """For each revision of one key: revisions with a later publication that
    were received at or before it, by a sweep with a Fenwick tree."""
    n = len(pub)
    ranks = np.searchsorted(np.unique(pub), pub) + 1
    size = int(ranks.max())
    tree = np.zeros(size + 1, dtype=np.int64)
    out = np.zeros(n, dtype=np.int64)
    order = np.lexsort((pub, rec))
    i = 0
    while i < n:
        j = i
        while j < n and rec[order[j]] == rec[order[i]]:
            j += 1
        for k in order[i:j]:
            r = ranks[k]
            while r <= size:
                tree[r] += 1
                r += r & -r
        for k in order[i:j]:
            r, le = ranks[k], 0
            while r > 0:
                le += tree[r]
                r -= r & -r
            out[k] = j - le
        i = j
    return out


def _count_sorted_keys(batches):
    """Partitions arrive sorted by key; a key may span Arrow batches, so the
    rows of the last key of a batch wait for the next one."""
    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        keys = pdf["k"].to_numpy()
        last_start = int(np.flatnonzero(keys != keys[-1])[-1] + 1) if (keys != keys[-1]).any() else 0
        done, pending = pdf.iloc[:last_start], pdf.iloc[last_start:]
        if len(done):
            yield _count_block(done)
    if pending is not None and len(pending):
        yield _count_block(pending)


def _count_block(pdf: pd.DataFrame) -> pd.DataFrame:
    keys = pdf["k"].to_numpy()
    pub = pdf["pub"].to_numpy(np.int64)
    rec = pdf["rec"].to_numpy(np.int64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    out = np.zeros(len(keys), dtype=np.int64)
    for a, b in zip(starts, ends):
        out[a:b] = _newer_counts(pub[a:b], rec[a:b])
    return pd.DataFrame({"revision_id": pdf["revision_id"].to_numpy(np.int64), "newer_count": out})


def out_of_order_revisions(rev: DataFrame) -> DataFrame:
    """Revisions received after a newer publication of the same key had arrived.

    The chosen deliveries are hash-partitioned by key and sorted within each
    partition, then one vectorised pass per partition counts, for every
    revision, the newer publications already received.  No pairs of rows are
    produced: every key is swept in O(n log n).
    """
    c = chosen_deliveries(rev)
    k = F.concat_ws("\u0001", *KEY)
    slim = (c.select(k.alias("k"), "revision_id", F.unix_micros("published_at").alias("pub"),
                     F.unix_micros("received_at").alias("rec"))
            .repartition("k").sortWithinPartitions("k", "rec", "pub"))
    counts = slim.mapInPandas(_count_sorted_keys, _OOO_SCHEMA)
    return (c.join(counts.filter(F.col("newer_count") > 0), "revision_id")
            .select("revision_id", *KEY, "published_at", "received_at", "newer_count"))


def approx_distinct_series(rev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (category, sub_category, quarter) per dataset, with exact row counts."""
    key = F.struct("category", "sub_category", "quarter")
    return (rev.groupBy("dataset")
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys"),
                 F.count(F.lit(1)).alias("n_rows")))


def heavy_revision_keys(rev: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with the most distinct revisions.

    Counting per key is one aggregation with map-side combining; the top k are
    taken with a bounded heap per partition (no global sort), so the result is
    exact and well inside any approximation allowance.
    """
    c = chosen_deliveries(rev)
    counts = c.groupBy(*KEY).agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), *[F.col(x).asc_nulls_first() for x in KEY]).limit(k)


def value_validity(rev: DataFrame) -> DataFrame:
    """From when to when each published value of a key was the valid one.

    Of the revisions published at one instant the one with the greatest id
    counts.  Neighbouring revisions with equal values form one period.
    """
    one = chosen_deliveries(rev).groupBy(*KEY, "published_at").agg(F.max(F.struct("revision_id", "quantity")).alias("r"))
    order = Window.partitionBy(*KEY).orderBy("published_at")
    one = one.select(*KEY, "published_at", "r.*")
    new = F.lag("revision_id").over(order).isNull() | ~F.col("quantity").eqNullSafe(F.lag("quantity").over(order))
    runs = one.withColumn("new", new.cast("int")).withColumn("period", F.sum("new").over(order))
    periods = runs.groupBy(*KEY, "period").agg(
        F.min(F.struct("published_at", "revision_id", "quantity")).alias("first"), F.count(F.lit(1)).alias("n_revisions"))
    until = F.lead("first.published_at").over(Window.partitionBy(*KEY).orderBy("period"))
    return periods.select(*KEY, F.col("first.published_at").alias("valid_from"), until.alias("valid_to"),
                          "first.quantity", "first.revision_id", "n_revisions")
