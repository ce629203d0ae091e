"""Joining each row with the newest one of another table that came before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, event_at: str,
                  tie: str, name: str = "event") -> DataFrame:
    """Each row with the latest event of its key that is not after it.

    `at` and `event_at` name the times.  Of events at the same time the one with
    the greatest `tie` counts.  The event comes as the struct `name`, without its key, NULL when
    there is none.  Null keys are equal to each other.

    Both tables are put into one, sorted by key and time, and the last event is
    carried forward.  So each row is read once, however many events its key has,
    and no pair of a row and an event is ever formed.  The sort holds a key once.
    """
    row, event = rows.drop(*keys), events.drop(*keys)
    row_type, event_type = row.schema, event.schema
    none = lambda kind: F.lit(None).cast(kind)
    mixed = rows.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_kind"), none(event_type[tie].dataType).alias("_tie"),
                        F.struct(*row.columns).alias("_row"), none(event_type).alias("_event")).union(
        events.select(*keys, F.col(event_at), F.lit(0), F.col(tie), none(row_type), F.struct(*event.columns)))
    so_far = Window.partitionBy(*keys).orderBy("_at", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    carried = mixed.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far))
    return carried.filter("_kind = 1").select(
        *(F.col(c if c in keys else f"_row.{c}") for c in rows.columns), F.col("_event").alias(name))


def stale_values(tidy: DataFrame, releases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every released value beside the newest revision published before the release.

    `tidy` has the values of every release by `path`, `releases` their
    `modified_at`, and `revisions` one row per revision.  A value is stale when
    the revision says otherwise, a withdrawn one included.  Values without an
    earlier revision are left out.
    """
    keys = ["dataset", "category", "sub_category", "quarter"]
    values = tidy.join(releases.select("path", "modified_at").hint("shuffle_hash"), "path").select(
        "path", "modified_at", "dataset", F.col("Category").alias("category"), F.col("Sub_Category").alias("sub_category"),
        F.col("Quarter").alias("quarter"), F.col("Quantity").alias("release_quantity"))
    known = latest_before(values, revisions.select(*keys, "quantity", "revision_id", "published_at"), keys,
                          "modified_at", "published_at", "revision_id", "known").filter("known IS NOT NULL")
    printed, fed = F.col("release_quantity"), F.col("known.quantity")
    difference: Column = F.round(printed - fed, 1)
    return known.select(
        "path", "dataset", F.col("category").alias("Category"), F.col("sub_category").alias("Sub_Category"), F.col("quarter").alias("Quarter"),
        printed, fed.alias("feed_quantity"), "known.revision_id", "known.published_at", difference.alias("difference"),
        F.coalesce(difference != 0, printed.isNull() != fed.isNull()).alias("stale"))
