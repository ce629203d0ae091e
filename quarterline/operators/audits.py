"""Data-quality audits across the store, the releases, the revision feed and the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions.periods import header_quarter
from quarterline.operators.maintenance import tidy_as_store
from quarterline.operators.releases import HEADER_ROW
from quarterline.operators.revisions import chosen_deliveries
from quarterline.operators.store import KEY, latest_rows
from quarterline.sources.workbooks import EMPTY, NOT_WORKBOOK, decode_cells, is_workbook_path


def store_vs_release(store: DataFrame, newest_tidy: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Keys of each dataset's newest release whose stored value is missing or differs.

    The store side keeps one row per key (latest load); a key of the release
    the store lacks is 'missing', one whose quantity differs beyond tol (or
    is NULL on one side only) is 'differs'.
    """
    rel = tidy_as_store(newest_tidy).select(*KEY, F.col("quantity").alias("release_quantity"))
    stored = latest_rows(store, keep_null_sub_category=True).select(*KEY, F.col("quantity").alias("stored_quantity"),
                                                                   F.lit(True).alias("_in_store"))
    j = rel.join(stored, [rel[k].eqNullSafe(stored[k]) for k in KEY], "left").select(
        *[rel[k] for k in KEY], "release_quantity", "stored_quantity", "_in_store")
    r, s = F.col("release_quantity"), F.col("stored_quantity")
    status = (F.when(F.col("_in_store").isNull(), "missing")
              .when(r.isNull() != s.isNull(), "differs")
              .when(F.abs(r - s) > tol, "differs"))
    return j.select(*KEY, "stored_quantity", "release_quantity", status.alias("status")).filter(
        F.col("status").isNotNull())


def delivery_delay(rev: DataFrame, late_days: float = 30.0, accuracy: int = 10000) -> DataFrame:
    """Delay from publication to receipt of each revision's first delivery, per dataset and month."""
    c = chosen_deliveries(rev)
    delay = (F.unix_micros("received_at") - F.unix_micros("published_at")) / F.lit(86_400_000_000.0)
    d = c.select("dataset", F.date_format("published_at", "yyyy-MM").alias("month"), delay.alias("delay_days"))
    agg = d.groupBy("dataset", "month").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.percentile_approx("delay_days", [0.5, 0.9], accuracy).alias("q"),
        F.max("delay_days").alias("max_delay_days"),
        F.avg((F.col("delay_days") > late_days).cast("double")).alias("late_share"))
    return agg.select("dataset", "month", "n_revisions", F.col("q")[0].alias("p50_delay_days"),
                      F.col("q")[1].alias("p90_delay_days"), "max_delay_days", "late_share")


def landing_inventory(files: DataFrame) -> DataFrame:
    """Every landed file: its extension, why it cannot be used (if so), its latest
    quarter and whether it is its dataset's newest workbook."""
    meta = files.select("file_id", "dataset", "path", "modification_time", "length")
    header = (F.col("row_num") == HEADER_ROW) & (F.col("col_num") >= 2)
    found = decode_cells(files).groupBy("file_id").agg(
        F.max("error").alias("error"), F.max(F.when(header, header_quarter("cell_text"))).alias("latest_quarter"))
    newest = (meta.filter(is_workbook_path("path")).groupBy("dataset")
              .agg(F.max(F.struct("modification_time", "path", "file_id")).alias("b"))
              .select(F.col("b.file_id").alias("file_id"), F.lit(True).alias("is_current")))
    reason = (F.when(~is_workbook_path("path"), NOT_WORKBOOK).when(F.col("length") == 0, EMPTY)
              .otherwise(F.col("error")))
    out = meta.join(found, "file_id", "left").join(newest, "file_id", "left")
    return out.select("file_id", "dataset", "path", F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1)).alias("extension"),
                      "length", "modification_time", reason.alias("reason"), "latest_quarter",
                      F.coalesce("is_current", F.lit(False)).alias("is_current"))
