"""The stored quarterly table: one current row per series key.

The store keeps every load, so a key (dataset, category, sub_category,
quarter) can hold an older figure beside the current one.  `latest_rows`
keeps the row with the latest processed date, then the greatest file name,
then the greatest quantity, which is what every trend question reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions.periods import day_month_year, quarter_index, quarter_number, quarter_year

KEY = ["dataset", "category", "sub_category", "quarter"]
SERIES = ["dataset", "category", "sub_category"]
STORE_COLUMNS = ["dataset", "category", "sub_category", "quarter", "quantity", "file_name", "processed_date"]


def latest_rows(store: DataFrame, keep_null_sub_category: bool = False) -> DataFrame:
    """One row per key, preferring the most recent load.

    The choice is an aggregation by key with a map-side partial step, so
    repeated loads of a key collapse before the shuffle however many there
    are; per-series windows downstream shuffle the deduplicated rows.
    Filters on key columns applied by callers reach the Parquet scan.
    """
    s = store if keep_null_sub_category else store.filter(F.col("sub_category").isNotNull())
    rank = F.struct(
        day_month_year("processed_date").alias("d"),
        F.col("file_name").alias("f"),
        F.col("quantity").alias("q"),
        F.col("processed_date").alias("p"),
    )
    best = s.groupBy(*KEY).agg(F.max(rank).alias("b"))
    return best.select(*KEY, F.col("b.q").alias("quantity"), F.col("b.f").alias("file_name"),
                       F.col("b.p").alias("processed_date"))


def with_periods(df: DataFrame, quarter_col: str = "quarter") -> DataFrame:
    """Add year, qtr (1-4) and qidx (calendar quarter index) columns."""
    q = F.col(quarter_col)
    return df.withColumns({"year": quarter_year(q), "qtr": quarter_number(q), "qidx": quarter_index(q)})


def dedup_series(store: DataFrame) -> DataFrame:
    """Exactly one row per key with all columns as stored; NULL keys are kept."""
    return latest_rows(store, keep_null_sub_category=True).select(*STORE_COLUMNS)
