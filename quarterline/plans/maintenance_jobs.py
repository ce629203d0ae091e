"""Jobs that merge releases into the store and write it out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterline.operators import maintenance as M
from quarterline.operators import releases as R
from quarterline.operators import year_store as Y
from quarterline.plans.release_jobs import tidy_current
from quarterline.session import new_output_dir
from quarterline.sources.tables import dataset_registry, flow_layouts, series_store, sheet_cells
from quarterline.streaming.versions import output_version

TIDY_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("Category", T.StringType()),
    T.StructField("Sub_Category", T.StringType()), T.StructField("Quarter", T.StringType()),
    T.StructField("Quantity", T.DoubleType()), T.StructField("FileName", T.StringType()),
    T.StructField("ProcessedDate", T.StringType())])


def upsert_release(spark: SparkSession, tables_dir: str, run_date=None, target: str | None = None) -> DataFrame:
    """Merge the current releases' tidy rows into the store and write the result.

    It becomes the latest version in the folder `target`, if given.
    """
    source = M.tidy_as_store(tidy_current(spark, tables_dir, run_date))
    merged = M.upsert(series_store(spark, tables_dir), source)
    out = output_version(spark, "upsert_release", target)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def publish_csv(spark: SparkSession, tables_dir: str, run_date=None, target: str | None = None) -> DataFrame:
    """Write the current releases' tidy table as a CSV folder and return it as read back.

    It becomes the latest version in the folder `target`, if given.
    """
    out = output_version(spark, "publish_csv", target)
    M.write_csv(tidy_current(spark, tables_dir, run_date).select(*R.TIDY_COLUMNS), out)
    return M.read_csv(spark, out, TIDY_SCHEMA)


def store_partitioned(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the store partitioned by year and return what was written.

    In the folder `target`, if given, the years of this store replace those of
    earlier runs, and other years stay.
    """
    out = target or new_output_dir(spark, "store_partitioned")
    Y.write_years(series_store(spark, tables_dir), out)
    return Y.read_years(spark, out)


def compact_store(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Partition the store by year, then rewrite it into few large files in a new folder."""
    src = new_output_dir(spark, "store_partitioned")
    M.write_partitioned(series_store(spark, tables_dir), src)
    dst = new_output_dir(spark, "compact_store")
    M.compact(spark, src, dst, rows_per_file)
    return M.read_partitioned(spark, dst)


def advance_seen(spark: SparkSession, tables_dir: str, run_ts=None, run_date=None) -> DataFrame:
    """Take in the newer releases, then write the next registry version.

    Datasets whose newest release holds a newer quarter have its tidy rows
    upserted into the store, written as a new store version; only once that
    write has succeeded is the registry written, with their last seen
    quarter advanced.  A failed store write leaves the registry as it was.
    """
    registry = dataset_registry(spark, tables_dir)
    gate = R.freshness_gate(R.quarter_cells_raw(sheet_cells(spark, tables_dir)), registry)
    raw = R.of_releases(R.quarter_cells_raw(sheet_cells(spark, tables_dir)), gate.filter("is_new"))
    source = M.tidy_as_store(R.tidy(raw, registry, flow_layouts(spark, tables_dir), run_date=run_date))
    store_out = new_output_dir(spark, "series_store")
    M.upsert(series_store(spark, tables_dir), source).write.mode("overwrite").parquet(store_out)
    nxt = M.advance_registry(registry, gate, run_ts)
    out = new_output_dir(spark, "dataset_registry")
    nxt.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
