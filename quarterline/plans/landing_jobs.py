"""Jobs over landed workbook files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators import landing as L
from quarterline.operators import releases as R
from quarterline.plans.release_jobs import write_tidy, write_validation_failures
from quarterline.session import new_output_dir
from quarterline.sources.tables import dataset_registry, flow_layouts, landed_files, sheet_cells
from quarterline.sources.workbooks import CELL_SCHEMA, decode_cells
from quarterline.streaming.versions import output_version

log = logging.getLogger("quarterline")


def _with_batch_size(spark: SparkSession, n: int):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(n))
    return key, old


def _restore(spark: SparkSession, key: str, old):
    if old is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, old)


def ingest_landed_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the Quarter tab of every landed .xlsx file into the cell table and write it."""
    files = landed_files(spark, tables_dir)
    out = new_output_dir(spark, "ingest_landed_workbooks")
    key, old = _with_batch_size(spark, 1)
    try:
        decode_cells(files).write.mode("overwrite").parquet(out)
    finally:
        _restore(spark, key, old)
    return spark.read.parquet(out)


def quarantine_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the list of unusable landed files with their reasons."""
    out = new_output_dir(spark, "quarantine_bad_files")
    key, old = _with_batch_size(spark, 1)
    try:
        L.quarantine(landed_files(spark, tables_dir)).write.mode("overwrite").parquet(out)
    finally:
        _restore(spark, key, old)
    return spark.read.parquet(out)


def latest_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset the most recently modified .xlsx file."""
    return L.latest_file(landed_files(spark, tables_dir))


def landed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dataset's newest landed workbook brings a new quarter, read from its header alone."""
    return L.landed_freshness(landed_files(spark, tables_dir), dataset_registry(spark, tables_dir))


def sample_files_for_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three landed files per dataset chosen at random (reproducibly) for audit."""
    return L.sample_files(landed_files(spark, tables_dir))


def tidy_landed_workbooks(spark: SparkSession, tables_dir: str, run_date=None, target: str | None = None) -> DataFrame:
    """From the landing folder to the tidy table, by each dataset's newest workbook.

    The table becomes the latest version in the folder `target`, if given.
    The picked files that could not be read, with the reason, and every failed
    check are written to tables of their own, which the log names.  A file
    that fails a check still gives its rows; an unreadable one gives none, and
    no older file stands in for it.
    """
    work = new_output_dir(spark, "landed_workbooks")
    files = landed_files(spark, tables_dir)
    picked = L.latest_file(files).select("file_id", "dataset", "path")
    key, old = _with_batch_size(spark, 1)
    try:
        decode_cells(files.join(picked, ["file_id", "dataset", "path"], "left_semi")).write.mode("overwrite").parquet(f"{work}/cells")
    finally:
        _restore(spark, key, old)
    cells = spark.read.schema(CELL_SCHEMA).parquet(f"{work}/cells")
    cells.where("error IS NOT NULL").select("file_id", "dataset", "path", F.col("error").alias("reason")).write.mode(
        "overwrite").parquet(f"{work}/unreadable")
    log.info("picked files that cannot be read are listed in %s/unreadable", work)
    readable = cells.where("error IS NULL").withColumn("modified_at", F.lit(None).cast("timestamp"))
    write_validation_failures(R.validation_report(readable), f"{work}/failures")
    return write_tidy(R.tidy(readable, dataset_registry(spark, tables_dir), flow_layouts(spark, tables_dir), run_date),
                      output_version(spark, "tidy_landed_workbooks", target))


def rebuild_store(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Write the stored table anew from every release ever extracted or landed.

    Landed files that cannot be read are written to a table of their own, with
    the reason; the log names it.
    """
    work = new_output_dir(spark, "rebuild_store")
    files = landed_files(spark, tables_dir)
    key, old = _with_batch_size(spark, 1)
    try:
        decode_cells(files).write.parquet(f"{work}/cells")
    finally:
        _restore(spark, key, old)
    decoded = spark.read.schema(CELL_SCHEMA).parquet(f"{work}/cells")
    decoded.where("error IS NOT NULL").select("file_id", "dataset", "path", F.col("error").alias("reason")).write.parquet(f"{work}/unreadable")
    log.info("landed files that cannot be read are listed in %s/unreadable", work)
    columns = ["path", "dataset", "modified_at", "row_num", "col_num", "cell_text", "file_path", "file_id"]
    landed = decoded.where("error IS NULL").withColumnRenamed("path", "file_path").join(
        files.select("file_id", F.col("modification_time").alias("modified_at")), "file_id").withColumn(
        "path", F.concat_ws("#", "file_path", F.col("file_id").cast("string")))
    extracted = R.quarter_cells_raw(sheet_cells(spark, tables_dir)).withColumns(
        {"file_path": F.col("path"), "file_id": F.lit(None).cast("long")})
    store = R.rebuilt_store(extracted.select(columns).union(landed.select(columns)), dataset_registry(spark, tables_dir),
                            flow_layouts(spark, tables_dir), run_date)
    store.write.parquet(f"{work}/store")
    return spark.read.schema(store.schema).parquet(f"{work}/store")
