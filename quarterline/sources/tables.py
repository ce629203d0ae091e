"""Readers for the input tables, each with a declared schema.

Declaring the schema keeps reads independent of file footers, lets Catalyst
prune columns and push filters into the Parquet scan, and fails fast when a
producer changes a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarterline.session import ensure_utc

PUB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("is_publication", T.ByteType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PAGE_REFETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

WIDE_HEADERS = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("header", T.StringType()),
])

SHEET_CELLS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("col_num", T.IntegerType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("cell_text", T.StringType()),
])

DATASET_REGISTRY = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("last_quarter", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

FLOW_LAYOUTS = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("layout", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("parent_row_id", T.LongType()),
    T.StructField("member_group", T.StringType()),
])

SERIES_STORE = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("processed_date", T.StringType()),
])

VALUE_REVISIONS = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS = {
    "pub_pages": PUB_PAGES,
    "landed_files": LANDED_FILES,
    "sheet_cells": SHEET_CELLS,
    "dataset_registry": DATASET_REGISTRY,
    "flow_layouts": FLOW_LAYOUTS,
    "series_store": SERIES_STORE,
    "value_revisions": VALUE_REVISIONS,
    "page_refetches": PAGE_REFETCHES,
    "wide_headers": WIDE_HEADERS,
}


def table_path(base_dir: str, name: str) -> str:
    """File of table `name` in `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from `base_dir` with its declared schema (UTC calendar)."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def pub_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched publication pages."""
    return read_table(spark, base_dir, "pub_pages")


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed workbook files with their content."""
    return read_table(spark, base_dir, "landed_files")


def sheet_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of extracted releases."""
    return read_table(spark, base_dir, "sheet_cells")


def dataset_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication series with their layout and last quarter taken in."""
    return read_table(spark, base_dir, "dataset_registry")


def flow_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row layouts of the sheet types."""
    return read_table(spark, base_dir, "flow_layouts")


def series_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored tidy quarterly table."""
    return read_table(spark, base_dir, "series_store")


def value_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed of value revisions."""
    return read_table(spark, base_dir, "value_revisions")


def page_refetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication pages fetched again and again."""
    return read_table(spark, base_dir, "page_refetches")


def wide_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers of the columns of wide_exports."""
    return read_table(spark, base_dir, "wide_headers")


def wide_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets exported as one wide table.  Its columns differ between exports,
    so the file's own schema is used."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, "wide_exports"))
