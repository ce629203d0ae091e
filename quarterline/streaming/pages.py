"""Streaming upkeep of the per-address link table from newly fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.operators.discovery import discover_workbooks
from quarterline.streaming.changes import read_changes, write_changes
from quarterline.streaming.sources import table_stream

LINKS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("file_name", T.StringType())])


def run_latest_links(spark: SparkSession, tables_dir: str, links_dir: str, checkpoint: str) -> None:
    """Per url keep the discovery result of its latest successful fetch, across restarts."""
    pages = table_stream(spark, tables_dir, "pub_pages")
    found = discover_workbooks(pages).filter(F.col("status") != "fetch_failed")
    best = found.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "status", "link", "file_name")).alias("b"))
    flat = best.select("url", *[F.col(f"b.{c}").alias(c) for c in LINKS.fieldNames()[1:]])

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, links_dir, batch_id, ["url"])

    q = (flat.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_links(spark: SparkSession, links_dir: str) -> DataFrame:
    """The link table so far (empty before the first batch)."""
    return read_changes(spark, links_dir, LINKS, ["url"])
