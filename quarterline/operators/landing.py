"""Landed workbook files: choosing, sampling and screening them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.periods import header_quarter, seen_quarter
from quarterline.operators.releases import HEADER_ROW
from quarterline.sources.workbooks import decode_cells, file_status, is_workbook_path


def latest_file(files: DataFrame) -> DataFrame:
    """Per dataset the most recently modified .xlsx file (ties: greater path, then file_id).

    Reads metadata only; an aggregation, so a dataset with very many files is
    reduced map-side.
    """
    meta = files.select("file_id", "dataset", "path", "modification_time").filter(is_workbook_path("path"))
    best = meta.groupBy("dataset").agg(F.max(F.struct("modification_time", "path", "file_id")).alias("b"))
    return best.select("dataset", F.col("b.file_id").alias("file_id"), F.col("b.path").alias("path"),
                       F.col("b.modification_time").alias("modification_time"))


def sample_files(files: DataFrame, k: int = 3, seed: int = 7, buckets: int = 64) -> DataFrame:
    """min(k, n) files per dataset chosen uniformly at random, reproducible by seed.

    Each file gets a seeded hash as its random key; the k smallest keys per
    dataset are the sample.  The top-k runs in two rounds, first within
    (dataset, hash bucket) and then over at most k x buckets survivors, so a
    dataset holding most of the files is never ranked in a single task.
    """
    meta = files.select("file_id", "dataset", "path", "modification_time")
    keyed = meta.withColumn("_r", F.xxhash64(F.lit(seed), "file_id"))
    keyed = keyed.withColumn("_b", F.pmod(F.col("_r"), F.lit(buckets)))
    w1 = Window.partitionBy("dataset", "_b").orderBy("_r", "file_id")
    first = keyed.withColumn("_n", F.row_number().over(w1)).filter(F.col("_n") <= k)
    w2 = Window.partitionBy("dataset").orderBy("_r", "file_id")
    chosen = first.withColumn("_n", F.row_number().over(w2)).filter(F.col("_n") <= k)
    return chosen.select("dataset", "file_id", "path", "modification_time")


def quarantine(files: DataFrame, sheet_name: str = "Quarter") -> DataFrame:
    """Files the workbook reader must not use, with the first reason that applies."""
    return file_status(files, sheet_name).filter(F.col("reason").isNotNull())


def landed_freshness(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Whether each dataset's newest landed workbook holds a quarter newer than the one seen.

    Workbooks are read up to their header row only.  A file that cannot be read
    that far has no quarter, so it is not new.
    """
    newest = latest_file(files)
    heads = decode_cells(files.join(newest.select("file_id"), "file_id", "left_semi"), last_row=HEADER_ROW)
    header = (F.col("row_num") == HEADER_ROW) & (F.col("col_num") >= 2)
    latest = heads.groupBy("file_id").agg(F.max("error").alias("error"), F.max(F.when(header, header_quarter("cell_text"))).alias("latest_quarter"))
    seen = registry.select("dataset", seen_quarter("last_quarter").alias("seen_quarter"))
    found = newest.join(latest, "file_id", "left").join(seen, "dataset", "left")
    is_new = F.col("latest_quarter").isNotNull() & (F.col("seen_quarter").isNull() | (F.col("latest_quarter") > F.col("seen_quarter")))
    return found.select("dataset", "file_id", "path", "error", "latest_quarter", "seen_quarter", F.coalesce(is_new, F.lit(False)).alias("is_new"))
