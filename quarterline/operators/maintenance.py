"""Keeping the stored quarterly table: merge, publish, partition and compact.

Storage here is plain Parquet or CSV folders, which have no transactions, so
every job writes a new folder (a new version) and leaves the previous one
readable; a reader switches versions by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.operators.store import KEY, STORE_COLUMNS
from quarterline.sources.tables import SERIES_STORE

TIDY_TO_STORE = {"Category": "category", "Sub_Category": "sub_category", "Quarter": "quarter",
                 "Quantity": "quantity", "FileName": "file_name", "ProcessedDate": "processed_date"}

STORE_WITH_YEAR = T.StructType(list(SERIES_STORE.fields) + [T.StructField("year", T.IntegerType())])


def tidy_as_store(tidy: DataFrame) -> DataFrame:
    """Tidy rows under the store's column names."""
    return tidy.withColumnsRenamed(TIDY_TO_STORE).select(*STORE_COLUMNS)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Replace every target row whose key a source row has; insert the rest.

    Keys compare null-safely.  Target rows without a matching key stay as
    they are, duplicates included; every source row is kept, so a source NULL
    quantity overwrites a stored value.  Applying the same source again gives
    the same rows.  Only the source keys are shuffled against the target.
    """
    src_keys = source.select(*keys).distinct()
    cond = [target[k].eqNullSafe(src_keys[k]) for k in keys]
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def year_of(quarter: str = "quarter"):
    """Year as int from a quarter that starts with four digits, else NULL."""
    q = F.col(quarter)
    return F.when(q.rlike(r"^\d{4}"), F.substring(q, 1, 4).try_cast("int"))


def by_year(store: DataFrame) -> DataFrame:
    """Store rows with their year, dealt out for writing by year.

    Small years share a task, and a large one is split among several.
    """
    return store.select(*STORE_COLUMNS, year_of().alias("year")).hint("rebalance", "year")


def write_partitioned(store: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write rows partitioned by year, replacing only the year partitions present."""
    (by_year(store).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").format(fmt).save(folder))


def read_partitioned(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read a year-partitioned store back with quarter as text and year as int."""
    return spark.read.schema(STORE_WITH_YEAR).format(fmt).load(folder).select(*STORE_COLUMNS, "year")


def compact(spark: SparkSession, src: str, dst: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite a year-partitioned Parquet store into the fewest files of at most rows_per_file rows.

    The files of a year are laid end to end, full ones first, by the number of
    rows each has.  A row's place in that line follows from its file and its
    position there, which Parquet knows, and tells the new file it goes to.  So
    rows are neither ranked nor counted, they are shuffled once, and a file that
    is full already comes out as it was.
    """
    where = ["_metadata.file_path", "_metadata.row_index"]
    rows = spark.read.schema(STORE_WITH_YEAR).parquet(src).select(*STORE_COLUMNS, "year", *where)
    files = rows.groupBy("year", "file_path").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("year").orderBy(F.desc(F.col("rows") == rows_per_file), "file_path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_path", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    placed = rows.join(files, "file_path").withColumn("part", F.floor((F.col("offset") + F.col("row_index")) / rows_per_file))
    # Sorted by part, so that parts which share a task don't mix.
    (placed.repartition("year", "part").sortWithinPartitions("year", "part").select(*STORE_COLUMNS, "year")
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy("year").parquet(dst))


def write_csv(df: DataFrame, folder: str, num_files: int | None = None) -> None:
    """CSV with a header row, overwriting the folder; spaces and newlines in text survive.

    NULL is written as an empty field.  An empty string reads back as NULL,
    which the tidy table never holds: its labels, quarters and names are
    non-empty.  `num_files` asks for that many part files (one for a single
    file); by default every task writes its own part in parallel.
    """
    if num_files:
        df = df.coalesce(num_files)
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).option("escape", '"')
     .csv(folder))


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by write_csv with an explicit schema."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("mode", "FAILFAST")
            .csv(folder))


def advance_registry(registry: DataFrame, gate: DataFrame, run_ts=None) -> DataFrame:
    """The next registry version: datasets with a new quarter get next_seen and run_ts."""
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    g = gate.select("dataset", "is_new", "next_seen")
    j = registry.join(g, "dataset", "full")
    new = F.coalesce(F.col("is_new"), F.lit(False))
    return j.select("dataset", "layout", "title",
                    F.when(new, F.col("next_seen")).otherwise(F.col("last_quarter")).alias("last_quarter"),
                    F.when(new, ts).otherwise(F.col("updated_at")).alias("updated_at"))
