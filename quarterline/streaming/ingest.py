"""Incremental intake of landed workbooks.

Landed files are read as a file stream.  For every micro-batch the job
decodes the Quarter tab of each workbook once (writing the decoded cells as
that batch's cell table), quarantines files it cannot read, finds each
file's latest quarter and accepts, per dataset, only files that move the
last seen quarter forward.  Accepted files' tidy rows are upserted into the
store in the order latest quarter, modification time, path, and only then is
the seen table advanced.  The store, the seen table and the quarantine list are
logs of changes: a batch writes its own rows, never the whole table, and a
replayed batch writes the same rows from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.functions.labels import file_name
from quarterline.functions.periods import seen_quarter
from quarterline.operators import releases as R
from quarterline.operators.maintenance import tidy_as_store, upsert
from quarterline.operators.store import KEY, STORE_COLUMNS
from quarterline.session import arrow_batches_of
from quarterline.sources.tables import SERIES_STORE
from quarterline.sources.workbooks import CELL_SCHEMA, EMPTY, NOT_WORKBOOK, decode_cells, is_workbook_path
from quarterline.streaming.changes import read_changes, segments, write_changes
from quarterline.streaming.sources import table_stream
from quarterline.streaming.versions import read_latest, write_version

SEEN = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("seen_quarter", T.StringType())])
QUARANTINE = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("dataset", T.StringType()),
                           T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])
DECODED = T.StructType(list(CELL_SCHEMA.fields) + [T.StructField("modification_time", T.TimestampType())])


def accepted_files(latest: DataFrame, seen: DataFrame) -> DataFrame:
    """Files that move their dataset's seen quarter forward, in intake order.

    Taking files in order of latest quarter, a file is accepted when its
    quarter is above everything seen so far; that is the first file of each
    distinct latest quarter above the starting seen quarter.
    """
    j = latest.filter(F.col("latest_quarter").isNotNull()).join(seen, "dataset", "left")
    j = j.filter(F.col("seen_quarter").isNull() | (F.col("latest_quarter") > F.col("seen_quarter")))
    w = Window.partitionBy("dataset", "latest_quarter").orderBy("modification_time", "orig_path", "file_id")
    return j.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n", "seen_quarter")


def ingest_batch(spark: SparkSession, files: DataFrame, batch_id: int, out_dir: str,
                 registry: DataFrame, layouts: DataFrame, run_date=None) -> None:
    """Handle one micro-batch of landed files (see the module docstring)."""
    cells_dir, q_dir = f"{out_dir}/cells", f"{out_dir}/quarantine"
    store_dir, seen_dir = f"{out_dir}/store", f"{out_dir}/seen"
    meta = files.select("file_id", "dataset", "path", "modification_time", "length")
    decoded = decode_cells(files).join(meta.select("file_id", "modification_time"), "file_id")
    with arrow_batches_of(files.sparkSession, 1):  # one workbook at a time
        write_version(decoded, cells_dir, batch_id)
    decoded = read_latest(spark, cells_dir, DECODED, before=batch_id + 1)

    errors = decoded.filter(F.col("error").isNotNull()).select("file_id", "error").distinct()
    reason = (F.when(~is_workbook_path("path"), NOT_WORKBOOK).when(F.col("length") == 0, EMPTY)
              .otherwise(F.col("error")))
    bad = (meta.join(errors, "file_id", "left")
           .select("file_id", "dataset", "path", reason.alias("reason")).filter(F.col("reason").isNotNull()))
    write_changes(bad, q_dir, batch_id, ["file_id"])

    good = decoded.filter(F.col("error").isNull())
    qcells = good.select(F.concat_ws("#", "path", F.col("file_id").cast("string")).alias("path"),
                         F.col("path").alias("orig_path"), "file_id", "dataset",
                         F.col("modification_time").alias("modified_at"), "row_num", "col_num", "cell_text")
    releases = qcells.select("path", "orig_path", "file_id", "dataset", F.col("modified_at").alias("modification_time")).distinct()
    latest = R.latest_periods(qcells).join(releases, "path")

    first = not segments(spark, seen_dir, batch_id)
    seen = (registry.select("dataset", seen_quarter("last_quarter").alias("seen_quarter")) if first
            else read_changes(spark, seen_dir, SEEN, ["dataset"], batch_id))
    accepted = accepted_files(latest, seen)

    tidy = R.tidy(R.of_releases(qcells, accepted), registry, layouts,
                  run_date=run_date, keep_path=True)
    order = accepted.select("path", F.struct("latest_quarter", "modification_time", "orig_path", "file_id").alias("o"),
                            file_name("orig_path").alias("real_name"))
    rows = tidy.join(order, "path").withColumn("FileName", F.col("real_name"))
    source = tidy_as_store(rows.groupBy("dataset", "Category", "Sub_Category", "Quarter")
                           .agg(F.max_by(F.struct("Quantity", "FileName", "ProcessedDate"), "o").alias("r"))
                           .select("dataset", "Category", "Sub_Category", "Quarter", "r.Quantity", "r.FileName",
                                   "r.ProcessedDate"))
    write_changes(source, store_dir, batch_id, KEY)

    moved = accepted.groupBy("dataset").agg(F.max("latest_quarter").alias("seen_quarter"))
    if first:  # the registry's quarters are written once, so a later registry can't change a replay
        moved = moved.union(seen.join(moved, "dataset", "left_anti"))
    write_changes(moved, seen_dir, batch_id, ["dataset"])


def run_ingest(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, registry: DataFrame,
               layouts: DataFrame, run_date=None, max_files_per_trigger: int | None = None,
               files: DataFrame | None = None) -> None:
    """Process every landed file not yet taken, batch by batch, then stop.

    Files come from the landed_files table in `tables_dir`, or from `files`, a
    streaming DataFrame of the same shape such as `landing_folder_stream`.
    """
    if files is None:
        files = table_stream(spark, tables_dir, "landed_files", max_files_per_trigger)
    q = (files.writeStream
         .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out_dir, registry, layouts, run_date))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_store(spark: SparkSession, out_dir: str, store0: DataFrame, before: int | None = None) -> DataFrame:
    """The starting store with everything taken in so far, or taken in before a batch."""
    return upsert(store0.select(*STORE_COLUMNS), read_changes(spark, f"{out_dir}/store", SERIES_STORE, KEY, before))


def seen_quarters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per dataset the last quarter taken in."""
    return read_changes(spark, f"{out_dir}/seen", SEEN, ["dataset"])


def quarantined_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Landed files that could not be used, with the reason."""
    return read_changes(spark, f"{out_dir}/quarantine", QUARANTINE, ["file_id"])
