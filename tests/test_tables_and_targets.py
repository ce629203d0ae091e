"""Tables stored as folders, wide exports, landed workbooks, histories and odd cells, mostly on made-up rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarterline.functions.numbers import finite_number
from quarterline.operators import maintenance, releases, revisions, wide
from quarterline.operators.learning import series_clusters
from quarterline.plans import landing_jobs
from quarterline.sources.tables import landed_files, series_store


def test_numbers_in_text(spark):
    texts = ["12", "-1.5", ".5", "1e3", " 7 ", "12d", "5f", "NaN", "Infinity", "1e999", "[x]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(finite_number(F.col("t")).alias("v")).collect()
    assert [r.v for r in rows] == [12, -1.5, 0.5, 1000, 7] + [None] * 8


def test_wide_exports_are_named_and_tidied(spark):
    headers = spark.createDataFrame(
        [("c1", "Column1"), ("c2", "Unit of measure"), ("c3", "2002\n1st quarter"), ("c4", "2002"), ("c5", "2002_3nd quarter [provisional]"),
         ("c6", "2002 1st quarter [revised]")], "column_name string, header string")
    rows = spark.createDataFrame(
        [(1, "d", "f", 6, "Production [note 1]", "kt", 5.0, 9, "4", 7.0), (2, "d", "f", 7, "Crude", "kt", 2.0, 9, "[x]", 7.0),
         (3, "d", "f", 8, "NGLs", "kt", 3.0, 9, "1.5", 7.0), (4, "d", "f", 9, None, "kt", 3.0, 9, "1.5", 7.0)],
        "row_key long, dataset string, file_name string, row_num int, c1 string, c2 string, c3 double, c4 long, c5 string, c6 double")
    named = wide.named_by_headers(rows, headers)
    assert named.columns[4:] == ["Category", "Unit_of_measure", "200201", "2002", "200203", "200201_c6"]
    registry = spark.createDataFrame([("d", "oil")], "dataset string, layout string")
    layout = spark.createDataFrame([("oil", 0, "Production", None, None), ("oil", 1, "Crude", 0, "Both"), ("oil", 2, "NGLs", 0, "Both")],
                                   "layout string, row_id long, label string, parent_row_id long, member_group string")
    found = {(r.Sub_Category, r.Quarter): r.Quantity for r in wide.tidy_wide_exports(named, registry, layout).collect()}
    assert found == {("Production", "200201"): 5, ("Production", "200203"): 4, ("Production_Both", "200201"): 5,
                     ("Production_Both", "200203"): 1.5}


def test_newest_landed_workbooks_are_tidied(spark, sf001):
    tidy = landing_jobs.tidy_landed_workbooks(spark, sf001, "2024-01-02")
    assert tidy.columns == releases.TIDY_COLUMNS
    assert tidy.groupBy("dataset", "Category", "Sub_Category", "Quarter").count().where("count > 1").isEmpty()
    picked = {r.path.split("/")[-1] for r in landing_jobs.latest_file(spark, sf001).collect()}
    names = {r.FileName for r in tidy.select("FileName").distinct().collect()}
    assert names and names <= picked and landed_files(spark, sf001).count() > len(names)


def test_annual_totals_are_checked(spark):
    heads = ["Column1", "2002 1st quarter", "2002 2nd quarter", "2002 3rd quarter", "2002 4th quarter", " 2002 ", "2003 1st quarter", "2003"]
    rows = {5: heads, 6: ["Good [note 1]", "1", "2", "3", "4", "10.5", "1", "1"], 7: [None, "1", "2", "3", "4", "12", "x", "x"]}
    cells = [("p", "d", r, c + 1, t) for r, texts in rows.items() for c, t in enumerate(texts) if t]
    qcells = spark.createDataFrame(cells, "path string, dataset string, row_num int, col_num int, cell_text string")
    found = {(r.row_num, r.year): tuple(r)[3:] for r in releases.annual_column_check(qcells).collect()}
    assert found == {(6, 2002): ("Good", 2002, 10.5, 4, 10, 0.5, True), (6, 2003): ("Good", 2003, 1, 1, 1, None, None),
                     (7, 2002): (None, 2002, 12, 4, 10, 2, False)}


def test_validity_periods(spark):
    day = lambda d: dt.datetime(2020, 1, d)
    rows = [(1, 1.0, 1), (2, 1.0, 2), (3, None, 3), (4, None, 4), (5, 1.0, 5), (6, 9.0, 6), (7, 2.0, 6)]
    rev = spark.createDataFrame([(i, "d", "c", None, "202001", q, day(p), day(10)) for i, q, p in rows + rows[:1]],
                                "revision_id long, dataset string, category string, sub_category string, quarter string, "
                                "quantity double, published_at timestamp, received_at timestamp")
    found = sorted(revisions.value_validity(rev).select("valid_from", "valid_to", "quantity", "revision_id", "n_revisions").collect())
    assert [tuple(r) for r in found] == [(day(1), day(3), 1, 1, 2), (day(3), day(5), None, 3, 2), (day(5), day(6), 1, 5, 1),
                                        (day(6), None, 2, 7, 1)]


def test_series_of_zeros_do_not_stop_clustering(spark, sf001):
    store = series_store(spark, sf001)
    zeros = store.where("quantity IS NOT NULL").limit(1).select("dataset").crossJoin(
        spark.range(24).select(F.format_string("%d%02d", (F.col("id") / 4).cast("int") + 2000, F.col("id") % 4 + 1).alias("quarter"))
    ).select("dataset", F.lit("closed").alias("category"), F.lit("closed").alias("sub_category"), "quarter",
             F.lit(0.0).alias("quantity"), F.lit("f").alias("file_name"), F.lit("01/01/2020").alias("processed_date"))
    assert series_clusters(store.union(zeros)).where("category = 'closed'").isEmpty()


def test_a_large_year_is_written_by_several_tasks(spark):
    rows = spark.range(400_000).select(
        F.lit("d").alias("dataset"), F.uuid().alias("category"), F.uuid().alias("sub_category"), F.lit("200101").alias("quarter"),
        F.rand().alias("quantity"), F.lit("f").alias("file_name"), F.lit("01/01/2020").alias("processed_date"))
    folder = tempfile.mkdtemp(prefix="years-") + "/store"
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        maintenance.write_partitioned(rows, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes") if old is None else spark.conf.set(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len([f for f in os.listdir(f"{folder}/year=2001") if f.endswith(".parquet")]) > 1
