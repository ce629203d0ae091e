import glob
import math
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from quarterline.operators import maintenance as M
from quarterline.sources.tables import SERIES_STORE, series_store

STORE_ROWS = [
    ("d", "Imports", "Imports", "200001", 1.0, "a.xlsx", "01/01/2020"),
    ("d", "Imports", "Imports", "200001", 2.0, "b.xlsx", "01/01/2019"),
    ("d", "Imports", None, "200001", 3.0, "a.xlsx", "01/01/2020"),
    ("d", "Exports", "Exports", "200001", 4.0, "a.xlsx", "01/01/2020"),
]


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_replaces_every_matching_row_and_is_idempotent(spark):
    target = spark.createDataFrame(STORE_ROWS, SERIES_STORE)
    source = spark.createDataFrame([
        ("d", "Imports", "Imports", "200001", None, "n.xlsx", "02/02/2021"),
        ("d", "Imports", None, "200001", 9.0, "n.xlsx", "02/02/2021"),
        ("d", "Stock change", "Stock change", "200001", 5.0, "n.xlsx", "02/02/2021")], SERIES_STORE)
    once = M.upsert(target, source)
    got = _multiset(once)
    assert got == Counter([
        ("d", "Exports", "Exports", "200001", 4.0, "a.xlsx", "01/01/2020"),
        ("d", "Imports", "Imports", "200001", None, "n.xlsx", "02/02/2021"),
        ("d", "Imports", None, "200001", 9.0, "n.xlsx", "02/02/2021"),
        ("d", "Stock change", "Stock change", "200001", 5.0, "n.xlsx", "02/02/2021")])
    assert _multiset(M.upsert(once, source)) == got


def test_csv_round_trip_keeps_text_exactly(spark):
    from quarterline.plans.maintenance_jobs import TIDY_SCHEMA
    rows = [(" d ", "Cat, with comma", 'Sub "quoted"\nline two', "200104", None, "f.xlsx", "01/02/2024"),
            ("d", "  lead", "trail  ", "199901", 12.5, "g.xlsx", "01/02/2024"),
            ("d", None, "x", "000104", -3.0, "h.xlsx", "01/02/2024")]
    df = spark.createDataFrame(rows, TIDY_SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-") + "/t"
    M.write_csv(df, out)
    back = M.read_csv(spark, out, TIDY_SCHEMA)
    assert _multiset(back) == _multiset(df)


def test_partitioned_round_trip_and_dynamic_overwrite(spark, odd):
    store = series_store(spark, odd)
    out = tempfile.mkdtemp(prefix="part-") + "/store"
    M.write_partitioned(store, out)
    back = M.read_partitioned(spark, out)
    expect = store.select("*", M.year_of().alias("year"))
    assert _multiset(back) == _multiset(expect)
    years_before = {r[0] for r in back.select("year").distinct().collect()}
    one_year = store.filter(F.col("quarter").startswith("2001"))
    M.write_partitioned(one_year, out)
    again = M.read_partitioned(spark, out)
    assert {r[0] for r in again.select("year").distinct().collect()} == years_before
    assert _multiset(again) == _multiset(expect)


def test_compact_writes_fewest_files_per_year(spark, sf001):
    store = series_store(spark, sf001)
    root = tempfile.mkdtemp(prefix="compact-")
    M.write_partitioned(store.repartition(7), root + "/src")
    M.compact(spark, root + "/src", root + "/dst", rows_per_file=50)
    back = M.read_partitioned(spark, root + "/dst")
    assert _multiset(back) == _multiset(M.read_partitioned(spark, root + "/src"))
    per_year = {r["year"]: r["count"] for r in back.groupBy("year").count().collect()}
    for year, n in per_year.items():
        folder = os.path.join(root, "dst", f"year={year if year is not None else '__HIVE_DEFAULT_PARTITION__'}")
        files = glob.glob(os.path.join(folder, "*.parquet"))
        assert len(files) == math.ceil(n / 50), (year, n, len(files))
        for f in files:
            assert spark.read.parquet(f).count() <= 50
    assert M.read_partitioned(spark, root + "/src").count() == store.count()


def test_compaction_leaves_full_files_as_they_are(spark):
    rows = [("d", str(k), "c", "200101", float(k), "f", "01/01/2020") for k in range(95)]
    root = tempfile.mkdtemp(prefix="full-")
    for first, last in ((0, 20), (20, 27), (27, 47), (47, 95)):
        spark.createDataFrame(rows[first:last], SERIES_STORE).coalesce(1).withColumn("year", F.lit(2001)).write.mode("append").partitionBy("year").parquet(root + "/src")
    M.compact(spark, root + "/src", root + "/dst", rows_per_file=20)
    files = [frozenset(r.quantity for r in spark.read.parquet(f).collect()) for f in glob.glob(root + "/dst/year=2001/*.parquet")]
    assert sorted(map(len, files)) == [15, 20, 20, 20, 20] and len(frozenset().union(*files)) == 95
    assert {frozenset(map(float, range(20))), frozenset(map(float, range(27, 47)))} <= set(files)


def test_advance_seen_moves_only_new_datasets(spark, sf001):
    import datetime as dt
    from quarterline.operators import releases as R
    from quarterline.plans.maintenance_jobs import advance_seen
    from quarterline.sources.tables import dataset_registry, sheet_cells
    run_ts = dt.datetime(2030, 1, 1)
    got = {r["dataset"]: r for r in advance_seen(spark, sf001, run_ts=run_ts).collect()}
    registry = {r["dataset"]: r for r in dataset_registry(spark, sf001).collect()}
    gate = {r["dataset"]: r for r in R.freshness_gate(R.quarter_cells(sheet_cells(spark, sf001)),
                                                       dataset_registry(spark, sf001)).collect()}
    assert set(got) == set(registry) | set(gate)
    for d, r in got.items():
        g = gate.get(d)
        if g is not None and g["is_new"]:
            assert r["last_quarter"] == g["next_seen"] and r["updated_at"] == run_ts
        else:
            assert r["last_quarter"] == registry[d]["last_quarter"]
            assert r["updated_at"] == registry[d]["updated_at"]


def test_csv_single_file_on_request(spark, sf001):
    from quarterline.plans.maintenance_jobs import TIDY_SCHEMA
    from quarterline.plans.release_jobs import tidy_current
    df = tidy_current(spark, sf001, run_date="2024-01-02")
    out = tempfile.mkdtemp(prefix="csv1-") + "/t"
    M.write_csv(df, out, num_files=1)
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1
    assert _multiset(M.read_csv(spark, out, TIDY_SCHEMA)) == _multiset(df)
