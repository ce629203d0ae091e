"""A store in year partitions: what a write replaces, and what it leaves alone."""

import os
import tempfile
from collections import Counter

from quarterline.operators.maintenance import upsert, year_of
from quarterline.operators.year_store import newest_years, read_years, upsert_years, write_years
from quarterline.plans.maintenance_jobs import store_partitioned
from quarterline.sources.tables import SERIES_STORE, series_store
from tests.compare import assert_same


def rows(*quarters, quantity=1.0):
    return [("d", "c", "c", q, quantity, "f", "01/01/2020") for q in quarters]


def held(df):
    return Counter((r.quarter, r.quantity, r.year) for r in df.collect())


def test_a_write_replaces_only_its_years(spark):
    base = tempfile.mkdtemp(prefix="years-")
    write_years(spark.createDataFrame(rows("200101", "200101", "200201", "unknown"), SERIES_STORE), base)
    write_years(spark.createDataFrame(rows("200202", "200301", quantity=2.0), SERIES_STORE), base)
    assert held(read_years(spark, base)) == {("200101", 1, 2001): 2, ("unknown", 1, None): 1, ("200202", 2, 2002): 1, ("200301", 2, 2003): 1}
    assert held(read_years(spark, base, {None, 2003})) == {("unknown", 1, None): 1, ("200301", 2, 2003): 1}


def test_an_upsert_neither_reads_nor_writes_other_years(spark, odd):
    base = tempfile.mkdtemp(prefix="years-")
    store = series_store(spark, odd)
    write_years(store, base)
    before = newest_years(spark, base)
    source = spark.createDataFrame(rows("200101", "200102", quantity=5.0) + rows("bad"), SERIES_STORE)
    for year, version in before.items():  # an unreadable file shows that nobody reads the year
        if year not in ("2001", "__HIVE_DEFAULT_PARTITION__"):
            with open(f"{base}/v={version}/year={year}/part-broken.parquet", "w") as f:
                f.write("made up for the test")
    upsert_years(source, base)
    assert {n for n in os.listdir(f"{base}/v=1") if n.startswith("year=")} == {"year=2001", "year=__HIVE_DEFAULT_PARTITION__"}
    for year, version in before.items():
        if os.path.exists(f"{base}/v={version}/year={year}/part-broken.parquet"):
            os.remove(f"{base}/v={version}/year={year}/part-broken.parquet")
    merged = upsert(store, source)
    assert held(read_years(spark, base)) == held(merged.select("quarter", "quantity", year_of().alias("year")))


def test_the_job_run_twice_on_one_folder_keeps_one_store(spark, odd):
    target = tempfile.mkdtemp(prefix="target-")
    first = store_partitioned(spark, odd, target).toPandas()
    assert_same(store_partitioned(spark, odd, target), first)
