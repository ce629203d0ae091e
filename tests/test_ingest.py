import datetime as dt
import os
import tempfile
from collections import Counter

from quarterline.sources.tables import DATASET_REGISTRY, FLOW_LAYOUTS, LANDED_FILES, SERIES_STORE
from quarterline.streaming import ingest as I
from tests.workbooks_util import make_xlsx, quarter_sheet

LAYOUTS = [(1, "oil", 0, "Indigenous production", None, None),
           (2, "oil", 1, "Crude oil", 0, "Crude Oil & NGLs"),
           (3, "oil", 2, "NGLs", 0, "Crude Oil & NGLs")]


def workbook(quarters, base):
    headers = [f"{q[:4]} {int(q[4:])}{'st' if q[4:] == '01' else 'nd' if q[4:] == '02' else 'rd' if q[4:] == '03' else 'th'} quarter"
               for q in quarters]
    rows = [("Indigenous production [note 1]", [base + i for i in range(len(quarters))]),
            (" Crude oil ", [base + 10 + i for i in range(len(quarters))]),
            ("NGLs", [None] + [base + 20 + i for i in range(1, len(quarters))])]
    return make_xlsx({"Contents": "", "Quarter": quarter_sheet(headers, rows)})


def _put(spark, rows, folder, name):
    stage = tempfile.mkdtemp(prefix="stage-")
    spark.createDataFrame(rows, LANDED_FILES).coalesce(1).write.parquet(stage + "/d")
    part = [f for f in os.listdir(stage + "/d") if f.endswith(".parquet")][0]
    os.replace(os.path.join(stage, "d", part), os.path.join(folder, name))


def test_accepts_only_newer_quarters_in_order(spark):
    t = dt.datetime(2024, 1, 1)
    f1 = workbook(["200004", "200101"], 100)
    f2 = workbook(["200102", "200103"], 200)
    f3 = workbook(["200102", "200103"], 300)
    f4 = workbook(["200103", "200104"], 400)
    # Made-up landed files for the test; file 5 is deliberately cut off.
    part1 = [(1, "a", "/landing/a/old.xlsx", t, len(f1), f1),
             (2, "a", "/landing/a/new.xlsx", t + dt.timedelta(days=1), len(f2), f2),
             (5, "a", "/landing/a/broken.xlsx", t, 12, f2[:12])]
    part2 = [(3, "a", "/landing/a/same.xlsx", t + dt.timedelta(days=2), len(f3), f3),
             (4, "a", "/landing/a/newer.xlsx", t + dt.timedelta(days=3), len(f4), f4)]
    folder = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="ingest-")
    registry = spark.createDataFrame([("a", "oil", "A", "2001 2nd quarter", t)], DATASET_REGISTRY)
    layouts = spark.createDataFrame(LAYOUTS, FLOW_LAYOUTS)
    store0 = spark.createDataFrame([
        ("a", "Indigenous production", "Indigenous production", "200001", 1.0, "s.xlsx", "01/01/2020"),
        ("a", "Indigenous production", "Indigenous production", "200101", 2.0, "s.xlsx", "01/01/2020"),
        ("a", "Indigenous production", "Indigenous production", "200101", 3.0, "s.xlsx", "01/01/2019")],
        SERIES_STORE)
    run = dict(registry=registry, layouts=layouts, run_date="2024-05-06")
    _put(spark, part1, folder, "landed_files-0001.parquet")
    I.run_ingest(spark, folder, work, work + "/ck", **run)
    _put(spark, part2, folder, "landed_files-0002.parquet")
    I.run_ingest(spark, folder, work, work + "/ck", **run)
    first = Counter(tuple(r) for r in I.current_store(spark, work, store0).collect())
    I.run_ingest(spark, folder, work, work + "/ck", **run)
    again = Counter(tuple(r) for r in I.current_store(spark, work, store0).collect())
    assert first == again

    # f1 is not newer than the seen 200102; f2 (200103) then f4 (200104) are taken; f3 repeats 200103.
    expected = Counter({
        ("a", "Indigenous production", "Indigenous production", "200001", 1.0, "s.xlsx", "01/01/2020"): 1,
        ("a", "Indigenous production", "Indigenous production", "200101", 2.0, "s.xlsx", "01/01/2020"): 1,
        ("a", "Indigenous production", "Indigenous production", "200101", 3.0, "s.xlsx", "01/01/2019"): 1,
        ("a", "Indigenous production", "Indigenous production", "200102", 200.0, "new.xlsx", "06/05/2024"): 1,
        ("a", "Indigenous production", "Indigenous production_Crude Oil & NGLs", "200102", 210.0, "new.xlsx",
         "06/05/2024"): 1,
        ("a", "Indigenous production", "Indigenous production", "200103", 400.0, "newer.xlsx", "06/05/2024"): 1,
        ("a", "Indigenous production", "Indigenous production_Crude Oil & NGLs", "200103", 410.0, "newer.xlsx",
         "06/05/2024"): 1,
        ("a", "Indigenous production", "Indigenous production", "200104", 401.0, "newer.xlsx", "06/05/2024"): 1,
        ("a", "Indigenous production", "Indigenous production_Crude Oil & NGLs", "200104", 411.0 + 421.0,
         "newer.xlsx", "06/05/2024"): 1,
    })
    assert first == expected
    assert {r["file_id"]: r["reason"] for r in I.quarantined_files(spark, work).collect()} == {5: "unreadable"}
    assert {r["dataset"]: r["seen_quarter"] for r in I.seen_quarters(spark, work).collect()} == {"a": "200104"}


def test_workbooks_are_decoded_one_at_a_time(spark, monkeypatch):
    t, content = dt.datetime(2024, 1, 1), workbook(["200101", "200102"], 100)
    folder, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
    # Made-up landed files for the test.
    _put(spark, [(k, "a", f"/landing/a/{k}.xlsx", t, len(content), content) for k in range(3)], folder, "landed_files-0001.parquet")
    rows_at_once, write = [], I.write_version

    def spy(df, base, version):
        rows_at_once.append(df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return write(df, base, version)

    monkeypatch.setattr(I, "write_version", spy)
    I.run_ingest(spark, folder, work, work + "/ck", spark.createDataFrame([("a", "oil", "A", None, t)], DATASET_REGISTRY),
                 spark.createDataFrame(LAYOUTS, FLOW_LAYOUTS), run_date="2024-05-06")
    assert rows_at_once == ["1"]
