import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterline.operators.landing import landed_freshness, latest_file, quarantine, sample_files
from quarterline.sources import workbooks
from quarterline.sources.tables import LANDED_FILES
from quarterline.sources.workbooks import WorkbookError, decode_cells, read_sheet
from tests.workbooks_util import make_xlsx, quarter_sheet

QUARTER_BODY = (
    '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="B5" t="inlineStr"><is><t>2001 1st quarter</t></is></c></row>'
    '<row r="6"><c r="A6" t="s"><v>1</v></c><c r="C6"><v>12.5</v></c><c r="AA6"><v>-3</v></c></row>')
GOOD = make_xlsx({"Contents": '<row r="1"><c r="A1" t="s"><v>1</v></c></row>', "Quarter": QUARTER_BODY},
                 shared=["Column1", "Crude oil"], rich_first=True)
NO_TAB = make_xlsx({"Quarterly": QUARTER_BODY}, shared=["Column1", "Crude oil"])


def test_read_sheet_places_cells_by_reference():
    assert sorted(read_sheet(GOOD)) == [(5, 1, "Column1"), (5, 2, "2001 1st quarter"), (6, 1, "Crude oil"),
                                         (6, 3, "12.5"), (6, 27, "-3")]


def test_reading_stops_after_the_header():
    # Made-up damage: the body of the sheet is cut off in the middle.
    broken = make_xlsx({"Quarter": QUARTER_BODY + '<row r="7"><c'}, shared=["Column1", "Crude oil"])
    assert sorted(read_sheet(broken, last_row=5)) == [(5, 1, "Column1"), (5, 2, "2001 1st quarter")]
    with pytest.raises(WorkbookError):
        read_sheet(broken)


def test_freshness_of_landed_files(spark):
    registry = spark.createDataFrame([("a", "2000 4th quarter"), ("b", "200004"), ("c", None)], "dataset string, last_quarter string")
    found = {r.dataset: (r.file_id, r.error, r.latest_quarter, r.is_new) for r in landed_freshness(_files(spark), registry).collect()}
    assert found == {"a": (2, "no_quarter_tab", None, False), "b": (6, None, "200101", True)}
    seen = registry.replace("200004", "200101")
    assert not any(r.is_new for r in landed_freshness(_files(spark), seen).collect())


def _files(spark):
    # Made-up landing rows for the test: a cut-off archive, an empty file and a CSV export.
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", "/landing/a/one.xlsx", t, len(GOOD), GOOD),
            (2, "a", "/landing/a/two.XLSX", t + dt.timedelta(days=1), len(NO_TAB), NO_TAB),
            (3, "a", "/landing/a/export.csv", t + dt.timedelta(days=9), 3, b"a,b"),
            (4, "b", "/landing/b/cut.xlsx", t, 10, GOOD[:10]),
            (5, "b", "/landing/b/empty.xlsx", t, 0, b""),
            (6, "b", "/landing/b/z.xlsx", t, len(GOOD), GOOD)]
    return spark.createDataFrame(rows, LANDED_FILES)


def test_decode_cells_records_bad_files(spark):
    out = decode_cells(_files(spark)).collect()
    errors = {r["file_id"]: r["error"] for r in out if r["error"]}
    assert errors == {2: "no_quarter_tab", 4: "unreadable", 5: "unreadable"}
    assert {r["file_id"] for r in out} == {1, 2, 4, 5, 6}
    assert sum(1 for r in out if r["file_id"] == 1) == 5


def test_quarantine_reasons(spark):
    got = {r["file_id"]: r["reason"] for r in quarantine(_files(spark)).collect()}
    assert got == {2: "no_quarter_tab", 3: "not_workbook", 4: "unreadable", 5: "empty"}


def test_latest_file_ignores_exports_and_breaks_ties_by_path(spark):
    got = {r["dataset"]: r["file_id"] for r in latest_file(_files(spark)).collect()}
    assert got == {"a": 2, "b": 6}


def test_sample_is_reproducible_and_complete(spark):
    df = _files(spark)
    a = sorted(r["file_id"] for r in sample_files(df, k=2, seed=11).collect())
    b = sorted(r["file_id"] for r in sample_files(df, k=2, seed=11).collect())
    assert a == b
    counts = {r["dataset"]: r["count"] for r in sample_files(df, k=2, seed=11).groupBy("dataset").count().collect()}
    assert counts == {"a": 2, "b": 2}
    everything = sample_files(df, k=10, seed=3).count()
    assert everything == 6


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_covers_every_dataset(spark, request, which):
    from quarterline.sources.tables import landed_files
    df = landed_files(spark, request.getfixturevalue(which))
    s = sample_files(df, k=3, seed=5)
    per = s.groupBy("dataset").count()
    n = df.groupBy("dataset").agg(F.least(F.count(F.lit(1)), F.lit(3)).alias("want"))
    bad = per.join(n, "dataset", "full").filter(~F.col("count").eqNullSafe(F.col("want")))
    assert bad.count() == 0


def test_sample_is_close_to_uniform(spark):
    import datetime as dt
    from collections import Counter
    # 400 made-up datasets of 10 files each; every position should be picked about k/n of the time.
    t = dt.datetime(2024, 1, 1)
    rows = [(d * 10 + i, f"d{d}", f"/l/d{d}/{i}.xlsx", t, 1, b"x") for d in range(400) for i in range(10)]
    picked = sample_files(spark.createDataFrame(rows, LANDED_FILES), k=3, seed=17).collect()
    per_dataset = Counter(r["dataset"] for r in picked)
    assert len(per_dataset) == 400 and set(per_dataset.values()) == {3}
    hits = Counter(r["file_id"] % 10 for r in picked)
    expected = 400 * 3 / 10
    assert set(hits) == set(range(10))
    assert all(abs(h - expected) < 0.25 * expected for h in hits.values()), hits


def test_landing_folder_listing(spark):
    import os
    import tempfile
    from quarterline.sources.workbooks import read_landing_folder
    root = tempfile.mkdtemp(prefix="landing-list-")
    for ds in ("a", "b"):
        os.makedirs(os.path.join(root, ds))
        with open(os.path.join(root, ds, "w.xlsx"), "wb") as f:
            f.write(GOOD)
    with open(os.path.join(root, "a", "export.csv"), "wb") as f:
        f.write(b"x,y\n")
    files = read_landing_folder(spark, root)
    got = sorted((r["dataset"], r["path"].rsplit("/", 1)[-1], r["length"]) for r in files.collect())
    assert got == [("a", "export.csv", 4), ("a", "w.xlsx", len(GOOD)), ("b", "w.xlsx", len(GOOD))]
    assert {r["reason"] for r in quarantine(files).collect()} == {"not_workbook"}
    assert files.select("file_id").distinct().count() == 3


def test_cells_are_handed_on_before_the_whole_batch_is_read(monkeypatch):
    monkeypatch.setattr(workbooks, "CELLS_AT_ONCE", 1)
    content = make_xlsx({"Quarter": quarter_sheet(["2001 1st quarter"], [("Made-up flow", [1.5])])})
    batch = pd.DataFrame({"file_id": [1, 2, 3], "dataset": "d", "path": "a.xlsx", "content": [content] * 3})
    frames = list(workbooks._decode_batches(iter([batch]), "Quarter"))
    assert all(f["file_id"].nunique() <= 1 for f in frames)
    assert [i for f in frames for i in f["file_id"].unique()] == [1, 2, 3]
