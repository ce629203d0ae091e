"""Releases whose header row has moved, the rebuilt store, late releases, layouts and revision alerts."""

import calendar
import datetime as dt
import math
import os
import re
import statistics
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarterline.functions.periods import header_quarter
from quarterline.operators import releases as R
from quarterline.plans import landing_jobs, release_jobs
from quarterline.sources.tables import dataset_registry, flow_layouts, landed_files, sheet_cells
from quarterline.sources.workbooks import decode_cells

CELLS = "path string, dataset string, modified_at timestamp, row_num int, col_num int, cell_text string, file_path string, file_id long"


def sheet(path, rows, at=1, file_id=None):
    """Made-up cells: `rows` maps a row number to the texts of its columns."""
    return [(path, "d", dt.datetime(2024, 1, at), r, c + 1, t, f"/x/{path}", file_id) for r, ts in rows.items() for c, t in enumerate(ts) if t]


def layout(spark):
    registry = spark.createDataFrame([("d", "oil")], "dataset string, layout string")
    rules = [("oil", 0, "Production", None, None), ("oil", 1, "Crude", 0, "Both"), ("oil", 2, "NGLs", 0, "Both")]
    return registry, spark.createDataFrame(rules, "layout string, row_id long, label string, parent_row_id long, member_group string")


def test_the_newest_release_holding_a_quarter_wins(spark):
    old = sheet("old", {5: ["Column1", "2002 1st quarter", "2002 2nd quarter"], 6: ["Production", "1", "2"], 7: ["Crude", "3", "4"], 8: ["NGLs", "5", "6"]})
    new = sheet("new", {2: ["2002 1st quarter in a title"], 7: ["Column1", "2002 2nd quarter"], 8: ["Production [note 1]", "[x]"], 9: ["Crude", "7"],
                        10: ["NGLs", "8"], 11: ["Twice", "1"], 12: ["Twice", "2"]}, at=2)
    same_time = sheet("new#3", {5: ["Column1", "2002 3rd quarter"], 6: ["Production", "9"]}, at=2, file_id=3)
    none = sheet("no header", {5: ["Column1"], 6: ["Production", "1"]}, at=3)
    cells = spark.createDataFrame((old + new + same_time + none) * 2, CELLS)
    found = {(r.sub_category, r.quarter): (r.quantity, r.file_name) for r in R.rebuilt_store(cells, *layout(spark), "2024-01-02").collect()}
    assert found == {
        ("Production", "200201"): (1, "old"), ("Production", "200202"): (None, "new"), ("Production", "200203"): (9, "new#3"),
        ("Production_Both", "200201"): (8, "old"), ("Production_Both", "200202"): (15, "new"), ("Twice", "200202"): (1, "new")}


def test_rebuilt_store_takes_every_release(spark, sf001):
    registry, layouts = dataset_registry(spark, sf001), flow_layouts(spark, sf001)
    expected = {}

    def take(cells, released):
        for r in R.tidy(cells, registry, layouts, "2024-01-02", keep_path=True, find_header=True, keep_row=True).collect():
            key, place = (r.dataset, r.Category, r.Sub_Category, r.Quarter), (*released[r.path], -r.row_num)
            if key not in expected or place > expected[key][0]:
                expected[key] = place, r.Quantity, released[r.path][1].split("/")[-1]

    extracted = R.quarter_cells_raw(sheet_cells(spark, sf001))
    take(extracted, {r.path: (r.modified_at, r.path, -1) for r in R.releases(extracted).collect()})
    files = landed_files(spark, sf001)
    landed = decode_cells(files).where("error is null").withColumn("path", F.col("file_id").cast("string"))
    take(landed.withColumn("modified_at", F.lit(None).cast("timestamp")), {str(r.file_id): (r.modification_time, r.path, r.file_id) for r in files.drop("content").collect()})
    found = landing_jobs.rebuild_store(spark, sf001, "2024-01-02").collect()
    assert {tuple(r)[:4]: (r.quantity, r.file_name) for r in found} == {k: v[1:] for k, v in expected.items()}
    assert len(found) == len(expected) > 0


def headers(spark, tables):
    """Per release: dataset, time, header row and quarters, found cell by cell."""
    found = defaultdict(lambda: defaultdict(set))
    about = {}
    cells = R.quarter_cells_raw(sheet_cells(spark, tables)).withColumn("quarter", header_quarter("cell_text"))
    for r in cells.collect():
        about[r.path] = r.dataset, r.modified_at
        if r.quarter and r.col_num >= 2:
            found[r.path][r.row_num].add(r.quarter)
    return about, {p: min(rows.items()) for p, rows in found.items()}, cells


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_releases(spark, request, which):
    tables = request.getfixturevalue(which)
    about, found, _ = headers(spark, tables)
    now = dt.datetime(2026, 1, 1)
    end = lambda y, q: dt.date(y, q * 3, calendar.monthrange(y, q * 3)[1])
    lags = defaultdict(dict)
    for path, (_, quarters) in found.items():
        dataset, at = about[path]
        if at < now:
            last = max(quarters)
            lag = (at.date() - end(int(last[:4]), int(last[4:]))).days
            lags[dataset][last] = min(lag, lags[dataset].get(last, lag))
    expected = {r.dataset: (None,) * 6 for r in dataset_registry(spark, tables).collect()} | {d: (None,) * 6 for d, _ in about.values()}
    for dataset, quarters in lags.items():
        last, usual = max(quarters), statistics.median(quarters.values())
        y, q = divmod(int(last[:4]) * 4 + int(last[4:]), 4)
        due = end(y, q + 1) + dt.timedelta(days=math.ceil(usual))
        late = max(0, (now.date() - due).days)
        expected[dataset] = last, usual, f"{y}{q + 1:02d}", due, late, late > 0
    assert {r.dataset: tuple(r)[1:] for r in release_jobs.overdue_releases(spark, tables).collect()} == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_layouts_are_matched_by_position_and_label(spark, request, which):
    tables = request.getfixturevalue(which)
    about, found, cells = headers(spark, tables)
    current = {}
    for path, (dataset, at) in about.items():
        current[dataset] = max(current.get(dataset, (at, path)), (at, path))
    labels = defaultdict(dict)
    for r in cells.collect():
        text = re.sub(r"\s*\[note\s*\d+\]", "", r.cell_text).strip().lower() if r.col_num == 1 else None
        labels[r.path][r.row_num] = text or labels[r.path].get(r.row_num)
    known = defaultdict(dict)
    for r in flow_layouts(spark, tables).collect():
        known[r.layout][r.row_id] = r.label.strip().lower()
    registered = {r.dataset: r.layout for r in dataset_registry(spark, tables).collect()}
    expected = {}
    for dataset, (_, path) in current.items():
        best = 0.0, None
        if path in found:
            body = {n - found[path][0] - 1: t for n, t in labels[path].items() if n > found[path][0]}
            fits = [(-sum(body.get(k) == t for k, t in rows.items()) / max(len(rows), len(body)), name) for name, rows in known.items()]
            best = (-min(fits)[0], min(fits)[1]) if min(fits)[0] else best
        mine = registered.get(dataset)
        expected[dataset] = path, best[1], best[0], mine, best[1] == mine if best[1] and mine else None
    assert {r.dataset: tuple(r)[1:] for r in release_jobs.match_layouts(spark, tables).collect()} == expected
