"""Checks on physical plans: where Python runs, how data moves, what reaches the scan."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarterline.operators import maintenance as M
from quarterline.operators.store import latest_rows
from quarterline.plans import release_jobs, revision_jobs, trend_jobs
from quarterline.sources.tables import SERIES_STORE, series_store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df):
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_filters_reach_the_scan(spark, sf001):
    text = _formatted(spark, trend_jobs.year_over_year(spark, sf001))
    pushed = [l for l in text.split("\n") if l.startswith("PushedFilters")]
    assert pushed and "EqualTo(category,Indigenous production)" in pushed[0]
    assert "EqualTo(sub_category,Indigenous production)" in pushed[0]
    assert "GreaterThanOrEqual(quarter,1999)" in pushed[0] and "LessThan(quarter,2004)" in pushed[0]


def test_store_dedup_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(latest_rows(series_store(spark, sf001)))
    lines = [l.strip() for l in plan.split("\n")]
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning" in l)
    assert any("partial_max" in l for l in lines[exchange + 1:]), plan


def test_tidy_gathers_single_sheet_rows(spark, sf001):
    plan = _final_plan(release_jobs.tidy_all(spark, sf001))
    assert "partial_collect_set" in plan
    pushed = [l for l in _formatted(spark, release_jobs.tidy_all(spark, sf001)).split("\n") if l.startswith("PushedFilters")]
    for rows in ("EqualTo(row_num,5)", "GreaterThanOrEqual(row_num,6)"):  # header and body are read apart
        assert any(rows in l for l in pushed), pushed
    gathered = [l for l in plan.split("\n") if "collect_set" in l]
    assert gathered and all("row_num" in l.split("functions=")[0] for l in gathered)


@pytest.mark.parametrize("job", [release_jobs.release_catalog, release_jobs.cell_quality_profile], ids=lambda j: j.__name__)
def test_reports_on_releases_move_no_cell_text(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "partial_bit_or" in plan and "collect_" not in plan


def test_year_partitions_are_pruned(spark, odd):
    out = tempfile.mkdtemp(prefix="prune-") + "/store"
    M.write_partitioned(series_store(spark, odd), out)
    plan = _plan(M.read_partitioned(spark, out).filter(F.col("year") == 2001))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_copies_collapse_whatever_their_number(spark):
    base = [("d", "c", "c", "200001", 1.0, "a.xlsx", "01/01/2020"),
            ("d", "c", "c", "200002", 2.0, "a.xlsx", "01/01/2020")]
    hot = [("d", "c", "c", "200003", 3.0, "a.xlsx", "01/01/2020")] * 5000
    newer = [("d", "c", "c", "200003", 4.0, "b.xlsx", "02/01/2020")]
    df = spark.createDataFrame(base + hot + newer, SERIES_STORE).repartition(7)
    got = {r["quarter"]: r["quantity"] for r in latest_rows(df).collect()}
    assert got == {"200001": 1.0, "200002": 2.0, "200003": 4.0}


@pytest.mark.parametrize("job", [trend_jobs.quarter_gaps, trend_jobs.seasonal_index, release_jobs.tidy_all,
                                 revision_jobs.out_of_order_revisions], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                           for r in job(spark, odd).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert run(1) == run(13)


def test_only_member_rows_are_merged(spark, sf001):
    plan = _plan(release_jobs.tidy_all(spark, sf001))
    # Rows that stand alone skip the sum, so they come by another branch.
    assert "Union" in plan and plan.index("Union") < plan.index("sum("), plan


def test_estimates_are_shuffled_before_they_are_sorted(spark, sf001):
    plan = _plan(release_jobs.first_vs_latest_estimate(spark, sf001))
    assert plan.index("partial_max") < plan.index("Exchange"), plan


def test_wide_rows_unfold_into_their_own_periods_only(spark, sf001):
    assert "Expand" not in _plan(release_jobs.wide_to_tidy(spark, sf001))


def test_tidy_releases_are_written_in_equal_shares(spark, sf001):
    files = release_jobs.tidy_all_releases(spark, sf001).select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct()
    assert files.count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _up_from_cells(plan):
    """For every scan of the cell table, the steps between it and the next shuffle."""
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "FileScan" in line and "sheet_cells" in line:
            end = next(k for k in range(i, -1, -1) if "Exchange" in lines[k])
            steps = "\n".join(lines[end:i])
            if " = 5)" not in steps:  # the header row alone is short
                yield steps


# These pick releases out of all cells, which must not be sorted for it.
RELEASE_LISTS = [release_jobs.freshness_gate, release_jobs.provisional_quarters, release_jobs.release_cadence, release_jobs.release_catalog, release_jobs.match_layouts]


@pytest.mark.parametrize("job", RELEASE_LISTS, ids=lambda j: j.__name__)
def test_cells_are_not_sorted_before_the_shuffle(spark, sf001, job):
    steps = list(_up_from_cells(_plan(job(spark, sf001))))
    assert steps and not any("Sort" in s for s in steps), steps


def test_single_cells_are_not_gathered(spark, sf001):
    lines = _plan(release_jobs.tidy_all(spark, sf001)).split("\n")
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "sheet_cells" in line]
    assert scans
    for i in scans:
        shuffle = next(k for k in range(i, -1, -1) if "Exchange" in lines[k])
        assert not any("collect_" in line for line in lines[shuffle:i]), lines[shuffle:i]


def test_cells_of_chosen_releases_pass_unsorted(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with lists too long to broadcast
    try:
        plan = _plan(release_jobs.tidy_current(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    chosen = [l for l in plan.split("\n") if "LeftSemi" in l]
    assert chosen and not any("SortMergeJoin" in l for l in chosen), chosen
