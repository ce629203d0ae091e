import pytest

from quarterline.operators import releases
from quarterline.plans import release_jobs
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wide_and_long_paths_agree(spark, request, which):
    tables = request.getfixturevalue(which)
    wide = release_jobs.wide_to_tidy(spark, tables, run_date="2024-01-02")
    long = release_jobs.tidy_all(spark, tables, run_date="2024-01-02")
    assert_same(wide.select(*long.columns), long.toPandas())


def test_every_header_gets_a_column(spark):
    sheets = {"a": ["Flow", "2019\n1st quarter", "2019", "2019 1st quarter [provisional]", "Path", " "],
              "b": ["Flow", "2019 ", "Per cent", "per cent"]}
    cells = [(p, "d", None, 5, k + 1, h) for p, heads in sheets.items() for k, h in enumerate(heads)]
    cells += [(p, "d", None, 6, k + 1, str(k)) for p, heads in sheets.items() for k in range(len(heads))]
    cells = spark.createDataFrame(cells, "path string, dataset string, modified_at timestamp, row_num int, col_num int, cell_text string")
    wide = releases.sheet_to_wide(cells, releases.wide_column_names(cells))
    found = {r["path"]: {k: v for k, v in r.asDict().items() if v is not None and k not in releases.WIDE_ROW_COLUMNS}
             for r in wide.collect()}
    assert found == {"a": {"201901": 1, "2019": 2, "201901 (2)": 3, "Path (2)": 4},
                     "b": {"2019": 1, "Per_cent": 2, "per_cent (2)": 3}}


def test_stage_counts_match_tidy(spark, sf001):
    counts = {r["dataset"]: (r["rows_after_member_merge"], r["rows_after_unpivot"])
              for r in release_jobs.tidy_stage_counts(spark, sf001).collect()}
    tidy = release_jobs.tidy_current(spark, sf001)
    for r in tidy.groupBy("dataset").count().collect():
        assert counts[r["dataset"]][1] == r["count"]
    series = tidy.select("dataset", "Category", "Sub_Category").distinct().groupBy("dataset").count()
    for r in series.collect():
        assert counts[r["dataset"]][0] == r["count"]
