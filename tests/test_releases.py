import pytest

from quarterline.plans import release_jobs

NAMES = ["release_catalog", "freshness_gate", "header_period_report", "provisional_quarters", "publication_lag",
         "cell_quality_profile", "validation_report", "tidy_all_releases", "hierarchy_rollup"]


def test_validation_modes(spark, sf001):
    from quarterline.operators import releases as R
    from quarterline.sources.tables import sheet_cells
    warn = release_jobs.tidy_release(spark, sf001, run_date="2024-01-02")
    rejected = release_jobs.tidy_release(spark, sf001, run_date="2024-01-02", on_failure="reject")
    report = R.validation_report(R.quarter_cells_raw(sheet_cells(spark, sf001)))
    failing = {r["path"].rsplit("/", 1)[-1] for r in report.filter("not passed").select("path").distinct().collect()}
    kept = {r["FileName"] for r in rejected.select("FileName").distinct().collect()}
    assert not (kept & failing)
    assert kept <= {r["FileName"] for r in warn.select("FileName").distinct().collect()}
    if failing & {r["FileName"] for r in warn.select("FileName").distinct().collect()}:
        with pytest.raises(release_jobs.ValidationError):
            release_jobs.tidy_release(spark, sf001, on_failure="raise")


def test_freshness_can_admit_same_quarter(spark, sf001):
    from quarterline.operators import releases as R
    from quarterline.sources.tables import dataset_registry, sheet_cells
    qc = R.quarter_cells(sheet_cells(spark, sf001))
    reg = dataset_registry(spark, sf001)
    strict = {r["dataset"]: r for r in R.freshness_gate(qc, reg).collect()}
    loose = {r["dataset"]: r for r in R.freshness_gate(qc, reg, admit_equal=True).collect()}
    for d, r in strict.items():
        same = r["latest_quarter"] is not None and r["latest_quarter"] == r["seen_quarter"]
        assert loose[d]["is_new"] == (r["is_new"] or same)
