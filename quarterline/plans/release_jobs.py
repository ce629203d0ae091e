"""Jobs over the extracted releases (the cell table of published workbooks)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators import releases as R
from quarterline.session import checkpoint_root, new_output_dir
from quarterline.sources.tables import dataset_registry, flow_layouts, sheet_cells
from quarterline.streaming.versions import output_version

log = logging.getLogger("quarterline")


def _qcells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quarter_cells(sheet_cells(spark, tables_dir))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quarter_cells_raw(sheet_cells(spark, tables_dir))


def release_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted release: periods, body rows and whether it is its dataset's current one."""
    return R.release_catalog(_raw(spark, tables_dir))


def freshness_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, whether its current release holds a quarter newer than the last one seen."""
    return R.freshness_gate(_raw(spark, tables_dir), dataset_registry(spark, tables_dir))


def header_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every header cell of every release reads as a period, flagging repeats."""
    return R.header_period_report(_qcells(spark, tables_dir))


def provisional_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters each dataset's current release still marks as provisional."""
    return R.provisional_quarters(_raw(spark, tables_dir))


def label_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body labels that, once cleaned, differ from the layout's label at their row."""
    return R.label_variants_report(_qcells(spark, tables_dir), dataset_registry(spark, tables_dir),
                                   flow_layouts(spark, tables_dir))


def publication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from the end of each release's latest quarter to the day it was produced."""
    return R.publication_lag(_qcells(spark, tables_dir))


def release_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, span and median spacing in days of each dataset's releases."""
    return R.release_cadence(sheet_cells(spark, tables_dir).select("path", "dataset", "modified_at"))


def cell_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric, marker and missing body cells of every release."""
    return R.cell_quality_profile(_raw(spark, tables_dir))


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-release check report and return it as written."""
    rep = R.validation_report(_raw(spark, tables_dir))
    out = new_output_dir(spark, "validation_report")
    rep.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_validation_failures(report: DataFrame, folder: str) -> int:
    """Write every failing check to a table and log how many there are and where."""
    spark = report.sparkSession
    report.filter(~F.col("passed")).write.mode("overwrite").parquet(folder)
    n = spark.read.schema(report.schema).parquet(folder).count()
    if n:
        log.warning("validation: %d checks failed, listed in %s", n, folder)
    return n


def tidy_current(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Tidy rows of every dataset's current release, not yet written."""
    cur = R.current_quarter_cells(_raw(spark, tables_dir))
    return R.tidy(cur, dataset_registry(spark, tables_dir), flow_layouts(spark, tables_dir), run_date=run_date)


class ValidationError(ValueError):
    """A release failed a validation check and the job was asked to stop."""


def tidy_release(spark: SparkSession, tables_dir: str, run_date=None, on_failure: str = "warn",
                 target: str | None = None) -> DataFrame:
    """Pick the newest release per dataset, validate it, tidy it and write the table.

    The table becomes the latest version in the folder `target`, if given.
    Every failed check is written to a table of its own, which the log names.
    `on_failure` decides what a failed check does: "warn" logs it and goes on
    (the default), "reject" leaves failing releases out of the table, and
    "raise" stops the job.  The current releases' cells are picked once and
    checkpointed to the shared checkpoint folder; validation and the tidy table
    both read them.
    """
    cur = R.current_paths(R.releases(_raw(spark, tables_dir)))
    checkpoint_root(spark)
    cells = R.of_releases(_raw(spark, tables_dir), cur).checkpoint(eager=True)
    report = R.validation_report(cells)
    failures = write_validation_failures(report, new_output_dir(spark, "validation_failures"))
    log.info("tidy_release: %d failing checks in current releases", failures)
    if failures and on_failure == "raise":
        raise ValidationError(f"{failures} validation checks failed in current releases")
    if on_failure == "reject":
        cells = cells.join(report.filter(~F.col("passed")).select("path").distinct(), "path", "left_anti")
    t = R.tidy(cells, dataset_registry(spark, tables_dir), flow_layouts(spark, tables_dir), run_date=run_date)
    return write_tidy(t, output_version(spark, "tidy_release", target))


def write_tidy(tidy: DataFrame, folder: str) -> DataFrame:
    """Write a tidy table, log its row counts by stage and return it as written."""
    spark = tidy.sparkSession
    tidy.write.mode("overwrite").parquet(folder)
    written = spark.read.schema(tidy.schema).parquet(folder).select(*R.TIDY_COLUMNS)
    totals = R.stage_counts(written).agg(F.sum("rows_after_member_merge").alias("m"),
                                         F.sum("rows_after_unpivot").alias("u")).first()
    log.info("rows after member merge: %s, after unpivot: %s", totals["m"], totals["u"])
    return written


def tidy_all(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Tidy rows of every release, keeping the path, not written."""
    return R.tidy(_raw(spark, tables_dir), dataset_registry(spark, tables_dir),
                  flow_layouts(spark, tables_dir), run_date=run_date, keep_path=True)


def tidy_all_releases(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Tidy every release, keeping its path, written partitioned by dataset."""
    out = new_output_dir(spark, "tidy_all_releases")
    tidy = tidy_all(spark, tables_dir, run_date)
    # Equal ranges of releases, so that no task has to sort more than its share for the dataset folders,
    # and a dataset still ends in few files.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tidy.repartitionByRange(parts, "dataset", "path").write.mode("overwrite").partitionBy("dataset").parquet(out)
    # The schema keeps dataset names that look like numbers as text.
    return spark.read.schema(tidy.schema).parquet(out).select("path", *R.TIDY_COLUMNS)


def first_vs_latest_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest non-null estimate of every quarter across a dataset's releases."""
    qc = _raw(spark, tables_dir)
    t = R.tidy(qc, dataset_registry(spark, tables_dir), flow_layouts(spark, tables_dir), keep_path=True)
    return R.first_vs_latest_estimate(t, R.releases(qc))


def release_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value-by-value comparison of each dataset's newest release with the one before."""
    qc = _raw(spark, tables_dir)
    roles = R.last_two_releases(R.releases(qc))
    two = R.of_releases(qc, roles)
    t = R.tidy(two, dataset_registry(spark, tables_dir), flow_layouts(spark, tables_dir), keep_path=True)
    return R.release_diff(t, roles)


def sheet_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide view of every release, one double column per header."""
    qc = _raw(spark, tables_dir)
    return R.sheet_to_wide(qc, R.wide_column_names(qc))


def hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layout row with its depth, root and label path from the root."""
    from quarterline.operators.layouts import hierarchy_rollup as rollup
    return rollup(flow_layouts(spark, tables_dir))


def wide_to_tidy(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Tidy rows of every release computed through the wide sheet tables."""
    from quarterline.operators.wide import wide_to_tidy as from_wide
    qc = _raw(spark, tables_dir)
    wide = sheet_to_wide(spark, tables_dir)
    return from_wide(wide, R.period_columns(qc), dataset_registry(spark, tables_dir),
                     flow_layouts(spark, tables_dir), run_date)


def tidy_stage_counts(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Per dataset: rows of its current release after the member merge and after the unpivot."""
    return R.stage_counts(R.tidy(R.current_quarter_cells(_raw(spark, tables_dir)),
                                 dataset_registry(spark, tables_dir), flow_layouts(spark, tables_dir),
                                 run_date=run_date, keep_path=True))


def tidy_wide_exports(spark: SparkSession, tables_dir: str, run_date=None, target: str | None = None) -> DataFrame:
    """Name the wide export's columns by their headers, tidy it and write the table.

    It becomes the latest version in the folder `target`, if given.
    """
    from quarterline.operators import wide as W
    from quarterline.sources.tables import wide_exports, wide_headers
    named = W.named_by_headers(wide_exports(spark, tables_dir), wide_headers(spark, tables_dir))
    tidy = W.tidy_wide_exports(named, dataset_registry(spark, tables_dir), flow_layouts(spark, tables_dir), run_date)
    return write_tidy(tidy, output_version(spark, "tidy_wide_exports", target))


def annual_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual totals printed between quarter columns, against the sum of their quarters."""
    return R.annual_column_check(_qcells(spark, tables_dir))


def overdue_releases(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Datasets whose next quarter should have been published by now, judged by their usual delay."""
    return R.overdue_releases(_raw(spark, tables_dir), dataset_registry(spark, tables_dir), as_of)


def match_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet layout that fits each dataset's current release, against the registered one."""
    return R.match_layouts(_raw(spark, tables_dir), flow_layouts(spark, tables_dir), dataset_registry(spark, tables_dir))
