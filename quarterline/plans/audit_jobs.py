"""Data-quality audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import audits as A
from quarterline.plans.release_jobs import tidy_current
from quarterline.sources.tables import landed_files, series_store, value_revisions


def store_vs_release_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of each dataset's newest release whose stored value is missing or differs."""
    return A.store_vs_release(series_store(spark, tables_dir), tidy_current(spark, tables_dir))


def revision_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from publication to first receipt of revisions per dataset and month."""
    return A.delivery_delay(value_revisions(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with its usability, latest quarter and current flag."""
    return A.landing_inventory(landed_files(spark, tables_dir))
