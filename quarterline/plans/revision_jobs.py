"""Jobs over the feed of value revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import revisions as V
from quarterline.operators.asof import stale_values
from quarterline.operators.releases import quarter_cells_raw, releases
from quarterline.plans.release_jobs import tidy_all
from quarterline.session import new_output_dir
from quarterline.sources.tables import sheet_cells, value_revisions


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: how many revisions, over what period, first and last value."""
    return V.revision_history(value_revisions(spark, tables_dir))


def latest_value_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value each key had as known on 2022-01-01 UTC."""
    return V.latest_value_as_of(value_revisions(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions delivered more than once and whether the copies differ."""
    return V.duplicate_deliveries(value_revisions(spark, tables_dir))


def revision_size_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest change between consecutive revisions by age in quarters."""
    return V.revision_size_by_age(value_revisions(spark, tables_dir))


def out_of_order_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions that arrived after a newer publication of the same key."""
    return V.out_of_order_revisions(value_revisions(spark, tables_dir))


def approx_distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series-quarter keys per dataset, with exact row counts."""
    return V.approx_distinct_series(value_revisions(spark, tables_dir))


def approx_heavy_revision_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty series-quarter keys revised most often."""
    return V.heavy_revision_keys(value_revisions(spark, tables_dir))


def value_validity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of when each published value was the valid one, and return it."""
    history = V.value_validity(value_revisions(spark, tables_dir))
    out = new_output_dir(spark, "value_validity_history")
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def stale_release_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every released value beside the newest revision published before its release."""
    cells = quarter_cells_raw(sheet_cells(spark, tables_dir))
    return stale_values(tidy_all(spark, tables_dir), releases(cells), V.chosen_deliveries(value_revisions(spark, tables_dir)))
