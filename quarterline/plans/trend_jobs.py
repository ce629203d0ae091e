"""Jobs that answer trend questions from the stored quarterly table.

Each job takes a session and the folder holding the input tables and returns
the answer as a DataFrame; the parameters are the questions' defaults and can
be changed by calling the operator in `quarterline.operators.trends`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import trends
from quarterline.operators.store import dedup_series as _dedup
from quarterline.sources.tables import series_store


def change_between_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the production, imports and exports totals between 1999 and 2000, per dataset."""
    return trends.change_between_years(series_store(spark, tables_dir))


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly indigenous production total for 1999-2003 and its change from the year before."""
    return trends.year_over_year(series_store(spark, tables_dir))


def quarter_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indigenous production in 2001 Q4 summed over its sub-products (child rows only)."""
    return trends.quarter_total(series_store(spark, tables_dir))


def subproduct_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crude oil and NGLs against feedstocks production, year by year for 1999-2003."""
    return trends.subproduct_compare(series_store(spark, tables_dir))


def subproduct_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crude oil and NGLs production summed over all its quarters, with the number of quarters."""
    return trends.subproduct_total(series_store(spark, tables_dir))


def quarterly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crude oil and NGLs production quarter by quarter for 1999-2003."""
    return trends.quarterly_series(series_store(spark, tables_dir))


def range_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indigenous production total rows from 1999 Q1 to 2003 Q2: count and sum."""
    return trends.range_total(series_store(spark, tables_dir))


def year_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crude oil and NGLs production in each quarter of 2000 with the year's total."""
    return trends.year_slice(series_store(spark, tables_dir))


def annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series rolled up to calendar years, with whether each year is complete."""
    return trends.annual_totals(series_store(spark, tables_dir))


def quarter_on_quarter_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series' change from the previous calendar quarter."""
    return trends.quarter_on_quarter_change(series_store(spark, tables_dir))


def same_quarter_last_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series' quarter against the same quarter a year earlier."""
    return trends.same_quarter_last_year(series_store(spark, tables_dir))


def rolling_four_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing four-quarter total of every series, NULL unless all four are present."""
    return trends.rolling_four_quarters(series_store(spark, tables_dir))


def year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative total within the calendar year at every quarter of every series."""
    return trends.year_to_date(series_store(spark, tables_dir))


def share_of_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each child flow in its published parent total, quarter by quarter."""
    return trends.share_of_parent(series_store(spark, tables_dir))


def net_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imports total minus exports total per dataset and quarter."""
    return trends.net_imports(series_store(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last quarter of each series with present, null and missing quarter counts."""
    return trends.series_coverage(series_store(spark, tables_dir))


def quarter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar quarter missing inside each series' coverage."""
    return trends.quarter_gaps(series_store(spark, tables_dir))


def top_quarters_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest quarters of every series."""
    return trends.top_quarters_per_series(series_store(spark, tables_dir))


def category_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each published top-level total within its dataset and year."""
    return trends.category_rank_by_year(series_store(spark, tables_dir))


def hierarchy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each published total equals the sum of its child flows, quarter by quarter."""
    return trends.hierarchy_check(series_store(spark, tables_dir))


def series_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters more than three sample deviations from their series' mean."""
    return trends.series_outliers(series_store(spark, tables_dir))


def gap_fill_interpolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and null quarters inside each series filled by linear interpolation."""
    return trends.gap_fill_interpolate(series_store(spark, tables_dir))


def seasonal_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' typical share of the annual mean for each quarter of the year."""
    return trends.seasonal_index(series_store(spark, tables_dir))


def dedup_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with exactly one row per key, preferring the most recent load."""
    return _dedup(series_store(spark, tables_dir))
