"""Forecasts, sketches and learned models over the store and the page table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.operators import backtest as Bt
from quarterline.operators import bulletin as Bu
from quarterline.operators import forecast as Fc
from quarterline.operators import learning as Lg
from quarterline.session import new_output_dir
from quarterline.sources.tables import pub_pages, series_store


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next four quarters of every series from a linear trend with quarter-of-year effects."""
    return Fc.trend_forecast(series_store(spark, tables_dir))


def holt_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next four quarters of every series by Holt's linear exponential smoothing."""
    return Fc.holt_forecast(series_store(spark, tables_dir))


def changepoint_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters where a series moves to a new level."""
    return Fc.changepoints(series_store(spark, tables_dir))


def approx_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of published totals per category."""
    return Fc.approx_quantiles_by_category(series_store(spark, tables_dir))


def page_relevance_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every successfully fetched page as a statistics publication page."""
    return Lg.page_relevance(pub_pages(spark, tables_dir))


def series_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series grouped by seasonal shape and growth with k-means."""
    return Lg.series_clusters(series_store(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far off each forecasting method was in every series' past, one to four quarters ahead."""
    return Bt.forecast_backtest(series_store(spark, tables_dir))


def best_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next four quarters of every series by the method that did best, with a range."""
    out = new_output_dir(spark, "best_forecast")
    Bt.best_forecast(series_store(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def seasonally_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series without its seasonal pattern."""
    return Bu.seasonally_adjusted(series_store(spark, tables_dir))


def release_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each total's latest quarter, its change on a year earlier, records and what drove it."""
    return Bu.release_headlines(series_store(spark, tables_dir))
