"""Per-series forecasts and level-shift detection over the stored table.

The linear-trend model is fitted from sufficient statistics: one aggregation
builds each series' normal equations (sums of products of the regressors),
then the 5 x 5 systems are solved in vectorised NumPy over Arrow batches of
series.  Holt smoothing folds along the sorted array of a series' values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarterline.functions.periods import index_quarter
from quarterline.operators.store import SERIES, latest_rows, with_periods

# Origin subtracted from t = 4 * year + quarter before fitting, for conditioning.
T_ORIGIN = 8000.0

FORECAST_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SERIES] + [
    T.StructField("step", T.IntegerType()), T.StructField("qidx", T.IntegerType()),
    T.StructField("forecast", T.DoubleType())])


def _points(store: DataFrame) -> DataFrame:
    rows = with_periods(latest_rows(store))
    return rows.filter(F.col("quantity").isNotNull() & F.col("qidx").isNotNull())


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        n = len(pdf)
        A = np.zeros((n, 5, 5))
        g = pdf
        s1, st, stt = g["n"].to_numpy(float), g["st"].to_numpy(float), g["stt"].to_numpy(float)
        d = [g[f"d{k}"].to_numpy(float) for k in (2, 3, 4)]
        td = [g[f"td{k}"].to_numpy(float) for k in (2, 3, 4)]
        A[:, 0, 0], A[:, 0, 1], A[:, 1, 1] = s1, st, stt
        for j in range(3):
            A[:, 0, 2 + j] = d[j]
            A[:, 1, 2 + j] = td[j]
            A[:, 2 + j, 2 + j] = d[j]
        A = A + np.triu(A, 1).transpose(0, 2, 1)
        b = np.stack([g["sy"], g["sty"], g["dy2"], g["dy3"], g["dy4"]], axis=1).astype(float)
        coef = np.linalg.solve(A, b[:, :, None])[:, :, 0]
        out = []
        last = g["last"].to_numpy(int)
        for step in range(1, 5):
            qidx = last + step
            quarter = qidx % 4 + 1
            t = (qidx // 4) * 4 + quarter - T_ORIGIN
            f = coef[:, 0] + coef[:, 1] * t
            for j, qq in enumerate((2, 3, 4)):
                f = f + np.where(quarter == qq, coef[:, 2 + j], 0.0)
            part = g[SERIES].copy()
            part["step"] = step
            part["qidx"] = qidx.astype("int32")
            part["forecast"] = f
            out.append(part)
        yield pd.concat(out, ignore_index=True)


def trend_forecast(store: DataFrame, min_rows: int = 8) -> DataFrame:
    """Next four quarters from an OLS fit of a linear trend plus quarter-of-year effects."""
    p = _points(store)
    t = F.col("year") * 4 + F.col("qtr") - F.lit(T_ORIGIN)
    y = F.col("quantity")
    dk = {k: (F.col("qtr") == k).cast("double") for k in (2, 3, 4)}
    sums = p.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("st"), F.sum(t * t).alias("stt"),
        *[F.sum(dk[k]).alias(f"d{k}") for k in (2, 3, 4)],
        *[F.sum(t * dk[k]).alias(f"td{k}") for k in (2, 3, 4)],
        F.sum(y).alias("sy"), F.sum(t * y).alias("sty"),
        *[F.sum(dk[k] * y).alias(f"dy{k}") for k in (2, 3, 4)],
        F.count_distinct("qtr").alias("n_qtr"), F.max("qidx").alias("last"))
    fit = sums.filter((F.col("n") >= min_rows) & (F.col("n_qtr") == 4)).drop("n_qtr")
    out = fit.mapInPandas(_solve_batches, FORECAST_SCHEMA)
    return out.select(*SERIES, "step", index_quarter("qidx").alias("quarter"), "forecast")


def holt_forecast(store: DataFrame, alpha: float = 0.5, beta: float = 0.3) -> DataFrame:
    """Next four quarters by Holt's linear exponential smoothing over non-null values.

    A series holds at most one value per quarter, so its values fit into one
    array, and level and trend are folded along it.
    """
    p = _points(store).select(*SERIES, F.struct(F.col("qidx").cast("int").alias("qidx"),
                                                F.col("quantity").cast("double").alias("quantity")).alias("point"))
    series = p.groupBy(*SERIES).agg(F.array_sort(F.collect_list("point")).alias("points")).where(F.size("points") > 1)

    def state(level, trend):
        return F.struct(level.alias("level"), trend.alias("trend"))

    def smoothed(s, point):
        level = alpha * point["quantity"] + (1 - alpha) * (s["level"] + s["trend"])
        return state(level, beta * (level - s["level"]) + (1 - beta) * s["trend"])

    first, second = F.col("points")[0]["quantity"], F.col("points")[1]["quantity"]
    later = F.slice("points", F.lit(2), F.size("points") - 1)
    out = series.select(*SERIES, F.element_at("points", -1)["qidx"].alias("last"),
                        F.aggregate(later, state(first, second - first), smoothed).alias("s"),
                        F.explode(F.sequence(F.lit(1), F.lit(4))).alias("step"))
    return out.select(*SERIES, "step", index_quarter(F.col("last") + F.col("step")).alias("quarter"),
                      (F.col("s.level") + F.col("step") * F.col("s.trend")).alias("forecast"))


def changepoints(store: DataFrame, window: int = 4, min_score: float = 3.0) -> DataFrame:
    """Quarters where a series moves to a new level.

    For each non-null point the mean of the `window` values before it is
    compared with the mean of the `window` values from it on; the gap is
    scaled by the pooled spread inside both windows.  A quarter is reported
    when that score passes `min_score` and is the largest within `window`
    points either side, so one shift gives one quarter.
    """
    p = _points(store).select(*SERIES, "quarter", "qidx", "quantity")
    w = Window.partitionBy(*SERIES).orderBy("qidx")
    before = w.rowsBetween(-window, -1)
    after = w.rowsBetween(0, window - 1)
    x = F.col("quantity")
    s = p.select(*SERIES, "quarter", "qidx", "quantity",
                 F.count(x).over(before).alias("nb"), F.avg(x).over(before).alias("mb"),
                 F.stddev_samp(x).over(before).alias("sb"),
                 F.count(x).over(after).alias("na"), F.avg(x).over(after).alias("ma"),
                 F.stddev_samp(x).over(after).alias("sa"))
    s = s.filter((F.col("nb") == window) & (F.col("na") == window))
    spread = F.sqrt((F.col("sb") * F.col("sb") + F.col("sa") * F.col("sa")) / 2)
    scale = F.greatest(spread, F.abs(F.col("mb")) * F.lit(1e-3), F.lit(1e-9))
    s = s.withColumn("score", F.abs(F.col("ma") - F.col("mb")) / scale)
    around = Window.partitionBy(*SERIES).orderBy("qidx").rowsBetween(-window, window)
    s = s.withColumn("peak", F.max("score").over(around))
    return (s.filter((F.col("score") >= min_score) & (F.col("score") == F.col("peak")))
            .select(*SERIES, "quarter", F.col("mb").alias("level_before"), F.col("ma").alias("level_after"),
                    (F.col("ma") - F.col("mb")).alias("shift"), "score"))


def approx_quantiles_by_category(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of published totals per dataset and category."""
    rows = latest_rows(store.filter(F.col("sub_category") == F.col("category"))).filter(F.col("quantity").isNotNull())
    agg = rows.groupBy("dataset", "category").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("quantity", [0.5, 0.9], accuracy).alias("p"))
    return agg.select("dataset", "category", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))
