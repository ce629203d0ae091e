"""Forecasts replayed over each series' past, and the forecast that did best.

At every quarter with enough history (an origin), three methods forecast the
next four quarters from what was known until then.  A series is shuffled once:
its smoothing states come from one pass over its values, and the trend at every
origin from running sums, so an origin costs the same however long its history.

The trend model, a straight line with an effect for each quarter of the year, has
a closed form: its slope is that of the values and times after the mean of their
quarter of the year is taken off both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.periods import index_quarter
from quarterline.operators.store import SERIES, latest_rows, with_periods

STEPS = (1, 2, 3, 4)
# Of methods that did equally well, the first is taken.
METHODS = ("seasonal_naive", "holt", "trend")
SAME_ERROR = 0.001
# Subtracted from calendar quarter indices, to keep the running sums small.
TIME_ORIGIN = 8000


def _smoothed(alpha: float, beta: float) -> Column:
    """Holt's level and trend at every point of the sorted array `points`."""
    x = lambda k: F.col("points")[k]["quantity"]
    state = lambda level, trend: F.struct(level.alias("level"), trend.alias("trend"))
    start = F.array(state(x(0), x(1) - x(0)))

    def step(states, point):
        last = F.element_at(states, -1)
        level = alpha * point["quantity"] + (1 - alpha) * (last["level"] + last["trend"])
        return F.concat(states, F.array(state(level, beta * (level - last["level"]) + (1 - beta) * last["trend"])))

    return F.aggregate(F.slice("points", 2, F.size("points")), start, step)


def past_forecasts(store: DataFrame, min_rows: int = 8, alpha: float = 0.5, beta: float = 0.3) -> DataFrame:
    """Every method's forecasts at every origin.

    Columns: the series, `origin` (calendar quarter index), `is_last` (whether no
    value follows the origin), `method`, `step`, `forecast` and `actual`, which is
    NULL where the series has no value in the forecast quarter.
    """
    points = with_periods(latest_rows(store)).filter("quantity IS NOT NULL AND qidx IS NOT NULL").groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("qidx", F.col("quantity").cast("double").alias("quantity")))).alias("points"))
    points = points.filter(F.size("points") >= min_rows).select(
        *SERIES, F.explode(F.arrays_zip("points", _smoothed(alpha, beta).alias("states"))).alias("p"))
    y, t = F.col("y"), F.col("t")
    rows = points.select(*SERIES, F.col("p.points.qidx").alias("origin"), F.col("p.points.quantity").alias("y"),
                         F.col("p.states.level").alias("level"), F.col("p.states.trend").alias("trend"),
                         (F.col("p.points.qidx") - TIME_ORIGIN).cast("double").alias("t"))

    in_order = Window.partitionBy(*SERIES).orderBy("origin")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    season = F.pmod("origin", F.lit(4))
    sums = {"n": F.count(y).over(so_far), "tt": F.sum(t * t).over(so_far), "ty": F.sum(t * y).over(so_far),
            "is_last": F.lead("origin").over(in_order).isNull()}
    for k in range(4):
        here = season == k
        sums |= {f"n{k}": F.sum(here.cast("int")).over(so_far), f"t{k}": F.sum(F.when(here, t)).over(so_far),
                 f"y{k}": F.sum(F.when(here, y)).over(so_far), f"last{k}": F.last(F.when(here, y), True).over(so_far)}
    sums |= {f"actual{s}": F.max(y).over(in_order.rangeBetween(s, s)) for s in STEPS}
    origins = rows.withColumns(sums).filter((F.col("n") >= min_rows) & (F.least(*(f"n{k}" for k in range(4))) > 0))

    off = lambda a, b: sum((F.col(f"{a}{k}") * F.col(f"{b}{k}") / F.col(f"n{k}") for k in range(4)), F.lit(0.0))
    origins = origins.withColumn("slope", (F.col("ty") - off("t", "y")) / (F.col("tt") - off("t", "t")))
    of_season = lambda name, step: F.element_at(F.array(*(F.col(f"{name}{k}").cast("double") for k in range(4))),
                                                (F.pmod(F.col("origin") + step, F.lit(4)) + 1).cast("int"))

    def forecasts(step: int) -> list[Column]:
        count = of_season("n", step)
        found = {"seasonal_naive": of_season("last", step), "holt": F.col("level") + step * F.col("trend"),
                 "trend": of_season("y", step) / count + F.col("slope") * (t + step - of_season("t", step) / count)}
        return [F.struct(F.lit(m).alias("method"), F.lit(step).alias("step"), found[m].alias("forecast"),
                         F.col(f"actual{step}").alias("actual")) for m in METHODS]

    return origins.select(*SERIES, "origin", "is_last", F.inline(F.array(*(f for s in STEPS for f in forecasts(s)))))


def _judged(forecasts: DataFrame, *more: Column) -> DataFrame:
    """Per series, method and step the errors of the counted forecasts, and the best methods."""
    error = F.col("actual") - F.col("forecast")
    judged = forecasts.groupBy(*SERIES, "method", "step").agg(
        F.count("actual").alias("n_forecasts"), F.avg(F.abs(error)).alias("mae"), *more).filter("n_forecasts > 0")
    least = F.min("mae").over(Window.partitionBy(*SERIES, "step"))
    return judged.withColumn("is_best", F.col("mae") <= least + SAME_ERROR)


def forecast_backtest(store: DataFrame) -> DataFrame:
    """How far off each method was, by series and step, and which did best.

    `mae` is the mean absolute error over the `n_forecasts` forecasts whose
    quarter has a value.  Methods within 0.001 of the least error are all best.
    """
    return _judged(past_forecasts(store)).select(*SERIES, "method", "step", "n_forecasts", "mae", "is_best")


def best_forecast(store: DataFrame) -> DataFrame:
    """The next four quarters by the method that did best, with the range of its past errors.

    `low` and `high` add the 10th and 90th percentile of past errors (actual
    minus forecast) to the forecast.
    """
    error = F.col("actual") - F.col("forecast")
    judged = _judged(past_forecasts(store), F.percentile(error, F.array(F.lit(0.1), F.lit(0.9))).alias("range"),
                     F.max(F.when(F.col("is_last"), F.col("origin"))).alias("last"),
                     F.max(F.when(F.col("is_last"), F.col("forecast"))).alias("forecast"))
    place = F.array_position(F.array(*map(F.lit, METHODS)), F.col("method"))
    best = judged.filter("is_best").groupBy(*SERIES, "step").agg(
        F.min_by(F.struct("method", "last", "forecast", "range", "n_forecasts"), place).alias("b"))
    return best.select(
        *SERIES, "step", index_quarter(F.col("b.last") + F.col("step")).alias("quarter"), "b.method", "b.forecast",
        (F.col("b.forecast") + F.col("b.range")[0]).alias("low"), (F.col("b.forecast") + F.col("b.range")[1]).alias("high"),
        F.col("b.n_forecasts").alias("n_errors"))
