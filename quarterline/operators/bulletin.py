"""What a statistical bulletin says about the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.periods import index_quarter, pct_change, quarter_index
from quarterline.operators.store import SERIES, latest_rows, with_periods
from quarterline.operators.trends import gap_fill_interpolate


def seasonally_adjusted(store: DataFrame, min_rows: int = 8) -> DataFrame:
    """Every series without its seasonal pattern.

    Gaps are filled first.  The trend is a centred average over a year; a
    quarter of the year differs from it by its seasonal effect, and the four
    effects of a series add up to zero.
    """
    filled = gap_fill_interpolate(store).withColumn("qidx", quarter_index("quarter"))
    series = Window.partitionBy(*SERIES)
    order = series.orderBy("qidx")
    y = F.col("quantity")
    around = (F.lag(y, 2).over(order) / 2 + F.lag(y, 1).over(order) + y + F.lead(y, 1).over(order) + F.lead(y, 2).over(order) / 2) / 4
    rows = filled.withColumns({"n": F.count("*").over(series), "trend": around}).filter(F.col("n") >= min_rows)
    season, off = F.pmod("qidx", F.lit(4)), y - F.col("trend")
    rows = rows.withColumns({f"effect{k}": F.avg(F.when(season == k, off)).over(series) for k in range(4)})
    effects = [F.col(f"effect{k}") for k in range(4)]
    seasonal = F.element_at(F.array(*effects), (season + 1).cast("int")) - sum(effects[1:], effects[0]) / 4
    return rows.select(*SERIES, "quarter", "quantity", "filled", "trend", seasonal.alias("seasonal"), (y - seasonal).alias("adjusted"))


def release_headlines(store: DataFrame) -> DataFrame:
    """Each total's latest figure, its change on a year earlier, and what drove it.

    A total is a row whose sub-category is its category; the others are its child
    flows.  `highest_since` and `lowest_since` name the latest earlier quarter
    with a total at least, or at most, as large; NULL means a record.
    """
    rows = with_periods(latest_rows(store)).filter("quantity IS NOT NULL AND qidx IS NOT NULL").select(*SERIES, "qidx", "quantity")
    is_total = F.col("sub_category") == F.col("category")
    latest = rows.filter(is_total).groupBy("dataset").agg(F.max("qidx").alias("now"))
    rows = rows.join(latest, "dataset").filter("qidx <= now")
    y, now = F.col("quantity"), F.col("now")
    at = lambda back: F.max(F.when(F.col("qidx") == now - back, y))
    series = Window.partitionBy(*SERIES)
    rows = rows.withColumn("qty", at(0).over(series)).filter("qty IS NOT NULL")
    earlier = F.col("qidx") < now
    flows = rows.groupBy(*SERIES, "now", "qty").agg(
        at(4).alias("year_ago_qty"), F.max(F.when(earlier & (y >= F.col("qty")), F.col("qidx"))).alias("high"),
        F.max(F.when(earlier & (y <= F.col("qty")), F.col("qidx"))).alias("low"))
    flows = flows.withColumn("change", F.round(F.col("qty") - F.col("year_ago_qty"), 1))
    child = ~is_total & F.col("change").isNotNull()
    out = flows.groupBy("dataset", "category").agg(
        F.max(F.when(is_total, F.struct("now", "qty", "year_ago_qty", "change", "high", "low"))).alias("t"),
        F.min(F.when(child, F.struct((-F.abs("change")).alias("size"), "sub_category", "change"))).alias("d")).filter("t IS NOT NULL")
    since = lambda name: F.when(F.col(f"t.{name}").isNotNull(), index_quarter(f"t.{name}")).alias({"high": "highest_since", "low": "lowest_since"}[name])
    return out.select(
        "dataset", "category", index_quarter("t.now").alias("quarter"), "t.qty", "t.year_ago_qty", "t.change",
        pct_change(F.col("t.change"), "t.year_ago_qty").alias("pct_change"), since("high"), since("low"),
        F.col("d.sub_category").alias("driver"), F.col("d.change").alias("driver_change"))
