"""Trend questions over the stored quarterly table.

Each function takes the raw store, keeps one row per key with
`latest_rows`, and answers one question.  Totals and their children live in
the same table: a total row has sub_category = category, and every function
states which level it reads.  Filters on category, sub_category and quarter
are written so Catalyst pushes them into the Parquet scan before the single
shuffle by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.periods import index_quarter, pct_change, quarter_year
from quarterline.operators.store import SERIES, latest_rows, with_periods

PRODUCTION = "Indigenous production"
CRUDE = "Indigenous production_Crude Oil & NGLs"
FEEDSTOCKS = "Indigenous production_Feedstocks"

def q():
    """The quantity column."""
    return F.col("quantity")


def is_total():
    """A published total: sub_category equals category."""
    return F.col("sub_category") == F.col("category")


def _years(y0: int, y1: int):
    """Quarter text range covering whole years y0..y1 (pushable to the scan)."""
    return (F.col("quarter") >= F.lit(f"{y0:04d}")) & (F.col("quarter") < F.lit(f"{y1 + 1:04d}"))


def change_between_years(store: DataFrame, categories: Sequence[str] = (PRODUCTION, "Imports", "Exports"),
                         y0: int = 1999, y1: int = 2000) -> DataFrame:
    """Change of each listed category's published total between two years."""
    rows = latest_rows(store.filter(F.col("category").isin(list(categories)) & is_total()
                                    & (_years(y0, y0) | _years(y1, y1))))
    yr = quarter_year("quarter")
    agg = (rows.filter(yr.isin(y0, y1))
           .groupBy("dataset", "category")
           .agg(F.sum(F.when(yr == y0, q())).alias("qty_from"), F.sum(F.when(yr == y1, q())).alias("qty_to")))
    change = F.col("qty_to") - F.col("qty_from")
    return agg.select("dataset", "category", "qty_from", "qty_to", change.alias("change"),
                      pct_change(change, "qty_from").alias("pct_change"))


def year_over_year(store: DataFrame, category: str = PRODUCTION, y0: int = 1999, y1: int = 2003) -> DataFrame:
    """Yearly total of a category and its change from the year before, within [y0, y1]."""
    rows = latest_rows(store.filter((F.col("category") == category) & is_total() & _years(y0, y1)))
    yearly = (rows.withColumn("year", quarter_year("quarter"))
              .filter(F.col("year").between(y0, y1))
              .groupBy("dataset", "year").agg(F.sum(q()).alias("qty")))
    w = Window.partitionBy("dataset").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("qty").over(w)
    out = yearly.withColumn("prev_qty", prev)
    change = F.col("qty") - F.col("prev_qty")
    return out.select("dataset", F.col("year").cast("int").alias("year"), "qty", "prev_qty",
                      change.alias("change"), pct_change(change, "prev_qty").alias("pct_change"))


def quarter_total(store: DataFrame, category: str = PRODUCTION, quarter: str = "200104") -> DataFrame:
    """Sum of a category's child rows in one quarter; the total row is not counted."""
    rows = latest_rows(store.filter((F.col("category") == category) & ~is_total()
                                    & (F.col("quarter") == quarter)))
    return (rows.groupBy("dataset").agg(F.sum(q()).alias("qty"))
            .select("dataset", F.lit(category).alias("category"), F.lit(quarter).alias("quarter"), "qty"))


def subproduct_compare(store: DataFrame, a: str = CRUDE, b: str = FEEDSTOCKS,
                       y0: int = 1999, y1: int = 2003) -> DataFrame:
    """Yearly sums of two sub-products side by side, with their difference."""
    rows = latest_rows(store.filter(F.col("sub_category").isin(a, b) & _years(y0, y1)))
    yearly = (rows.withColumn("year", quarter_year("quarter"))
              .filter(F.col("year").between(y0, y1))
              .groupBy("dataset", "year")
              .agg(F.sum(F.when(F.col("sub_category") == a, q())).alias("qty_a"),
                   F.sum(F.when(F.col("sub_category") == b, q())).alias("qty_b")))
    return yearly.select("dataset", F.col("year").cast("int").alias("year"), "qty_a", "qty_b",
                         (F.col("qty_a") - F.col("qty_b")).alias("difference"))


def subproduct_total(store: DataFrame, sub: str = CRUDE) -> DataFrame:
    """Sum of one sub-product over all its quarters."""
    rows = latest_rows(store.filter(F.col("sub_category") == sub))
    return (rows.groupBy("dataset").agg(F.sum(q()).alias("qty"), F.count(F.lit(1)).alias("n_quarters"))
            .select("dataset", F.lit(sub).alias("sub_category"), "qty", "n_quarters"))


def quarterly_series(store: DataFrame, sub: str = CRUDE, y0: int = 1999, y1: int = 2003) -> DataFrame:
    """One sub-product quarter by quarter over a range of years."""
    rows = latest_rows(store.filter((F.col("sub_category") == sub) & _years(y0, y1)))
    return (rows.filter(quarter_year("quarter").between(y0, y1))
            .select("dataset", "quarter", q().alias("qty")))


def range_total(store: DataFrame, category: str = PRODUCTION, q0: str = "199901", q1: str = "200302") -> DataFrame:
    """Count and sum of a category's total rows between two quarters (as text)."""
    rows = latest_rows(store.filter((F.col("category") == category) & is_total()
                                    & F.col("quarter").between(q0, q1)))
    return (rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_quarters"), F.sum(q()).alias("qty"))
            .select("dataset", F.lit(category).alias("category"), "n_quarters", "qty"))


def year_slice(store: DataFrame, sub: str = CRUDE, year: int = 2000) -> DataFrame:
    """A sub-product's quarters in one year with the year's total beside each."""
    rows = latest_rows(store.filter((F.col("sub_category") == sub) & _years(year, year)))
    rows = rows.filter(quarter_year("quarter") == year)
    total = F.sum(q()).over(Window.partitionBy("dataset"))
    return rows.select("dataset", "quarter", q().alias("qty"), total.alias("year_total"))


def annual_totals(store: DataFrame) -> DataFrame:
    """Every series rolled up to calendar years, flagging complete years."""
    rows = with_periods(latest_rows(store))
    bit = F.when(q().isNotNull() & F.col("qtr").between(1, 4), F.pow(F.lit(2), F.col("qtr") - 1).cast("int"))
    return (rows.groupBy(*SERIES, "year")
            .agg(F.sum(q()).alias("qty"), F.count(q()).alias("n_quarters"),
                 F.coalesce(F.bit_or(bit), F.lit(0)).alias("bits"))
            .select(*SERIES, F.col("year").cast("int").alias("year"), "qty", "n_quarters",
                    (F.col("bits") == 15).alias("complete")))


def _series_window(lo: int, hi: int) -> Window:
    return Window.partitionBy(*SERIES).orderBy("qidx").rangeBetween(lo, hi)


def quarter_on_quarter_change(store: DataFrame) -> DataFrame:
    """Each series' change from the calendar quarter just before."""
    rows = with_periods(latest_rows(store))
    prev = F.max(q()).over(_series_window(-1, -1))
    out = rows.withColumn("prev_qty", prev)
    change = q() - F.col("prev_qty")
    return out.select(*SERIES, "quarter", q().alias("qty"), "prev_qty", change.alias("change"),
                      pct_change(change, "prev_qty").alias("pct_change"))


def same_quarter_last_year(store: DataFrame) -> DataFrame:
    """Each series' quarter against the same quarter a year earlier."""
    rows = with_periods(latest_rows(store))
    out = rows.withColumn("prev_year_qty", F.max(q()).over(_series_window(-4, -4)))
    change = q() - F.col("prev_year_qty")
    return out.select(*SERIES, "quarter", q().alias("qty"), "prev_year_qty", change.alias("change"),
                      pct_change(change, "prev_year_qty").alias("pct_change"))


def rolling_four_quarters(store: DataFrame) -> DataFrame:
    """Trailing four-quarter total, NULL unless all four quarters hold a value."""
    rows = with_periods(latest_rows(store))
    w = _series_window(-3, 0)
    rolling = F.when(F.count(q()).over(w) == 4, F.sum(q()).over(w))
    return rows.select(*SERIES, "quarter", q().alias("qty"), rolling.alias("rolling_qty"))


def year_to_date(store: DataFrame) -> DataFrame:
    """Cumulative total within the calendar year up to each quarter."""
    rows = with_periods(latest_rows(store))
    w = (Window.partitionBy(*SERIES, "year").orderBy("qidx")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*SERIES, "quarter", q().alias("qty"), F.sum(q()).over(w).alias("ytd_qty"))


def share_of_parent(store: DataFrame) -> DataFrame:
    """Each child flow's share of its published parent total in the same quarter."""
    rows = latest_rows(store)
    w = Window.partitionBy("dataset", "category", "quarter")
    parent = F.max(F.when(is_total(), q())).over(w)
    out = rows.withColumn("parent_qty", parent).filter(~is_total())
    share = F.when(F.col("parent_qty") != 0, q() / F.col("parent_qty"))
    return out.select(*SERIES, "quarter", q().alias("qty"), "parent_qty", share.alias("share"))


def net_imports(store: DataFrame) -> DataFrame:
    """Imports total minus exports total per dataset and quarter."""
    rows = latest_rows(store.filter(F.col("category").isin("Imports", "Exports") & is_total()))
    agg = (rows.groupBy("dataset", "quarter")
           .agg(F.max(F.when(F.col("category") == "Imports", q())).alias("imports"),
                F.max(F.when(F.col("category") == "Exports", q())).alias("exports")))
    return agg.select("dataset", "quarter", "imports", "exports",
                      (F.col("imports") - F.col("exports")).alias("net_imports"))


def series_coverage(store: DataFrame) -> DataFrame:
    """First and last quarter of each series with present, null and missing counts."""
    rows = with_periods(latest_rows(store))
    agg = (rows.groupBy(*SERIES)
           .agg(F.min("quarter").alias("first_quarter"), F.max("quarter").alias("last_quarter"),
                F.count(F.lit(1)).alias("n_quarters"), F.count(F.when(q().isNull(), 1)).alias("n_null"),
                F.min("qidx").alias("lo"), F.max("qidx").alias("hi"),
                F.count(F.when(F.col("qidx").isNotNull(), 1)).alias("n_valid")))
    missing = F.greatest(F.col("hi") - F.col("lo") + 1 - F.col("n_valid"), F.lit(0)).cast("long")
    return agg.select(*SERIES, "first_quarter", "last_quarter", "n_quarters", "n_null",
                      F.coalesce(missing, F.lit(0).cast("long")).alias("n_missing"))


def quarter_gaps(store: DataFrame) -> DataFrame:
    """Every calendar quarter without a row strictly inside each series' coverage.

    A series spans at most a few hundred calendar quarters, so the set of its
    present quarters is a bounded array built by one aggregation.
    """
    rows = with_periods(latest_rows(store)).filter(F.col("qidx").isNotNull())
    agg = rows.groupBy(*SERIES).agg(F.min("qidx").alias("lo"), F.max("qidx").alias("hi"),
                                    F.collect_set("qidx").alias("present"))
    span = F.when(F.col("hi") - F.col("lo") >= 2, F.sequence(F.col("lo") + 1, F.col("hi") - 1))
    gaps = agg.select(*SERIES, F.explode(F.array_except(span, F.col("present"))).alias("qidx"))
    return gaps.select(*SERIES, index_quarter("qidx").alias("quarter"))


def top_quarters_per_series(store: DataFrame, k: int = 3) -> DataFrame:
    """The k largest non-null quarters of each series, ties to the later quarter."""
    rows = latest_rows(store).filter(q().isNotNull())
    w = Window.partitionBy(*SERIES).orderBy(q().desc(), F.col("quarter").desc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*SERIES, F.col("rank").cast("int").alias("rank"), "quarter", q().alias("qty"))


def category_rank_by_year(store: DataFrame) -> DataFrame:
    """Rank of each published top-level total within its dataset and year."""
    rows = latest_rows(store.filter(is_total()))
    yearly = (rows.withColumn("year", quarter_year("quarter"))
              .groupBy("dataset", "year", "category").agg(F.sum(q()).alias("qty"))
              .filter(F.col("qty").isNotNull()))
    w = Window.partitionBy("dataset", "year").orderBy(F.col("qty").desc())
    return yearly.select("dataset", F.col("year").cast("int").alias("year"), "category", "qty",
                         F.rank().over(w).cast("int").alias("rank"))


def hierarchy_check(store: DataFrame, tol: float = 1.0) -> DataFrame:
    """Whether each published total equals the sum of its child flows."""
    rows = latest_rows(store)
    agg = (rows.groupBy("dataset", "category", "quarter")
           .agg(F.max(is_total().cast("int")).alias("has_total"),
                F.max(F.when(is_total(), q())).alias("total"),
                F.count(F.when(~is_total(), 1)).alias("n_children"),
                F.sum(F.when(~is_total(), q())).alias("children_sum"))
           .filter((F.col("has_total") == 1) & (F.col("n_children") > 0)))
    diff = F.col("total") - F.col("children_sum")
    return agg.select("dataset", "category", "quarter", "total", "children_sum", diff.alias("difference"),
                      (F.abs(diff) <= tol).alias("consistent"))


def series_outliers(store: DataFrame, z_limit: float = 3.0, min_rows: int = 8) -> DataFrame:
    """Quarters more than z_limit sample deviations from their series' mean."""
    rows = latest_rows(store).filter(q().isNotNull())
    w = Window.partitionBy(*SERIES)
    out = rows.select(*SERIES, "quarter", "quantity", F.count(q()).over(w).alias("n"),
                      F.avg(q()).over(w).alias("mean"), F.stddev_samp(q()).over(w).alias("sd"))
    z = (q() - F.col("mean")) / F.col("sd")
    return (out.filter((F.col("n") >= min_rows) & (F.col("sd") > 0))
            .withColumn("z", z).filter(F.abs(F.col("z")) > z_limit)
            .select(*SERIES, "quarter", "quantity", "z"))


def gap_fill_interpolate(store: DataFrame) -> DataFrame:
    """Fill missing and NULL quarters between known values by linear interpolation."""
    pts = with_periods(latest_rows(store).filter(q().isNotNull()))
    pts = pts.filter(F.col("qidx").isNotNull()).select(*SERIES, "qidx", "quantity")
    bounds = pts.groupBy(*SERIES).agg(F.min("qidx").alias("lo"), F.max("qidx").alias("hi"))
    grid = bounds.select(*SERIES, F.explode(F.sequence("lo", "hi")).alias("qidx"))
    g = grid.join(pts, [*SERIES, "qidx"], "left")
    before = Window.partitionBy(*SERIES).orderBy("qidx").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*SERIES).orderBy("qidx").rowsBetween(0, Window.unboundedFollowing)
    known_i = F.when(q().isNotNull(), F.col("qidx"))
    g = g.select(*SERIES, "qidx", "quantity",
                 F.last(q(), True).over(before).alias("pq"), F.last(known_i, True).over(before).alias("pi"),
                 F.first(q(), True).over(after).alias("nq"), F.first(known_i, True).over(after).alias("ni"))
    interp = F.col("pq") + (F.col("nq") - F.col("pq")) * (F.col("qidx") - F.col("pi")) / (F.col("ni") - F.col("pi"))
    return g.select(*SERIES, index_quarter("qidx").alias("quarter"),
                    F.when(q().isNotNull(), q()).otherwise(interp).alias("quantity"),
                    q().isNull().alias("filled"))


def seasonal_index(store: DataFrame) -> DataFrame:
    """Mean share of the annual mean for each quarter of the year, over complete years."""
    rows = with_periods(latest_rows(store)).filter(F.col("qtr").between(1, 4))
    wy = Window.partitionBy(*SERIES, "year")
    rows = rows.select(*SERIES, "year", "qtr", "quantity",
                       F.count(q()).over(wy).alias("n"), F.sum(q()).over(wy).alias("ysum"))
    complete = rows.filter((F.col("n") == 4) & (F.col("ysum") != 0))
    ratio = q() / (F.col("ysum") / 4)
    return (complete.groupBy(*SERIES, "qtr")
            .agg(F.avg(ratio).alias("index"), F.count_distinct("year").alias("n_years"))
            .select(*SERIES, F.col("qtr").cast("int").alias("qtr"), "index", "n_years"))
