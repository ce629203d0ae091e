"""The wide path: from one-column-per-quarter sheet tables to tidy rows.

Some sources arrive already wide (a row per flow, a column per quarter).
This path selects the period columns by name, unpivots them (keeping empty
cells as NULL), cleans labels, places child rows under their parents, sums
the members of a merged group into one row, appends that row and drops the
members, then stamps lineage.  It yields the same rows as the long path in
`releases.tidy`, which the tests check.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions.labels import clean_label, file_name
from quarterline.functions.numbers import finite_number
from quarterline.functions.periods import header_quarter
from quarterline.operators.releases import FIRST_BODY_ROW, layout_rules

log = logging.getLogger("quarterline")

PERIOD_NAME = re.compile(r"^\d{4}0[1-4]$")


def period_columns_of(wide: DataFrame) -> list[str]:
    """Column names that are YYYYQQ periods."""
    return [c for c in wide.columns if PERIOD_NAME.match(c)]


def unpivot_periods(wide: DataFrame, ids: list[str], published: str | None = None) -> DataFrame:
    """Wide to long over the period columns; NULL cells stay as rows.

    `published` names a column with the list of a row's own periods.  Others are
    then left out before the row unfolds, so they are never made or shuffled.
    """
    figures = F.array(*[F.struct(F.lit(c).alias("Quarter"), F.col(f"`{c}`").cast("double").alias("Quantity"))
                        for c in period_columns_of(wide)]).cast("array<struct<Quarter:string,Quantity:double>>")
    if published:
        figures = F.filter(figures, lambda f: F.array_contains(published, f["Quarter"]))
    return wide.select(*ids, F.inline(figures))


def wide_to_tidy(wide: DataFrame, release_periods: DataFrame, registry: DataFrame, layouts: DataFrame,
                 run_date=None) -> DataFrame:
    """Tidy rows from a wide sheet table with path, dataset, row_id and Column1.

    `release_periods` (path, quarter) names the periods each release really
    publishes, since a wide table shared by releases holds NULL columns for
    quarters a release lacks.  Labels are read and placed once per sheet row,
    before the rows unfold into one per period.
    """
    published = release_periods.groupBy("path").agg(F.collect_set("quarter").alias("_published"))
    rows = wide.withColumn("label", clean_label("Column1")).filter(F.col("label").isNotNull())
    placed = (rows.join(published.hint("shuffle_hash"), "path").join(registry.select("dataset", "layout"), "dataset", "left")
              .join(layout_rules(layouts), ["layout", "row_id"], "left"))
    parent = F.col("parent_label")
    is_member = parent.isNotNull() & F.col("member_group").isNotNull()
    placed = placed.select(
        "path", "dataset", is_member.alias("is_member"),
        F.coalesce(parent, F.col("label")).alias("Category"),
        F.when(is_member, F.concat_ws("_", parent, F.col("member_group")))
         .when(parent.isNotNull(), F.concat_ws("_", parent, F.col("label")))
         .otherwise(F.col("label")).alias("Sub_Category"), "_published", *[f"`{c}`" for c in period_columns_of(wide)])
    placed = unpivot_periods(placed, ["path", "dataset", "is_member", "Category", "Sub_Category"], "_published")
    members = placed.filter(F.col("is_member"))
    summed = (members.groupBy("path", "dataset", "Category", "Sub_Category", "Quarter")
              .agg(F.sum("Quantity").alias("Quantity")))
    rest = placed.filter(~F.col("is_member")).select("path", "dataset", "Category", "Sub_Category", "Quarter",
                                                      "Quantity")
    merged = rest.unionByName(summed)
    rd = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    return merged.select("path", "dataset", "Category", "Sub_Category", "Quarter", "Quantity",
                         file_name("path").alias("FileName"), F.date_format(rd, "dd/MM/yyyy").alias("ProcessedDate"))


def named_by_headers(wide: DataFrame, headers: DataFrame, label: str = "Column1", renamed_to: str = "Category") -> DataFrame:
    """A wide export under the names that its sheet's headers give.

    `headers` has one row per column (`column_name`, `header`), so it is as
    short as the table is wide.  Quarter headers become YYYYQQ; of several
    columns for one quarter the leftmost counts.  Other headers keep their
    text with white space as underscores, and `label`, if there is one,
    becomes `renamed_to`.  Columns that are no quarter or repeat one are
    logged; a name that is taken gets the column's own name behind it.
    Columns without a header stay.
    """
    read = {r["column_name"]: (r["header"], r["quarter"]) for r in headers.select(
        "column_name", "header", header_quarter("header").alias("quarter")).collect()}
    names, taken = {}, {c for c in wide.columns if c not in read}
    for column in wide.columns:
        if column not in read or read[column][0] is None:
            continue
        header, quarter = read[column]
        name = quarter or re.sub(r"\s", "_", header.strip())
        name = renamed_to if name == label else name
        if name in taken:
            log.warning("column %s repeats %s: %r", column, name, header)
            name = f"{name}_{column}"
        elif not quarter:
            log.info("column %s is no quarter: %r", column, header)
        names[column] = name
        taken.add(name)
    return wide.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in wide.columns])


def tidy_wide_exports(named: DataFrame, registry: DataFrame, layouts: DataFrame, run_date=None) -> DataFrame:
    """Tidy rows of wide exports named by `named_by_headers`.

    Member rows are summed while the table is still wide, so the shuffle
    carries one row per sheet row and not one per figure.
    """
    periods = period_columns_of(named)
    rows = named.select(
        "dataset", "file_name", (F.col("row_num") - FIRST_BODY_ROW).cast("long").alias("row_id"),
        clean_label("Category").alias("label"), *[finite_number(F.col(f"`{c}`").cast("string")).alias(c) for c in periods])
    placed = (rows.where("label IS NOT NULL").join(registry.select("dataset", "layout"), "dataset", "left")
              .join(layout_rules(layouts), ["layout", "row_id"], "left"))
    parent, group = F.col("parent_label"), F.col("member_group")
    placed = placed.select(
        "dataset", "file_name", F.coalesce(parent, "label").alias("Category"),
        F.when(parent.isNotNull(), F.concat_ws("_", parent, F.coalesce(group, "label"))).otherwise(F.col("label")).alias(
            "Sub_Category"), (parent.isNotNull() & group.isNotNull()).alias("member"), *periods)
    keys = ["dataset", "file_name", "Category", "Sub_Category"]
    merged = placed.where("member").groupBy(*keys).agg(*[F.sum(f"`{c}`").alias(c) for c in periods])
    whole = placed.where("NOT member").select(*keys, *periods).union(merged)
    day = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    return whole.unpivot(keys, periods, "Quarter", "Quantity").select(
        "dataset", "Category", "Sub_Category", "Quarter", "Quantity", F.col("file_name").alias("FileName"),
        F.date_format(day, "dd/MM/yyyy").alias("ProcessedDate"))
