"""Sheet layouts: the flow hierarchy behind each publication's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hierarchy_rollup(layouts: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every layout row with its depth, root and label path from the root.

    Walks one parent step per round: each round joins the rows still below a
    parent to the layout table (a few dozen rows), so
    the number of rounds is the depth of the deepest row.  A round limit of
    the table's size guards against a cycle in the parent links.
    """
    rows = layouts.select("layout", "row_id", "label", "parent_row_id")
    parents = rows.select("layout", F.col("row_id").alias("p_id"), F.col("label").alias("p_label"),
                          F.col("parent_row_id").alias("p_parent"))
    cur = rows.select("layout", "row_id", "label", F.lit(0).alias("depth"), F.col("row_id").alias("root_row_id"),
                      F.col("label").alias("root_label"), F.col("label").alias("path"),
                      F.col("parent_row_id").alias("up"))
    limit = max_depth if max_depth is not None else rows.count()
    for _ in range(limit):
        if cur.filter(F.col("up").isNotNull()).isEmpty():
            break
        step = cur.join(parents, (cur["layout"] == parents["layout"]) & (cur["up"] == parents["p_id"]), "left")
        moved = F.col("p_id").isNotNull()
        cur = step.select(
            cur["layout"], "row_id", "label",
            F.when(moved, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(moved, F.col("p_id")).otherwise(F.col("root_row_id")).alias("root_row_id"),
            F.when(moved, F.col("p_label")).otherwise(F.col("root_label")).alias("root_label"),
            F.when(moved, F.concat_ws(" > ", "p_label", "path")).otherwise(F.col("path")).alias("path"),
            F.when(moved, F.col("p_parent")).alias("up"))
    return cur.select("layout", "row_id", "label", F.col("depth").cast("int").alias("depth"),
                      "root_row_id", "root_label", "path")
