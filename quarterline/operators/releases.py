"""Extracted releases: the Quarter tab of every published workbook as cells.

A release is one workbook path.  Its Quarter tab has a preamble, a header row
(row 5) whose cells from column 2 on name the periods, and body rows from row
6 with the flow label in column 1.  Reports about a release's shape count cells
in bitmaps (column_marks) and never move their text.  The tidy table is built
from sheet rows; per-dataset steps read small per-release summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.labels import clean_label, file_name, strip_notes
from quarterline.functions.numbers import finite_number
from quarterline.functions.periods import (header_quarter, index_quarter, is_provisional, quarter_end_date, quarter_index,
                                           seen_quarter)

HEADER_ROW = 5
FIRST_BODY_ROW = 6
BLOCK_COLUMNS = 16
LABEL_COLUMN_NAME = "Column1"
WIDE_ROW_COLUMNS = ("path", "dataset", "row_num", "row_id", LABEL_COLUMN_NAME)

TIDY_COLUMNS = ["dataset", "Category", "Sub_Category", "Quarter", "Quantity", "FileName", "ProcessedDate"]


def quarter_cells(cells: DataFrame) -> DataFrame:
    """Cells of the Quarter tab, each repeated extraction counted once.

    Copies collapse in a map-side partial aggregation before the shuffle.
    """
    return (cells.filter(F.col("sheet") == "Quarter")
            .select("path", "dataset", "modified_at", "row_num", "col_num", "cell_type", "cell_text")
            .dropDuplicates(["path", "row_num", "col_num"]))


def releases(qcells: DataFrame) -> DataFrame:
    """One row per release: path, dataset, modified_at.

    Works on cells as stored, so pass raw cells rather than deduplicated ones.
    Counting the cells of each release collapses them in a hash table before the
    shuffle; picking a text per path right away would sort every cell.  Should
    the cells of a path disagree, most of them decide.
    """
    counted = qcells.groupBy("path", "dataset", "modified_at").agg(F.count("*").alias("cells"))
    chosen = counted.groupBy("path").agg(F.max(F.struct("cells", "modified_at", "dataset")).alias("r"))
    return chosen.select("path", "r.dataset", "r.modified_at")


def current_paths(rel: DataFrame) -> DataFrame:
    """Per dataset the release with the greatest modified_at, ties to the greater path.

    An aggregation (not a window) so a dataset with very many releases is
    reduced map-side before the shuffle.
    """
    best = rel.groupBy("dataset").agg(F.max(F.struct("modified_at", "path")).alias("b"))
    return best.select("dataset", F.col("b.path").alias("path"), F.col("b.modified_at").alias("modified_at"))


def header_cells(qcells: DataFrame) -> DataFrame:
    """Header cells (row 5, column 2 on) with their parsed quarter and flags."""
    h = qcells.filter((F.col("row_num") == HEADER_ROW) & (F.col("col_num") >= 2))
    return h.select("path", "dataset", "modified_at", "col_num", F.col("cell_text").alias("header"),
                    header_quarter("cell_text").alias("quarter"),
                    is_provisional("cell_text").alias("provisional"))


def period_columns(qcells: DataFrame) -> DataFrame:
    """Per release and quarter the leftmost header column naming it."""
    h = header_cells(qcells).filter(F.col("quarter").isNotNull())
    return h.groupBy("path", "quarter").agg(F.min("col_num").alias("col_num"))


def header_period_report(qcells: DataFrame) -> DataFrame:
    """Every header cell with its reading as a period and repeat flag."""
    h = header_cells(qcells)
    first_col = F.min("col_num").over(Window.partitionBy("path", "quarter"))
    repeated = F.col("quarter").isNotNull() & (first_col < F.col("col_num"))
    return h.select("path", F.col("col_num").cast("int").alias("col_num"), "header", "quarter",
                    "provisional", F.coalesce(repeated, F.lit(False)).alias("repeated"))


def column_marks(cells: DataFrame, numbers: bool = False) -> DataFrame:
    """Which body rows of a release have a cell, as bitmaps by column and block of 64 rows.

    `filled` has a bit for every body row with a cell in the column and, if
    asked for, `numeric` one for every row with a number there.  The header row
    comes apart, with its text in `header`.  Bits are combined before the
    shuffle, so a repeated extraction adds nothing and no body text travels.
    """
    bit, body = F.expr("shiftleft(1L, cast(row_num % 64 AS int))"), F.col("row_num") >= FIRST_BODY_ROW
    is_header = F.col("row_num") == HEADER_ROW
    marks = {"filled": body} | ({"numeric": body & finite_number(F.col("cell_text")).isNotNull()} if numbers else {})
    return (cells.groupBy("path", "dataset", "modified_at", "col_num", F.expr("row_num div 64").alias("block"),
                          is_header.alias("is_header"), F.when(is_header, F.col("cell_text")).alias("header"))
            .agg(*(F.bit_or(F.when(which, bit).otherwise(F.lit(0).cast("bigint"))).alias(name) for name, which in marks.items())))


def body_row_counts(marks: DataFrame) -> DataFrame:
    """Per release the number of body rows that hold any cell (`n_body`)."""
    rows = marks.groupBy("path", "block").agg(F.bit_or("filled").alias("filled"))
    return rows.groupBy("path").agg(F.sum(F.bit_count("filled")).alias("n_body"))


def release_catalog(qcells: DataFrame) -> DataFrame:
    """Periods, size and current flag of every release."""
    marks = column_marks(qcells)
    quarter = F.when(F.col("is_header") & (F.col("col_num") >= 2), header_quarter("header"))
    periods = marks.groupBy("path", "dataset", "modified_at", quarter.alias("quarter")).agg(F.lit(1)).groupBy(
        "path", "dataset", "modified_at").agg(F.count("quarter").alias("n_periods"), F.min("quarter").alias("first_quarter"),
                                             F.max("quarter").alias("last_quarter"))
    cur = current_paths(releases(qcells)).select("path", F.lit(True).alias("is_current"))
    out = periods.join(body_row_counts(marks), "path").join(cur, "path", "left")
    return out.select("path", "dataset", "modified_at", F.col("n_periods").cast("int").alias("n_periods"), "first_quarter",
                      "last_quarter", F.col("n_body").cast("int").alias("n_body_rows"),
                      F.coalesce("is_current", F.lit(False)).alias("is_current"))


def latest_periods(qcells: DataFrame) -> DataFrame:
    """Per release its largest quarter and that quarter's header (leftmost if repeated)."""
    h = header_cells(qcells).filter(F.col("quarter").isNotNull())
    best = h.groupBy("path").agg(
        F.max(F.struct("quarter", (-F.col("col_num")).alias("neg_col"), "header")).alias("b"))
    return best.select("path", F.col("b.quarter").alias("latest_quarter"), F.col("b.header").alias("latest_header"))


def freshness_gate(qcells: DataFrame, registry: DataFrame, admit_equal: bool = False) -> DataFrame:
    """Whether each dataset's current release holds a quarter newer than the one seen.

    Strictly newer by default; `admit_equal` also takes a release whose
    latest quarter equals the one seen, to pick up same-quarter revisions.
    `qcells` may hold repeated extractions: neither the release list nor the
    latest period depends on copies.
    """
    cur = current_paths(releases(qcells))
    latest = latest_periods(of_releases(qcells, cur))
    seen = registry.select("dataset", seen_quarter("last_quarter").alias("seen_quarter"))
    g = cur.join(latest, "path", "left").join(seen, "dataset", "left")
    lq, sq = F.col("latest_quarter"), F.col("seen_quarter")
    newer = (lq >= sq) if admit_equal else (lq > sq)
    is_new = F.when(lq.isNull(), F.lit(False)).otherwise(sq.isNull() | newer)
    next_seen = F.when(lq.isNull(), sq).otherwise(F.greatest(lq, sq))
    return g.select("dataset", "path", "latest_quarter", "latest_header", "seen_quarter",
                    is_new.alias("is_new"), next_seen.alias("next_seen"))


def layout_rules(layouts: DataFrame) -> DataFrame:
    """Per layout row: its parent's label and member group."""
    parent = layouts.select("layout", F.col("row_id").alias("parent_row_id"), F.col("label").alias("parent_label"))
    return (layouts.join(parent, ["layout", "parent_row_id"], "left")
            .select("layout", "row_id", "parent_label", "member_group").distinct())


def quarter_cells_raw(cells: DataFrame) -> DataFrame:
    """Cells of the Quarter tab as stored, copies not yet removed."""
    return (cells.filter(F.col("sheet") == "Quarter")
            .select("path", "dataset", "modified_at", "row_num", "col_num", "cell_text"))


def of_releases(qcells: DataFrame, chosen: DataFrame) -> DataFrame:
    """The cells of the releases whose `path` is in `chosen` (copies kept as given).

    The few chosen paths are held in a hash table, so cells pass by unsorted.
    """
    return qcells.join(chosen.select("path").hint("shuffle_hash"), "path", "left_semi")


def sheet_rows(qcells: DataFrame) -> DataFrame:
    """One row per release and sheet row: the text in column 1 as `label`, and the `numbers`.

    Numbers are kept by blocks of BLOCK_COLUMNS columns (see number_at).  They have
    a fixed width, so cells collapse into blocks in a hash table before the
    shuffle, repeated extractions too; only blocks are then gathered by row.
    Sorting single cells, each with its release's name, would take many times
    the memory.
    """
    release, is_label = ["path", "dataset", "row_num"], F.col("col_num") == 1
    cells = qcells.select(
        *release, F.when(~is_label, F.expr(f"col_num div {BLOCK_COLUMNS}")).alias("block"), (F.col("col_num") % BLOCK_COLUMNS).alias("place"),
        F.when(is_label, F.col("cell_text")).alias("label"), F.when(~is_label, finite_number(F.col("cell_text"))).alias("number"))
    blocks = cells.groupBy(*release, "block", "label").agg(
        *(F.max(F.when(F.col("place") == k, F.col("number"))).alias(f"n{k}") for k in range(BLOCK_COLUMNS)))
    block = F.struct("block", F.array(*(f"n{k}" for k in range(BLOCK_COLUMNS))).alias("numbers"))
    return blocks.groupBy(*release).agg(
        F.max("label").alias("label"), F.map_from_entries(F.collect_set(F.when(F.col("block").isNotNull(), block))).alias("numbers"))


def number_at(col_num: Column) -> Column:
    """The number that a row of sheet_rows has in a column, if any."""
    return F.get(F.try_element_at("numbers", F.floor(col_num / BLOCK_COLUMNS)), col_num % BLOCK_COLUMNS)


def release_periods(qcells: DataFrame, find_header: bool = False) -> DataFrame:
    """Per release its header row and the list of (quarter, column) it publishes.

    A repeated quarter counts in its leftmost column.  The header is row 5 or,
    with `find_header`, the topmost row that names a quarter in column 2 or
    beyond.  Releases without such a row are left out.
    """
    heads = qcells if find_header else qcells.filter(F.col("row_num") == HEADER_ROW)
    heads = heads.filter(F.col("col_num") >= 2).select(
        "path", "dataset", F.col("row_num").alias("header_row"), "col_num", header_quarter("cell_text").alias("quarter"))
    first = (heads.filter(F.col("quarter").isNotNull()).groupBy("path", "dataset", "header_row", "quarter")
             .agg(F.min("col_num").alias("col_num")))
    rows = first.groupBy("path", "dataset", "header_row").agg(F.collect_list(F.struct("quarter", "col_num")).alias("periods"))
    if not find_header:
        return rows
    return rows.groupBy("path", "dataset").agg(F.min("header_row").alias("header_row"), F.min_by("periods", "header_row").alias("periods"))


def tidy(qcells: DataFrame, registry: DataFrame, layouts: DataFrame, run_date=None,
         keep_path: bool = False, find_header: bool = False, keep_row: bool = False) -> DataFrame:
    """Tidy rows of every release in `qcells`: one row per release, series and quarter.

    Labels lose their footnote markers; child rows (by layout position) are
    prefixed with their parent; rows of one member group are summed into one
    series; cells become finite numbers or NULL.  The header row and the body are
    read apart, each with its filter pushed to the scan.  Sheet rows meet their
    release's periods in a join by release.  Only rows of a member group are
    merged; every other sheet row is a series of its own and goes straight on.

    `find_header` looks for the header row (see release_periods) instead of
    taking row 5.  `keep_path` and `keep_row` add the release and the topmost
    sheet row of the series.
    """
    periods = release_periods(qcells, find_header)
    rows = sheet_rows(qcells if find_header else qcells.filter(F.col("row_num") >= FIRST_BODY_ROW))
    body = (rows.select("path", "dataset", "row_num", clean_label("label").alias("label"), "numbers")
            .filter(F.col("label").isNotNull())
            .join(periods.hint("shuffle_hash"), ["path", "dataset"]).filter(F.col("row_num") > F.col("header_row"))
            .withColumn("row_id", (F.col("row_num") - F.col("header_row") - 1).cast("long")))
    layout_of = registry.select("dataset", "layout")
    placed = body.join(layout_of, "dataset", "left").join(layout_rules(layouts), ["layout", "row_id"], "left")
    parent = F.col("parent_label")
    member = parent.isNotNull() & F.col("member_group").isNotNull()
    grid = placed.select(
        "path", "dataset", "row_num", F.coalesce(parent, F.col("label")).alias("Category"),
        F.when(member, F.concat_ws("_", parent, F.col("member_group")))
         .when(parent.isNotNull(), F.concat_ws("_", parent, F.col("label")))
         .otherwise(F.col("label")).alias("Sub_Category"),
        member.alias("member"), F.explode("periods").alias("p"), "numbers")
    series = ["path", "dataset", "Category", "Sub_Category", "quarter"]
    grid = grid.select("path", "dataset", "Category", "Sub_Category", F.col("p.quarter").alias("quarter"), "member",
                       number_at(F.col("p.col_num")).alias("Quantity"), "row_num")
    summed = grid.filter("member").groupBy(*series).agg(F.sum("Quantity").alias("Quantity"), F.min("row_num").alias("row_num"))
    merged = grid.filter("NOT member").drop("member").union(summed)
    rd = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    cols = (["path"] if keep_path else []) + (["row_num"] if keep_row else []) + [
        "dataset", "Category", "Sub_Category", F.col("quarter").alias("Quarter"), "Quantity",
        file_name("path").alias("FileName"), F.date_format(rd, "dd/MM/yyyy").alias("ProcessedDate")]
    return merged.select(*cols)


def stage_counts(tidy_rows: DataFrame) -> DataFrame:
    """Rows after the member merge (one per release and series) and after the
    unpivot (one per release, series and quarter), per dataset."""
    release = "path" if "path" in tidy_rows.columns else "FileName"
    return tidy_rows.groupBy("dataset").agg(
        F.count_distinct(release, "Category", "Sub_Category").alias("rows_after_member_merge"),
        F.count(F.lit(1)).alias("rows_after_unpivot"))


def current_quarter_cells(qcells: DataFrame) -> DataFrame:
    """Cells of each dataset's current release only (copies kept as given)."""
    return of_releases(qcells, current_paths(releases(qcells)))


def validation_report(qcells: DataFrame, min_rows: int = 10, max_null_share: float = 0.1,
                      required_label: str = LABEL_COLUMN_NAME, renamed_to: str = "Category") -> DataFrame:
    """Row count, missing-share and label-column checks of every release.

    All three are read off the releases' bitmaps of cells (column_marks).
    """
    marks = column_marks(qcells)
    columns = marks.groupBy("path", "col_num").agg(
        F.max("header").alias("header"), F.max("is_header").alias("is_header"), F.sum(F.bit_count("filled")).alias("n_present"))
    n_body, ok = F.col("n_body"), F.col("has_label")
    has_label = F.max(F.coalesce(F.col("is_header") & (F.col("col_num") == 1) & (F.col("header") == required_label), F.lit(False)))
    base = marks.groupBy("path").agg(has_label.alias("has_label")).join(body_row_counts(marks), "path")

    def check(name, col_num, column, observed, threshold, passed):
        return F.struct(F.lit(name).alias("check"), F.lit(col_num).cast("int").alias("col_num"), F.lit(column).cast("string").alias("column"),
                        observed.cast("double").alias("observed"), F.lit(float(threshold)).alias("threshold"), passed.alias("passed"))

    whole = base.select("path", F.inline(F.array(
        check("row_count", None, None, n_body, min_rows, n_body >= min_rows),
        check("required_columns", None, renamed_to, ok.cast("int"), 1, ok))))
    share = F.when(n_body > 0, (n_body - F.col("n_present")) / n_body).otherwise(F.lit(0.0))
    by_column = columns.where("is_header").join(base, "path").select(
        "path", F.inline(F.array(check("null_fraction", F.col("col_num"), F.col("header"), share, max_null_share, share <= max_null_share))))
    rep = whole.unionByName(by_column)
    order = F.struct(F.when(F.col("check") == "row_count", 0).when(F.col("check") == "null_fraction", 1).otherwise(2), "col_num")
    first_fail = F.min(F.when(~F.col("passed"), order)).over(Window.partitionBy("path"))
    return rep.withColumn("first_failure", F.coalesce(~F.col("passed") & order.eqNullSafe(first_fail), F.lit(False)))


def provisional_quarters(qcells: DataFrame) -> DataFrame:
    """Quarters the current release of each dataset still marks provisional."""
    h = header_cells(current_quarter_cells(qcells))
    return (h.filter(F.col("quarter").isNotNull() & F.col("provisional"))
            .select("dataset", "path", "quarter").distinct())


def label_variants_report(qcells: DataFrame, registry: DataFrame, layouts: DataFrame) -> DataFrame:
    """Body labels that, once cleaned, differ from the layout's label at that row."""
    lab = (qcells.filter((F.col("row_num") >= FIRST_BODY_ROW) & (F.col("col_num") == 1))
           .select("path", "dataset", (F.col("row_num") - FIRST_BODY_ROW).cast("long").alias("row_id"),
                   strip_notes("cell_text").alias("cleaned")))
    expected = layouts.select("layout", "row_id", F.col("label").alias("expected"))
    j = (lab.join(registry.select("dataset", "layout"), "dataset", "left")
         .join(expected, ["layout", "row_id"], "left"))
    diff = j.filter(F.col("expected").isNull() | ~F.col("cleaned").eqNullSafe(F.col("expected")))
    return (diff.groupBy("layout", "row_id", "cleaned")
            .agg(F.first("expected", True).alias("expected"), F.count_distinct("path").alias("n_releases"),
                 F.min("path").alias("example_path"))
            .select("layout", "row_id", "expected", "cleaned", "n_releases", "example_path"))


def publication_lag(qcells: DataFrame) -> DataFrame:
    """Days from the end of each release's latest quarter to its production date."""
    h = header_cells(qcells).filter(F.col("quarter").isNotNull())
    agg = h.groupBy("path").agg(F.first("dataset").alias("dataset"), F.max("quarter").alias("latest_quarter"),
                                F.first("modified_at").alias("modified_at"))
    lag = F.datediff(F.to_date("modified_at"), quarter_end_date("latest_quarter"))
    return agg.select("path", "dataset", "latest_quarter", "modified_at", lag.cast("int").alias("lag_days"))


def release_cadence(cells: DataFrame) -> DataFrame:
    """Number, span and median spacing of each dataset's releases."""
    rel = releases(cells)
    w = Window.partitionBy("dataset").orderBy("modified_at", "path")
    prev = F.lag("modified_at").over(w)
    gaps = rel.withColumn("gap", (F.unix_micros("modified_at") - F.unix_micros(prev)) / F.lit(86_400_000_000.0))
    return (gaps.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_releases"), F.min("modified_at").alias("first_release"),
                 F.max("modified_at").alias("last_release"), F.median("gap").alias("median_gap_days")))


def cell_quality_profile(qcells: DataFrame) -> DataFrame:
    """Numbers, text markers and missing cells in every release's body.

    Counts the bits of column_marks; only columns with a header count.
    """
    marks = column_marks(qcells, numbers=True)
    columns = marks.groupBy("path", "dataset", "col_num").agg(
        (F.max("is_header") & (F.col("col_num") >= 2)).cast("int").alias("named"),
        F.sum(F.bit_count("filled")).alias("filled"), F.sum(F.bit_count("numeric")).alias("numeric"))
    named = F.col("named")
    per_release = columns.groupBy("path", "dataset").agg(
        F.sum(named).alias("n_columns"), F.sum(named * F.col("filled")).alias("n_filled"), F.sum(named * F.col("numeric")).alias("n_numeric"))
    slots = F.col("n_body") * F.col("n_columns")
    missing = slots - F.col("n_filled")
    return per_release.join(body_row_counts(marks), "path").select(
        "path", "dataset", "n_numeric", (F.col("n_filled") - F.col("n_numeric")).alias("n_marker"), missing.alias("n_missing"),
        F.when(slots > 0, missing / slots).alias("missing_share"))


def first_vs_latest_estimate(tidy_all: DataFrame, rel: DataFrame) -> DataFrame:
    """First and latest non-null estimate of every quarter across a dataset's releases.

    The estimates are shuffled by series and quarter before they are compared,
    so a task sorts its own share of them and not all that a large input file
    unfolds into.
    """
    key = ["dataset", "Category", "Sub_Category", "Quarter"]
    t = (tidy_all.filter(F.col("Quantity").isNotNull()).select("path", *key, "Quantity")
         .join(rel.select("path", "modified_at").hint("shuffle_hash"), "path").repartition(*key))
    o = F.struct("modified_at", "path", "Quantity")
    agg = t.groupBy(*key).agg(F.min(o).alias("f"), F.max(o).alias("l"), F.count(F.lit(1)).alias("n_releases"))
    return agg.select(*key, F.col("f.Quantity").alias("first_value"), F.col("f.path").alias("first_path"),
                      F.col("l.Quantity").alias("latest_value"), F.col("l.path").alias("latest_path"),
                      "n_releases", (F.col("l.Quantity") - F.col("f.Quantity")).alias("revision"))


def last_two_releases(rel: DataFrame) -> DataFrame:
    """Per dataset the newest release ('new') and the one before it ('old')."""
    w = Window.partitionBy("dataset").orderBy(F.col("modified_at").desc(), F.col("path").desc())
    r = rel.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    n = F.count(F.lit(1)).over(Window.partitionBy("dataset"))
    return (r.withColumn("n", n).filter(F.col("n") == 2)
            .select("dataset", "path", F.when(F.col("rn") == 1, "new").otherwise("old").alias("role")))


def release_diff(tidy_two: DataFrame, roles: DataFrame) -> DataFrame:
    """Value-by-value comparison of the newest release with the one before."""
    key = ["dataset", "Category", "Sub_Category", "Quarter"]
    t = tidy_two.join(roles.select("path", "role"), "path")
    old = t.filter(F.col("role") == "old").select(*key, F.col("Quantity").alias("old_quantity"),
                                                  F.lit(True).alias("in_old")).alias("o")
    new = t.filter(F.col("role") == "new").select(*key, F.col("Quantity").alias("new_quantity"),
                                                  F.lit(True).alias("in_new")).alias("n")
    cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key]
    j = old.join(new, cond, "full")
    keys = [F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in key]
    o, n = F.col("old_quantity"), F.col("new_quantity")
    status = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(o.eqNullSafe(n), "unchanged").otherwise("revised"))
    return j.select(*keys, o, n, (n - o).alias("change"), status.alias("status"))


def named_columns(headers: DataFrame) -> DataFrame:
    """The name that each header cell gives its column in the wide table.

    `headers` has `path`, `dataset`, `col_num` and `header`.  Quarters become
    YYYYQQ; other headers keep their text with white space as underscores.
    Repeats within a sheet are numbered from the left, as `201901 (2)`.  Names
    that differ only in case are the same column (`key`).  Blank headers name
    nothing.
    """
    text = F.regexp_replace(F.regexp_replace("header", r"(?U)^\s+|\s+$", ""), r"(?U)\s", "_")
    named = headers.withColumn("name", F.coalesce(header_quarter("header"), text)).where("name <> ''")
    left_first = Window.partitionBy("path", "dataset", F.lower("name")).orderBy("col_num")
    nth = F.row_number().over(left_first) + F.lower("name").isin([c.lower() for c in WIDE_ROW_COLUMNS]).cast("int")
    named = named.withColumn("nth", nth).withColumn(
        "name", F.when(F.col("nth") > 1, F.format_string("%s (%d)", "name", "nth")).otherwise(F.col("name")))
    return named.select("path", "dataset", "col_num", "name", F.lower("name").alias("key"))


def wide_column_names(qcells: DataFrame) -> list[str]:
    """The distinct column names of all sheets, in order; as short as the sheets are wide."""
    headers = header_cells(qcells).select("path", "dataset", "col_num", "header").distinct()
    names = named_columns(headers).groupBy("key").agg(F.min("name").alias("name"))
    return sorted(r["name"] for r in names.collect())


def sheet_to_wide(qcells: DataFrame, names: list[str]) -> DataFrame:
    """Each release's Quarter tab as a wide table: a row per body row, a numeric column per header.

    `names` lists the columns (see wide_column_names).  No pivot is needed:
    every body row already holds its numbers by column, and each release maps
    names to its columns, so each output column is two lookups in one
    projection.  A column that a release does not publish is NULL.
    """
    headers = header_cells(qcells).select("path", "dataset", "col_num", "header").distinct()
    columns = named_columns(headers).groupBy("path", "dataset").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "col_num"))).alias("where"))
    body = sheet_rows(qcells.filter(F.col("row_num") >= FIRST_BODY_ROW))
    j = body.join(columns.hint("shuffle_hash"), ["path", "dataset"], "left")

    wanted = F.transform(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.lower)
    vals = F.transform(wanted, lambda n: number_at(F.try_element_at("where", n)))
    j = j.select("path", "dataset", "row_num", F.col("label").alias(LABEL_COLUMN_NAME),
                 vals.alias("vals"))
    return j.select("path", "dataset", "row_num", (F.col("row_num") - FIRST_BODY_ROW).cast("long").alias("row_id"),
                    LABEL_COLUMN_NAME, *[F.col("vals")[i].alias(n) for i, n in enumerate(names)])


def annual_column_check(qcells: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Each printed annual total beside the sum of its year's quarters.

    An annual column's header is a bare year.  A repeated year or quarter
    counts in its leftmost column.  The difference is only given when all four
    quarters have numbers.
    """
    trimmed = F.regexp_replace("cell_text", r"(?U)^\s+|\s+$", "")
    heads = qcells.where((F.col("row_num") == HEADER_ROW) & (F.col("col_num") >= 2)).select(
        "path", "col_num", header_quarter("cell_text").alias("quarter"), F.when(trimmed.rlike("^[0-9]{4}$"), trimmed).alias("annual"))
    heads = heads.withColumn("period", F.coalesce("quarter", "annual")).where("period IS NOT NULL").groupBy("path", "period").agg(
        F.min("col_num").alias("col_num"))
    body = qcells.where(F.col("row_num") >= FIRST_BODY_ROW)
    figures = body.withColumn("v", finite_number(F.col("cell_text"))).where("v IS NOT NULL").join(heads, ["path", "col_num"])
    is_annual = F.length("period") == 4
    years = figures.groupBy("path", "dataset", "row_num", F.substring("period", 1, 4).cast("int").alias("year")).agg(
        F.max(F.when(is_annual, F.col("v"))).alias("annual"), F.count(F.when(~is_annual, 1)).cast("int").alias("n_quarters"),
        F.sum(F.when(~is_annual, F.col("v"))).alias("quarters_sum")).where("annual IS NOT NULL")
    labels = body.where("col_num = 1").select("path", "row_num", clean_label("cell_text").alias("label"))
    gap = F.when(F.col("n_quarters") == 4, F.round(F.col("annual") - F.col("quarters_sum"), 1))
    return years.join(labels, ["path", "row_num"], "left").select(
        "path", "dataset", "row_num", "label", "year", "annual", "n_quarters", "quarters_sum", gap.alias("difference"),
        (F.abs(gap) <= tolerance).alias("consistent"))


def overdue_releases(qcells: DataFrame, datasets: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Datasets whose next quarter should have been published by `as_of`.

    A dataset usually publishes a quarter so many days after it ends: the median
    over its quarters, each counted by its first release, so that reissues don't
    matter.  `datasets` lists the datasets to report on besides those with cells.
    """
    now = F.lit(as_of).cast("timestamp")
    known = qcells.filter(F.col("modified_at") < now)
    newest = F.array_max(F.transform("periods", lambda p: p["quarter"])).alias("latest_quarter")
    lag = F.datediff(F.to_date("modified_at"), quarter_end_date("latest_quarter"))
    quarters = (release_periods(known, find_header=True).select("path", "dataset", newest)
                .join(releases(known).select("path", "modified_at"), "path")
                .groupBy("dataset", "latest_quarter").agg(F.min(lag).alias("lag")))
    usual = quarters.groupBy("dataset").agg(F.max("latest_quarter").alias("last_quarter"), F.median("lag").cast("double").alias("usual_lag"))
    following = index_quarter(quarter_index("last_quarter") + 1)
    every = qcells.select("dataset").union(datasets.select("dataset")).distinct()
    out = every.join(usual, "dataset", "left").withColumn("next_quarter", F.when(F.col("last_quarter").isNotNull(), following))
    out = out.withColumn("expected_on", F.date_add(quarter_end_date("next_quarter"), F.ceil("usual_lag").cast("int")))
    late = F.when(F.col("expected_on").isNotNull(), F.greatest(F.datediff(F.to_date(now), F.col("expected_on")), F.lit(0)))
    return out.select("dataset", "last_quarter", "usual_lag", "next_quarter", "expected_on", late.alias("days_overdue"), (late > 0).alias("overdue"))


def match_layouts(qcells: DataFrame, layouts: DataFrame, registry: DataFrame) -> DataFrame:
    """The known layout that fits each dataset's current release best.

    A layout's row fits when the sheet has its label at its position.  The fit is
    the share of fitting rows in the longer of layout and sheet.  It is compared
    with the layout that the dataset is registered under.
    """
    current = current_paths(releases(qcells)).select("dataset", "path")
    cells = of_releases(qcells, current)
    heads = release_periods(cells, find_header=True).select("path", "header_row")
    # Counted first: that collapses the cells of a row in a hash table, where the greatest text alone would sort them all.
    texts = cells.groupBy("path", "row_num", F.when(F.col("col_num") == 1, F.col("cell_text")).alias("text")).agg(F.count("*").alias("cells"))
    rows = texts.groupBy("path", "row_num").agg(F.max(F.struct("text", "cells")).alias("t")).select("path", "row_num", F.col("t.text").alias("label"))
    plain = lambda label: F.lower(strip_notes(label))
    rows = rows.join(heads, "path").filter("row_num > header_row").select(
        "path", (F.col("row_num") - F.col("header_row") - 1).cast("long").alias("row_id"), plain("label").alias("label"))
    known = layouts.select("layout", "row_id", plain("label").alias("label"))
    fitting = rows.join(known, ["row_id", "label"]).groupBy("path", "layout").agg(F.count("*").alias("fitting"))
    lengths = layouts.groupBy("layout").agg(F.count("*").alias("layout_rows"))
    fit = F.col("fitting") / F.greatest("layout_rows", "body_rows")
    best = (fitting.join(lengths, "layout").join(rows.groupBy("path").agg(F.count("*").alias("body_rows")), "path")
            .groupBy("path").agg(F.min(F.struct((-fit).alias("less"), "layout")).alias("b")))
    out = current.join(best, "path", "left").join(registry.select("dataset", F.col("layout").alias("registered_layout")), "dataset", "left")
    return out.select("dataset", "path", F.col("b.layout").alias("best_layout"), F.coalesce(-F.col("b.less"), F.lit(0.0)).alias("fit"),
                      "registered_layout", (F.col("b.layout") == F.col("registered_layout")).alias("agrees"))


def rebuilt_store(qcells: DataFrame, registry: DataFrame, layouts: DataFrame, run_date=None) -> DataFrame:
    """The stored table as all releases together give it, under the store's columns.

    `qcells` holds the cells of every release ever received, with the release's
    own name in `path`, its `file_path` and an optional `file_id`.  Each series
    and quarter comes from the newest release that holds it, even if it has no
    number there.  Headers may stand in any row.  If one release has a series
    twice, the upper row counts.
    """
    counted = qcells.groupBy("path", "modified_at", "file_path", "file_id").agg(F.count("*").alias("cells"))
    of_release = counted.groupBy("path").agg(F.max(F.struct("modified_at", "file_path", "file_id", "cells")).alias("release"))
    rows = tidy(qcells, registry, layouts, run_date, keep_path=True, find_header=True, keep_row=True)
    key = ["dataset", "Category", "Sub_Category", "Quarter"]
    rows = rows.select("path", *key, "Quantity", "row_num", "ProcessedDate").join(of_release.hint("shuffle_hash"), "path").repartition(*key)
    newest = F.struct("release", (-F.col("row_num")).alias("height"))
    found = rows.groupBy(*key).agg(F.max_by(F.struct("Quantity", "release.file_path", "ProcessedDate"), newest).alias("r"))
    return found.select("dataset", F.col("Category").alias("category"), F.col("Sub_Category").alias("sub_category"),
                        F.col("Quarter").alias("quarter"), F.col("r.Quantity").alias("quantity"),
                        file_name("r.file_path").alias("file_name"), F.col("r.ProcessedDate").alias("processed_date"))
