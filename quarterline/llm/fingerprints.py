"""Document fingerprints that tell how far two versions differ.

A text is the set of its paragraphs: its lines, long ones in parts.  Every
paragraph's digest goes into one cell in each of three tables.  A cell keeps
how many digests it got and their exclusive or.  Subtracting the cells of two
versions cancels what they share.  A cell left with a single digest names it;
taking that digest out of its other cells uncovers more, until all differing
digests are known.  Where that gets stuck, it is tried again with more cells.

Everything here is built from DataFrame functions.  Cells are rows, dealt by
document once, so all the grouping happens within a partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.tables import written

LONGEST = 200  # characters of a paragraph; longer lines are cut
TABLES = 3
PRINT_CELLS = 8  # in each table of a printed fingerprint
LEAST_CELLS = 16  # in each table of a comparison
SWEEPS = 4


def paragraphs(text: Column) -> Column:
    """Distinct digests of the paragraphs of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit("[^\\n]{1,%d}" % LONGEST), F.lit(0)),
                                        lambda p: F.xxhash64(p)))


def _cell(digest: Column, table: Column | int, cells: Column | int) -> Column:
    """The cell of a digest: cells are numbered through all tables."""
    table, cells = (x if isinstance(x, Column) else F.lit(x) for x in (table, cells))
    return table * cells + F.pmod(F.xxhash64(digest, table), cells)


def printed(digests: Column) -> Column:
    """The fingerprint of a text: the cells of a small sketch as hexadecimal text.

    Each cell gives its count and the exclusive or of its digests.
    """
    def cell(number: Column) -> Column:
        inside = F.filter(digests, lambda d: _cell(d, F.floor(number / PRINT_CELLS), PRINT_CELLS) == number)
        return F.concat(F.hex(F.size(inside)), F.lit(":"),
                        F.hex(F.aggregate(inside, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(TABLES * PRINT_CELLS - 1)), cell), " ")


def _summed(cells: DataFrame) -> DataFrame:
    """Add up rows of one cell.  Rows of cell -1 are digests found."""
    return cells.groupBy("id", "pair", "cells", "cell").agg(
        F.sum("n").alias("n"), F.expr("bit_xor(digest)").alias("digest"), F.expr("bit_xor(proof)").alias("proof")
    ).where("n <> 0 OR digest <> 0 OR cell = -1")


def _peeled(cells: DataFrame, table: int) -> DataFrame:
    """Take the digests that stand alone in a cell of one table out of all cells."""
    alone = (F.floor(F.col("cell") / F.col("cells")) == table) & (F.abs("n") == 1) & (
        F.col("proof") == F.xxhash64("digest", F.lit("proof")))

    def row(cell: Column, n: Column, digest: Column, proof: Column) -> Column:
        return F.struct(cell.cast("bigint").alias("cell"), n.cast("bigint").alias("n"), digest.alias("digest"),
                        proof.alias("proof"))

    others = [row(_cell(F.col("digest"), t, F.col("cells")), -F.col("n"), F.col("digest"), F.col("proof"))
              for t in range(TABLES) if t != table]
    zero = F.lit(0).cast("bigint")
    found = row(F.lit(-1), F.lit(1), zero, zero)
    same = row(F.col("cell"), F.col("n"), F.col("digest"), F.col("proof"))
    return _summed(cells.select("id", "pair", "cells", F.explode(
        F.when(alone, F.array(found, *others)).otherwise(F.array(same))).alias("row")).select(
        "id", "pair", "cells", "row.*"))


def differences(pairs: DataFrame) -> DataFrame:
    """How many paragraphs stand in only one text of each pair.

    `pairs` has `id` and `pair`, together unique, and the digests `a` and `b`.
    Returns `id`, `pair` and `differing`.  Pairs whose cells can't be resolved
    are tried again with four times as many, until none is left.
    """
    done, factor, left = [], 2, pairs
    while True:
        size = F.greatest(F.lit(LEAST_CELLS), F.ceil((F.size("a") + F.size("b")) * factor / TABLES)).cast("bigint")
        signed = F.concat(F.transform("a", lambda d: F.struct(d.alias("digest"), F.lit(1).alias("n"))),
                          F.transform("b", lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("n"))))
        rows = left.repartition("id").select("id", "pair", size.alias("cells"), F.explode(signed).alias("row")).select(
            "id", "pair", "cells", F.col("row.n").cast("bigint").alias("n"), "row.digest",
            F.xxhash64("row.digest", F.lit("proof")).alias("proof"),
            F.explode(F.array(*[_cell(F.col("row.digest"), t, F.col("cells")) for t in range(TABLES)])).alias("cell"))
        cells = reduce(_peeled, [*range(TABLES)] * SWEEPS, _summed(rows))
        state = cells.groupBy("id", "pair").agg(
            F.sum(F.when(F.col("cell") == -1, F.col("n")).otherwise(0)).alias("differing"),
            F.max(F.col("cell") >= 0).alias("stuck"))
        state = written(state, "paragraph-differences")
        done.append(state.where("NOT stuck").select("id", "pair", "differing"))
        stuck = state.where("stuck").select("id", "pair")
        if stuck.isEmpty():
            found = reduce(DataFrame.union, done)
            return pairs.select("id", "pair").join(found, ["id", "pair"], "left").select(
                "id", "pair", F.coalesce("differing", F.lit(0)).alias("differing"))
        left, factor = pairs.join(stuck, ["id", "pair"]), factor * 4


def compare_versions(docs: DataFrame, versions: dict[str, str], id_col: str = "doc_id", text_col: str = "text",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Fingerprints of every text and of other versions of it, and how alike they are.

    `versions` names the column of each version.  Returns the id, the columns in
    `keep`, `fingerprint`, and for each version `<name>_fingerprint` and
    `near_<name>`: the share of paragraphs that the text has in common with the
    version, 1 if neither has any.

    Null texts count as empty.  Every row is compared by itself, so ids may repeat
    or be null.  Other columns are ignored.
    """
    digests = {name: paragraphs(F.coalesce(column, F.lit(""))) for name, column in {"own": text_col, **versions}.items()}
    parts = docs.select(F.struct(F.col(id_col), *keep).alias("kept"), *(d.alias(f"in_{name}") for name, d in digests.items()))
    # Written once, which settles the numbers of the rows.
    parts = written(parts.withColumn("row", F.monotonically_increasing_id()), "paragraphs")
    pairs = parts.select(F.col("row").alias("id"), F.explode(F.array(*(
        F.struct(F.lit(name).alias("pair"), F.col("in_own").alias("a"), F.col(f"in_{name}").alias("b")) for name in versions))).alias("p"))
    found = differences(pairs.select("id", "p.*")).groupBy(F.col("id").alias("row")).agg(
        *[F.max(F.when(F.col("pair") == name, F.col("differing"))).alias(f"differing_{name}") for name in versions])

    def near(name: str) -> Column:
        both, differing = F.size("in_own") + F.size(f"in_{name}"), F.col(f"differing_{name}")
        return F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))

    return parts.join(found, "row").select(
        "kept.*", printed(F.col("in_own")).alias("fingerprint"),
        *(printed(F.col(f"in_{name}")).alias(f"{name}_fingerprint") for name in versions), *(near(name).alias(f"near_{name}") for name in versions))
