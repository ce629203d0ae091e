"""The stored table in year partitions, of which a write replaces only its own.

Every write adds a version, a folder `v=N` with just the years it holds.  The
table is the newest version of each year, so years that a write does not hold are
neither read nor written, and a reader that has begun keeps its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators.maintenance import STORE_WITH_YEAR, by_year, upsert, year_of
from quarterline.operators.store import STORE_COLUMNS
from quarterline.streaming.versions import committed_versions, file_system

NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def newest_years(spark: SparkSession, base: str) -> dict[str, int]:
    """For every year (as its folder names it) the version that holds it now."""
    found = {}
    for version in committed_versions(spark, base):
        fs, folder, _ = file_system(spark, f"{base}/v={version}")
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        found |= {name.removeprefix("year="): version for name in names if name.startswith("year=")}
    return found


def read_years(spark: SparkSession, base: str, years: set[int | None] | None = None) -> DataFrame:
    """The table, or some years of it, with quarter as text and year as int."""
    wanted = None if years is None else {NO_YEAR if y is None else str(y) for y in years}
    folders: dict[int, list[str]] = {}
    for year, version in newest_years(spark, base).items():
        if wanted is None or year in wanted:
            folders.setdefault(version, []).append(f"{base}/v={version}/year={year}")
    out = spark.createDataFrame([], STORE_WITH_YEAR)
    for version, paths in folders.items():
        out = out.union(spark.read.schema(STORE_WITH_YEAR).option("basePath", f"{base}/v={version}").parquet(*paths))
    return out.select(*STORE_COLUMNS, "year")


def write_years(store: DataFrame, base: str) -> None:
    """Replace the years that `store` holds; every other year stays."""
    version = max(committed_versions(store.sparkSession, base), default=-1) + 1
    by_year(store).write.partitionBy("year").parquet(f"{base}/v={version}")


def upsert_years(source: DataFrame, base: str) -> None:
    """Merge rows into the table by key, reading and writing only the years they fall in."""
    spark = source.sparkSession
    years = {r.year for r in source.select(year_of().alias("year")).distinct().collect()}
    stored = read_years(spark, base, years).select(*STORE_COLUMNS)
    write_years(upsert(stored, source.select(*STORE_COLUMNS)), base)
