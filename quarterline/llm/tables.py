"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterline.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    what is read more than once is computed once.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
