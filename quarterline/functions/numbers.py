"""Column expressions for numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional sign, fraction and exponent.  A plain cast would
# also take suffixes such as `12d` and `5f`.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_number(text: Column) -> Column:
    """The text as a double; NULL for markers, other text, NaN and infinities."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)
