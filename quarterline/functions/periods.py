"""Column expressions for quarter labels.

A period is text `YYYYQQ` with QQ from 01 to 04 (`200104` is the fourth
quarter of 2001).  Calendar arithmetic goes through a quarter index,
4 * year + (quarter - 1), so consecutive quarters differ by one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header grammar for a quarter column, matched ignoring case: a four-digit
# year, white space or underscores, then 1st..4th (the typo 3nd included),
# followed by white space, an underscore, a bracket or the end.  (?U) makes
# \s match Unicode white space such as the non-breaking space.
PERIOD_PATTERN = r"(?iU)^[\s_]*(\d{4})[\s_]+([1-4])(st|nd|rd|th)([\s_\[]|$)"

# Marker for a figure that may still be revised.
PROVISIONAL_PATTERN = r"(?i)\[provisional\]"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_quarter(header) -> Column:
    """`YYYYQQ` for a quarter header such as '1999\\n3rd quarter', else NULL."""
    h = _c(header)
    matched = h.rlike(PERIOD_PATTERN)
    return F.when(matched, F.concat(F.regexp_extract(h, PERIOD_PATTERN, 1), F.lit("0"),
                                    F.regexp_extract(h, PERIOD_PATTERN, 2)))


def is_provisional(header) -> Column:
    """True when the header carries a "[provisional]" marker, ignoring case."""
    return F.coalesce(_c(header).rlike(PROVISIONAL_PATTERN), F.lit(False))


def seen_quarter(text) -> Column:
    """A stored 'last quarter' as `YYYYQQ`: a header label or six digits ending 01-04."""
    t = _c(text)
    return F.coalesce(header_quarter(t), F.when(t.rlike(r"^\d{4}0[1-4]$"), t))


def quarter_year(quarter) -> Column:
    """Year as int from the first four characters of a quarter."""
    return F.substring(_c(quarter), 1, 4).try_cast("int")


def quarter_number(quarter) -> Column:
    """Quarter of the year, 1-4, from the last two characters."""
    return F.substring(_c(quarter), 5, 2).try_cast("int")


def quarter_index(quarter) -> Column:
    """4 * year + quarter - 1; NULL for text that is not `YYYYQQ`."""
    q = _c(quarter)
    return F.when(q.rlike(r"^\d{4}0[1-4]$"), quarter_year(q) * 4 + quarter_number(q) - 1)


def index_quarter(idx) -> Column:
    """Inverse of quarter_index."""
    i = _c(idx)
    return F.format_string("%04d%02d", F.floor(i / 4).cast("int"), (F.pmod(i, F.lit(4)) + 1).cast("int"))


def timestamp_quarter_index(ts) -> Column:
    """Quarter index of a timestamp's calendar date (session time zone, UTC)."""
    t = _c(ts)
    return F.year(t) * 4 + F.quarter(t) - 1


def quarter_end_date(quarter) -> Column:
    """Last calendar day of a `YYYYQQ` quarter."""
    q = _c(quarter)
    first = F.make_date(quarter_year(q), quarter_number(q) * 3 - 2, F.lit(1))
    return F.last_day(F.add_months(first, 2))


def day_month_year(text) -> Column:
    """Parse `dd/MM/yyyy` text into a date; NULL when it does not parse."""
    return F.to_date(F.try_to_timestamp(_c(text), F.lit("dd/MM/yyyy")))


def pct_change(change, base) -> Column:
    """100 * change / base, NULL when base is NULL or zero."""
    b = _c(base)
    return F.when(b.isNotNull() & (b != 0), F.lit(100.0) * _c(change) / b)
