"""Quarterly energy statistics on Spark.

Turns published statistics workbooks and the pages that link to them into a
tidy quarterly table, keeps that table current with new releases and value
revisions, and answers trend questions over it.  Every job is a DataFrame
plan; Python runs inside tasks only where a file format or a per-series
recursion cannot be expressed with built-in functions.
"""

__all__ = ["session"]
