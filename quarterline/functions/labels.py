"""Column expressions for flow labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A footnote marker such as ' [note 3]' together with the white space before it.
NOTE_PATTERN = r"(?U)\s*\[note\s*\d+\]"


def strip_notes(text) -> Column:
    """Remove every footnote marker with the white space before it, then trim."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(t, NOTE_PATTERN, ""), r"(?U)^\s+|\s+$", "")


def clean_label(text) -> Column:
    """strip_notes, with text left empty by it treated as no label (NULL)."""
    cleaned = strip_notes(text)
    return F.when(cleaned != "", cleaned)


def file_name(path) -> Column:
    """Last '/' segment of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)
