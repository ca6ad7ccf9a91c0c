"""Text helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as text exports use it: Unicode white space plus the four
# ASCII information separators.  Spark's trim() strips spaces only.
WS = r"[\s\x1c-\x1f]"


def strip_ws(col: Column) -> Column:
    """Remove surrounding whitespace of any kind (tabs, line breaks, NBSP...)."""
    return F.regexp_replace(col, rf"(?U)^{WS}+|{WS}+$", "")


def is_blank(col: Column) -> Column:
    """True for null or empty text."""
    return col.isNull() | (col == "")


def quoted(col: Column) -> Column:
    """A value for an error message: the text in quotes, or null."""
    return F.coalesce(F.concat(F.lit("'"), col, F.lit("'")), F.lit("null"))
