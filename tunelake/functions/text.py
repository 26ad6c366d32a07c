"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of every kind: the Unicode White_Space set plus the
# four information separators U+001C..U+001F that Python's str.strip also removes.
_EDGE_WHITESPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# Stored genre values that mean "no genre": exactly this text, case-sensitive.
GENRE_SENTINEL = "NaN"
UNKNOWN_GENRE = "Unknown"


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_WHITESPACE, "")


def genre_or_unknown(c: Column | str) -> Column:
    """Space-trimmed genre, with NULL, empty and the NaN sentinel mapped to Unknown."""
    g = trim_spaces(c)
    return F.when(g.isNull() | (g == "") | (g == GENRE_SENTINEL), F.lit(UNKNOWN_GENRE)).otherwise(g)


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
