"""Text cleaning: strip Unicode white space, blank to null or a placeholder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts; the cleaning rules
# strip exactly this set from both ends (tabs and newlines included, which
# Spark's trim() would keep).
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())

UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (null stays null)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_key(c: Column | str) -> Column:
    """Citation key: stripped text, blank becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_label(c: Column | str, placeholder: str = UNKNOWN) -> Column:
    """A dimension label: stripped text, null or blank becomes the placeholder; case is kept."""
    return F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit(placeholder))
