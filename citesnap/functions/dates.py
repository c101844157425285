"""Issue-date parsing for the mixed formats a feed delivers.

Accepted, in this order of recognition:

* ISO date or date-time: ``yyyy-MM-dd``, optionally followed by ``T`` or a
  space and ``HH:mm[:ss[.fraction]]``; a trailing ``Z`` or UTC offset is
  dropped and the wall time kept;
* ``M/d/yyyy``; read as ``d/M/yyyy`` only when the first number cannot be
  a month;
* ``MMM d, yyyy`` with an English month abbreviation;
* ``yyyyMMdd``.

Anything else (``invalid-date``, ``TBD``, blank, impossible days such as
``2026-02-30``) becomes null. The result is TIMESTAMP_NTZ, so no session
time zone ever shifts the value. Every step is a built-in expression and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citesnap.functions.text import strip_ws

ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.]([0-9]+))?)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
SLASH_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
MONTH_NAME_PATTERN = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
COMPACT_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"

# English month abbreviations, January first (matched case-insensitively).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def _int(c: Column) -> Column:
    return F.nullif(c, F.lit("")).try_cast("int")


def _make(y: Column, m: Column, d: Column, hh: Column | None = None, mi: Column | None = None,
          sec: Column | None = None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, m, d,
        hh if hh is not None else zero,
        mi if mi is not None else zero,
        sec if sec is not None else F.lit(0).cast("decimal(8,6)"),
    )


def _iso(s: Column) -> Column:
    # Once the text matches the ISO pattern, Spark's own string-to-NTZ cast
    # reads it exactly: it validates the calendar day, drops a Z or offset and
    # keeps the wall time. It is far cheaper than extracting each field. Only a
    # zone right after the day or the minutes has to be cut off first.
    day, minutes = F.substring(s, 1, 10), F.substring(s, 1, 16)
    return F.when(s.rlike(r"^.{16}[Z+-]"), minutes).when(s.rlike(r"^.{10}[Z+-]"), day).otherwise(s).try_cast("timestamp_ntz")


def _slash(s: Column) -> Column:
    p = SLASH_PATTERN
    first = _int(_group(s, p, 1))
    second = _int(_group(s, p, 2))
    year = _int(_group(s, p, 3))
    month_first = first <= F.lit(12)
    return _make(year, F.when(month_first, first).otherwise(second), F.when(month_first, second).otherwise(first))


def _month_name(s: Column) -> Column:
    p = MONTH_NAME_PATTERN
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(names, F.lower(_group(s, p, 1))).cast("int")
    return _make(_int(_group(s, p, 3)), month, _int(_group(s, p, 2)))


def _compact(s: Column) -> Column:
    p = COMPACT_PATTERN
    return _make(_int(_group(s, p, 1)), _int(_group(s, p, 2)), _int(_group(s, p, 3)))


def parse_issue_date(c: Column | str) -> Column:
    """Parse issue-date text to TIMESTAMP_NTZ, null when no accepted format fits."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(s.rlike(ISO_PATTERN), _iso(s))
        .when(s.rlike(SLASH_PATTERN), _slash(s))
        .when(s.rlike(MONTH_NAME_PATTERN), _month_name(s))
        .when(s.rlike(COMPACT_PATTERN), _compact(s))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
