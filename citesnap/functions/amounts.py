"""Money parsing: plain decimal text to DECIMAL(18,2), everything else to 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citesnap.functions.text import strip_ws

MONEY = "decimal(18,2)"

# Optional sign, digits with an optional fraction (or a bare fraction), then an
# optional exponent. Surrounding white space is stripped before matching.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def amount_text_is_number(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(strip_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_amount(c: Column | str) -> Column:
    """Parse money text, rounded half up to cents; blank, invalid or out of range gives 0.

    Spark's string-to-decimal cast accepts exactly the plain decimal forms
    (sign, digits, fraction, exponent) and rejects `NaN`, `inf`, `$5` or
    `1,000`, so no pattern check is needed on this hot path. Casting through
    a wide decimal and then rounding keeps the half-up rule exact (no binary
    floating point).
    """
    c = F.col(c) if isinstance(c, str) else c
    wide = strip_ws(c).try_cast("decimal(38,20)")
    return F.coalesce(F.round(wide, 2).try_cast(MONEY), F.lit(0).cast(MONEY))


def amount_is_bad(c: Column | str) -> Column:
    """True when the text is present and non-blank but is not a parseable amount."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = strip_ws(c)
    parsed = F.round(stripped.try_cast("decimal(38,20)"), 2).try_cast(MONEY)
    return F.coalesce((stripped != F.lit("")) & parsed.isNull(), F.lit(False))
