"""Number formatting used in check details, anomaly reasons and alert messages.

``format_number`` rounds half up like Python's ``format`` did on the tie
cases that matter for money; fixed formats without separators strip the
commas it inserts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands(c: Column | str) -> Column:
    """Integer with comma separators: 50000 -> '50,000'."""
    return F.format_number(_col(c).cast("long"), 0)


def grouped2(c: Column | str) -> Column:
    """Two decimals with comma separators: 2200 -> '2,200.00'."""
    return F.format_number(_col(c), 2)


def fixed2(c: Column | str) -> Column:
    """Two decimals without separators: 999900 -> '999900.00'."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")


def money(c: Column | str) -> Column:
    """Dollar text with separators; the sign follows the dollar: '$-1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))
