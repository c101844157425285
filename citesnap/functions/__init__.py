"""Column expressions shared by the operators: cleaning, parsing, formatting."""

from citesnap.functions.text import strip_ws, clean_key, clean_label
from citesnap.functions.amounts import parse_amount, amount_is_bad, amount_text_is_number
from citesnap.functions.dates import parse_issue_date
from citesnap.functions.formatting import thousands, fixed2, money, grouped2

__all__ = [
    "strip_ws",
    "clean_key",
    "clean_label",
    "parse_amount",
    "amount_is_bad",
    "amount_text_is_number",
    "parse_issue_date",
    "thousands",
    "fixed2",
    "money",
    "grouped2",
]
