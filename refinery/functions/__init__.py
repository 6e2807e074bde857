"""Column expressions shared by the operators."""

from refinery.functions.names import qcol
from refinery.functions.tokens import MISSING_TOKENS, is_missing_text, null_if_missing, null_if_nan
from refinery.functions.dates import ISO_DATE_TEXT, iso_date, calendar_attributes

__all__ = [
    "qcol",
    "MISSING_TOKENS",
    "is_missing_text",
    "null_if_missing",
    "null_if_nan",
    "ISO_DATE_TEXT",
    "iso_date",
    "calendar_attributes",
]
