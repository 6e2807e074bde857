"""Missing-value tokens.

Delivered text marks a missing value with one of a fixed set of tokens. Matching is exact:
case and blanks count, so ``' NA'`` and ``'Null'`` are values, not gaps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text read as missing: the default NA tokens of the pandas CSV reader, in its own order.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_text(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the text is null or exactly one of the tokens."""
    return c.isNull() | c.isin(*tokens)


def null_if_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text, or null when it is a missing-value token."""
    return F.when(~c.isin(*tokens), c)


def null_if_nan(c: Column) -> Column:
    """The number, or null when it is NaN."""
    return F.when(~F.isnan(c), c)
