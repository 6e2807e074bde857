"""Cleaning operators: missing tokens, renames, value maps, dates, and the spec-driven clean.

Each is a pure ``DataFrame -> DataFrame`` function made of built-in expressions, so the whole
clean stays in one whole-stage-codegen span with no shuffle until deduplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.dates import iso_date
from refinery.functions.names import qcol
from refinery.functions.tokens import MISSING_TOKENS, null_if_missing, null_if_nan


def normalize_missing(
    df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, exclude: Iterable[str] = ()
) -> DataFrame:
    """Null every missing-value token in text columns and every NaN in floating columns.

    Columns in ``exclude`` are passed through. Nothing else changes: same columns, types and
    row count. Applying it twice equals once.
    """
    tokens = tuple(tokens)
    exclude = set(exclude)
    out = []
    for field in df.schema.fields:
        c = qcol(field.name)
        if field.name in exclude:
            pass
        elif isinstance(field.dataType, T.StringType):
            c = null_if_missing(c, tokens)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = null_if_nan(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, keeping their order; names not in the frame are ignored.

    Because every name is resolved against the input, a swap such as ``{a: b, b: a}`` exchanges
    the two columns instead of producing two of one name.
    """
    renamed = [mapping.get(c, c) for c in df.columns]
    if len(set(renamed)) != len(renamed):
        raise ValueError(f"renaming {dict(mapping)} would give duplicate columns: {renamed}")
    return df.select(*[qcol(c).alias(n) for c, n in zip(df.columns, renamed)])


def map_values(df: DataFrame, conversions: Mapping[str, Mapping[Any, Any]]) -> DataFrame:
    """Decode columns by exact dictionary lookup; a value with no entry becomes null."""
    out = df
    for column, table in conversions.items():
        if column not in df.columns:
            raise ValueError(f"value map names a missing column: {column}")
        lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
        out = out.withColumn(column, F.try_element_at(lookup, qcol(column)))
    return out


def normalize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn ISO date-time text into dates as written, ignoring time and offset.

    Text that is not an ISO date-time, or names an impossible day, becomes null. Columns that
    are already dates or timestamps are cut to the day.
    """
    out = df
    for column in columns:
        if column not in df.columns:
            raise ValueError(f"date normalisation names a missing column: {column}")
        dtype = df.schema[column].dataType
        if isinstance(dtype, T.StringType):
            expr = iso_date(qcol(column))
        else:
            expr = F.to_date(qcol(column))
        out = out.withColumn(column, expr)
    return out


def project_columns(df: DataFrame, columns: Sequence[Any]) -> DataFrame:
    """Keep the listed columns in the listed order; a name the frame lacks fails with that name.

    Labels are compared as text, so a spec may list the pivot labels as the integers 1 to 10.
    """
    names = [str(c) for c in columns]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"projection names columns the input lacks: {missing}")
    return df.select(*[qcol(n) for n in names])


def quarantine_values(
    df: DataFrame,
    date_columns: Sequence[str],
    flag_columns: Mapping[str, Sequence[str]],
    row_keys: Sequence[str],
    carry: Sequence[str] = (),
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """Delivered values that are present but cannot be decoded, one row per row key and column.

    A date column's text is bad when it is neither missing nor an ISO date-time of a real day;
    a flag column's text is bad when it is neither missing nor one of its accepted values.
    Output: ``row_keys``, ``column_name``, ``carry`` columns, ``reason``, ``raw_value``.
    Rows with equal row keys are copies, so each bad value is listed once.
    """
    tokens = tuple(tokens)
    cells = []
    for column in date_columns:
        raw = qcol(column)
        bad = raw.isNotNull() & ~raw.isin(*tokens) & iso_date(raw).isNull()
        cells.append(F.struct(F.lit(column).alias("column_name"), F.lit("bad_date").alias("reason"),
                              raw.cast("string").alias("raw_value"), bad.alias("bad")))
    for column, accepted in flag_columns.items():
        raw = qcol(column)
        bad = raw.isNotNull() & ~raw.isin(*tokens) & ~raw.isin(*accepted)
        cells.append(F.struct(F.lit(column).alias("column_name"), F.lit("bad_flag").alias("reason"),
                              raw.cast("string").alias("raw_value"), bad.alias("bad")))
    bad_cells = F.filter(F.array(*cells), lambda s: s["bad"])
    exploded = (
        df.select(*[qcol(k) for k in row_keys], *[qcol(c) for c in carry],
                  F.explode(bad_cells).alias("cell"))
        .select(*row_keys, F.col("cell.column_name").alias("column_name"), *carry,
                F.col("cell.reason").alias("reason"), F.col("cell.raw_value").alias("raw_value"))
    )
    return exploded.dropDuplicates([*row_keys, "column_name"])
