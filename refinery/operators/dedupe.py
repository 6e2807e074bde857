"""Keyed deduplication that does not depend on processing order.

"Last" and "first" are fixed by explicit ordering columns (delivery file and record position),
never by the order rows happen to arrive in. Keys compare with nulls equal, as grouping does.

Every variant is one grouped aggregate. Spark computes it partially on the map side before
the shuffle, so a hot key (one title holding a large share of all rows) is reduced to one row
per input partition before it moves, and no task ever holds all rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.names import qcol

KEEP_LAST = "last"
KEEP_FIRST = "first"
KEEP_NONE = "none"


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.MapType, T.VariantType)) and not (
        isinstance(dtype, (T.ArrayType, T.StructType)) and "map" in dtype.simpleString()
    )


def _row_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """The row without its keys, which the grouping holds, as a struct led by the ordering columns."""
    rest = [c for c in df.columns if c not in order and c not in keys]
    return F.struct(*[qcol(c) for c in order], *[qcol(c) for c in rest])


def _extreme_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    missing = [c for c in [*keys, *order] if c not in df.columns]
    if missing:
        raise ValueError(f"deduplication names missing columns: {missing}")
    if all(_orderable(f.dataType) for f in df.schema.fields):
        # Comparing whole-row structs breaks ties on the remaining columns, so even rows that
        # tie on the ordering columns resolve to the same winner on every run.
        best = pick(_row_struct(df, keys, order))
    else:
        by = F.struct(*[qcol(c) for c in order])
        best = (F.max_by if pick is F.max else F.min_by)(_row_struct(df, keys, order), by)
    # Keys come from the grouping, not the struct, so the result stays hash-partitioned on them
    # and a later join or aggregate on the same keys needs no further shuffle.
    return (
        df.groupBy(*[qcol(k) for k in keys])
        .agg(best.alias("__row"))
        .select(*[qcol(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns])
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row with the greatest ordering columns."""
    return _extreme_row(df, keys, order, F.max)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row with the least ordering columns."""
    return _extreme_row(df, keys, order, F.min)


def drop_repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Only the rows whose key occurs exactly once; every row of a repeated key is dropped."""
    return (
        df.groupBy(*[qcol(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("__n"), F.first(F.struct(*[qcol(c) for c in df.columns])).alias("__row"))
        .filter(F.col("__n") == 1)
        .select(*[qcol(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns])
    )


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = KEEP_LAST) -> DataFrame:
    """Dispatch on ``keep``: ``"last"``, ``"first"`` or ``"none"`` (drop every repeated key)."""
    if keep == KEEP_LAST:
        return keep_last(df, keys, order)
    if keep == KEEP_FIRST:
        return keep_first(df, keys, order)
    if keep == KEEP_NONE:
        return drop_repeated(df, keys)
    raise ValueError(f"unknown keep mode {keep!r}; use 'last', 'first' or 'none'")
