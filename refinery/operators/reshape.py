"""Reshaping: pivot with mean, constant stamps, and backward fill.

The pivot is written as one grouped aggregate of conditional means, one per listed label,
rather than ``GroupedData.pivot``: that plans a single shuffle with map-side partial
aggregation instead of two, and never needs a pass to discover the labels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.names import qcol
from refinery.operators.joins import join_null_safe

# Rows per back-fill segment. A segment is sorted inside one task, so this bounds task memory;
# the number of segments, which one small window then scans, is rows / SEGMENT_ROWS.
SEGMENT_ROWS = 1 << 17


def _present(df: DataFrame, column: str):
    c = qcol(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def pivot_mean(df: DataFrame, index: str, on: str, values: str, labels: Sequence[Any]) -> DataFrame:
    """Long to wide: one row per ``index`` value, one column per label, each the mean of ``values``.

    Only rows with a present index, pivot key and value take part (NaN counts as missing).
    A cell with no row is null, never zero. A row whose pivot key is not a listed label still
    gives its index a row, with no column of its own. Columns: ``index``, then the labels as text.
    """
    taking = df.filter(qcol(index).isNotNull() & qcol(on).isNotNull() & _present(df, values))
    cells = [
        F.avg(F.when(qcol(on) == F.lit(label), qcol(values).cast("double"))).alias(str(label))
        for label in labels
    ]
    return taking.groupBy(qcol(index)).agg(*cells)


def stamp_constant(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Add (or replace) ``column`` with one constant value on every row.

    A constant stamp has no gaps, so no back-fill is needed after it.
    """
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return df.withColumn(column, F.lit(value))


def histogram_table(
    cells: DataFrame,
    index: str,
    on: str,
    values: str,
    labels: Sequence[Any],
    stamp_column: str,
    stamp_value: Any,
    columns: Sequence[Any],
) -> DataFrame:
    """Pivot ``cells`` with mean, stamp the load date, and keep the listed columns in order."""
    wide = pivot_mean(cells, index, on, values, labels)
    wide = stamp_constant(wide, stamp_column, stamp_value)
    return wide.select(*[qcol(str(c)) for c in columns])


def backfill(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Fill missing values of ``column`` backward from the next present value in ``order``.

    Within each ``keys`` group (or over the whole frame when ``keys`` is empty), a null or NaN
    takes the next present value later in ``order``; gaps after the last present value stay
    null. Rows equal on ``keys`` and ``order`` must be copies; they fill alike.

    No window holds a whole group. The last ordering column is cut into segments of
    ``segment_rows`` positions. An aggregate finds each segment's first present value; windows over
    these few rows, first within the leading ordering columns and then between them, find what each
    segment takes from later ones. That value joins the segment as one more row at its end, so the
    input is shuffled once and one task sorts at most one segment of it.
    """
    keys = list(keys)
    *leading, last = order
    rows = df.select(
        "*",
        F.when(_present(df, column), qcol(column)).alias("__v"),
        F.floor(qcol(last) / F.lit(segment_rows)).cast("long").alias("__seg"),
        F.lit(False).alias("__carried"),
    )
    segment = [*keys, *leading, "__seg"]
    firsts = rows.groupBy(*map(qcol, segment)).agg(
        F.min_by("__v", F.when(F.col("__v").isNotNull(), qcol(last))).alias("__first")
    )
    carried = _next_present([*keys, *leading], ["__seg"], "__first").alias("__v")
    carries = firsts.select(*map(qcol, segment), carried)
    if leading:
        first_of_part = F.min_by("__first", F.when(F.col("__first").isNotNull(), F.col("__seg")))
        parts = firsts.groupBy(*map(qcol, [*keys, *leading])).agg(first_of_part.alias("__first"))
        later = _next_present(keys, leading, "__first").alias("__later")
        parts = parts.select(*map(qcol, [*keys, *leading]), later)
        carries = join_null_safe(carries, parts, [*keys, *leading], "left").select(
            *map(qcol, segment), F.coalesce("__v", "__later").alias("__v")
        )
    carries = carries.where("__v IS NOT NULL").withColumn("__carried", F.lit(True))
    backward = Window.partitionBy(*map(qcol, segment)).orderBy(F.desc("__carried"), qcol(last).desc())
    filled = F.last("__v", ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.unionByName(carries, allowMissingColumns=True)
        .withColumn("__filled", filled)
        .where(~F.col("__carried"))
        .select(*[F.col("__filled").alias(c) if c == column else qcol(c) for c in df.columns])
    )


def _next_present(groups: Sequence[str], order: Sequence[str], column: str) -> Column:
    """The first present value of ``column`` in the rows after this one."""
    after = Window.partitionBy(*map(qcol, groups)).orderBy(*[qcol(c).desc() for c in order])
    return F.last(column, ignorenulls=True).over(after.rowsBetween(Window.unboundedPreceding, -1))
