"""Dense positions for the rows of any table, without bringing the rows together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.names import qcol
from refinery.session import staged

# Spark's monotonically increasing ids hold the partition in the bits above these.
ROW_BITS = 33


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str, first: int = 1) -> DataFrame:
    """``df`` with its rows numbered from ``first`` without gaps, in ascending ``order`` (nulls first).

    The table is cut into ranges, each range is sorted and numbered by itself, and the sizes of the
    ranges before it are added. Only those sizes, one for each range, are ever in one place. Rows that
    are equal in ``order`` are numbered in an order of their own, which reruns keep unless the rows are
    wholly equal; many such rows are spread over several ranges. The numbered rows are written to the
    session's shared folder once, so every later read of them sees the same numbers.
    """
    keys = {f"order_{i}": c if isinstance(c, Column) else qcol(c) for i, c in enumerate(order)}
    # The row travels as one column, so its names can't clash with those used here.
    row = F.struct(*[qcol(c) for c in df.columns])
    by = [*keys, "tie", "copy"]
    sortable = df.select(row.alias("row"), *[key.alias(name_) for name_, key in keys.items()])
    sortable = sortable.withColumns({"tie": F.xxhash64("row"), "copy": F.monotonically_increasing_id()})
    ranges = sortable.repartitionByRange(*by).sortWithinPartitions(*by)
    rows = staged(ranges.select("row", F.monotonically_increasing_id().alias("at")), "positions")
    rows = rows.withColumn("part", F.shiftright("at", ROW_BITS))
    sizes = rows.groupBy("part").agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND((1 << ROW_BITS) - 1) + first
    return rows.join(F.broadcast(starts), "part").select("row.*", place.alias(name))
