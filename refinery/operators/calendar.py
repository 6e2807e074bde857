"""The day calendar dimension.

Days come from ``spark.range``, so generation is split across tasks with no shuffle, and every
attribute is a closed-form function of the date (see ``functions.dates``): the key is
``2 + days since start`` and ``day_of_quarter`` counts from the quarter's first day, which is
right for any start date, not only one on 1 January. Key 1 is kept for the unknown-date row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.dates import calendar_attributes

DEFAULT_START = dt.date(1970, 1, 1)
DEFAULT_END = dt.date(2050, 1, 1)
# The unknown-date member: key 1, dated 1000-12-31, every attribute null.
SENTINEL_KEY = 1
SENTINEL_DATE = dt.date(1000, 12, 31)
FIRST_DAY_KEY = 2

DIM_DAY_SCHEMA = T.StructType(
    [
        T.StructField("day_key", T.IntegerType()),
        T.StructField("_date", T.DateType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("_year", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("day_of_quarter", T.IntegerType()),
        T.StructField("month_start_day", T.StringType()),
        T.StructField("month_end_day", T.StringType()),
        T.StructField("last_day_of_month", T.IntegerType()),
        T.StructField("total_days_in_year", T.IntegerType()),
    ]
)


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def date_series(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive: ``day_key`` (2 + days since start), ``_date``.

    An end before the start gives no rows.
    """
    start, end = _as_date(start), _as_date(end)
    days = max((end - start).days + 1, 0)
    return spark.range(days).select(
        (F.col("id") + FIRST_DAY_KEY).cast("int").alias("day_key"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("_date"),
    )


def with_date_attributes(df: DataFrame, date_column: str = "_date", pad_names: bool = True) -> DataFrame:
    """Add the calendar attributes of ``date_column`` after the frame's own columns."""
    attrs = calendar_attributes(F.col(date_column), pad_names)
    return df.select("*", *[expr.cast(DIM_DAY_SCHEMA[name].dataType).alias(name) for name, expr in attrs.items()])


def sentinel_row(spark: SparkSession) -> DataFrame:
    """The unknown-date member with the dimension's schema."""
    cols = [F.lit(SENTINEL_KEY).cast("int").alias("day_key"), F.lit(SENTINEL_DATE).alias("_date")]
    cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in DIM_DAY_SCHEMA.fields[2:]]
    return spark.range(1).select(*cols)


def with_sentinel(spark: SparkSession, days: DataFrame) -> DataFrame:
    """The sentinel row followed by ``days`` (a union that keeps both, no duplicate removal)."""
    return sentinel_row(spark).unionByName(days, allowMissingColumns=True).select(
        *[F.col(f.name).cast(f.dataType) for f in DIM_DAY_SCHEMA.fields]
    )


def dim_day(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END, pad_names: bool = True) -> DataFrame:
    """The calendar dimension: the sentinel plus every day from ``start`` to ``end`` with attributes."""
    days = with_date_attributes(date_series(spark, start, end), "_date", pad_names)
    return with_sentinel(spark, days)


def calendar_misses(calendar: DataFrame, dates: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Dates in ``[start, end]`` that do not match exactly one calendar row.

    ``dates`` has one column ``_date``. The calendar side is at most one row per day of the
    range, so its size is bounded by the range, not by the data, and it is broadcast.
    """
    start, end = _as_date(start), _as_date(end)
    in_range = dates.filter(F.col("_date").between(F.lit(start), F.lit(end))).distinct()
    matches = calendar.groupBy("_date").agg(F.count(F.lit(1)).alias("__n"))
    return in_range.join(F.broadcast(matches), on="_date", how="left").filter(
        F.col("__n").isNull() | (F.col("__n") != 1)
    ).select("_date")
