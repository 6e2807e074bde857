"""Date text and calendar attributes.

Dates are taken from the text as written: the calendar date at the start of an ISO date-time,
with the time and offset ignored. Nothing goes through a timestamp, so the result never depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', alone or followed by a space or 'T', 'HH:MM:SS' and an optional offset or 'Z'.
ISO_DATE_TEXT = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?)?\z"

# English names are padded with blanks to the longest name, 'September' and 'Wednesday'.
NAME_WIDTH = 9


def iso_date(c: Column) -> Column:
    """The calendar date an ISO date-time text starts with; null for other text or an impossible date."""
    return F.try_to_date(F.regexp_extract(c, ISO_DATE_TEXT, 1), "yyyy-MM-dd")


def written_time(c: Column) -> Column:
    """Date and time as written in an ISO date-time text, without its offset; midnight if it has no time.

    Null where :func:`iso_date` is null.
    """
    clock = F.replace(F.substring(c, 1, 19), F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
    day = iso_date(c)
    return F.when(day.isNotNull(), F.coalesce(clock, day.cast("timestamp_ntz")))


def padded_name(c: Column, pattern: str, pad: bool = True) -> Column:
    name = F.date_format(c, pattern)
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def day_of_quarter(d: Column) -> Column:
    """Position of the day in its calendar quarter, 1 on the quarter's first day."""
    return (F.datediff(d, F.trunc(d, "quarter")) + 1).cast("int")


def calendar_attributes(d: Column, pad_names: bool = True) -> dict[str, Column]:
    """The calendar dimension's attributes of date ``d``, in the dimension's column order.

    ``week_of_year`` is the ISO week while ``_year`` is the calendar year, so 2021-01-01 is in
    week 53 of year 2021. Every attribute is a function of the date alone.
    """
    month_start = F.trunc(d, "month")
    month_end = F.last_day(d)
    return {
        "day_of_month": F.dayofmonth(d),
        "month_num": F.month(d),
        "quarter": F.quarter(d),
        "_year": F.year(d),
        "month_name": padded_name(d, "MMMM", pad_names),
        "day_of_week": padded_name(d, "EEEE", pad_names),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "day_of_quarter": day_of_quarter(d),
        "month_start_day": padded_name(month_start, "EEEE", pad_names),
        "month_end_day": padded_name(month_end, "EEEE", pad_names),
        "last_day_of_month": F.dayofmonth(month_end),
        "total_days_in_year": F.dayofyear(F.make_date(F.year(d), F.lit(12), F.lit(31))),
    }
