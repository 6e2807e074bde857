"""Find out how each delivery writes its dates, from the dates themselves."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.names import qcol
from refinery.functions.tokens import null_if_missing

#: Known formats, by the name that reports give them, as Spark's date patterns.
DATE_FORMATS = {"YYYY-MM-DD": "yyyy-MM-dd", "DD/MM/YYYY": "dd/MM/yyyy", "MM/DD/YYYY": "MM/dd/yyyy"}
#: What is reported of the dates read in the chosen format.
_STATISTICS = {"dates_read": F.count, "first_date": F.min, "last_date": F.max}


def written_date(text: Column, pattern: str) -> Column:
    """The date that the whole text is in ``pattern``, leading zeros included; null for any other text."""
    digits = re.sub("[A-Za-z]", r"\\d", pattern)
    return F.when(text.rlike(rf"^{digits}\z"), F.try_to_date(text, pattern))


def detect_date_formats(
    df: DataFrame, by: str, columns: Sequence[str], formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """The format that most values of each column fit, for each value of ``by``.

    Every value that is not missing has one vote for each format in which it is an existing date: 05/06/2020
    votes for day first and for month first, 25/06/2020 only for the former. If several formats share the most
    votes, or none has any, the format is null, and so is what was read in it.

    Returns ``by``, ``column_name``, ``values_count``, ``date_format``, ``dates_read``, ``first_date`` and
    ``last_date``. One aggregate counts all formats, so a large delivery is reduced before the shuffle.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).alias("text")) for c in columns]))
    values = df.select(qcol(by), cells.alias("cell")).select(
        qcol(by), "cell.column_name", null_if_missing(F.col("cell.text")).alias("text")
    )
    read = {f"read_{i}": written_date(F.col("text"), pattern) for i, pattern in enumerate(formats.values())}
    counted = [stat(name).alias(f"{label}_{name}") for name in read for label, stat in _STATISTICS.items()]
    votes = values.withColumns(read).groupBy(qcol(by), "column_name").agg(F.count("text").alias("values_count"), *counted)
    candidates = [
        F.struct(F.lit(format_).alias("date_format"), *[F.col(f"{label}_{name}").alias(label) for label in _STATISTICS])
        for format_, name in zip(formats, read)
    ]
    most = F.greatest(F.lit(1), *[F.col(f"dates_read_{name}") for name in read])
    leaders = F.filter(F.array(*candidates), lambda c: c["dates_read"] == F.col("most"))
    winner = F.when(F.size("leaders") == 1, F.col("leaders")[0])
    return (
        votes.withColumn("most", most)
        .withColumn("leaders", leaders)
        .withColumn("winner", winner)
        .select(qcol(by), "column_name", "values_count", "winner.*")
    )


def read_detected_dates(df: DataFrame, by: str, detected: DataFrame, formats: Mapping[str, str] = DATE_FORMATS) -> DataFrame:
    """``df`` with the columns named in ``detected`` as dates, each read in the format found for its ``by``.

    ``detected`` is what :func:`detect_date_formats` returned, perhaps with undecided formats filled in by hand.
    Where it has no format, or a text doesn't fit it, the date is null.
    """
    names = [row[0] for row in detected.select("column_name").distinct().collect()]
    chosen = F.map_from_entries(F.collect_list(F.struct("column_name", "date_format")))
    found = detected.where("date_format IS NOT NULL").groupBy(qcol(by).alias("__by")).agg(chosen.alias("__formats"))

    def as_date(name: str) -> Column:
        found_format = F.try_element_at("__formats", F.lit(name))
        read = [F.when(found_format == label, written_date(qcol(name), p)) for label, p in formats.items()]
        return F.coalesce(*read).alias(name)

    joined = df.join(found, qcol(by).eqNullSafe(F.col("__by")), "left")
    return joined.select(*[as_date(c) if c in names else qcol(c) for c in df.columns])
