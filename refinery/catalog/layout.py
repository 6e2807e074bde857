"""Tables stored so that lookups on either of two columns read few of their files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.names import qcol
from refinery.operators.positions import with_positions


def write_grid(df: DataFrame, path: str, first: str, second: str, files: int = 64, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as Parquet in a grid of files: equal slices by ``first``, each cut equally by ``second``.

    Every file then holds a short range of both columns, so Parquet's minima and maxima let lookups on either
    skip most files. With k slices of k files, a lookup of a share s of the rows needs at most s*k + 2 slices by
    ``first``, and s*k*k + 2*k files by ``second``. Cuts go by rows and not by values, so frequent values and
    nulls fill files of their own, and all files are of one size. There are at least ``files`` files, more if
    they would hold over ``rows_per_file`` rows, and one for each row of a smaller table.
    """
    row = df.select(F.struct(*[qcol(c) for c in df.columns]).alias("row"))
    # Rows are numbered by the first column, then again by slice and second column.
    by_first = with_positions(row, [F.col("row")[first]], "at", first=0)
    rows = by_first.count()
    side = 1
    while side * side < max(files, rows / rows_per_file):
        side += 1
    sliced = by_first.withColumn("slice", F.expr(f"at * {side} div {max(rows, 1)}")).drop("at")
    placed = with_positions(sliced, ["slice", F.col("row")[second]], "at", first=0)
    start, end = (f"((slice + {i}) * {rows} + {side - 1}) div {side}" for i in (0, 1))
    cell = F.expr(f"cast(slice * {side} + (at - {start}) * {side} div ({end} - {start}) as int)")
    cells = placed.select("row", cell.alias("cell")).repartitionById(side * side, "cell")
    cells.select("row.*").sortWithinPartitions(qcol(second)).write.parquet(path)


def lookup_costs(stored: DataFrame, lookups: Mapping[str, Column]) -> DataFrame:
    """How many of a stored table's files each lookup has to read.

    ``lookups`` gives for each column name what is looked up: a whole number that never falls while the column
    rises, such as the year of a date. There is one lookup for each number that occurs. Returns ``column_name``,
    ``lookup``, ``rows_found``, ``files_read`` (files whose least and greatest value leave room for a match) and
    ``files_total``.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), part.cast("int").alias("lookup")) for name, part in lookups.items()])
    )
    per_file = stored.select(F.col("_metadata.file_path").alias("file"), cells.alias("cell")).groupBy(
        "file", "cell.column_name", "cell.lookup"
    ).agg(F.count("*").alias("rows_found"))
    ranges = per_file.groupBy("file", "column_name").agg(F.min("lookup").alias("low"), F.max("lookup").alias("high"))
    # A file is read from its lowest lookup to its highest, so running totals of both ends count the files.
    ends = F.explode(F.array(F.struct(F.col("low").alias("lookup"), F.lit(1).alias("opened")),
                             F.struct((F.col("high") + 1).alias("lookup"), F.lit(-1).alias("opened"))))
    opened = ranges.where("low IS NOT NULL").select("column_name", ends.alias("end")).select("column_name", "end.*")
    events = per_file.where("lookup IS NOT NULL").drop("file").unionByName(opened, allowMissingColumns=True)
    steps = events.groupBy("column_name", "lookup").agg(
        F.sum("rows_found").alias("rows_found"), F.coalesce(F.sum("opened"), F.lit(0)).alias("opened")
    )
    # One row for each lookup is all that these windows hold.
    so_far = Window.partitionBy("column_name").orderBy("lookup")
    files = ranges.groupBy("column_name").agg(F.count("*").alias("files_total"))
    read = steps.withColumn("files_read", F.sum("opened").over(so_far)).where("rows_found IS NOT NULL")
    return read.join(F.broadcast(files), "column_name").select(
        "column_name", "lookup", "rows_found", "files_read", "files_total"
    )
