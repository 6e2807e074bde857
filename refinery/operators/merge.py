"""Tables kept current by key: a delivery rewrites only the parts of a table that its keys fall into.

Plain Parquet has no update in place. A table that receives merges is therefore split into buckets by a
hash of its key, one folder each. Spark's dynamic partition overwrite replaces the buckets that a
delivery touches and leaves all others, files included, as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.names import qcol
from refinery.operators.dedupe import keep_last
from refinery.operators.joins import join_null_safe
from refinery.session import folder_names

#: Choose more for tables of which deliveries touch less than a 32nd.
BUCKETS = 32
#: How many times as long as all before it a run of waiting deliveries is.
RUN_GROWTH = 3
LINES_PER_TASK = 1 << 17
BUCKET, FILLER = "__bucket", "__filler"


class BucketedTable:
    """A table under ``root``, split by a hash of the column ``key`` into a fixed number of buckets.

    Every bucket keeps one filler row, which readers don't see. Without it, a bucket that loses its last row
    would have nothing to write and so keep its old files.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, f"{root.rstrip('/')}/current", key, buckets
        self.next = f"{root.rstrip('/')}/next"
        self.columns = schema.names
        self.stored_schema = T.StructType(
            [*schema.fields, T.StructField(FILLER, T.BooleanType()), T.StructField(BUCKET, T.IntegerType())]
        )

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(qcol(self.key)), F.lit(self.buckets)).cast("int")

    def _rows(self, path: str, buckets: Sequence[int] | None) -> DataFrame:
        if not folder_names(self.spark, path):
            return self.spark.createDataFrame([], self.stored_schema)
        rows = self.spark.read.schema(self.stored_schema).parquet(path)
        return rows if buckets is None else rows.where(F.col(BUCKET).isin(*buckets))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The table's rows, or those whose key is in the frame ``only``; then other buckets aren't read."""
        rows = self._rows(self.path, None if only is None else self._buckets_of(only)).where(~F.col(FILLER))
        rows = rows.select(*map(qcol, self.columns))
        return rows if only is None else rows.join(only.select(self.key).distinct(), self.key, "left_semi")

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self.bucket()).distinct().collect()]

    def merge(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> None:
        """Keep the last row of each of ``keys`` by ``order``, among stored and new rows.

        Merging the same or an older delivery again changes nothing. ``keys`` must include the table's key.
        """
        self._rewrite(rows, lambda stored: keep_last(stored.unionByName(rows.select(*stored.columns)), keys, order))

    def replace(self, touched: DataFrame, rows: DataFrame) -> None:
        """Give the keys in ``touched`` the new ``rows``; a key without one loses its rows."""
        touched = touched.select(self.key).distinct()
        self._rewrite(
            touched,
            lambda stored: join_null_safe(stored, touched, [self.key], "left_anti").unionByName(rows.select(*stored.columns)),
        )

    def _rewrite(self, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Write the new content of the touched buckets aside, then swap it in.

        Spark swaps buckets one by one: it removes the old folder and moves the new one there. If a run dies in
        between, the bucket is missing; the next run first brings it back from the copy that was written aside.
        """
        self._restore()
        buckets = self._buckets_of(touched)
        if not buckets:
            return
        stored = self._rows(self.path, buckets).where(~F.col(FILLER)).select(*map(qcol, self.columns))
        content = change(stored).withColumns({FILLER: F.lit(False), BUCKET: self.bucket()})
        fillers = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int").withColumn(FILLER, F.lit(True))
        content = content.unionByName(fillers, allowMissingColumns=True).hint("rebalance", F.col(BUCKET))
        content.write.mode("overwrite").partitionBy(BUCKET).parquet(self.next)
        self._swap_in(buckets)

    def _swap_in(self, buckets: Sequence[int]) -> None:
        # The files written aside hold a bucket or two each, so they are taken as they lie.
        rows = self._rows(self.next, buckets).sortWithinPartitions(BUCKET, self.key)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)

    def _restore(self) -> None:
        written = folder_names(self.spark, self.next)
        if "_SUCCESS" in written:
            lost = written - folder_names(self.spark, self.path) - {"_SUCCESS"}
            if lost:
                self._swap_in([int(name.partition("=")[2]) for name in lost])


def runs(deliveries: Sequence) -> Iterator[Sequence]:
    """Cut deliveries that wait to be merged into runs, in their order, each longer than all before it together.

    A merge rewrites every bucket that its keys fall into. If each of N deliveries had its own, the stored table would
    be written N times. These runs write it a few times, in whole, however many deliveries there are.
    """
    done = 0
    while done < len(deliveries):
        run = deliveries[done:max(1, done * (1 + RUN_GROWTH))]
        yield run
        done += len(run)


def stage_by_file(df: DataFrame, file_column: str, line_column: str, path: str) -> Callable[[Sequence[str]], DataFrame]:
    """Write ``df`` once, partitioned by ``file_column``; return a reader of some files' rows.

    A long file is written by several tasks, one for every ``LINES_PER_TASK`` lines.

    Each later read prunes to those files' partitions, so applying N delivery files costs one
    pass over the extract plus the files themselves, not N passes over the whole extract.
    """
    spark = df.sparkSession
    df.repartition(qcol(file_column), F.floor(qcol(line_column) / LINES_PER_TASK)).write.partitionBy(file_column).parquet(path)
    columns = df.columns

    def rows_of(names: Sequence[str]) -> DataFrame:
        staged = spark.read.schema(df.schema).parquet(path)
        return staged.filter(qcol(file_column).isin(*names)).select(*[qcol(c) for c in columns])

    return rows_of


def apply_deliveries(
    deliveries: DataFrame,
    order: tuple[str, str],
    prepare: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    root: str,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Merge every delivery file's rows, in file-name order, into an initially empty stored table.

    ``order`` names the columns with a row's file and its place there. ``prepare`` cleans deliveries and leaves
    those columns in; of a key's rows, the last one stays. Files that wait together are merged in :func:`runs`. The
    table is bucketed by the first of ``keys``. The list of file names is the only thing brought to the driver.
    Returns the table after the last file.
    """
    if files is None:
        files = [r[0] for r in deliveries.select(order[0]).distinct().orderBy(order[0]).collect()]
    table = BucketedTable(deliveries.sparkSession, root, prepare(deliveries.limit(0)).schema, keys[0])
    rows_of = stage_by_file(deliveries, *order, f"{root}/deliveries")
    for run in runs(files):
        table.merge(prepare(rows_of(run)), keys, order)
    return table.read().drop(*order)
