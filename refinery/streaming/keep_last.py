"""Keep cleaned tables current while delivery files stream in.

Each job is one Structured Streaming query:

1. Rows are cleaned one by one (tokens, renames, flags, dates), with their delivery position.
2. A streaming aggregate keeps, per key, the greatest row by delivery position. Its state lives
   in the query's checkpoint, so a file that arrives after a later-named one never overrides
   it, and a restart resumes where the checkpoint left off. In update mode each micro-batch
   emits only the keys whose winning row changed.
3. ``foreachBatch`` merges those rows into the stored table, which rewrites only the buckets that
   their keys fall into (``refinery.operators.merge.BucketedTable``). Stored rows keep their
   delivery position and the greatest one wins, so a batch replayed after a failure, even one that
   broke off while it was being written, leaves no trace.

A micro-batch takes whole delivery files up to ``BATCH_BYTES`` together. State lies in RocksDB, on the
executors' disks: it holds a row for every key ever seen, which would soon outgrow their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from refinery.functions.names import qcol
from refinery.operators.merge import BucketedTable
from refinery.session import staged

BATCH_BYTES = 1 << 30
#: Into how many stores a new query's state is split at most, for as long as it lives. Each costs time in every batch.
STATE_PARTITIONS = 48
PARTITIONS = "spark.sql.shuffle.partitions"
_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Small buffers bound each store's memory. One bound for all stores of an executor makes their writers wait for
    # each other.
    f"{_STATE}.rocksdb.boundedMemoryUsage": "false",
    f"{_STATE}.rocksdb.writeBufferSizeMB": "16",
    # Counting keys would look each one up once more.
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}
_starting = Lock()


def _start(writer: DataStreamWriter, spark: SparkSession, available_now: bool) -> StreamingQuery:
    """Start a query with its state on disk. It keeps the settings of its start, so the session gets its own back."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _starting:
        partitions = min(int(spark.conf.get(PARTITIONS)), STATE_PARTITIONS)
        settings = {**STATE_SETTINGS, PARTITIONS: str(partitions)}
        before = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            return writer.start()
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def latest_rows(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Streaming aggregate: per key, the row with the greatest ``order`` seen so far, as columns."""
    rest = [c for c in stream.columns if c not in order]
    row = F.struct(*[qcol(c) for c in order], *[qcol(c) for c in rest])
    return stream.groupBy(*[qcol(k) for k in keys]).agg(F.max(row).alias("__row"))


def _unpack(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    return batch.select(*[F.col("__row")[c].alias(c) for c in columns])


def start_keep_last(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    table: BucketedTable,
    checkpoint: str,
    on_merged: Callable[[DataFrame, BucketedTable], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the keep-last query: ``stream`` rows (cleaned, with ``order`` columns) into ``table``.

    The stored table keeps the ``order`` columns. ``on_merged``, when given, is called with the
    changed rows and the stored table after each merge, inside the same micro-batch, so derived
    tables stay consistent with it.
    """
    columns = list(stream.columns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = staged(_unpack(batch, columns), "changed")
        table.merge(changed, keys, order)
        if on_merged is not None:
            on_merged(changed, table)

    writer = (
        latest_rows(stream, keys, order)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, stream.sparkSession, available_now)


def start_dedup_append(
    stream: DataFrame, keys: Sequence[str], table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each new ``keys`` value's first row to a Parquet table; repeats add nothing.

    The seen keys are streaming state, so a repeated delivery, even after a restart, is dropped.
    """
    writer = (
        stream.dropDuplicates(list(keys))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_root)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, stream.sparkSession, available_now)


def read_stream(spark: SparkSession, landing: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Delivery files arriving under ``landing`` as a stream with ``schema`` (extra folder columns dropped)."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)
    return stream.select(*[qcol(f.name) for f in schema.fields])
