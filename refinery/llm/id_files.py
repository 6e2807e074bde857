"""Files of token ids in document order, compressed block by block.

The files are Parquet. A row is a segment of whole documents: their ids and lengths, and the coded
blocks (:mod:`refinery.llm.id_coder`) of all their token ids, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.id_coder import decode_blocks, encode_blocks
from refinery.llm.staging import text_or_empty
from refinery.llm.token_ids import WordEncoder

#: A segment closes with the document that takes it past this many ids.
SEGMENT_IDS = 1 << 21
SEGMENT = pa.schema(
    [
        ("part", pa.int64()),
        ("segment", pa.int64()),
        ("total", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
    ]
)
SEGMENT_TYPE = (
    "part long, segment long, total long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
)


def write_id_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, add ``end_id`` and write all ids under ``path`` by ascending id.

    Ids must be whole numbers or null; null comes first. A null text is an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.shared(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        keys, texts, size, segment = [], [], 0, 0
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                keys.append(key)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(part, segment, keys, texts)
                    keys, texts, size, segment = [], [], 0, segment + 1
        if keys:
            yield _segment(part, segment, keys, texts)

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, SEGMENT_TYPE).write.parquet(path)


def _segment(part: int, segment: int, keys: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    row = [part, segment, len(ids), keys, [len(t) // 4 for t in texts], encode_blocks(ids)]
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, SEGMENT)], schema=SEGMENT)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from the files that :func:`write_id_files` wrote.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A damaged block fails the read.
    """
    segments = spark.read.schema(SEGMENT_TYPE).parquet(path)
    sizes = segments.select("part", "segment", "total")
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    within = sizes.withColumn("in_part", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    parts = sizes.groupBy("part").agg(F.sum("total").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("parts"))
    starts = within.join(parts, "part").select(
        "part", "segment", (F.col("in_part") + F.col("parts")).alias("segment_start")
    )
    # The starts join the coded segments, which are a fraction of the ids.
    placed = segments.join(starts, ["part", "segment"])
    return placed.mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids binary")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = decode_blocks(row["blocks"], row["total"]).tobytes(), row["lengths"]
            ends = np.cumsum(lengths)
            starts = ends - lengths
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["segment_start"] + starts, pa.int64()),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                }
            )
