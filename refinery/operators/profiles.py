"""Typical shapes among histograms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.names import qcol

MAX_PASSES, STILL = 200, 1e-4


def _packed(points: DataFrame) -> DataFrame:
    """Points as blocks of plain numbers, which each pass reads much faster than rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"block": pa.array([numbers.tobytes()], pa.binary())})

    return points.select("shape").mapInArrow(pack, "block binary")


def _group_sums(blocks: DataFrame, attempts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each attempt's centres, the sum of the points nearest to each one and, as last column, their number."""
    width = attempts[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(centres), width + 1)) for centres in attempts]
        for block in (block for batch in batches for block in batch.column(0)):
            points = np.frombuffer(block.as_buffer()).reshape(-1, width)
            counted = np.hstack([points, np.ones((len(points), 1))])
            for total, centres in zip(sums, attempts, strict=True):
                nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
                total += np.eye(len(centres))[nearest].T @ counted
        yield pa.RecordBatch.from_pydict({"sums": pa.array([np.concatenate(sums).tobytes()], pa.binary())})

    parts = blocks.mapInArrow(add_up, "sums binary").collect()
    total = sum(np.frombuffer(part.sums).reshape(-1, width + 1) for part in parts)
    return np.split(total, np.cumsum([len(centres) for centres in attempts])[:-1])


def _best_centres(points: DataFrame, groups: int, attempts: int) -> np.ndarray:
    """Move the centres of all attempts to the means of their groups, in shared passes, until they stand still."""
    start = KMeans(k=groups, featuresCol="shape", maxIter=1, solver="row")
    centres = [np.array(start.copy({start.seed: seed}).fit(points).clusterCenters()) for seed in range(attempts)]
    blocks = _packed(points).cache()
    for _ in range(MAX_PASSES):
        sums = _group_sums(blocks, centres)
        means = [np.where(s[:, -1:] > 0, s[:, :-1] / np.maximum(s[:, -1:], 1), c) for s, c in zip(sums, centres, strict=True)]
        moved = max(np.abs(new - old).max() for new, old in zip(means, centres, strict=True))
        centres = means
        if moved <= STILL:
            break
    blocks.unpersist()
    # The more of the points' squares the means explain, the less is left as distance.
    explained = [(s[:, -1] * (c**2).sum(1)).sum() for s, c in zip(sums, centres, strict=True)]
    return centres[int(np.argmax(explained))]


def histogram_profiles(
    histograms: DataFrame, labels: Sequence[int], key: str, groups: int = 8, attempts: int = 5
) -> DataFrame:
    """Group histograms around ``groups`` centres, as close to them as the best of ``attempts`` gets.

    A missing bucket counts as 0. Returns the key, ``profile`` (the group's number), ``centre`` (the
    mean histogram of its group) and ``distance`` (in a straight line). Fewer different histograms
    than groups give one group each.
    """
    shape = F.array(*[F.coalesce(qcol(str(label)).cast("double"), F.lit(0.0)) for label in labels])
    points = histograms.select(qcol(key), shape.alias("shape"))
    if points.isEmpty():
        return points.select(key, F.lit(0).alias("profile"), F.col("shape").alias("centre"), F.lit(0.0).alias("distance"))
    centres = F.array(*[F.array(*map(F.lit, map(float, centre))) for centre in _best_centres(points, groups, attempts)])

    def square(centre):
        squares = F.zip_with("shape", centre, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)

    near = points.withColumn("squares", F.transform(centres, square))
    near = near.withColumn("profile", (F.array_position("squares", F.array_min("squares")) - 1).cast("int"))
    return near.select(
        key, "profile", F.element_at(centres, F.col("profile") + 1).alias("centre"), F.sqrt(F.array_min("squares")).alias("distance")
    )
