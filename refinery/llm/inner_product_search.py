"""Exact largest inner products through an index of distances to pivots.

An extra component gives all vectors the same length, which turns the largest inner product into the
smallest distance. Every vector is keyed by its nearest pivot and its distance to it, so vectors lie
in rings around pivots. A query first searches the ring that it would lie in. That bounds its k-th
distance, and by the triangle inequality only rings within that bound can hold anything better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.staging import staged

#: Pivots, drawn from the vectors by a hash of their ids.
PIVOTS = 32
RINGS_PER_RADIUS = 16
#: A ring with more vectors, or a table with more queries, is searched in parts of this size.
PART_ROWS = 4096
INDEXED = (
    "row long, id long, vector array<double>, is_query boolean, pivot int, ring int, distance double, "
    "to_pivots array<double>"
)


def quantised(embedding: str) -> Column:
    """``floor(256 * x)`` of every component; null if the vector or a component isn't a finite number."""
    finite = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.when(
        finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("double"))
    )


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` largest inner products of each query's quantised vector with all other rows' vectors.

    Returns ``query_id, rank`` (from 1), ``<id_col>, score``; ties go to the smaller id. Ids must be
    whole numbers; a row without one takes no part, and neither does a vector that
    :func:`quantised` makes null. Rows with the query's own id aren't its candidates. Every row is a
    query or candidate of its own, so a query that stands twice gets its ranks twice. A shorter
    vector counts as ending in zeros. Products are exact while they stay below 2**53.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        quantised(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where("id IS NOT NULL AND vector IS NOT NULL")
    rows = staged(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)
    size = rows.agg(
        F.max(F.size("vector")).alias("length"),
        F.max(square).alias("square"),
        F.count_if("is_query").alias("queries"),
    ).first()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    index = _Index(size.length or 0, size.square or 0.0, [row.vector for row in sample])
    indexed = staged(rows.mapInArrow(index.place, INDEXED), "indexed-vectors")
    rings = staged(
        indexed.groupBy("pivot", "ring").agg(
            F.min("distance").alias("nearest"),
            F.max("distance").alias("farthest"),
            F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"),
        ),
        "rings",
    )
    tiles = -(-size.queries // PART_ROWS) or 1
    key = ["pivot", "ring", "part", "tile"]
    blocks = indexed.join(rings, ["pivot", "ring"]).select(
        "pivot",
        "ring",
        F.pmod(F.xxhash64("row"), "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
        "id",
        "vector",
    )
    queries = indexed.where("is_query").withColumn(
        "tile", F.pmod(F.xxhash64("row"), F.lit(tiles)).cast("int")
    )
    own_ring = queries.join(rings, ["pivot", "ring"]).withColumns(
        {"part": F.pmod(F.xxhash64("row"), "parts").cast("int"), "least": F.lit(None).cast("double")}
    )
    first = _searched(own_ring, blocks, key, k)
    bounds = first.groupBy("query").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("least")
    )
    bounds = staged(bounds, "query-bounds")
    square = F.lit(2 * index.square) - 2 * F.col("least") * F.col("scale")
    radius = F.when(F.col("least").isNotNull(), F.sqrt(F.greatest(square, F.lit(0.0))))
    # A query is scaled to the vectors' common length, which leaves its ranking as it is.
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x))
    reach = (
        queries.drop("pivot", "ring", "distance")
        .join(bounds, F.col("row") == F.col("query"), "left")
        .withColumn("scale", F.when(norm > 0, F.lit(index.square**0.5) / norm).otherwise(0.0))
        .withColumn("radius", F.coalesce(radius, F.lit(float("inf"))) * (1 + 1e-9) + 1e-3)
        .select(
            "row",
            "id",
            "vector",
            "tile",
            "least",
            "radius",
            F.posexplode("to_pivots").alias("pivot", "away"),
        )
    )
    within = (F.col("nearest") <= F.col("away") + F.col("radius")) & (
        F.col("farthest") >= F.col("away") - F.col("radius")
    )
    reached = reach.join(rings, "pivot").where(within)
    reached = reached.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        _searched(reached, blocks, key, k)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), F.col("score").cast("long").alias("score"))
    )


class _Index:
    """Pivots and the common length of all extended vectors."""

    def __init__(self, length: int, square: float, pivots: list[list[float]]):
        self.length, self.square = length, square
        self.pivots = self._extended(pivots)

    def _padded(self, vectors: list[list[float]]) -> np.ndarray:
        table = np.zeros((len(vectors), self.length))
        for row, vector in zip(table, vectors):
            row[: len(vector)] = vector
        return table

    def _extended(self, vectors: list[list[float]]) -> np.ndarray:
        table = self._padded(vectors)
        rest = np.sqrt(np.maximum(self.square - (table**2).sum(axis=1), 0))
        return np.column_stack([table, rest])

    def _distances(self, extended: np.ndarray) -> np.ndarray:
        squares = (extended**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1)
        return np.sqrt(np.maximum(squares - 2 * extended @ self.pivots.T, 0))

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").to_pylist()
            away = self._distances(self._extended(vectors))
            nearest = away.argmin(axis=1)
            distance = away[np.arange(len(away)), nearest]
            width = max(self.square**0.5 / RINGS_PER_RADIUS, 1e-9)
            # Queries have no extra component; they are scaled to the common length instead.
            plain = self._padded(vectors)
            norms = np.sqrt((plain**2).sum(axis=1, keepdims=True))
            scaled = plain * np.divide(self.square**0.5, norms, out=np.zeros_like(norms), where=norms > 0)
            from_query = self._distances(np.column_stack([scaled, np.zeros(len(scaled))]))
            yield pa.record_batch(
                {
                    "row": batch.column("row"),
                    "id": batch.column("id"),
                    "vector": pa.array(list(plain), pa.list_(pa.float64())),
                    "is_query": batch.column("is_query"),
                    "pivot": pa.array(nearest, pa.int32()),
                    "ring": pa.array((distance / width).astype(np.int32)),
                    "distance": pa.array(distance),
                    "to_pivots": pa.array(
                        [d if q else None for d, q in zip(from_query, batch.column("is_query").to_pylist())],
                        pa.list_(pa.float64()),
                    ),
                }
            )


def _searched(queries: DataFrame, blocks: DataFrame, key: list[str], k: int) -> DataFrame:
    """Each query's best rows in each of its blocks, none below the query's ``least`` score."""

    def best(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query": [], "query_id": [], "id": [], "score": []})
        block = block.sort_values("id")
        ids = block["id"].to_numpy()
        scores = np.stack(asked["vector"]) @ np.stack(block["vector"]).T
        scores[asked["id"].to_numpy()[:, None] == ids] = -np.inf
        least = asked["least"].astype(float).fillna(-np.inf).to_numpy()
        # A stable sort leaves equal scores in the order of their ids.
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, order, axis=1)
        row, at = np.nonzero((top >= least[:, None]) & (top > -np.inf))
        return pd.DataFrame(
            {
                "query": asked["row"].to_numpy()[row],
                "query_id": asked["id"].to_numpy()[row],
                "id": ids[order[row, at]],
                "score": top[row, at],
            }
        )

    # New names keep the two sides apart: both come from the same table.
    asked = queries.select(*(F.col(name).alias(name) for name in (*key, "row", "id", "vector", "least")))
    asked = asked.groupBy(key)
    return asked.cogroup(blocks.groupBy(key)).applyInPandas(
        best, "query long, query_id long, id long, score double"
    )
