"""Whitened embeddings: their leading principal components, each scaled to unit variance.

The covariance is never formed. Tasks multiply it with a few vectors at a time, over blocks of centred
rows, and only those products reach the driver, so wide embeddings cost no more there than narrow ones.
The Jacobi-Davidson method finds the components: it takes the best vectors of a small search space, solves an
equation for what each of them still lacks, adds the answers to the space and repeats. All equations take
their steps together, so one pass over the rows serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.staging import staged

SCALE, OFFSET = 1024, 100_000
#: Numbers in one block of rows.
BLOCK_NUMBERS = 1 << 20
#: Steps of the inner solver for one correction.
INNER_STEPS = 8
#: The search space is cut back to its best vectors when it has this many times the wanted number.
LARGEST_SPACE = 6
#: Residuals relative to the largest eigenvalue count as double precision below this.
PRECISION = 64 * np.finfo(float).eps
MOST_ROUNDS = 100

Product = Callable[[np.ndarray], np.ndarray]


def finite(vector: str) -> Column:
    """Whether the vector and all of its entries are numbers."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whitened_embeddings(
    vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Per row and component: ``<id_col>, component, n, deviation, whitened, explained, identity_error``.

    Entries c become whole numbers ``x = floor(1024 * c) + 100000``. Rows whose vector is null or holds a null or
    non-finite entry take no part; a shorter vector counts as ending in zeros. Repeated rows each count and each
    get their rows; ids may be null. Components go by falling variance and are unit eigenvectors of the
    covariance of x; equal variances leave their order open. Directions without variance can't be whitened, so
    fewer components come back if the rows span fewer, and none if all are equal. An empty table gives no rows.

    ``n`` counts the rows and ``deviation`` is the exact sum of ``(n * x - S) ** 2`` over the dimensions, S being x's
    sum over all rows (null from 2**63 on). ``explained`` is the component's share of the whole variance,
    ``identity_error`` how far the covariance of ``whitened`` is from the identity at most.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite("vector"))
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    id_type = vectors.schema[id_col].dataType.simpleString()
    result = f"{id_col} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not length:
        return vectors.sparkSession.createDataFrame([], result)
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    rows = rows.select("id", whole.alias("x"))
    blocks = staged(rows.mapInArrow(_blocks(length), f"ids array<{id_type}>, x binary"), "embedding-blocks")
    count = blocks.agg(F.sum(F.size("ids"))).first()[0]
    centre = _Centre(count, _summed(blocks, lambda x: x.sum(axis=0), "long").astype(np.int64))
    variance = _summed(blocks, lambda x: (centre.of(x) ** 2).sum(axis=0)) / count

    def product(columns: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            centred = centre.of(x)
            return centred.T @ (centred @ columns)
        return _summed(blocks, partial).reshape(columns.shape) / count

    values, axes = leading_eigenpairs(product, length, components)
    real = values > length * np.finfo(float).eps * max(values[0], 0)
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    if not len(values):
        return vectors.sparkSession.createDataFrame([], result)

    def squares(x: np.ndarray) -> np.ndarray:
        white = centre.of(x) @ axes
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *covariance, mean = _summed(blocks, squares).reshape(-1, len(values)) / count
    error = float(np.abs(covariance - np.outer(mean, mean) - np.eye(len(values))).max())
    return blocks.mapInArrow(_whitened(id_col, centre, axes, values / variance.sum(), error), result)


class _Centre:
    """The mean of the rows, split so that centred entries are rounded only once."""

    def __init__(self, count: int, sums: np.ndarray):
        self.count, self.sums = count, sums
        self.whole, rest = np.divmod(sums, count)
        self.rest = rest / count

    def of(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sums of squares in wrapping arithmetic, which is exact for those that fit."""
        apart = x * self.count - self.sums
        total = (apart * apart).sum(axis=1)
        return pa.array(total, mask=((self.of(x) * self.count) ** 2).sum(axis=1) > 2.0**63 * (1 - 1e-9))


def _blocks(length: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        height = max(BLOCK_NUMBERS // length, 1)
        for whole in batches:
            for start in range(0, whole.num_rows, height):
                batch = whole.slice(start, height)
                lists = batch.column("x")
                sizes = lists.value_lengths().to_numpy()
                x = np.full((len(sizes), length), OFFSET)
                x[np.arange(length) < sizes[:, None]] = lists.flatten().to_numpy()
                ids = pa.ListArray.from_arrays([0, len(sizes)], batch.column("id"))
                yield pa.record_batch({"ids": ids, "x": [x.astype("<i8").tobytes()]})
    return blocks


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, x in zip(batch.column("ids"), batch.column("x")):
            yield ids.values, np.frombuffer(x.as_buffer(), "<i8").reshape(len(ids.values), -1)


def _summed(blocks: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of an array over all blocks: first within each task, then by place in the array."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(x) for _, x in _matrices(batches))
        if not isinstance(total, int):
            yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    sums = blocks.select("ids", "x").mapInArrow(task, f"place long, value {kind}")
    rows = sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return rows["value"].to_numpy()


def _whitened(id_col: str, centre: _Centre, axes: np.ndarray, explained: np.ndarray, error: float):
    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for ids, x in _matrices(batches):
            row = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch(
                {
                    id_col: ids.take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                    "n": np.full(len(row), centre.count),
                    "deviation": centre.deviation(x).take(pa.array(row)),
                    "whitened": (centre.of(x) @ axes).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(row), error),
                }
            )
    return whitened


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of the symmetric matrix behind ``product``.

    Pairs whose residual has reached double precision are locked: they stay in the search space but get no more
    corrections. When all are, a fresh random direction is searched too, lest one was missed. Raises
    ``ArithmeticError`` if they don't get there.
    """
    wanted = min(wanted, size)
    random = np.random.default_rng(0)
    space = _orthonormal(random.standard_normal((size, min(2 * wanted, size))))
    image, sought_again = product(space), False
    for _ in range(MOST_ROUNDS):
        values, mix = np.linalg.eigh(space.T @ image)
        mix = mix[:, ::-1]
        values = values[::-1][:wanted]
        if space.shape[1] > (LARGEST_SPACE - 1) * wanted:
            mix = mix[:, : 2 * wanted]
            space, mix = _orthonormal(space @ mix), np.eye(mix.shape[1])
            image = product(space)
            continue
        axes = space @ mix[:, :wanted]
        residuals = image @ mix[:, :wanted] - axes * values
        open_ = np.linalg.norm(residuals, axis=0) > PRECISION * abs(values[0])
        if open_.any():
            more = _corrections(product, axes, values[open_], residuals[:, open_])
        elif sought_again or space.shape[1] == size:
            return values, axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(wanted)])
        else:
            sought_again = True
            more = product(product(_orthonormal(random.standard_normal((size, wanted)), axes)))
        more = _orthonormal(more, space)
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])
    raise ArithmeticError("the components did not reach double precision")


def _orthonormal(columns: np.ndarray, against: np.ndarray | None = None) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal columns ``against``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # once more removes what rounding has left
        if against is not None:
            columns = columns - against @ (against.T @ columns)
        left, weights, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, weights > 1e-12]
    return columns


def _corrections(product: Product, axes: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """For each pair, what to add to its vector: MINRES on the equation projected off all current vectors."""
    def off_axes(columns: np.ndarray) -> np.ndarray:
        return columns - axes @ (axes.T @ columns)

    start = off_axes(-residuals)
    norms = np.linalg.norm(start, axis=0)
    bases = [np.divide(start, norms, out=np.zeros_like(start), where=norms > 0)]
    steps = np.zeros((len(values), INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        image = off_axes(product(bases[-1]) - bases[-1] * values)
        for _ in range(2):
            for i, basis in enumerate(bases):
                share = (basis * image).sum(axis=0)
                steps[:, i, step] += share
                image = image - basis * share
        length = np.linalg.norm(image, axis=0)
        steps[:, step + 1, step] = length
        bases.append(np.divide(image, length, out=np.zeros_like(image), where=length > 0))
    answers = []
    for i, norm in enumerate(norms):
        target = np.zeros(INNER_STEPS + 1)
        target[0] = norm
        weights = np.linalg.lstsq(steps[i], target)[0]
        answers.append(sum(w * basis[:, i] for w, basis in zip(weights, bases)))
    return np.stack(answers, axis=1)
