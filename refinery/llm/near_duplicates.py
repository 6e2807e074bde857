"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint's 64 bits are read as 32 segments of two bits. The number of set bits in each
segment is a point in a 32-dimensional grid, and the Manhattan distance of two such points never
exceeds the bit distance of their fingerprints. Within three bits, one half of the segments is at
distance one at most, so each fingerprint enters its own cell of either half and the cells one step
above it: two fingerprints that link always meet in a cell. What meets is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.components import connected_components
from refinery.llm.staging import staged, text_or_empty

HASH_SEED = 42
#: Two fingerprints within this many bits share a cell; the cells are laid out for it.
MOST_BITS = 3
#: Shingles hashed at a time, so a very long text needs little memory.
BLOCK = 1 << 16
#: A cell with more members is compared tile by tile in several tasks.
CELL_ROWS = 20_000
#: Groups up to this size compare all members at once.
SMALL_GROUP = 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The text's fingerprint: a bit is set if it is set in over half the shingles' hashes.

    Words are separated by ASCII white space and compared without ASCII case. Fewer words than a
    shingle has make one shingle; no word at all gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    counts = np.zeros(64, np.int64)
    for first in range(0, len(ends), BLOCK):
        last = first + BLOCK
        shingles = [joined[a:b] for a, b in zip(starts[first:last], ends[first:last])]
        hashes = list(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(ends)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with its texts' fingerprints in a long column ``fingerprint``; null texts are empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return docs.withColumn("fingerprint", fingerprints(text_or_empty(text_col).cast("binary")))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = MOST_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's fingerprint and the smallest id among all that it reaches through links.

    Fingerprints link when they differ in ``max_bits`` bits or fewer (three at most). Returns one
    row per row of ``docs``: ``<id_col>, fingerprint`` (16 hexadecimal digits), ``component_id``.
    Empty texts share the fingerprint zero. A null id stays in the result and is never a
    component's smallest id, unless the component has no other.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MOST_BITS}")
    prints = with_fingerprint(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle_words
    ).select("id", "fingerprint")
    prints = staged(prints, "fingerprints")
    distinct = staged(
        prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints"
    )
    reached = connected_components(fingerprint_links(distinct, max_bits))
    classes = distinct.join(
        reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def fingerprint_links(distinct: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Links that connect every two fingerprints within ``max_bits`` bits, directly or in steps.

    A cell with many alike members yields a spanning tree of them and not all pairs.
    """
    cells = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("cell"))
    crowded = (
        cells.groupBy("cell")
        .count()
        .where(F.col("count") > CELL_ROWS)
        .select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("tiles"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.least(own, other) * F.col("tiles") + F.greatest(own, other),
    )
    tiled = cells.join(crowded, "cell", "left").select(
        "fingerprint",
        "cell",
        F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("tile"),
    )
    return (
        tiled.repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
        .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")
        .distinct()
    )


def _cells(fingerprint: Column) -> Column:
    """Cells of both halves: the point itself, and one step up in each segment that has room."""
    halves = (fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32))
    cells = []
    for side, bits in enumerate(halves):
        # Each two-bit field then holds its segment's number of set bits; nothing is ever borrowed.
        half = bits - F.shiftright(bits, 1).bitwiseAND(F.lit(0x55555555))
        for step in (0, *(1 << 2 * segment for segment in range(16))):
            room = half.bitwiseAND(F.lit(2 * step)) == 0
            cells.append(F.when(room, (half + F.lit(step)) * 2 + side))
    return F.array_compact(F.array(*cells))


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of each cell and tile; rows arrive sorted by both."""
    prints, cells = np.empty(0, np.int64), np.empty((0, 2), np.int64)
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        prints = np.concatenate([prints, columns[0]])
        cells = np.concatenate([cells, np.stack(columns[1:], axis=1)])
        if not len(cells):
            continue
        # The last group may go on in the next batch.
        whole = int(np.argmax((cells == cells[-1]).all(axis=1)))
        yield _pairs(*_compare(prints[:whole], cells[:whole], max_bits))
        prints, cells = prints[whole:], cells[whole:]
    yield _pairs(*_compare(prints, cells, max_bits))


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare(
    prints: np.ndarray, cells: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    new = np.ones(len(cells), bool)
    new[1:] = (cells[1:] != cells[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(cells)))
    group = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for lag in range(1, SMALL_GROUP):
        met = np.flatnonzero((group[lag:] == group[:-lag]) & small[lag:])
        if not len(met):
            break
        near = met[np.bitwise_count(_unsigned(prints[met] ^ prints[met + lag])) <= max_bits]
        left.append(prints[near])
        right.append(prints[near + lag])
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        a, b = spanning_links(prints[starts[k] : starts[k] + sizes[k]], max_bits)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def _unsigned(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint64)


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link per member to the first member of its component; members that stand alone have none."""
    left, links = np.unique(prints), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(_unsigned(left ^ reached.pop())) <= max_bits
            if near.any():
                links.append((np.full(near.sum(), root), left[near]))
                reached.extend(left[near])
                left = left[~near]
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = zip(*links)
    return np.concatenate(a), np.concatenate(b)
