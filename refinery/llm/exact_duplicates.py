"""Documents whose normalised texts are equal, found by composable polynomial fingerprints.

A text's bytes are the coefficients of a polynomial, taken at a fixed base modulo two primes. Chunks
are hashed on their own, and the hash of two neighbours follows from theirs: the left one is shifted
by the right one's length. Texts with equal fingerprints are then compared chunk by chunk, so the
result never rests on the hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.staging import WHITE_SPACE, staged, text_or_empty

#: The two largest primes below 2**31.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
#: Bytes hashed at once. A chunk's sum stays below 2**53, so floating point holds it exactly.
CHUNK_BYTES = 4096
#: Chunks put through one matrix product, which bounds the memory that a very long text needs.
CHUNKS_AT_ONCE = 256
#: Characters compared at once.
COMPARED_CHARS = 1 << 20
#: Members of a group that share one copy of its first text when they are compared.
MEMBERS_PER_COPY = 1000


class PolynomialFingerprint:
    """Fingerprints of byte strings, and of concatenations from their parts' fingerprints."""

    def __init__(self, primes: tuple[int, int] = PRIMES, base: int = BASE):
        self.primes, self.base = primes, base
        powers = [[pow(base, CHUNK_BYTES - 1 - i, p) for p in primes] for i in range(CHUNK_BYTES)]
        self.powers = np.array(powers, np.float64)

    def joined(self, left: tuple, right: tuple, right_bytes: int) -> tuple:
        """The fingerprint of two neighbours' concatenation."""
        return tuple(
            (a * pow(self.base, right_bytes, p) + b) % p
            for a, b, p in zip(left, right, self.primes)
        )

    def of(self, data: bytes) -> tuple:
        total = (0, 0)
        # Zero bytes in front change nothing, so the first chunk may be a short one.
        first = len(data) % CHUNK_BYTES
        if first:
            total = self._chunks(np.frombuffer(data, np.uint8, first)[None, :])[0]
        step = CHUNK_BYTES * CHUNKS_AT_ONCE
        for start in range(first, len(data), step):
            size = min(step, len(data) - start)
            block = np.frombuffer(data, np.uint8, size, start).reshape(-1, CHUNK_BYTES)
            for chunk in self._chunks(block):
                total = self.joined(total, chunk, CHUNK_BYTES)
        return total

    def _chunks(self, block: np.ndarray) -> list[tuple]:
        sums = block.astype(np.float64) @ self.powers[-block.shape[1] :]
        return [tuple(row) for row in (sums.astype(np.int64) % np.array(self.primes)).tolist()]


def fingerprint_column(texts: Column, primes: tuple[int, int] = PRIMES) -> Column:
    """Both residues of the texts' fingerprints in one long."""

    @F.arrow_udf("long")
    def fingerprints(values: pa.Array) -> pa.Array:
        hasher = PolynomialFingerprint(primes)
        pairs = map(hasher.of, values.to_pylist())
        return pa.array([(a << 31) | b for a, b in pairs], pa.int64())

    return fingerprints(texts.cast("binary"))


def normalised(text_col: str = "text") -> Column:
    return F.regexp_replace(text_or_empty(text_col), WHITE_SPACE, " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    primes: tuple[int, int] = PRIMES,
) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    Returns one row per row of ``docs``: ``<id_col>, keep_id`` (the smallest id of the group),
    ``group_size, kept`` (true for one row of each group) and ``text_sha256`` of the normalised
    text. A null text is an empty one. Null ids come after all others; of rows that repeat an id,
    one stays.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("text"))
    texts = staged(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "text",
            F.sha2("text", 256).alias("text_sha256"),
            fingerprint_column(F.col("text"), primes).alias("fingerprint"),
            F.octet_length("text").alias("bytes"),
        ),
        "normalised-texts",
    )
    key = ["fingerprint", "bytes"]
    pending, settled = texts, None
    while True:
        alike = pending.groupBy(key).agg(_first_row().alias("first"), F.count("*").alias("members"))
        suspects = staged(
            pending.select("row", "text", *key).join(alike.where("members > 1"), key), "suspects"
        )
        differing = staged(_differing_rows(suspects, key), "differing")
        found = differing.limit(1).count() > 0
        equal = pending.join(differing, "row", "left_anti") if found else pending
        groups = equal.groupBy(key).agg(_first_row().alias("first"), F.count("*").alias("members"))
        result = equal.drop("text").join(groups, key).select(
            F.col("id").alias(id_col),
            F.col("first.id").alias("keep_id"),
            F.col("members").alias("group_size"),
            (F.col("row") == F.col("first.row")).alias("kept"),
            "text_sha256",
        )
        settled = result if settled is None else settled.unionByName(result)
        if not found:
            return settled
        # Different texts met in one fingerprint: those unlike the first go on among themselves.
        pending = pending.join(differing, "row", "left_semi")


def _first_row() -> Column:
    return F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))


def _differing_rows(suspects: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose text isn't that of their group's first row, compared chunk by chunk.

    The first text is copied once per thousand members, so a large group spreads over many tasks.
    """
    chunk_starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(COMPARED_CHARS))
    chunks = suspects.select(
        "row",
        *key,
        "members",
        (F.col("row") == F.col("first.row")).alias("is_first"),
        "text",
        F.explode(chunk_starts).alias("start"),
    ).withColumn("chunk", F.substring("text", F.col("start"), F.lit(COMPARED_CHARS)))
    copies = F.ceil(F.col("members") / MEMBERS_PER_COPY).cast("int")
    first = chunks.where("is_first").select(
        *key,
        "start",
        F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"),
        F.col("chunk").alias("first_chunk"),
    )
    others = chunks.where("not is_first").withColumn(
        "copy", F.pmod(F.xxhash64("row"), copies).cast("int")
    )
    return (
        others.join(first, [*key, "start", "copy"], "left")
        .where(~F.col("chunk").eqNullSafe(F.col("first_chunk")))
        .select("row")
        .distinct()
    )
