"""Pack token ids into sequences by classes of reciprocal capacity.

A sequence of class k holds k pieces of at most 1/k of its capacity. Documents are cut so that
nearly every piece fills its share: whole sequences first, then the largest share that fits. Each
task fills the sequences of every class on its own, so packing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from refinery.llm.staging import text_or_empty
from refinery.llm.token_ids import WordEncoder

#: Of a sequence's ids, the part that k equal shares may leave free.
MOST_FREE = 1 / 256
#: What remains of a document below this length is a piece of its own, not cut to a share.
SHORT = 32
SEQUENCES_PER_TASK = 1 << 40
PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
ROWS_AT_ONCE = 2000


class HarmonicPacker:
    """Places pieces into sequences of ``capacity`` ids; full sequences leave at once."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next_sequence = capacity, first_sequence
        shares = {capacity // k for k in range(1, capacity + 1) if capacity % k <= capacity * MOST_FREE}
        self.shares = sorted(shares, reverse=True)
        self.open: dict[int, list[tuple]] = {}

    def cuts(self, length: int) -> Iterator[int]:
        """Lengths of the pieces of a document."""
        for share in self.shares:
            if length < SHORT:
                break
            while length >= share:
                yield share
                length -= share
        if length:
            yield length

    def add(self, document: tuple, ids: bytes) -> Iterator[tuple]:
        """Cut a document; returns the rows of each sequence that this fills."""
        start, total = 0, len(ids) // 4
        for length in self.cuts(total):
            pieces = self.capacity // length
            waiting = self.open.setdefault(pieces, [])
            waiting.append((document, start, total, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(waiting) == pieces:
                yield from self._sequence(self.open.pop(pieces))

    def finish(self) -> Iterator[tuple]:
        """Join what waits in unfilled sequences, cutting it into full ones.

        The last ids go into sequences whose lengths are powers of two.
        """
        waiting = [piece for pieces in self.open.values() for piece in pieces]
        self.open = {}
        left, sequence = sum(len(piece[3]) // 4 for piece in waiting), []
        room = size = self._last_size(left)
        for document, start, total, ids in waiting:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((document, start, total, part))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield from self._sequence(sequence)
                    left, sequence = left - size, []
                    room = size = self._last_size(left)

    def _last_size(self, left: int) -> int:
        return self.capacity if left >= self.capacity else 1 << max(0, left.bit_length() - 1)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, total, ids in pieces:
            length = len(ids) // 4
            yield (*document, start, length, total, self.next_sequence, offset, ids)
            offset += length
        self.next_sequence += 1


def packed_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of all texts, each followed by ``end_id``, cut and packed into sequences.

    Returns one row per piece: ``<id_col>, start`` (its document's ids before it), ``length``,
    ``doc_tokens`` (the document's ids), ``sequence_id, offset`` (its place there, without gaps) and
    ``ids`` (little-endian unsigned 32-bit integers). No sequence holds more than ``capacity`` ids.
    A null or empty text still has its end id. Rows that repeat are packed each on its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer_path)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = []
            for key, ids in zip(keys, encoder.encode(texts)):
                rows.extend(packer.add((key,), ids + end))
                if len(rows) > ROWS_AT_ONCE:
                    yield _batch(rows, schema)
                    rows = []
            yield _batch(rows, schema)
        yield _batch(list(packer.finish()), schema)

    source = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    schema = pa.schema(
        [
            (id_col, to_arrow_type(source.schema[id_col].dataType)),
            *((name, pa.int64()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            ("ids", pa.binary()),
        ]
    )
    return source.mapInArrow(pack, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, {PIECE}")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
