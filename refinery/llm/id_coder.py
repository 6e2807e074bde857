"""A range coder for token ids whose model learns while it codes.

Two tables predict the next id from the last one (order 1) and from the last two (order 2). What is
coded is which prediction holds or, if none does, the id's size class and its place there. The odds
of these outcomes mix counts over the whole block (order 0), after the last outcome and after the last
two. Blocks start afresh, each with its own checksum, so any block can be read alone; many blocks are
coded side by side, one step for all of them at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
#: Size classes: an id lies between two neighbouring edges.
EDGES = np.array([0, 256, 1024, 4096, 16384, 65536, 1 << 32], np.int64)
WIDE = len(EDGES) - 2
OUTCOMES = 2 + len(EDGES) - 1
CONTEXTS = 1 << 12
NO_ID = -1


class ChecksumError(ValueError):
    """A block's ids aren't those that were written."""


class _Model:
    """Predictions and outcome counts of many blocks, a row for each."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks)
        self.after_one = np.full(blocks * CONTEXTS, NO_ID, np.int64)
        self.after_two = np.full(blocks * CONTEXTS, NO_ID, np.int64)
        self.counts = [np.ones((blocks * OUTCOMES**n, OUTCOMES), np.int32) for n in range(3)]
        self.last = self.before = np.zeros(blocks, np.int64)
        self.outcome = self.earlier = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids predicted by order 2 and order 1, and the outcomes' cumulated weights."""
        base = self.rows * CONTEXTS
        self.one = base + (self.last & (CONTEXTS - 1))
        self.two = base + ((self.last * 0x2F0B4C47 + self.before * 0x1B873593 >> 12) & (CONTEXTS - 1))
        recent = self.rows * OUTCOMES + self.outcome
        self.contexts = (self.rows, recent, recent * OUTCOMES + self.earlier)
        none, one, two = (counts[at] for counts, at in zip(self.counts, self.contexts))
        return self.after_two[self.two], self.after_one[self.one], np.cumsum(none + 2 * one + 4 * two, axis=1)

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        for counts, at in zip(self.counts, self.contexts):
            counts[at, outcome] += 1
        self.after_one[self.one] = self.after_two[self.two] = ids
        self.before, self.last = self.last, ids
        self.earlier, self.outcome = self.outcome, outcome


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code ids in blocks of 4096; the last block may be shorter. Each starts with its checksum."""
    ids = ids.astype("<u4")
    count = -(-len(ids) // BLOCK_IDS)
    checksums = [zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].tobytes()) for i in range(count)]
    table = np.zeros((count, BLOCK_IDS), np.int64)
    table.ravel()[: len(ids)] = ids
    model, coder = _Model(count), _Encoder(count)
    for column in np.ascontiguousarray(table[:, : min(len(ids), BLOCK_IDS)].T):
        two, one, ends = model.predict()
        size = np.searchsorted(EDGES, column, side="right") - 1
        outcome = np.where(two == column, 0, np.where(one == column, 1, size + 2))
        end = ends[model.rows, outcome]
        start = np.where(outcome > 0, ends[model.rows, outcome - 1], 0)
        coder.add(model.rows, start, end - start, ends[:, -1])
        coded = np.flatnonzero(outcome > 1)
        place, size = (column - EDGES[size])[coded], size[coded]
        wide = size == WIDE
        if wide.any():
            coder.add(coded[wide], place[wide] >> 16, 1, 1 << 16)
            coder.add(coded[wide], place[wide] & 0xFFFF, 1, 1 << 16)
            coded, place, size = coded[~wide], place[~wide], size[~wide]
        coder.add(coded, place, 1, (EDGES[size + 1] - EDGES[size]))
        model.learn(column, outcome)
    return [c.to_bytes(4, "little") + body for c, body in zip(checksums, coder.finish())]


def decode_blocks(blocks: list[bytes], total: int) -> np.ndarray:
    """The ``total`` ids of consecutive blocks; fails if a checksum doesn't match."""
    steps = min(total, BLOCK_IDS)
    table = np.zeros((steps, len(blocks)), np.int64)
    model, coder = _Model(len(blocks)), _Decoder([block[4:] for block in blocks])
    for column in table:
        two, one, ends = model.predict()
        target = coder.target(model.rows, ends[:, -1])
        outcome = (ends <= target[:, None]).sum(axis=1)
        end = ends[model.rows, outcome]
        start = np.where(outcome > 0, ends[model.rows, outcome - 1], 0)
        coder.take(model.rows, start, end - start)
        column[:] = np.where(outcome == 0, two, one)
        coded = np.flatnonzero(outcome > 1)
        size = outcome[coded] - 2
        wide = size == WIDE
        if wide.any():
            column[coded[wide]] = EDGES[WIDE] + (coder.place(coded[wide], 1 << 16) << 16)
            column[coded[wide]] += coder.place(coded[wide], 1 << 16)
            coded, size = coded[~wide], size[~wide]
        column[coded] = EDGES[size] + coder.place(coded, EDGES[size + 1] - EDGES[size])
        model.learn(column, outcome)
    ids = np.ascontiguousarray(table.T).ravel()[:total].astype("<u4")
    for i, block in enumerate(blocks):
        part = ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]
        if zlib.crc32(part.tobytes()) != int.from_bytes(block[:4], "little"):
            raise ChecksumError(f"block {i} is damaged")
    return ids


class _Encoder:
    """Range encoders side by side. Ranges keep 17 to 32 bits; 16 bits leave at a time."""

    def __init__(self, blocks: int):
        self.low = np.zeros(blocks, np.int64)
        self.range = np.full(blocks, (1 << 32) - 1, np.int64)
        # Room for four words per id; a carry may push a word over 16 bits until the end.
        self.words = np.zeros((blocks, 2 * BLOCK_IDS + 8), np.int32)
        self.size = np.zeros(blocks, np.int64)

    def add(self, rows: np.ndarray, start: np.ndarray, share: np.ndarray, total: np.ndarray) -> None:
        unit = self.range[rows] // total
        low, span = self.low[rows] + unit * start, unit * share
        over = low >> 32
        if over.any():
            carried = rows[over > 0]
            self.words[carried, self.size[carried] - 1] += 1
            low &= 0xFFFFFFFF
        short = np.flatnonzero(span < 1 << 16)
        if len(short):
            at = rows[short]
            if self.size.max() + 4 > self.words.shape[1]:
                self.words = np.pad(self.words, ((0, 0), (0, self.words.shape[1])))
            self.words[at, self.size[at]] = low[short] >> 16
            self.size[at] += 1
            low[short] = (low[short] & 0xFFFF) << 16
            span[short] <<= 16
        self.low[rows], self.range[rows] = low, span

    def finish(self) -> list[bytes]:
        rows = np.arange(len(self.low))
        self.words[rows, self.size] = self.low >> 16
        self.words[rows, self.size + 1] = self.low & 0xFFFF
        while True:
            row, at = np.nonzero(self.words >> 16)
            if not len(row):
                break
            self.words[row, at] &= 0xFFFF
            self.words[row, at - 1] += 1
        words = self.words.astype("<u2")
        return [words[i, : size + 2].tobytes() for i, size in enumerate(self.size)]


class _Decoder:
    """Range decoders side by side, for what :class:`_Encoder` writes."""

    def __init__(self, bodies: list[bytes]):
        longest = max(map(len, bodies), default=0) // 2
        self.words = np.zeros((len(bodies), longest + 2), np.int64)
        for row, body in zip(self.words, bodies):
            row[: len(body) // 2] = np.frombuffer(body, "<u2")
        self.code = (self.words[:, 0] << 16) + self.words[:, 1]
        self.range = np.full(len(bodies), (1 << 32) - 1, np.int64)
        self.size = np.full(len(bodies), 2, np.int64)

    def target(self, rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        self.unit = self.range[rows] // total
        return np.minimum(self.code[rows] // self.unit, total - 1)

    def take(self, rows: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        code, span = self.code[rows] - self.unit * start, self.unit * share
        short = np.flatnonzero(span < 1 << 16)
        if len(short):
            at = rows[short]
            # A damaged block may ask for more than there is; its checksum then fails.
            place = np.minimum(self.size[at], self.words.shape[1] - 1)
            code[short] = (code[short] << 16) + self.words[at, place]
            self.size[at] += 1
            span[short] <<= 16
        self.code[rows], self.range[rows] = code & 0xFFFFFFFF, span

    def place(self, rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        place = self.target(rows, total)
        self.take(rows, place, 1)
        return place
