"""Repair conversations at the least cost, so that their roles alternate as a chat model expects.

A repaired conversation is empty or reads: perhaps a system turn, then user and assistant in turn, ending
with an assistant. The costs make a shortest path through pairs of a turn and the role state before it.
Several repairs can cost the same; the one whose edits spell the least word is taken.

Turns are numbered over the whole table and cut into blocks, so a conversation of any length is spread over
many tasks. Costs between the states at a block's ends combine over doubling distances, which gives every
block the cost of all that follows it. Within a block, the arcs that keep the cost least join each node to
the next. Words of 1, 2, 4, ... edits are then ranked by pairs of ranks, while pointers double along with them:
a start node's last pointer says in which state its path leaves the block, its last rank which edits it takes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.staging import staged
from refinery.operators.positions import with_positions

BLOCK_TURNS = 1024
WHITE_SPACE = " \t\n\v\f\r"
#: Costs of keeping a turn, giving it another role, deleting it, inserting one, and leaving one truncated.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Where a conversation can stand: at its start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted or relabelled turn leads to, by the state before it.
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40

ROLES = "sua"
FAULTS = ("none", "blank", "duplicate", "truncated")
#: A turn's code in a block is this letter or one of the next fifteen: four times its role's place plus its fault's.
FIRST_CODE = ord("A")
OTHER_ROLE = len(ROLES)
END, PAD = 16, 17
#: Edits by rank of their letter; the first two are no edits but the end of a block and of a conversation.
EDITS = np.array([b"", b"$", b"D", b"I", b"K", b"R"])

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, its faults and its cheapest repair.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. A missing role or text counts
    as one space. Turns go by number, missing ones first, then by role and text; equal rows are turns of
    their own. Rows without ``conv_id`` form one conversation. An empty table gives no rows.

    A turn is blank, or else a duplicate if its role and text came before, or else truncated if it doesn't end in
    ``.``, ``!`` or ``?``. Blank turns and duplicates must go. ``gaps`` counts the missing turn numbers,
    ``illegal`` the neighbours that don't fit each other. ``audit`` has a letter for each edit: Keep, Rerole,
    Delete or Insert. ``repaired_sha256`` covers the repaired ``role:text`` lines.
    """
    rows = turns.select(
        F.col("conv_id").alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    rows = with_positions(rows, ["conv", "turn", "role", "text"], "at", first=0)
    blocks = staged(_coded_blocks(rows), "turn-blocks")
    edits = _least_edits(blocks)
    # A block's edits are sorted in front of its turns, so one pass meets both without a join.
    none = F.lit(None).cast("string")
    headers = edits.select(
        "conv", (F.col("block") * BLOCK_TURNS).alias("at"), F.lit(0).alias("kind"),
        "cost", "codes", "audit", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"),
    )
    texts = rows.select(
        "conv", "at", F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("cost"), none.alias("codes"), none.alias("audit"), "turn", "role", "text",
    )
    ordered = headers.unionByName(texts).repartition("conv").sortWithinPartitions("conv", "at", "kind")
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_applied_edits, f"conv_id {conv_type}, {RESULT}")


def _coded_blocks(rows: DataFrame) -> DataFrame:
    """``conv, block, codes, first, last``: a letter for each turn, and the conversation's outer blocks."""
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    words = F.struct("role", "text")
    turn = rows.select("conv", "at", "role", F.sha2(F.to_json(words), 256).alias("words"), F.right(bare, F.lit(1)).alias("end"))
    # Joined by place and not by text, so that a text that many turns repeat isn't a hot key.
    first_uses = turn.groupBy("conv", "words").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (
        F.when(F.col("end") == "", 1).when(F.col("is_first").isNull(), 2).when(~F.col("end").isin(*".!?"), 3).otherwise(0)
    )
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1))) - 1
    role = F.when((role < 0) | (F.col("role") == ""), OTHER_ROLE).otherwise(role)
    coded = turn.join(first_uses, "at", "left").select(
        "conv", "at", F.floor(F.col("at") / BLOCK_TURNS).alias("block"), F.char(FIRST_CODE + role * 4 + fault).alias("code")
    )
    letters = F.array_sort(F.collect_list(F.struct("at", "code")))
    blocks = coded.groupBy("conv", "block").agg(F.array_join(letters["code"], "").alias("codes"))
    spans = blocks.groupBy("conv").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    return _joined(blocks, spans, "inner")


def _joined(left: DataFrame, right: DataFrame, how: str, *also: str) -> DataFrame:
    """Join on ``conv``, where missing ones are equal, and on the columns ``also``."""
    keys = ["conv", *also]
    right = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    on = [F.col(key).eqNullSafe(F.col(f"right_{key}")) for key in keys]
    return left.join(right, on, how).drop(*(f"right_{key}" for key in keys))


def _least_edits(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the ``audit`` of each and the ``cost`` of all from it on."""
    paths = "conv {}, block long, codes string, first long, last long, costs array<long>, exits array<int>, audits array<string>"
    paths = paths.format(blocks.schema["conv"].dataType.simpleString())
    long = blocks.where("first < last")
    reach = long.agg(F.max(F.col("last") - F.col("first") + 1)).first()[0] or 0
    if not reach:
        solved = blocks.withColumn("after", F.lit(None).cast("array<long>")).mapInArrow(_paths, paths)
        return solved.withColumns({"audit": F.col("audits")[0], "cost": F.col("costs")[0]})
    transfers = long.mapInArrow(_transfers, f"{paths.split(',')[0]}, block long, value array<long>")
    suffixes = _doubled(transfers, reach, 1, _min_plus)
    rest = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda s: F.array_min(F.slice("value", s * 4 + 1, 4)))
    after = suffixes.select("conv", (F.col("block") - 1).alias("block"), rest.alias("after"))
    solved = staged(_joined(blocks, after, "left", "block").mapInArrow(_paths, paths), "turn-paths")
    exits = solved.where("first < last").select("conv", "block", F.col("exits").alias("value"))
    prefixes = _doubled(exits, reach, -1, lambda own, earlier: F.transform(earlier, lambda s: own[s]))
    entries = prefixes.select("conv", (F.col("block") + 1).alias("block"), F.col("value")[0].alias("entry"))
    state = F.coalesce("entry", F.lit(START))
    chosen = _joined(solved, entries, "left", "block").withColumn("entry", state)
    return chosen.withColumns({"audit": F.col("audits")[F.col("entry")], "cost": F.col("costs")[F.col("entry")]})


def _doubled(values: DataFrame, reach: int, direction: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Combine each block's value with those of all blocks of its conversation in one direction.

    Every round doubles how far a value reaches, so a conversation of n blocks takes log2(n) rounds.
    """
    values, distance = staged(values, "doubled"), 1
    while distance < reach:
        other = values.select("conv", (F.col("block") - direction * distance).alias("block"), F.col("value").alias("other"))
        both = F.when(F.col("other").isNull(), F.col("value")).otherwise(combine(F.col("value"), F.col("other")))
        values = staged(_joined(values, other, "left", "block").select("conv", "block", both.alias("value")), "doubled")
        distance *= 2
    return values


def _min_plus(a: Column, b: Column) -> Column:
    """The least costs between states over two stretches, each a 4 by 4 table by rows."""
    def least(cell: Column) -> Column:
        row, column = F.floor(cell / 4) * 4, cell % 4
        return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: a[(row + k).cast("int")] + b[k * 4 + column]))
    return F.transform(F.sequence(F.lit(0), F.lit(15)), lambda cell: F.least(least(cell), F.lit(NEVER)))


def _arc_costs() -> dict[str, np.ndarray]:
    """Cost of each edit by code, state before and state after."""
    costs = {edit: np.full((PAD + 1, 4, 4), NEVER) for edit in "$DKR"}
    fits = {(START, "s"): SYSTEM} | {(state, "u"): USER for state in (START, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
    for code in range(END):
        role, fault = (ROLES + "?")[code // 4], FAULTS[code % 4]
        for state in range(4):
            costs["D"][code, state, state] = DELETE
            if fault in ("blank", "duplicate"):
                continue
            left = TRUNCATED * (fault == "truncated")
            costs["R"][code, state, FOLLOWING[state]] = REROLE + left
            if (state, role) in fits:
                costs["K"][code, state, fits[state, role]] = KEEP + left
    costs["$"][END, [START, ASSISTANT], [START, ASSISTANT]] = 0
    costs["$"][PAD, range(4), range(4)] = 0
    return costs


ARCS = _arc_costs()
#: The same for the cheapest way over a turn, with up to two insertions before it.
STEP = np.minimum.reduce(list(ARCS.values()))
STEP[:PAD] = np.minimum.reduce(
    [STEP[:PAD], INSERT + STEP[:PAD, FOLLOWING], 2 * INSERT + STEP[:PAD, FOLLOWING[FOLLOWING]]]
)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of similar length and their codes, padded to equal length; a conversation's last block has an end."""
    columns = [batch.column(name).to_pylist() for name in ("codes", "block", "last")]
    codes = [
        np.frombuffer((text + chr(FIRST_CODE + END) * (block == last)).encode(), np.uint8) - FIRST_CODE
        for text, block, last in zip(*columns)
    ]
    classes = np.array([len(c).bit_length() for c in codes])
    for size in np.unique(classes):
        rows = np.flatnonzero(classes == size)
        table = np.full((len(rows), max(len(codes[row]) for row in rows)), PAD)
        for line, row in zip(table, rows):
            line[: len(codes[row])] = codes[row]
        yield rows, table


def _transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's least costs from any state at its start to any at its end."""
    for batch in batches:
        value = np.zeros((batch.num_rows, 16), np.int64)
        for rows, codes in _by_length(batch):
            costs = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, NEVER), (len(rows), 4, 4))
            for code in codes.T[::-1]:
                costs = np.minimum((STEP[code][..., None] + costs[:, None]).min(axis=2), NEVER)
            value[rows] = costs.reshape(-1, 16)
        yield pa.record_batch(
            {"conv": batch.column("conv"), "block": batch.column("block"), "value": pa.array(list(value), pa.list_(pa.int64()))}
        )


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every state at a block's start: the cost from there on, the state at its end, and the edits."""
    for batch in batches:
        n = batch.num_rows
        after = np.array([costs or [0] * 4 for costs in batch.column("after").to_pylist()], np.int64).reshape(n, 4)
        costs, exits, audits = np.zeros((n, 4), np.int64), np.zeros((n, 4), np.int32), np.empty((n, 4), object)
        for rows, codes in _by_length(batch):
            costs[rows], edits, onward = _optimal_arcs(codes, after[rows])
            exits[rows], audits[rows] = _ranked_paths(edits, onward)
        kept = {name: batch.column(name) for name in ("conv", "block", "codes", "first", "last")}
        found = {
            "costs": pa.array(list(costs), pa.list_(pa.int64())),
            "exits": pa.array(list(exits), pa.list_(pa.int32())),
            "audits": pa.array(audits.tolist(), pa.list_(pa.string())),
        }
        yield pa.record_batch(kept | found)


def _optimal_arcs(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs at the start, and for each node its least edit that keeps the cost, and the node that it leads to.

    Nodes are numbered by block, turn and state. A node's arcs all have different letters.
    """
    n, turns = codes.shape
    edits = np.zeros((n, turns + 1, 4), np.int64)
    onward = np.arange(edits.size).reshape(edits.shape)
    places = onward.copy()
    costs = after
    for i in range(turns - 1, -1, -1):
        code, later = codes[:, i], costs
        costs = np.minimum((STEP[code] + later[:, None]).min(axis=2), NEVER)
        onward[:, i] = places[:, i + 1]
        for letter in (5, 4, 3, 2, 1):  # the least letter is set last
            if EDITS[letter] == b"I":
                same = (costs == INSERT + costs[:, FOLLOWING]) & (code != PAD)[:, None]
                target = places[:, i][:, FOLLOWING]
            else:
                ways = ARCS[EDITS[letter].decode()][code] + later[:, None]
                same = ways.min(axis=2) == costs
                target = np.take_along_axis(places[:, i + 1], ways.argmin(axis=2), axis=1)
            edits[:, i] = np.where(same, letter, edits[:, i])
            onward[:, i] = np.where(same, target, onward[:, i])
        edits[codes[:, i] == PAD, i] = 0
    return costs, edits, onward


def _ranked_paths(edits: np.ndarray, onward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the least path from each start node ends, and its edits as text."""
    starts = np.arange(edits.size).reshape(edits.shape)[:, 0]
    rank, pointer, halves = edits.ravel(), onward.ravel(), []
    while (pointer[pointer] != pointer).any() or not halves:
        pairs = rank * (rank.max() + 1) + rank[pointer]
        words, doubled = np.unique(pairs, return_inverse=True)
        halves.append(np.stack(np.divmod(words, rank.max() + 1), axis=1))
        rank, pointer = doubled, pointer[pointer]
    # Equal audits share a rank, so each is spelled once.
    needed, which = np.unique(rank[starts], return_inverse=True)
    letters = needed[:, None]
    for half in reversed(halves):
        letters = half[letters].reshape(len(needed), -1)
    words = np.array([b"".join(EDITS[line[line > 0]].tolist()).decode() for line in letters], object)
    return pointer[starts] % 4, words[which.reshape(starts.shape)]


class _Repair:
    """One conversation's edits, applied turn by turn; no more than one text is held at a time."""

    NAMES = {USER: "user", ASSISTANT: "assistant"}

    def __init__(self, conv, cost: int):
        self.conv, self.cost = conv, cost
        self.digest, self.lines, self.state = hashlib.sha256(), 0, START
        self.audits, self.counts, self.illegal = [], [0] * len(FAULTS), 0
        self.role, self.lowest, self.turn, self.numbers = None, None, None, 0

    def next_block(self, codes: str, audit: str) -> None:
        self.audits.append(audit.rstrip("$"))
        self.codes, self.edits = iter(codes), iter(self.audits[-1])

    def line(self, role: str, text: str) -> None:
        self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.lines += 1

    def insertions(self) -> str | None:
        """Apply insertions; returns the edit after them."""
        for edit in self.edits:
            if edit != "I":
                return edit
            self.state = FOLLOWING[self.state]
            self.line(self.NAMES[self.state], "")
        return None

    def apply(self, turn: int | None, role: str, text: str) -> None:
        initial, fault = divmod(ord(next(self.codes)) - FIRST_CODE, len(FAULTS))
        self.counts[fault] += 1
        initial = (ROLES + "?")[initial]
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        if turn is not None and turn != self.turn:
            self.numbers += 1
            self.lowest = turn if self.lowest is None else self.lowest
            self.turn = turn
        edit = self.insertions()
        if edit == "K":
            self.state = SYSTEM if initial == "s" else FOLLOWING[self.state]
            self.line(role, text)
        elif edit == "R":
            self.state = FOLLOWING[self.state]
            self.line(self.NAMES[self.state], text)

    def result(self) -> tuple:
        self.insertions()
        gaps = self.turn - self.lowest + 1 - self.numbers if self.numbers else 0
        faults = self.counts[1:]
        return (self.conv, gaps, *faults, self.illegal, self.cost, "".join(self.audits), self.digest.hexdigest())


def _applied_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read blocks of edits, each followed by its turns, and return one row per conversation."""
    names = ["conv_id", *(column.split()[0] for column in RESULT.split(", "))]
    repair, done, types = None, [], None

    def results() -> pa.RecordBatch:
        columns = list(zip(*done))
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        types = [batch.schema.field("conv").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        columns = (batch.column(name).to_pylist() for name in ("conv", "kind", "cost", "codes", "audit", "turn", "role", "text"))
        for conv, kind, cost, codes, audit, turn, role, text in zip(*columns):
            if kind:
                repair.apply(turn, role, text)
                continue
            if repair is None or conv != repair.conv:
                if repair:
                    done.append(repair.result())
                repair = _Repair(conv, cost)
            repair.next_block(codes, audit)
        if done:
            yield results()
            done = []
    if repair:
        done = [repair.result()]
        yield results()
