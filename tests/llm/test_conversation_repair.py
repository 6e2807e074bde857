import hashlib
import heapq
import random
import re

import pytest

from refinery.llm import conversation_repair
from refinery.llm.conversation_repair import repaired_conversations

SPACE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """Faults and the cheapest repair, by trying edits in order of their cost and letters."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        repeated = (role, text) in seen
        faults.append("blank" if not bare else "duplicate" if repeated else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    ways = [(0, "", 0, "", ())]
    while True:
        cost, edits, i, roles, lines = heapq.heappop(ways)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        options = [("I", 2, "user", "", i), ("I", 2, "assistant", "", i)]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(ways, (cost + 3, edits + "D", i + 1, roles, lines))
            if faults[i] in ("", "truncated"):
                left = faults[i] == "truncated"
                options += [("K", left, role, text, i + 1)]
                options += [("R", 2 + left, name, text, i + 1) for name in ("user", "assistant")]
        for letter, price, role, text, place in options:
            if role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                way = (cost + price, edits + letter, place, roles + role[0], (*lines, f"{role}:{text}"))
                heapq.heappush(ways, way)
    initials = [role[:1] for _, role, _ in rows]
    turns = {turn for turn, _, _ in rows if turn is not None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(name) for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_conversations(count, longest, seed):
    """Made up for the test: short turns with missing values, odd roles, blanks, repeats and cut ends."""
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut of", " \n", "", None, "Well.\t", "ä。", "a. "]
    return [
        (conv, draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.6 else f"{i}{conv}.")
        for conv in range(count)
        for i in range(draw.randint(1, longest))
    ]


def repaired(spark, rows):
    return {row[0]: tuple(row)[1:] for row in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize("block_turns", [1024, 2])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    rows = made_conversations(150, 6, seed=block_turns)
    found = repaired(spark, rows)
    for conv in range(150):
        assert found[conv] == plain_repair([row[1:] for row in rows if row[0] == conv]), conv


def test_a_long_conversation_is_repaired_in_blocks(spark, monkeypatch):
    # Made up for the test: a chat of 3,000 turns that lacks every hundredth one.
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000) if i % 100 != 50]
    whole = repaired(spark, rows)
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 16)
    assert repaired(spark, rows) == whole
    gaps, *_, cost, audit, _ = whole[7]
    assert (gaps, cost, len(audit) - audit.count("I")) == (30, 60, 2970)


def test_missing_ids_extra_columns_and_empty_tables(spark):
    # Made up for the test.
    rows = [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hello."), (3, None, "user", "x" * 3_000_000)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS at", "2 AS block", "'x' AS conv", "3 AS cost")
    found = {row.conv_id: row for row in repaired_conversations(table).collect()}
    assert found[None].audit == "KK" and found[None].cost == 0
    assert (found[3].cost, found[3].audit, found[3].gaps) == (3, "D", 0)
    assert repaired_conversations(table.limit(0)).collect() == []
