"""Repair of conversations against a plain search. All turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from farebox.llm import dialogue

TURNS = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\r\x0b\x0c"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and remaining turns of (role, text, fault), by trying ways in order of cost and letters."""
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, left = heapq.heappop(ways)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits, [(NAMES.get(turn, turn), text) for turn, text in left]
        new = NEXT[last]
        heapq.heappush(ways, (cost + 2, edits + "I", i, new, (*left, (new, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(ways, (cost + 3, edits + "D", i + 1, last, left))
            if fault in (None, "truncated"):
                more = fault == "truncated"
                heapq.heappush(ways, (cost + 2 + more, edits + "R", i + 1, new, (*left, (new, text))))
                if role[:1] == new or (role[:1] == "s" and not last):
                    heapq.heappush(ways, (cost + more, edits + "K", i + 1, role[:1], (*left, (role, text))))


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(SPACES)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def described(conv_id, rows):
    """The report of one conversation by the plain search."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    marks = faults([row[1:] for row in rows])
    cost, edits, left = cheapest([(role, text, mark) for (_, role, text), mark in zip(rows, marks)])
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in left)
    return (conv_id, gaps, *(marks.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


def found(spark, rows):
    repaired = dialogue.repair_conversations(spark.createDataFrame(rows, TURNS))
    return [tuple(row) for row in dialogue.describe_repairs(repaired).collect()]


def test_edits_equal_trying_all_ways():
    draw, marks = random.Random(4), {"x": "blank"}
    for _ in range(3000):
        codes = "".join(draw.choice(dialogue.CODES) for _ in range(draw.randrange(40 if draw.random() < 0.02 else 9)))
        turns = [(code.lower(), "", marks.get(code, "truncated" if code.isupper() else None)) for code in codes]
        prices, ways = dialogue.find_edits(codes)
        edits, state = ways[0]
        assert (prices[0], edits + dialogue.ENDING[state]) == cheapest(turns)[:2]


@pytest.fixture
def many_ranges(spark):
    """Keeps small shuffles apart, so that ranges of rows cut conversations."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_conversations_cut_into_pieces(spark, many_ranges):
    draw = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "well", "", " \n", "So."]
    rows = [(1, turn, draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts)) for turn in range(300)]
    rows += [(1, turn, role, f"{turn} {text}") for _, turn, role, text in rows]
    rows += [(conv, turn, draw.choice(["user", "assistant"]), f"{turn}.") for conv in (0, 2, 3) for turn in range(5)]
    pieces = dialogue.repair_conversations(spark.createDataFrame(rows, TURNS))
    assert pieces.where("conv_id = 1").count() > 2
    expected = [described(conv, [row[1:] for row in rows if row[0] == conv]) for conv in range(4)]
    assert sorted(found(spark, rows)) == expected


def test_odd_rows(spark):
    rows = [
        (None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."),
        (1, None, None, None), (1, None, "user", "One."), (1, 3, "", "Two."), (1, 3, "assistant", "Three."), (1, 9, "user", "x" * 100_000),
        (2, 5, "user", "Same."), (2, 5, "user", "Same."), (2, 5, "user", "Same."), (2, 6, "assistant", "cut"),
        (3, 0, "system", "Be brief."), (4, 0, "user", ""),
    ]
    result = {row[0]: row for row in found(spark, rows)}
    assert result[None][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    for conv in (1, 2, 3, 4):
        given = [(turn, " " if role is None else role, " " if text is None else text) for c, turn, role, text in rows if c == conv]
        assert result[conv] == described(conv, given)
    assert found(spark, []) == []
