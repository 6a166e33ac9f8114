"""Repair of conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant. The cheapest edits that give this form
are a shortest path through a lattice: one layer of nodes per turn, in each layer
one node per state (nothing yet, or the last role written), and one arc per edit.

Paths are found by auction. Every node has a price, at first too low. A path starts
at the first layer and grows along arcs that cost exactly the difference of their
nodes' prices; where none does, the last node's price rises and the path gives
it up. In the end the prices are such that all cheapest paths, and no others,
follow those tight arcs, and the one whose letters sort first is read off.

Rows are dealt out by ranges of conversation and turn. A conversation that spans
several ranges is cut into pieces there, however long it is; what each piece makes
of any prices after it is worked out first, so the pieces fit together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.operators.marts import small_side

SPACE = " \t\n\r\x0b\x0c"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 2, 3, 2
COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
# Added for every truncated turn that stays.
TRUNCATED_COST = 1
# States: 0 nothing yet, 1 system, 2 user, 3 assistant written last.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The state after the user or assistant turn that fits each state, and that turn's role.
FITTING = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
# What it takes from each state to a sound end: no turn, user and assistant, or assistant.
ENDING = ("", INSERT * 2, INSERT, "")
END = tuple(INSERT_COST * len(edits) for edits in ENDING)
# Turns are written as the initials s, u, a or o (any other), in capitals if truncated, and
# as x if they must go. So many turns are searched at once.
CODES = "xsuaoSUAO"
# Initials of turns that may follow each other.
PAIRS = ("su", "ua", "au")
WINDOW = 16

Prices = tuple[int, int, int, int]


# ---------------------------------------------------------------- the lattice


def _arcs(codes: str) -> list[list[tuple[str, int, int]]]:
    """The edits at each node (4 a turn), by letter: letter, cost and the node they lead to."""
    arcs = []
    for i, code in enumerate(codes):
        for state in range(4):
            here = [(DELETE, DELETE_COST, 4 * (i + 1) + state), (INSERT, INSERT_COST, 4 * i + FITTING[state])]
            if code != "x":
                cut_off = TRUNCATED_COST * code.isupper()
                if (state, code.lower()) in KEPT:
                    here.append((KEEP, cut_off, 4 * (i + 1) + KEPT[state, code.lower()]))
                here.append((REROLE, REROLE_COST + cut_off, 4 * (i + 1) + FITTING[state]))
            arcs.append(here)
    return arcs


@lru_cache(200_000)
def auction(codes: str, after: Prices) -> tuple[Prices, list[tuple[str, int]]]:
    """Cheapest edits of a few turns, given what each state costs after them.

    Returns what each state costs before them, and for each the edits and the
    state they end in.
    """
    arcs, last = _arcs(codes), 4 * len(codes)
    prices = [min(after)] * last + list(after)
    for origin in range(4):
        path = [origin]
        while path[-1] < last:
            node = path[-1]
            price, following = min((cost + prices[to], to) for _, cost, to in arcs[node])
            if prices[node] == price:
                path.append(following)
            else:
                prices[node] = price
                if len(path) > 1:
                    path.pop()

    closed = set()

    def first_edits(node: int) -> tuple[str, int] | None:
        """The first way by letters along tight arcs; they never form a circle."""
        if node >= last:
            return "", node - last
        for letter, cost, to in arcs[node]:
            if prices[node] == cost + prices[to] and to not in closed and (rest := first_edits(to)):
                return letter + rest[0], rest[1]
        closed.add(node)
        return None

    return tuple(prices[:4]), [first_edits(state) for state in range(4)]


def _relative(prices: Prices) -> Prices:
    return tuple(price - min(prices) for price in prices)


def find_edits(codes: str, after: Prices = END) -> tuple[Prices, list[tuple[str, int]]]:
    """Like ``auction``, for any number of turns: settles them from the last to the first."""
    windows = [codes[i : i + WINDOW] for i in range(0, len(codes), WINDOW)]
    found, base = [], 0
    for window in reversed(windows):
        base += min(after)
        after, edits = auction(window, _relative(after))
        found.append(edits)
    ways = []
    for state in range(4):
        letters = []
        for edits in reversed(found):
            more, state = edits[state]
            letters.append(more)
        ways.append(("".join(letters), state))
    return tuple(price + base for price in after), ways


@lru_cache(1)
def price_shapes() -> list[Prices]:
    """All differences between the four prices that can occur before some turns."""
    shapes = [END]
    for shape in shapes:
        for code in CODES:
            before = _relative(auction(code, shape)[0])
            if before not in shapes:
                shapes.append(before)
    return shapes


# ---------------------------------------------------------------- pieces


def judge_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of ``copies`` and their ``fault``.

    The first that holds counts: blank, duplicate (role and text occur in an
    earlier turn of the conversation) or truncated (no full stop, exclamation or
    question mark at the end). Null roles and texts count as one space.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return rows.withColumn("again", again).withColumn("fault", fault).drop("again")


def _pieces(turns: DataFrame) -> DataFrame:
    """conv_id, piece and its turns in order; pieces of a conversation follow each other."""
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    dealt = judge_turns(turns).repartitionByRange("conv_id", "turn", "role", "text").withColumn("piece", F.spark_partition_id())
    rows = F.struct("turn", "role", "text", "copies", "fault", initial.alias("initial"), code.alias("code"))
    return dealt.groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list(rows)).alias("rows"))


def _joints(pieces: DataFrame) -> DataFrame:
    """For pieces of conversations with several: the state before and the prices after each.

    There are fewer such pieces than twice the tasks that dealt the rows. A piece
    is summed up by what it makes of every shape of prices after it.
    """

    @F.pandas_udf("array<array<int>>")
    def outcomes(codes: pd.Series) -> pd.Series:
        def of(codes: str) -> list[list[int]]:
            found = [find_edits(codes, shape) for shape in price_shapes()]
            return [[price_shapes().index(_relative(before)), *(state for _, state in ways)] for before, ways in found]

        return codes.map(of)

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece")
        shape, after = 0, []
        for outcome in reversed(list(pieces["outcomes"])):
            after.append(shape)
            shape = outcome[shape][0]
        state, entry = 0, []
        for outcome, shape in zip(pieces["outcomes"], reversed(after)):
            entry.append(state)
            state = outcome[shape][1 + state]
        prices = [list(price_shapes()[shape]) for shape in reversed(after)]
        last = pieces["piece"] == pieces["piece"].max()
        return pd.DataFrame({"in_conv": pieces["conv_id"], "in_piece": pieces["piece"], "entry": entry, "after": prices, "last": last})

    several = pieces.groupBy("conv_id").count().where("count > 1").select(F.col("conv_id").alias("cut"))
    cut = pieces.join(several, F.col("conv_id").eqNullSafe(F.col("cut")), "left_semi")
    summed = cut.select("conv_id", "piece", outcomes(F.array_join("rows.code", "")).alias("outcomes"))
    return summed.groupBy("conv_id").applyInPandas(join, "in_conv long, in_piece int, entry int, after array<int>, last boolean")


def _apply(codes: str, copies: list[int], entry: int, after: Prices, last: bool) -> tuple[str, int, list[dict]]:
    """Edits of a piece, their cost, and the turns they leave (``row`` is null for new ones)."""
    letters, _ = find_edits(codes, after)[1][entry]
    edits, cost, left, row, state = [], 0, [], 0, entry
    for letter in letters:
        if letter == KEEP:
            state = KEPT[state, codes[row].lower()]
            left.append({"row": row, "role": None})
        elif letter != DELETE:
            state = FITTING[state]
            left.append({"row": row if letter == REROLE else None, "role": ROLES[state]})
        edits.append(letter)
        cost += COSTS[letter]
        if letter != INSERT:
            cost += TRUNCATED_COST * (letter != DELETE and codes[row].isupper()) + DELETE_COST * (copies[row] - 1)
            edits.append(DELETE * (copies[row] - 1))
            row += 1
    for letter in ENDING[state] if last else "":
        state = FITTING[state]
        left.append({"row": None, "role": ROLES[state]})
        edits.append(letter)
        cost += COSTS[letter]
    return "".join(edits), cost, left


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Conversations in pieces, with the cheapest edits and what they leave.

    ``turns`` has conv_id (a whole number), turn, role and text; turns are in order
    of turn (null first), role and text. Returns conv_id, piece, ``rows`` (the
    distinct turns as they came, with faults), ``edits``, their ``cost`` and
    ``repaired`` (role and text of each turn). Almost every conversation is one
    piece. K keeps a turn, R gives it the fitting role, D deletes it, which blank
    and duplicate ones must be, and I inserts an empty user or assistant turn. A
    role with another initial than s, u or a, or none, fits nowhere.
    """
    pieces = stored(_pieces(turns), "conversation-pieces")
    joints = small_side(stored(_joints(pieces), "conversation-joints"))
    rows = pieces.join(joints, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("piece") == F.col("in_piece")), "left")

    @F.pandas_udf("edits string, cost long, items array<struct<row:int,role:string>>")
    def edit(codes: pd.Series, copies: pd.Series, entry: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
        found = [_apply(code, list(n), state, tuple(map(int, prices)), end) for code, n, state, prices, end in zip(codes, copies, entry, after, last)]
        return pd.DataFrame(found, columns=["edits", "cost", "items"])

    # A conversation of one piece starts from nothing and ends there.
    place = F.coalesce("entry", F.lit(0)), F.coalesce("after", F.array(*map(F.lit, END))), F.coalesce("last", F.lit(True))
    rows = rows.withColumn("edit", edit(F.array_join("rows.code", ""), F.col("rows.copies"), *place))

    def repaired(item: Column) -> Column:
        row = F.get("rows", item["row"])
        return F.struct(F.coalesce(item["role"], row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    return rows.select("conv_id", "piece", "rows", "edit.edits", "edit.cost", F.transform("edit.items", repaired).alias("repaired"))


# ---------------------------------------------------------------- reports


def _describe(conv_id: int | None, pieces: Iterator[dict]) -> dict:
    """One row about a conversation, from its pieces in order."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    text, edits, before, first, turn, turns, joint = hashlib.sha256(), [], None, None, None, 0, ""
    for piece in pieces:
        for row in piece["rows"]:
            if row["turn"] is not None and row["turn"] != turn:
                turn, turns = row["turn"], turns + 1
                first = turn if first is None else first
            counts["illegal"] += row["copies"] - 1 + (before is not None and before + row["initial"] not in PAIRS)
            before = row["initial"]
            if row["fault"] == "blank":
                counts["blank"] += row["copies"]
            else:
                counts["duplicate"] += row["copies"] - (row["fault"] != "duplicate")
                counts["truncated"] += row["fault"] == "truncated"
        counts["cost"] += piece["cost"]
        edits.append(piece["edits"])
        if piece["lines"] is not None:
            text.update((joint + piece["lines"]).encode())
            joint = "\n"
    gaps = turn - first + 1 - turns if turns else 0
    return {"conv_id": conv_id, "gaps": gaps, **counts, "audit": "".join(edits), "repaired_sha256": text.hexdigest()}


def describe_repairs(pieces: DataFrame) -> DataFrame:
    """One row per repaired conversation: its faults, edits and a hash of what is left.

    ``gaps`` counts missing numbers between the first and last turn, ``illegal``
    neighbours whose roles may not follow each other, ``audit`` is all edits and
    ``repaired_sha256`` covers the lines ``role:text``. Pieces are read one after
    another, so a long conversation is never held as a whole.
    """
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    facts = F.transform("rows", lambda row: F.struct(*[row[name].alias(name) for name in ("turn", "copies", "fault", "initial")]))
    rows = pieces.select("conv_id", "piece", facts.alias("rows"), "edits", "cost", F.when(F.size("repaired") > 0, lines).alias("lines"))
    result = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    names = [field.split()[0] for field in result.split(", ")]
    kinds = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(pieces, lambda piece: piece["conv_id"])
        for some in batched((_describe(*conversation) for conversation in conversations), 1000):
            yield pa.RecordBatch.from_pylist(list(some), kinds)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(describe, result)
