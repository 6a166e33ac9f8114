"""Packing documents into training sequences of a fixed number of tokens.

The order in which documents fill a sequence does not matter, only their
lengths do, and those are whole numbers up to the capacity. The packing is
therefore decided on the histogram of lengths, which stays small however many
documents there are, and each piece then looks up its place by its length and
its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.llm.tokens import END_ID, as_uint32, shared_encoder, vocabulary_path

_END = np.array([END_ID], "<u2").tobytes()


class Slot(NamedTuple):
    """Pieces of one length with ranks from ``rank`` go to as many sequences from ``sequence``, at ``offset``."""

    length: int
    rank: int
    sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Where pieces go, given how many there are of each length.

    Pieces above a third of the capacity fit at most twice into a sequence:
    from the longest on, each is matched with the longest that still fits
    beside it. Shorter ones, longest first, go into the smallest gap that
    holds them, and open new sequences only when no gap does.
    """
    left = {length: n for length, n in counts.items() if n}
    used, slots, sequences = defaultdict(int), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, sequences)
    sizes: list[int] = []  # gaps in use, ascending

    def put(length: int, first: int, n: int, offset: int) -> None:
        slots.append(Slot(length, used[length], first, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        mate = large[at] if at >= 0 else None
        if mate == longest and left[longest] == 1:
            mate = large[at - 1] if at else None
        if mate is None:
            n = left[longest] if 2 * longest > capacity else 1
            put(longest, sequences, n, 0)
        else:
            n = left[longest] // 2 if mate == longest else min(left[longest], left[mate])
            put(longest, sequences, n, 0)
            put(mate, sequences, n, longest)
        leave(capacity - longest - (mate or 0), sequences, n)
        sequences += n
        large = [length for length in large if left[length]]

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            for k in range(each):
                put(length, first, filled, capacity - gap + k * length)
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, n - filled)
    return slots


def cut_into_pieces(documents: DataFrame, capacity: int, vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text, close it with the end id and cut what exceeds the capacity.

    All pieces but the first are as long as the capacity. Columns: doc_id, piece,
    start, length, ids_crc32, and the piece's rank among those of its length in
    its chunk of the table.
    """
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk, seen = shared_encoder(path), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = as_uint32(encoder.encode(text.as_py()) + _END)
                total = len(ids) // 4
                start = 0
                for piece, end in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * end]), chunk, seen[length]))
                    seen[length] += 1
                    start = end
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, chunk int, rank long"
_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("chunk", pa.int32()), ("rank", pa.int64()),
])


def pack(documents: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset (the
    piece's place in its sequence; the pieces there leave no gap). Null texts
    count as empty and still hold the end id; repeated rows are packed each; an
    empty table gives no rows.
    """
    pieces = stored(cut_into_pieces(documents, capacity, vocabulary), "pieces")
    per_chunk = pieces.groupBy("chunk", "length").agg(F.count("*").alias("n"))
    histogram = per_chunk.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most ``capacity`` rows
    slots = np.array(sorted(plan_packing({row.length: row.n for row in histogram}, capacity)), "i8").reshape(-1, 4)
    keys = slots[:, 0] << 48 | slots[:, 1]

    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_chunk.select("chunk", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["chunk", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            slot = slots[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            columns = [*batch.columns[:5], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
