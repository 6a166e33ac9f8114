"""Documents that contain benchmark passages, with up to a few typing differences.

Texts are compared as lower-case words with single spaces. A passage may differ
from its copy by a number of edits that grows with its length. It is cut into
one piece more than that number, so at least one piece must occur unchanged in
any copy. Exact hits of all pieces are found in one pass over a text, and each
hit is verified with Myers' bit-parallel edit distance around it. Short items
must occur unchanged, as whole words.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W_]+")
_log = logging.getLogger(__name__)

#: Items of fewer words would be found by chance everywhere.
LEAST_WORDS = 3


def normalize(text: str | None) -> str:
    return " ".join(_WORD.findall((text or "").lower()))


def passages(text: str | None, longest: int = 320) -> list[str]:
    """The normalized text, in runs of whole words of about equal length if it is longer than ``longest``."""
    text = normalize(text)
    parts = -(-len(text) // longest)
    cuts = [0, *(text.find(" ", k * len(text) // parts) for k in range(1, parts)), len(text)]
    cuts = sorted({cut for cut in cuts if cut >= 0})
    return [text[a:b].strip() for a, b in zip(cuts, cuts[1:])]


def least_edits(pattern: str, text: str) -> int:
    """Fewest edits that turn the pattern into some part of the text (Myers' bit-parallel method)."""
    top, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    equal: dict[str, int] = {}
    for k, letter in enumerate(pattern):
        equal[letter] = equal.get(letter, 0) | 1 << k
    up, down, edits = full, 0, len(pattern)
    best = edits
    for letter in text:
        match = equal.get(letter, 0)
        across = ((match & up) + up) ^ up | match | down
        more, less = down | ~(across | up) & full, up & across
        edits += bool(more & top) - bool(less & top)
        best = min(best, edits)
        more, less = more << 1 & full, less << 1 & full
        across = match | down
        up, down = less | ~(across | more) & full, more & across
    return best


class Matcher:
    """Finds the passages of a bounded block of test items in texts.

    A passage between spaces must occur unchanged, as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.passages, pieces = [], {}
        for item_id, passage in items:
            budget = 0 if passage.startswith(" ") else int(len(passage) * error_share)
            number, size = len(self.passages), len(passage)
            self.passages.append((item_id, passage, budget))
            for k in range(budget + 1):
                start, end = k * size // (budget + 1), (k + 1) * size // (budget + 1)
                pieces.setdefault(passage[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def find(self, text: str | None) -> dict[int, int]:
        """Test items with a passage in the text, and the fewest edits seen when one was found."""
        text, found, tried = f" {normalize(text)} ", {}, set()
        for last, places in self.automaton.iter(text) if not self.empty else ():
            for number, end in places:
                item_id, passage, budget = self.passages[number]
                start = last + 1 - end
                if item_id in found or (number, start) in tried:
                    continue
                tried.add((number, start))
                edits = least_edits(passage, text[max(0, start - budget) : start + len(passage) + budget])
                if edits <= budget:
                    found[item_id] = edits
        return found


def _blocks(benchmark: DataFrame, shortest: int, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Passages of the test items in blocks of bounded size, one after another.

    Those shorter than ``shortest`` stand between spaces. Items of too few words
    are left out and logged.
    """
    block, size, left_out = [], 0, 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        for passage in passages(text):
            if len(passage) < shortest and passage.count(" ") + 1 < LEAST_WORDS:
                left_out += 1
                _log.warning("Benchmark item %s is too short to be searched: %r", item_id, passage)
                continue
            block.append((item_id, passage if len(passage) >= shortest else f" {passage} "))
            size += len(passage)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if left_out:
        _log.warning("%d benchmark items of fewer than %d words were not searched", left_out, LEAST_WORDS)
    if block:
        yield block


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, error_share: float = 0.06, shortest: int = 40, block_chars: int = 2 << 20
) -> DataFrame:
    """Pairs of documents and the test items they contain: doc_id, item_id, edits.

    An item matches if one of its passages occurs with edits of at most
    ``error_share`` of its length. Items shorter than ``shortest`` characters
    must occur unchanged, as whole words; those of fewer than ``LEAST_WORDS``
    words are logged instead. Null texts count as empty, repeated rows are
    reported each. The test items are taken in blocks, each
    with its own pass over the documents.
    """
    source = documents.select(F.col("doc_id").cast("long"), "text")

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, error_share)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for hit in matcher.find(text).items()]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["doc_id", "item_id", "edits"])

        return source.mapInArrow(find, "doc_id long, item_id long, edits long")

    found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long")
    blocks = [search(items) for items in _blocks(benchmark, shortest, block_chars)]
    for more in blocks[1:]:
        blocks[0] = blocks[0].union(more)
    # A long item has several passages, perhaps in different blocks.
    return blocks[0].groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits")) if len(blocks) > 1 else blocks[0] if blocks else found


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_share: float = 0.06, shortest: int = 40, block_chars: int = 2 << 20
) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    at = documents.columns.index("text")

    def without(documents: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, error_share)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(text) for text in batch.column(at).to_pylist()], pa.bool_()))

        return documents.mapInArrow(keep, documents.schema)

    for items in _blocks(benchmark, shortest, block_chars):
        documents = without(documents, items)
    return documents
