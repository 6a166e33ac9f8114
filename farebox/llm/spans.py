"""Places of pattern matches in texts, as columns of built-in functions.

A span is a struct of start and end (code points, end exclusive) and the
matched value. Matches are the leftmost ones that do not overlap. The time
taken grows with the length of the text and not with the square of its matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that are handled together where arrays grow.
BLOCK = 256
SPANS = "array<struct<start:int,end:int,value:string>>"


def none() -> Column:
    return F.array().cast(SPANS)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(values: Column) -> Column:
    """An array cut into arrays of BLOCK elements; an empty one gives one empty block."""

    def cut(values: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(values, first + 1, F.lit(BLOCK)))

    return let(values, cut)


def running(values: Column, first: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, ``combine`` of ``first`` and all integers up to it.

    Appending to an array copies it, so results are gathered in blocks, each of
    which starts from what the blocks before it came to.
    """

    def within(block: Column, start: Column) -> Column:
        def add(state: Column, value: Column) -> Column:
            total = combine(state["total"], value)
            return F.struct(total.alias("total"), F.concat(state["all"], F.array(total)).alias("all"))

        state = F.struct(start.cast("int").alias("total"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(block, state, add, lambda state: state["all"])

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(first), combine))
        starts = F.slice(F.concat(F.array(F.lit(first)), within(totals, F.lit(first))), F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, starts, within))

    return let(blocks(values), joined)


def find_spans(text: Column, pattern: str, hint: str | None = None) -> Column:
    """All matches of a pattern that never matches the empty string.

    ``hint`` is text that every match holds; texts without it are not searched.
    """

    def place(found: Column) -> Column:
        # The lengths of the matches and of what lies between them give their places.
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: gap + F.length(value))

        def span(value: Column, end: Column) -> Column:
            return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))

        ends = running(steps, 0, lambda total, step: total + step)
        return F.when(F.size(found) > 0, F.zip_with(found, ends, span)).otherwise(none())

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return found if hint is None else F.when(F.contains(text, F.lit(hint)), found).otherwise(none())


def _beside(spans: Column, others: Column, margin: int, wanted: bool) -> Column:
    """The spans that do, or do not, share a character with any of the others when widened by ``margin``.

    All are put in order of their starts. A span meets one that starts before it if
    the furthest end so far lies beyond its start, and one that starts after it
    if the next start lies before its end.
    """
    low, high, nothing = -(2**30), 2**30, F.lit(None).cast("struct<start:int,end:int,value:string>")

    def judge(items: Column) -> Column:
        ends = F.transform(items, lambda x: F.when(x["span"].isNull(), x["end"]).otherwise(low))
        starts = F.transform(items, lambda x: F.when(x["span"].isNull(), x["start"]).otherwise(high))
        furthest = running(ends, low, lambda a, b: F.greatest(a, b))
        following = F.reverse(running(F.reverse(starts), high, lambda a, b: F.least(a, b)))
        near = F.zip_with(furthest, following, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        meets = F.zip_with(items, near, lambda x, n: F.when(((n["end"] > x["start"]) | (n["start"] < x["end"])) == wanted, x["span"]))
        return F.filter(meets, lambda span: span.isNotNull())

    own = F.transform(spans, lambda x: F.struct((x["start"] - margin).alias("start"), (x["end"] + margin).alias("end"), x.alias("span")))
    rest = F.transform(others, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), nothing.alias("span")))
    alone = none() if wanted else spans
    empty = (F.size(spans) == 0) | (F.size(others) == 0)
    return F.when(empty, alone).otherwise(let(F.array_sort(F.concat(own, rest)), judge))


def without_overlaps(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of the others."""
    return _beside(spans, others, 0, False)


def near(spans: Column, parts: Column, scope: int) -> Column:
    """The spans with at least one of the parts within ``scope`` characters."""
    return _beside(spans, parts, scope, True)


def labelled(spans: Column, kind: str, order: int) -> Column:
    """Spans with a kind and its place in the order of kinds, to be listed together."""
    return F.transform(
        spans, lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def listed(spans: Column) -> Column:
    """Labelled spans as text: ``kind:start:end``, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
