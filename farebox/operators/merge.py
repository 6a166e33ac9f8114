"""The keyed merge: match target and source rows on key columns, update
matched rows under conditions, insert unmatched source rows, keep the rest.

It returns the new table content as a DataFrame (plus an ``action`` column)
so that any sink can publish it; nothing is deleted. Semantics:

* one outcome per target row; the first matched clause whose condition is
  true applies (a null condition counts as false);
* unmatched source rows are inserted (subject to ``insert_when``);
* unmatched target rows are kept unchanged;
* null keys never match, as in SQL ``MERGE`` (``null_safe`` changes that);
* when the merge can update, two or more source rows meeting one target row
  raise an error instead of producing an arbitrary result. The check sits in a
  filter so that no action can prune it away. Repeated keys are counted by partial
  aggregation and their rows never meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "action"
_IN_TARGET = "__in_target"
_IN_SOURCE = "__in_source"
_SOURCE_ROWS = "__source_rows"


def t(name: str) -> Column:
    """A target column inside merge conditions and assignments."""
    return F.col(f"t.`{name}`")


def s(name: str) -> Column:
    """A source column inside merge conditions and assignments."""
    return F.col(f"s.`{name}`")


@dataclass(frozen=True)
class WhenMatched:
    """A ``WHEN MATCHED [AND condition] THEN UPDATE SET ...`` clause.

    ``assignments`` maps target columns to expressions over ``t(...)`` and
    ``s(...)``; target columns not named keep their value.
    """

    assignments: Mapping[str, Column]
    condition: Column | None = None


@dataclass(frozen=True)
class Insert:
    """``WHEN NOT MATCHED [AND condition] THEN INSERT``: values per target column.

    Columns not named take the source column of the same name, or null when
    the source has none.
    """

    values: Mapping[str, Column] = field(default_factory=dict)
    condition: Column | None = None


def _key_condition(keys: Sequence[str], null_safe: bool) -> Column:
    parts = [t(k).eqNullSafe(s(k)) if null_safe else t(k) == s(k) for k in keys]
    return reduce(lambda a, b: a & b, parts)


def _true(cond: Column | None) -> Column:
    return F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))


def merge_into(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    when_matched: Sequence[WhenMatched] = (),
    insert: Insert | None = Insert(),
    *,
    null_safe: bool = False,
    distinct_keys: bool = False,
    action_column: str = ACTION,
) -> DataFrame:
    """New content of ``target`` after merging ``source`` on key columns ``on``.

    The result has the target's columns plus ``action_column`` with
    'updated', 'inserted' or 'unchanged'. ``distinct_keys`` says that the source
    has no key twice, which saves counting them.
    """
    if when_matched and not distinct_keys:
        return _merge_counted(target, source, on, when_matched, insert, null_safe, action_column)
    columns = target.columns
    source_columns = set(source.columns)

    def insert_value(name: str) -> Column:
        if insert is not None and name in insert.values:
            return insert.values[name]
        if name in source_columns:
            return s(name)
        return F.lit(None)

    if not when_matched:
        # Insert-only: matched rows never change, so an anti join suffices and
        # repeated source keys cannot multiply target rows.
        kept = target.select(*[F.col(c) for c in columns], F.lit("unchanged").alias(action_column))
        if insert is None:
            return kept
        new_rows = source.alias("s").join(
            target.select(*on).alias("t"), _key_condition(on, null_safe), "left_anti"
        )
        new_rows = new_rows.where(_true(insert.condition))
        new_rows = new_rows.select(
            *[insert_value(c).cast(target.schema[c].dataType).alias(c) for c in columns],
            F.lit("inserted").alias(action_column),
        )
        return kept.unionByName(new_rows)

    tgt = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    src = source.withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    joined = tgt.join(src, _key_condition(on, null_safe), "full_outer")

    in_t = F.coalesce(F.col(f"t.{_IN_TARGET}"), F.lit(False))
    in_s = F.coalesce(F.col(f"s.{_IN_SOURCE}"), F.lit(False))
    matched = in_t & in_s
    if _SOURCE_ROWS in source_columns:
        several = F.col(f"s.{_SOURCE_ROWS}") > 1
        error = F.raise_error(F.lit(f"merge conflict: several source rows match one target row on {list(on)}"))
        # Rows of repeated keys are inserted apart; here they only show conflicts.
        joined = joined.where(F.when(matched & several, error).otherwise(~F.coalesce(several & ~in_t, F.lit(False))))

    # Index of the first matched clause that applies (null when none does).
    applied = F.lit(None).cast("int")
    for i in reversed(range(len(when_matched))):
        applied = F.when(_true(when_matched[i].condition), F.lit(i)).otherwise(applied)
    joined = joined.withColumn("__clause", F.when(matched, applied))
    clause = F.col("__clause")

    inserting = in_s & ~in_t
    if insert is not None:
        inserting = inserting & _true(insert.condition)
    joined = joined.where(in_t | inserting)

    out = []
    for c in columns:
        value = t(c)
        for i, wm in enumerate(when_matched):
            if c in wm.assignments:
                value = F.when(clause == F.lit(i), wm.assignments[c]).otherwise(value)
        value = F.when(in_t, value).otherwise(insert_value(c))
        out.append(value.cast(target.schema[c].dataType).alias(c))
    action = (
        F.when(~in_t, F.lit("inserted"))
        .when(clause.isNotNull(), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*out, action.alias(action_column))


def _merge_counted(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    when_matched: Sequence[WhenMatched],
    insert: Insert | None,
    null_safe: bool,
    action_column: str,
) -> DataFrame:
    """``merge_into`` for a source that may repeat keys.

    The source is reduced to one row per key with the number of its rows. Rows of
    repeated keys can only be inserted, or fail the merge, so they need no
    place beside each other; nor do rows with a null key.
    """
    usable = F.lit(True) if null_safe else reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on])
    row = F.first(F.struct(*source.columns)).alias("row")
    per_key = source.where(usable).groupBy(*on).agg(row, F.count(F.lit(1)).alias(_SOURCE_ROWS)).select("row.*", _SOURCE_ROWS)
    merged = merge_into(
        target, per_key, on, when_matched, insert, null_safe=null_safe, distinct_keys=True, action_column=action_column
    )
    if insert is None:
        return merged
    repeated = per_key.where(F.col(_SOURCE_ROWS) > 1).select(*on).alias("t")
    others = source.alias("s").join(repeated, _key_condition(on, null_safe), "left_semi").unionByName(source.where(~usable))
    added = merge_into(target, others, on, (), insert, null_safe=null_safe, action_column=action_column)
    return merged.unionByName(added.where(F.col(action_column) == "inserted"))


def conflicting_keys(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keys present in ``target`` that two or more ``source`` rows carry.

    These are exactly the keys that make an updating merge fail; keys absent
    from the target only insert and are not listed. Returns the key columns
    plus ``source_rows``. The source is pre-aggregated before the join.
    """
    repeated = (
        source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on]))
        .groupBy(*on)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(target.select(*on), list(on), "left_semi")
