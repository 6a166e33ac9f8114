"""Replaying the nightly load once per landing day, as one set-based plan.

A daily run d sees the rows landed on or before d, loads those whose event
time lies after W(d) minus the lookback, and then sets the watermark to the
greatest event time it has seen. So the mark at the start of run d is the
greatest event time of all rows landed before d (the 1900 sentinel for the
first day), a running maximum over landing days. The mark never decreases,
so a row is loaded by some run exactly when the run of its own landing day
loads it: ``event_ts > W(landing day) - lookback``.

The per-day marks form a table with one row per landing day (a calendar
domain, bounded by the days of history); it is computed from a per-day
aggregate of the trips, and broadcast back to the rows after a size check.
The running maximum runs over that small day table, never over the trips.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import LOOKBACK, sentinel_ts
from farebox.operators.marts import small_side
from farebox.operators.trips import normalize_trips


def landing_day_marks(trips: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """One row per UTC landing date in order: the watermark at the start and end of its run.

    Columns: landing_date, watermark_at_start, watermark_after, cutoff_ts.
    """
    per_day = normalize_trips(trips).groupBy(F.to_date("ingested_at").alias("landing_date")).agg(
        F.max("event_ts").alias("day_high")
    )
    before = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("day_high").over(before), sentinel_ts())
    seconds = int(lookback.total_seconds())
    return per_day.select(
        "landing_date",
        start.alias("watermark_at_start"),
        F.greatest(start, F.col("day_high")).alias("watermark_after"),
        (start - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))).alias("cutoff_ts"),
    )


def replayed_rows(trips: DataFrame, marks: DataFrame) -> DataFrame:
    """Normalised rows that the run of their landing day takes into its slice."""
    rows = normalize_trips(trips).withColumn("landing_date", F.to_date("ingested_at"))
    joined = rows.join(small_side(marks.select("landing_date", "cutoff_ts")), "landing_date", "inner")
    return joined.where(F.col("event_ts") > F.col("cutoff_ts")).drop("landing_date", "cutoff_ts")


def quarter_starts(trips: DataFrame) -> list[int]:
    """Starts of calendar quarters (epoch microseconds) at which the landed rows would be loaded.

    From the first start after the first landing to the first one after the last.
    """
    first, last = (F.add_months(F.trunc(edge("ingested_at"), "quarter"), 3) for edge in (F.min, F.max))
    starts = trips.agg(first.alias("first"), last.alias("last")).where("first is not null")
    starts = starts.select(F.explode(F.sequence("first", "last", F.expr("interval 3 months"))).alias("start"))
    return sorted(row[0] for row in starts.select(F.unix_micros(F.col("start").cast("timestamp"))).collect())
