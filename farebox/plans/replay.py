"""Catch-up: the nightly load replayed once per landing day, resumable.

A journal table holds one row per finished day, with the watermark after it.
A run continues after the last day in the journal. Days are taken in order and in
batches of at most so many source rows; a batch is merged into the warehouse by
one plan, then its days enter the journal and the watermark moves. A stop
anywhere costs at most one batch, whose repetition changes nothing.

What each day's own run would have seen and loaded is worked out exactly: a row
counts for day d if it has landed by then and its event lies after the watermark
before d minus the lookback. As watermarks never fall, a row is loaded by the run
of its own landing day or not at all.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import LOOKBACK, SENTINEL_MICROS, micros_literal
from farebox.operators.dimensions import date_rows, merge_dates, merge_zipcodes, zip_universe, zipcode_rows
from farebox.operators.facts import RIDE_COLUMNS
from farebox.operators.marts import small_side
from farebox.operators.trips import Watermark, advance_watermark, after_cutoff, normalize_trips
from farebox.plans.load import profile_slice, seed_tables, upsert_rides
from farebox.session import now_micros
from farebox.sources.warehouse import Warehouse

JOURNAL = "etl_replay_journal"
JOURNAL_COLUMNS = "load_date date, attempt int, slice_rows bigint, new_rides bigint, watermark_after timestamp"
# Source rows that one batch of days may hold; a single day may exceed it.
BATCH_ROWS = 50_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Day:
    """One landing day with the watermark before and after its run (epoch microseconds)."""

    date: date
    rows: int
    before: int
    after: int

    @property
    def cutoff(self) -> int:
        return Watermark(self.before, LOOKBACK).cutoff_micros


def landing_days(trips: DataFrame) -> list[Day]:
    """All landing days in order; one row per day reaches the driver."""
    highs = normalize_trips(trips).groupBy(F.to_date("ingested_at").alias("day")).agg(F.count("*"), F.max(F.unix_micros("event_ts")))
    days, mark = [], SENTINEL_MICROS
    for day, rows, high in sorted(highs.collect()):
        days.append(Day(day, rows, mark, max(mark, high)))
        mark = days[-1].after
    return days


def journal(wh: Warehouse) -> DataFrame:
    """The finished days. Rows without a date mark the start of an attempt."""
    if not wh.exists(JOURNAL):
        return wh.spark.createDataFrame([], JOURNAL_COLUMNS)
    return wh.spark.table(wh.name(JOURNAL))


def _batches(days: list[Day], limit: int, stop_during: date | None) -> list[list[Day]]:
    batches, held = [], 0
    for day in days:
        # The day of a planned stop has a batch of its own.
        if not batches or held + day.rows > limit or stop_during in (day.date, batches[-1][-1].date):
            batches.append([])
            held = 0
        batches[-1].append(day)
        held += day.rows
    return batches


def _calendar(wh: Warehouse, days: list[Day]) -> DataFrame:
    """For every date from the second cutoff's to the last's: the cutoffs before it and on it."""
    on_date = defaultdict(list)
    for day in days:
        on_date[(EPOCH + timedelta(microseconds=day.cutoff)).date()].append(day.cutoff)
    dates = sorted(on_date)
    rows, earlier = [(dates[0], 0, on_date[dates[0]])], len(on_date[dates[0]])
    for offset in range((dates[-1] - dates[1]).days + 1 if len(dates) > 1 else 0):
        at = dates[1] + timedelta(days=offset)
        rows.append((at, earlier, on_date.get(at, [])))
        earlier += len(rows[-1][2])
    return wh.spark.createDataFrame(rows, "cutoff_date date, earlier int, cutoffs array<bigint>")


def seen_by_runs(wh: Warehouse, trips: DataFrame, days: list[Day], done: int) -> DataFrame:
    """Normalised rows that the runs of ``days[done:]`` see in their slices.

    ``day`` is the place of the row's own landing day, counted from the first of
    those runs (negative if it ran before), ``taken`` whether that day's run loads
    the row, and ``past`` how many of the runs have their cutoff before its event.
    """
    runs = days[done:]
    own = [(day.date, place - done, day.cutoff) for place, day in enumerate(days)]
    own = small_side(wh.spark.createDataFrame(own, "landing_date date, day int, cutoff bigint"))
    rows = normalize_trips(after_cutoff(trips, runs[0].cutoff)).join(own, F.to_date("ingested_at") == F.col("landing_date"))
    # Cutoffs never fall: those on earlier dates than the event are known by its date alone.
    event, calendar = F.unix_micros("event_ts"), _calendar(wh, runs)
    rows = rows.join(small_side(calendar), F.to_date("event_ts") == F.col("cutoff_date"), "left")
    on_first_date = len(calendar.orderBy("cutoff_date").first()["cutoffs"])
    passed = F.coalesce(F.col("earlier") + F.size(F.filter("cutoffs", lambda cutoff: cutoff < event)), F.lit(on_first_date))
    past = F.when(event > runs[-1].cutoff, len(runs)).otherwise(passed)
    return rows.withColumns({"past": past, "taken": event > F.col("cutoff")}).drop("landing_date", "cutoff", "cutoff_date", "earlier", "cutoffs")


def _slice_sizes(rows: DataFrame, runs: int) -> list[int]:
    """Rows in each run's slice: a row is in those from its landing day to the last that it is past."""
    start = F.greatest("day", F.lit(0))
    ends = rows.where(F.col("past") > start).groupBy(start.alias("start"), "past").count()
    edges = [F.struct(F.col(run).alias("run"), (sign * F.col("count")).alias("change")) for run, sign in (("start", 1), ("past", -1))]
    changes = dict(ends.select(F.inline(F.array(*edges))).groupBy("run").agg(F.sum("change")).collect())
    return list(accumulate(changes.get(run, 0) for run in range(runs)))


def _new_rides(rows: DataFrame) -> dict[int, int]:
    """Rides by the run that loads them first."""
    first = rows.where("taken and not raw_fare_missing").groupBy(*RIDE_COLUMNS).agg(F.min("day").alias("day"))
    return dict(first.where("day >= 0").groupBy("day").count().collect())


def _load_batch(wh: Warehouse, trips: DataFrame, days: list[Day], done: int, loaded_at: Column) -> list[tuple[int, int]]:
    """Merge what the runs of ``days[done:]`` load; returns slice rows and new rides of each."""
    rows = wh.stage("replay", seen_by_runs(wh, trips, days, done))
    loaded = rows.where("taken and day >= 0")
    wh.replace("dim_date", merge_dates(wh.table("dim_date"), date_rows(loaded, loaded_at)).drop("action"))
    zips = zipcode_rows(zip_universe(loaded), wh.table("zip_city_reference"), loaded_at)
    wh.replace("dim_zipcode", merge_zipcodes(wh.table("dim_zipcode"), zips).drop("action"))
    upsert_rides(wh, loaded, loaded_at, profile_slice(loaded).touched_dates)
    new = _new_rides(rows)
    return [(size, new.get(run, 0)) for run, size in enumerate(_slice_sizes(rows, len(days) - done))]


def replay_days(wh: Warehouse, trips: DataFrame, *, batch_rows: int = BATCH_ROWS, stop_during: date | None = None) -> None:
    """Replay the nightly load for every landing day that the journal does not hold yet.

    ``stop_during`` ends the replay within that day's run, after its merges and
    before its watermark moves, as a failure there would.
    """
    loaded_at = micros_literal(now_micros())
    wh.create()
    seed_tables(wh, loaded_at)
    before = journal(wh)
    attempt = (before.agg(F.max("attempt")).first()[0] or 0) + 1
    last = before.agg(F.max("load_date")).first()[0]
    _record(wh, [(None, attempt, None, None, None)])
    days = landing_days(trips)
    done = sum(last is not None and day.date <= last for day in days)
    if done:
        _move_watermark(wh, days[done - 1].after, loaded_at)
    for batch in _batches(days[done:], batch_rows, stop_during):
        try:
            counts = _load_batch(wh, trips, days[: done + len(batch)], done, loaded_at)
        finally:
            wh.unstage()
        if batch[0].date == stop_during:
            return
        _record(wh, [(day.date, attempt, *count, EPOCH + timedelta(microseconds=day.after)) for day, count in zip(batch, counts)])
        _move_watermark(wh, batch[-1].after, loaded_at)
        done += len(batch)


def _record(wh: Warehouse, rows: list[tuple]) -> None:
    wh.publish(JOURNAL, journal(wh).unionByName(wh.spark.createDataFrame(rows, JOURNAL_COLUMNS)).coalesce(1))


def _move_watermark(wh: Warehouse, mark: int, loaded_at: Column) -> None:
    wh.replace("etl_watermark", advance_watermark(wh.table("etl_watermark"), micros_literal(mark), loaded_at))
