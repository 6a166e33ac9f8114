"""The nightly ride load.

Steps, in this order: seed the UNKNOWN city and the watermark row; read the
watermark W; take the slice of source rows with event time after W minus the
lookback; insert the slice's new dates into dim_date; upsert the slice's ZIPs
into dim_zipcode; upsert the slice's rides into the ride fact; only then move
the watermark; cluster and analyse the tables; report.

The watermark is read once on the driver and applied as a literal filter
that reaches the Parquet scan. The slice is written once to the warehouse's
shared folder (removed when the load has published everything), so the
source is scanned once; every later step reads the same slice, and the
new high-water mark is taken from the slice itself (every row outside the
slice lies at or before the cutoff, so the slice's maximum is the source's
maximum whenever the slice is not empty). The ride upsert reads and rewrites
only the fact partitions (ride dates) the slice touches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import LOOKBACK, PROCESS_NAME, SENTINEL_MICROS, date_key, micros_literal
from farebox.operators.dimensions import date_rows, merge_dates, merge_zipcodes, seed_unknown_city, zip_universe, zipcode_rows
from farebox.operators.facts import SPREAD, fact_rows, merge_rides, spread
from farebox.operators.layout import Z_ORDER, fact_layout, maintain_tables, placed_slice, recorded_stats, tasks_for, zip_order
from farebox.operators.reports import one_row, row_count
from farebox.operators.trips import (
    Watermark,
    advance_watermark,
    incremental_slice,
    read_watermark,
    seed_watermark,
    source_high_water,
)
from farebox.session import joins_in_place, now_micros
from farebox.sources.warehouse import FACT, FACT_PARTITION, Warehouse, ride_date_key


# Property of the control table: "true" if clock faults must not move the watermark.
PLAUSIBLE_ONLY = "plausible_events_only"


@dataclass(frozen=True)
class SliceProfile:
    """What the driver needs to know about a slice: its high-water mark and
    the fact partitions (ride date keys) its rides touch."""

    high_water_micros: int | None
    touched_dates: list[int | None]


def profile_slice(slice_rows: DataFrame, checked: bool = False) -> SliceProfile:
    """One aggregation over the slice, grouped by ride date key.

    With ``checked``, events later than their landing do not count as high water.
    The result has one row per ride date (a bounded, small set), so it is
    collected to the driver.
    """
    counts = F.col("event_ts") <= F.col("ingested_at") if checked else F.lit(True)
    rows = (
        slice_rows.groupBy(ride_date_key(date_key(F.col("pickup_ts")), date_key(F.col("dropoff_ts"))).alias(FACT_PARTITION))
        .agg(
            F.max(F.when(counts, F.unix_micros("event_ts"))).alias("high"),
            F.max((~F.col("raw_fare_missing")).cast("int")).alias("has_ride"),
        )
        .collect()
    )
    highs = [r["high"] for r in rows if r["high"] is not None]
    touched = sorted((r[FACT_PARTITION] for r in rows if r["has_ride"] == 1), key=lambda k: (k is not None, k))
    return SliceProfile(max(highs) if highs else None, touched)


@dataclass
class LoadResult:
    """Report of one load: the watermark before and after, and table sizes."""

    watermark_before: Watermark
    watermark_after_micros: int
    fact_rows: int
    date_rows: int
    zip_rows: int
    city_rows: int


def run_incremental_load(
    wh: Warehouse,
    trips: DataFrame,
    reference: DataFrame | None = None,
    *,
    lookback: timedelta = LOOKBACK,
    process: str = PROCESS_NAME,
    load_micros: int | None = None,
    maintain: bool = True,
    stop_after: str | None = None,
) -> LoadResult:
    """Run the ride load against a persisted warehouse.

    ``trips`` is the raw source; ``reference`` the ZIP-to-city mapping to use
    (by default the warehouse's own zip_city_reference). Each table is
    published atomically and the watermark moves last, so a run that stops
    anywhere can simply be run again. ``stop_after`` ('dim_date',
    'dim_zipcode' or 'fact_taxi_rides') ends the run after that write, as a
    failure there would. The staged slice is removed however the run ends.
    """
    load_micros = now_micros() if load_micros is None else load_micros
    try:
        with wh.at(load_micros):
            return _load(wh, trips, reference, lookback, process, micros_literal(load_micros), maintain, stop_after)
    finally:
        wh.unstage()


def _load(
    wh: Warehouse,
    trips: DataFrame,
    reference: DataFrame | None,
    lookback: timedelta,
    process: str,
    loaded_at: Column,
    maintain: bool,
    stop_after: str | None,
) -> LoadResult:
    wh.create()
    seed_tables(wh, loaded_at, process)
    if reference is None:
        reference = wh.table("zip_city_reference")

    mark = read_watermark(wh.table("etl_watermark"), lookback, process)
    checked = wh.property("etl_watermark", PLAUSIBLE_ONLY) == "true"
    slice_rows = incremental_slice(trips, mark)
    if mark.cutoff_micros >= SENTINEL_MICROS:
        # A watermark slice is written once and read by every later step, so
        # the source is scanned once per load. The first load takes every
        # row; it reads the source directly rather than copying all of it.
        slice_rows = wh.stage("slice", slice_rows)
    profile = profile_slice(slice_rows, checked)

    wh.replace("dim_date", merge_dates(wh.table("dim_date"), date_rows(slice_rows, loaded_at)).drop("action"))
    if stop_after == "dim_date":
        return _report(wh, mark, process)
    new_zips = zipcode_rows(zip_universe(slice_rows), reference, loaded_at)
    wh.replace("dim_zipcode", merge_zipcodes(wh.table("dim_zipcode"), new_zips).drop("action"))
    if stop_after == "dim_zipcode":
        return _report(wh, mark, process)
    upsert_rides(wh, slice_rows, loaded_at, profile.touched_dates)
    if stop_after == "fact_taxi_rides":
        return _report(wh, mark, process)

    if profile.high_water_micros is not None:
        high = micros_literal(profile.high_water_micros)
    elif checked:
        high = micros_literal(mark.mark_micros)
    else:
        high = micros_literal(source_high_water(trips).select(F.unix_micros("max_event_ts")).first()[0])
    wh.replace("etl_watermark", advance_watermark(wh.table("etl_watermark"), high, loaded_at, process))
    if maintain:
        maintain_tables(wh, ["dim_date", "dim_zipcode", "fact_taxi_rides", "dim_city"])
    return _report(wh, mark, process)


def upsert_rides(wh: Warehouse, slice_rows: DataFrame, loaded_at: Column, touched: list[int | None]) -> None:
    """Merge a slice's rides into the ride fact, rewriting only the touched partitions.

    A ride key hashes both times, so a matching ride always lies in the
    partition of its own ride date: only the partitions of the slice's ride
    dates are read, merged and replaced.
    """
    if not touched:
        return
    dates = set(touched)
    stored = sum(part.rows for part in wh.fact.current() if part.date_key in dates)
    rows = slice_rows.count() + stored
    existing = wh.fact.dates(touched)
    if stored:
        tasks = tasks_for(wh.spark, rows)
        rides = fact_rows(spread(slice_rows, tasks), loaded_at, (SPREAD,))
        merged = merge_rides(spread(existing.drop(FACT_PARTITION), tasks), rides)
        with joins_in_place(wh.spark):
            wh.fact.replace(fact_layout(merged.drop("action", SPREAD), rows), touched)
        return
    # The merge has nothing to match, so the slice is shuffled once, before its rides have keys.
    place = (FACT_PARTITION, Z_ORDER)
    rides = fact_rows(placed_slice(slice_rows, rows), loaded_at, place)
    merged = merge_rides(existing.where("false").withColumn(Z_ORDER, zip_order()), rides)
    wh.fact.replace(merged.sortWithinPartitions(*place), touched)


def seed_tables(wh: Warehouse, loaded_at: Column, process: str = PROCESS_NAME) -> None:
    """Seed the UNKNOWN city and the process's watermark row where absent."""
    dim_city = wh.table("dim_city")
    if dim_city.where(F.col("city_key") == 0).isEmpty():
        wh.replace("dim_city", seed_unknown_city(dim_city, loaded_at).drop("action"))
    control = wh.table("etl_watermark")
    if control.where(F.col("process_name") == process).isEmpty():
        wh.replace("etl_watermark", seed_watermark(control, loaded_at, process))


def _report(wh: Warehouse, mark: Watermark, process: str) -> LoadResult:
    summary = load_summary(wh, process).select("*", F.unix_micros("watermark_ts").alias("mark")).first()
    after = summary["mark"]
    return LoadResult(
        mark,
        SENTINEL_MICROS if after is None else after,
        summary["fact_rows"],
        summary["date_rows"],
        summary["zip_rows"],
        summary["city_rows"],
    )


def load_summary(wh: Warehouse, process: str = PROCESS_NAME) -> DataFrame:
    """One row: fact, date, ZIP and city row counts and the process's watermark.

    The fact's rows come from the catalog, where every write records them.
    """
    return one_row(
        fact_rows=recorded_stats(wh, [FACT]).select("row_count"),
        date_rows=row_count(wh.table("dim_date")),
        zip_rows=row_count(wh.table("dim_zipcode")),
        city_rows=row_count(wh.table("dim_city")),
        watermark_ts=wh.table("etl_watermark").where(F.col("process_name") == process).agg(F.max("last_event_ts")),
    )
