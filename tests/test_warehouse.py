"""Warehouse jobs end to end: loads, restarts, the daily replay, marts and layout."""

import os
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from farebox import queries, schemas
from farebox.operators.backfill import landing_day_marks, replayed_rows
from farebox.operators.facts import keyed_rides
from farebox.operators.layout import cluster_table
from farebox.operators.marts import agg_monthly, ride_measures
from farebox.operators.quality import check_unique
from farebox.operators.snapshot import clean_snapshot, quarantined_snapshot
from farebox.operators.trips import normalize_trips
from farebox.plans.enrich import run_city_enrichment
from farebox.plans.load import run_incremental_load
from farebox.plans.runs import full_load, given_warehouse, scratch_warehouse
from farebox.schemas import FACT_COLUMNS
from farebox.sources.tables import SourceTables
from farebox.streaming.fact_stream import daily_city_metrics, run_fact_stream, trip_stream
from tests.compare import normalized

UTC = timezone.utc


def fact_rows_of(wh):
    return normalized(wh.table("fact_taxi_rides").select(*FACT_COLUMNS).collect())


def test_full_load_matches_distinct_rides(spark, odd):
    src = SourceTables(spark, odd)
    wh, result = full_load(src)
    expected = keyed_rides(normalize_trips(src.trips()))
    assert result.fact_rows == expected.select("ride_key").distinct().count()
    # Running the same load again changes nothing.
    before = fact_rows_of(wh)
    run_incremental_load(wh, src.trips(), maintain=False)
    assert fact_rows_of(wh) == before


@pytest.mark.parametrize("stop", ["dim_date", "dim_zipcode", "fact_taxi_rides"])
def test_restart_after_a_stop_equals_one_run(spark, odd, stop):
    src = SourceTables(spark, odd)
    once = given_warehouse(src)
    run_incremental_load(once, src.trips(), maintain=False)
    twice = given_warehouse(src)
    run_incremental_load(twice, src.trips(), maintain=False, stop_after=stop)
    mark_before = twice.table("etl_watermark").where("process_name = 'fact_taxi_rides'").agg(F.max("last_event_ts")).first()[0]
    assert mark_before == src.control().where("process_name = 'fact_taxi_rides'").agg(F.max("last_event_ts")).first()[0]
    run_incremental_load(twice, src.trips(), maintain=False)
    assert fact_rows_of(twice) == fact_rows_of(once)
    for table in ("dim_date", "dim_zipcode"):
        cols = [c for c in once.table(table).columns if c != "dw_loaded_at"]
        assert normalized(once.table(table).select(*cols).collect()) == normalized(twice.table(table).select(*cols).collect())


def test_incremental_load_scans_the_source_once(spark, small):
    src = SourceTables(spark, small)
    trips = src.trips()
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    wh = given_warehouse(src)
    run_incremental_load(wh, trips.mapInPandas(counted, trips.schema), maintain=False)
    assert seen.value == trips.count()
    assert wh.table("fact_taxi_rides").count() > 0
    staged = os.path.join(wh.root, "_staged")
    assert not os.path.exists(staged) or os.listdir(staged) == []


def test_failed_write_leaves_table_intact(spark, small):
    wh = scratch_warehouse(spark)
    wh.create()
    wh.replace("zip_city_reference", SourceTables(spark, small).zip_reference())
    before = wh.table("zip_city_reference").count()
    bad = wh.table("zip_city_reference").withColumn("city_name", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        wh.replace("zip_city_reference", bad)
    assert wh.table("zip_city_reference").count() == before


def test_daily_replay_equals_brute_force(spark):
    # Made-up landings: day 1 sets the mark, day 2 brings a row inside and one behind the lookback.
    def at(day, hour=0):
        return datetime(2025, 3, day, hour, tzinfo=UTC)

    rows = [
        (at(1, 10), at(1, 11), 0.0, 10.0, 7001, 7002, at(2, 7)),
        (at(5, 10), at(5, 12), 0.0, 11.0, 7001, 7002, at(6, 7)),
        (at(4, 10), at(4, 11), 0.0, 12.0, 7001, 7002, at(7, 7)),  # 5 12:00 - 2 days = 3 12:00 < 4 11:00: loaded
        (at(2, 10), at(2, 11), 0.0, 13.0, 7001, 7002, at(7, 7)),  # behind: lost
        (at(2, 10), at(2, 11), 0.0, 13.0, 7001, 7002, at(9, 7)),  # later copy is lost too
        (None, None, 0.0, 14.0, 7001, 7002, at(2, 7)),  # first day: the 1900 mark lets it through
        (None, None, 0.0, 15.0, 7001, 7002, at(7, 7)),  # later: lost
    ]
    trips = spark.createDataFrame(rows, schemas.TRIPS)
    got = sorted(r.fare_amount for r in keyed_rides(replayed_rows(trips, landing_day_marks(trips))).collect())

    # Brute force: run the daily loads one by one in Python.
    sentinel = datetime(1900, 1, 1, tzinfo=UTC)
    mark, loaded = sentinel, set()
    for day in sorted({r[6].date() for r in rows}):
        seen = [r for r in rows if r[6].date() <= day]
        for r in seen:
            event = max(r[0] or sentinel, r[1] or sentinel)
            if event > mark - timedelta(days=2):
                loaded.add(r[3])
        mark = max([mark] + [max(r[0] or sentinel, r[1] or sentinel) for r in seen])
    assert [float(x) for x in got] == sorted(loaded)
    assert sorted(loaded) == [10.0, 11.0, 12.0, 14.0]


def test_monthly_measures_round_half_up(spark):
    # Made-up fares whose mean is 2.675 exactly and durations whose mean is -1.5.
    fct = spark.createDataFrame(
        [(2025, 1, "A", "NY", Decimal("2.67"), -1), (2025, 1, "A", "NY", Decimal("2.68"), -2), (2025, 1, None, None, Decimal("1.00"), None)],
        "pickup_year int, pickup_month int, pickup_city string, pickup_state string, fare_amount decimal(12,2), trip_duration_seconds bigint",
    )
    out = {r.pickup_city: r for r in agg_monthly(fct).collect()}
    assert out["A"].avg_fare == Decimal("2.68") and out["A"].avg_trip_seconds == -2.0
    assert out["A"].total_fare == Decimal("5.35") and out["A"].ride_count == 2
    assert out[None].avg_trip_seconds is None
    assert Decimal("2.675").quantize(Decimal("0.01"), ROUND_HALF_UP) == out["A"].avg_fare
    assert len(ride_measures()) == 4


def test_streaming_daily_state_equals_batch_aggregate(spark, small, tmp_path):
    # Land the trips in three files (made-up split by landing month) to get several batches.
    trips = SourceTables(spark, small).trips()
    landing = tmp_path / "landing"
    for lo, hi in [(1, 5), (5, 9), (9, 13)]:
        part = trips.where(F.month("ingested_at").between(lo, hi - 1) & (F.year("ingested_at") == 2025))
        part.write.mode("append").parquet(str(landing))
    trips.where(F.year("ingested_at") != 2025).write.mode("append").parquet(str(landing))
    src = SourceTables(spark, small)
    wh = given_warehouse(src, control=False)
    run_city_enrichment(wh, src.trips(), src.lookup_responses(), maintain=False)
    checkpoint = str(tmp_path / "checkpoint")
    stream = trip_stream(spark, str(landing), max_files_per_trigger=2)
    run_fact_stream(wh, stream, checkpoint, daily=True)
    # Restarting from the checkpoint processes nothing again.
    run_fact_stream(wh, trip_stream(spark, str(landing), max_files_per_trigger=2), checkpoint, daily=True)
    streamed = daily_city_metrics(spark.table(wh.name("agg_rides_daily_by_city_state")))
    batch = queries.agg_daily(spark, small)
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_cluster_keeps_rows(spark, small):
    wh, _ = full_load(SourceTables(spark, small))
    before = fact_rows_of(wh)
    dims = {t: normalized(wh.table(t).collect()) for t in ("dim_date", "dim_zipcode", "dim_city")}
    for table in ("fact_taxi_rides", "dim_date", "dim_zipcode", "dim_city"):
        cluster_table(wh, table)
    assert fact_rows_of(wh) == before
    assert {t: normalized(wh.table(t).collect()) for t in dims} == dims


def test_quality_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k int")
    assert check_unique(df, "m", "k").first().failures == 1


def test_snapshot_cleaning(spark):
    # Made-up snapshot rows for the test.
    snap = spark.createDataFrame(
        [("06011", "café ", "ct"), ("06011", "CAFÉ", "CT"), ("5501", "X", "NY"), ("07001", " ", "NJ"), ("07002", "Troy", None)],
        schemas.ZIP_SNAPSHOT,
    )
    assert sorted(tuple(r) for r in clean_snapshot(snap).collect()) == [("06011", "CAFÉ", "CT"), ("07002", "TROY", None)]
    assert quarantined_snapshot(snap).count() == 2


def test_loss_report_is_full_load_minus_replay(spark, odd):
    src = SourceTables(spark, odd)
    marks = landing_day_marks(src.trips())
    replayed = {r[0] for r in keyed_rides(replayed_rows(src.trips(), marks)).select("ride_key").collect()}
    full = {r[0] for r in keyed_rides(normalize_trips(src.trips())).select("ride_key").collect()}
    lost = [r[0] for r in queries.lookback_loss_report(spark, odd).select("ride_key").collect()]
    assert len(lost) == len(set(lost))
    assert set(lost) == full - replayed
