"""Runs that stop midway, second processes and tables that change together."""

import os
from collections import Counter, defaultdict
from contextlib import ExitStack
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox import queries, schemas
from farebox.operators.dimensions import snapshot_cities
from farebox.operators.facts import current_rides
from farebox.operators.marts import restated_figures
from farebox.operators.reports import peak_rides_under_way
from farebox.operators.trips import normalize_trips
from farebox.plans.load import run_incremental_load
from farebox.plans.runs import bootstrap_dimensions, run_lock, scratch_warehouse
from farebox.streaming.fact_stream import DAILY_STATE, BatchMerger, daily_city_metrics

UTC = timezone.utc


def trip(day, hour, fare=10.0, zips=(7001, 7002), landed=None, minutes=30):
    """A made-up trip in March 2025."""
    start = datetime(2025, 3, day, hour, tzinfo=UTC)
    return (start, start + timedelta(minutes=minutes), 1.0, fare, *zips, landed or start + timedelta(days=1))


def staged(wh):
    folder = os.path.join(wh.root.removeprefix("file://"), "_staged")
    return os.listdir(folder) if os.path.exists(folder) else []


def test_second_process_has_its_own_mark(spark):
    wh = scratch_warehouse(spark)
    first = spark.createDataFrame([trip(10, 8), trip(1, 8)], schemas.TRIPS)
    run_incremental_load(wh, first, process="other", maintain=False)
    late = spark.createDataFrame([trip(10, 9), trip(2, 9)], schemas.TRIPS)
    run_incremental_load(wh, late, process="other", maintain=False)
    hours = sorted((row.pickup_ts.day, row.pickup_ts.hour) for row in wh.table("fact_taxi_rides").collect())
    assert hours == [(1, 8), (10, 8), (10, 9)]


def test_source_without_landing_time(spark):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, spark.createDataFrame([trip(10, 8)], schemas.TRIPS).drop("ingested_at"), maintain=False)
    assert wh.table("fact_taxi_rides").count() == 1


def test_failed_load_leaves_no_staged_rows(spark, monkeypatch):
    wh = scratch_warehouse(spark)
    trips = spark.createDataFrame([trip(10, 8)], schemas.TRIPS)
    run_incremental_load(wh, trips, maintain=False)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("farebox.plans.load.upsert_rides", stop)
    with pytest.raises(RuntimeError):
        run_incremental_load(wh, trips, maintain=False)
    assert staged(wh) == []


def test_stale_lock_is_taken_over(spark):
    wh = scratch_warehouse(spark)
    wh.create()
    with ExitStack() as late:
        late.enter_context(run_lock(wh, "job"))
        with pytest.raises(Exception), run_lock(wh, "job"):
            pass
        with run_lock(wh, "job", stale_after=timedelta(0)):
            # The run that lost the lock must not release it.
            late.close()
            with pytest.raises(Exception), run_lock(wh, "job"):
                pass


def test_bootstrap_changes_both_tables_or_none(spark):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, spark.createDataFrame([trip(10, 8)], schemas.TRIPS), maintain=False)
    before = {table: wh.table(table).collect() for table in ("dim_city", "dim_zipcode")}
    rows = [("07001", "Avenel ", "nj"), ("07001", "Zeta", None), ("99999", "unknown", "xx")]
    snapshot = spark.createDataFrame(rows, schemas.ZIP_SNAPSHOT)
    switch = wh._switch

    def fail(table, folder):
        if table == "dim_zipcode" and "v-" in folder and folder != old:
            raise RuntimeError("stopped")
        switch(table, folder)

    old = wh.location("dim_zipcode")
    wh._switch = fail
    with pytest.raises(RuntimeError):
        bootstrap_dimensions(wh, snapshot)
    assert {table: wh.table(table).collect() for table in before} == before
    wh._switch = switch
    bootstrap_dimensions(wh, snapshot, fill_reference=True)
    assert {(row.zipcode, row.city_name) for row in wh.table("zip_city_reference").collect()} == {("07001", "ZETA"), ("99999", "UNKNOWN")}
    keys = [row.city_key for row in snapshot_cities(snapshot, F.current_timestamp()).collect()]
    assert len(keys) == len(set(keys)) == 4


def test_daily_figures_survive_a_stop_after_the_ride_write(spark, monkeypatch):
    wh = scratch_warehouse(spark)
    wh.create()
    merger = BatchMerger(wh, daily=True)
    merger(spark.createDataFrame([trip(10, 8, 5.0), trip(11, 8, 7.0)], schemas.TRIPS), 0)
    batch = spark.createDataFrame([trip(10, 9, 6.0), trip(10, 8, 5.0), (None, *trip(12, 1, 4.0)[1:])], schemas.TRIPS)
    with monkeypatch.context() as patch:
        patch.setattr(BatchMerger, "refresh_daily", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            merger(batch, 1)
    merger(batch, 1)
    rows = daily_city_metrics(spark.table(wh.name(DAILY_STATE))).collect()
    figures = {row.pickup_date and row.pickup_date.day: (row.ride_count, float(row.total_fare)) for row in rows}
    assert figures == {10: (2, 11.0), 11: (1, 7.0), None: (1, 4.0)} and len(rows) == 3
    assert staged(wh) == []


def fact_folders(wh):
    """The folder of each ride date's files."""
    paths = (path.rpartition("/")[0] for path in wh.table("fact_taxi_rides").inputFiles())
    return {path.rpartition("=")[2]: path for path in paths}


def test_ride_without_pickup_time_rewrites_only_its_own_date(spark):
    wh = scratch_warehouse(spark)
    first, second = trip(10, 8), trip(11, 8)
    run_incremental_load(wh, spark.createDataFrame([(None, *first[1:]), (None, *second[1:])], schemas.TRIPS), maintain=False)
    before = fact_folders(wh)
    again = spark.createDataFrame([(None, *second[1:]), (None, *trip(11, 9)[1:])], schemas.TRIPS)
    run_incremental_load(wh, again, maintain=False)
    after = fact_folders(wh)
    assert set(before) == set(after) == {"20250310", "20250311"}
    assert before["20250310"] == after["20250310"] and before["20250311"] != after["20250311"]
    assert wh.table("fact_taxi_rides").count() == 3


def test_stop_while_rides_are_published_leaves_the_old_rides(spark, monkeypatch):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, spark.createDataFrame([trip(10, 8), trip(11, 8)], schemas.TRIPS), maintain=False)
    before = sorted(wh.table("fact_taxi_rides").collect())
    more = spark.createDataFrame([trip(10, 9), trip(11, 9), trip(12, 9)], schemas.TRIPS)
    with monkeypatch.context() as patch:
        patch.setattr(wh.fact, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            run_incremental_load(wh, more, maintain=False)
    assert sorted(wh.table("fact_taxi_rides").collect()) == before
    run_incremental_load(wh, more, maintain=False)
    assert wh.table("fact_taxi_rides").count() == 5


def test_busy_date_is_split_over_files(spark):
    wh = scratch_warehouse(spark)
    start = datetime(2025, 3, 10, tzinfo=UTC)
    busy = [(start + timedelta(seconds=k), start + timedelta(seconds=k + 60), 1.0, 5.0, 7001, 7002, start) for k in range(20_000)]
    trips = spark.createDataFrame([*busy, trip(12, 8)], schemas.TRIPS)
    sizes = {"advisoryPartitionSizeInBytes": "64k", "coalescePartitions.minPartitionSize": "16k"}
    for name, size in sizes.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", size)
    try:
        run_incremental_load(wh, trips, maintain=False)
    finally:
        for name in sizes:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    files = Counter(path.rpartition("/")[0].rpartition("=")[2] for path in wh.table("fact_taxi_rides").inputFiles())
    assert files["20250310"] > 1 and files["20250312"] == 1
    assert wh.table("fact_taxi_rides").select("ride_key").distinct().count() == 20_001


def test_restated_figures_name_each_change(spark):
    day = datetime(2025, 3, 10).date()
    columns = "pickup_date date, pickup_city string, pickup_state string, ride_count bigint, total_fare decimal(22,2)"
    before = [(day, "A", "NY", 2, 9), (day, None, None, 3, 8), (None, "B", "NY", 1, 1), (day, "C", None, 1, None)]
    after = [(day, "A", "NY", 2, 9), (day, None, None, 1, 2), (None, "D", "NY", 4, 7), (day, "C", None, 1, 5)]
    tables = [spark.createDataFrame([(*row[:4], row[4] and Decimal(row[4])) for row in rows], columns) for rows in (before, after)]
    found = {tuple(row)[:4]: tuple(row)[4:] for row in restated_figures(*tables).collect()}
    assert found == {
        (day, None, None, "changed"): (3, 1, 8, 2),
        (None, "B", "NY", "removed"): (1, None, 1, None),
        (None, "D", "NY", "added"): (None, 4, None, 7),
        (day, "C", None, "changed"): (1, 1, None, 5),
    }


def test_latest_fare_counts(spark):
    landed = [datetime(2025, 4, k, tzinfo=UTC) for k in range(1, 5)]
    rows = [trip(10, 8, 5.0, landed=landed[0]), trip(10, 8, 6.004, landed=landed[1]), trip(10, 8, 5.5, landed=landed[1]), trip(10, 8, None, landed=landed[2])]
    rows += [trip(11, 8, 5.0, (None, 7002)), trip(11, 8, 6.0, (None, 7002)), trip(11, 8, 6.0, (None, 7002), landed[3])]
    found = current_rides(normalize_trips(spark.createDataFrame(rows, schemas.TRIPS))).collect()
    assert sorted((row.pickup_ts.day, float(row.fare_amount), row.fare_versions) for row in found) == [(10, 6.0, 3), (11, 5.0, 1), (11, 6.0, 1)]
    assert len({row.ride_key for row in found}) == 3


def test_peak_matches_counting_every_start(spark):
    rows = [(trip(d, h, minutes=m)[0], trip(d, h, minutes=m)[1], city) for d, h, m, city in [
        (1, 8, 60, "A"), (1, 8, 30, "A"), (1, 9, 15, "A"), (1, 23, 120, "A"), (1, 23, 60, "B"), (2, 0, 10, "A"), (3, 5, 1440, None), (3, 5, 1441, None), (3, 5, 0, None), (1, 9, 15, "A"),
    ]]
    table = spark.createDataFrame([(*row, None) for row in rows], "pickup_ts timestamp, dropoff_ts timestamp, pickup_city string, pickup_state string")
    parts = defaultdict(list)
    for start, end, city in rows:
        if timedelta(0) < end - start <= timedelta(hours=24):
            day = start.replace(hour=0)
            while day < end:
                parts[day.date(), city].append((max(start, day), min(end, day + timedelta(days=1))))
                day += timedelta(days=1)
    expected = set()
    for key, own in parts.items():
        at = Counter({start: sum(a <= start < b for a, b in own) for start, _ in own})
        peak = max(at.values())
        expected.add((*key, len(own), peak, min(start for start, n in at.items() if n == peak).replace(tzinfo=None)))
    found = peak_rides_under_way(table).selectExpr("ride_date", "pickup_city", "rides", "peak_rides", "cast(peak_at AS timestamp_ntz)").collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_unicode_white_space_is_stripped(spark, small):
    # What the service's clients strip, with the characters that only look like white space left in place.
    rows = queries.lookup_parse_unicode(spark, small).collect()
    assert rows and all(row.city_name == row.city_name.strip() and row.state_code == row.state_code.strip() for row in rows)
