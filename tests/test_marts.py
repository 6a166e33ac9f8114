"""The daily and monthly aggregates against a brute-force computation over the stored ride mart."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from farebox import schemas
from farebox.operators.marts import fct_rides
from farebox.plans.load import run_incremental_load
from farebox.plans.marts import build_marts, refresh_marts
from farebox.plans.runs import enriched, scratch_warehouse
from farebox.sources.tables import SourceTables

SIX = Decimal("0.000001")
TWO = Decimal("0.01")
ONE = Decimal("1")


@pytest.fixture(scope="module")
def marts(spark, odd):
    wh, _ = enriched(SourceTables(spark, odd))
    return wh, build_marts(wh)


def brute_force(rows, group):
    """Group mart rows in Python and compute the four measures exactly."""
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[c] for c in group)].append(r)
    out = {}
    for key, members in groups.items():
        fares = [r["fare_amount"] for r in members if r["fare_amount"] is not None]
        secs = [r["trip_duration_seconds"] for r in members if r["trip_duration_seconds"] is not None]
        total = sum(fares, Decimal(0)) if fares else None
        avg_fare = None
        if fares:
            avg_fare = (total / len(fares)).quantize(SIX, ROUND_HALF_UP).quantize(TWO, ROUND_HALF_UP)
        avg_secs = None
        if secs:
            avg_secs = float((Decimal(sum(secs)) / len(secs)).quantize(ONE, ROUND_HALF_UP))
        out[key] = (len(members), total, avg_fare, avg_secs)
    return out


def spark_groups(df, group):
    return {
        tuple(r[c] for c in group): (r["ride_count"], r["total_fare"], r["avg_fare"], r["avg_trip_seconds"])
        for r in df.collect()
    }


def test_monthly_equals_brute_force(marts):
    _, m = marts
    group = ["pickup_year", "pickup_month", "pickup_city", "pickup_state"]
    assert spark_groups(m.monthly, group) == brute_force(m.fct_rides.collect(), group)


def test_daily_equals_brute_force(marts):
    _, m = marts
    group = ["pickup_date", "pickup_city", "pickup_state"]
    assert spark_groups(m.daily, group) == brute_force(m.fct_rides.collect(), group)


def test_mart_keeps_every_ride(marts):
    wh, m = marts
    fact_keys = {r[0] for r in wh.table("fact_taxi_rides").select("ride_key").collect()}
    mart_keys = [r[0] for r in m.fct_rides.select("ride_key").collect()]
    assert len(mart_keys) == len(set(mart_keys)) == len(fact_keys)
    assert set(mart_keys) == fact_keys


def made_up_trips(spark, days, hour, pickup=True):
    """Trips in March 2025 between ZIPs of known and unknown cities."""
    rows = []
    for day in days:
        start = datetime(2025, 3, day, hour, tzinfo=timezone.utc)
        rows += [(start if pickup else None, start + timedelta(minutes=9 + i), 1.0, 5.0 + i, 7000 + i, 7001, start) for i in range(4)]
    return spark.createDataFrame(rows, schemas.TRIPS)


def mart_rows(wh):
    names = ("fct_rides", "agg_rides_daily_by_city", "agg_rides_monthly_by_city")
    return [sorted(map(repr, wh.spark.table(wh.name(name)).collect())) for name in names]


def test_refreshed_marts_equal_new_ones(spark):
    wh = scratch_warehouse(spark)
    wh.create()
    cities = [("07001", "A", "NJ"), ("07002", "B", "NJ"), ("07003", "B", "NY")]
    reference = spark.createDataFrame(cities, "zipcode string, city_name string, state_code string")
    wh.replace("zip_city_reference", reference.selectExpr("*", "'made up' as source", "current_timestamp() as updated_at"))
    load = partial(run_incremental_load, wh, lookback=timedelta(days=50_000), maintain=False)
    first = made_up_trips(spark, (10, 11, 12), 8).unionByName(made_up_trips(spark, (10, 12), 7, pickup=False))
    load(first)
    build_marts(wh, run_tests=False)
    # Of the rides loaded next, those of the 10th and one without pickup time are known.
    load(made_up_trips(spark, (10,), 8).unionByName(made_up_trips(spark, (11, 13), 9)).unionByName(made_up_trips(spark, (12, 14), 7, pickup=False)))
    before = {part.date_key: part.version for part in wh.dated("fct_rides", None, None).current()}
    report = refresh_marts(wh).collect()
    after = {part.date_key: part.version for part in wh.dated("fct_rides", None, None).current()}
    assert {key for key in after if after[key] != before.get(key)} == {20250311, 20250313, None}
    assert sum(row.new_rides for row in report) == 12
    assert {(row.pickup_date and row.pickup_date.day, row.new_rides > 0) for row in report} == {(11, True), (13, True), (None, True)}
    refreshed = mart_rows(wh)
    assert refresh_marts(wh).isEmpty()
    assert mart_rows(wh) == refreshed
    daily = wh.spark.table(wh.name("agg_rides_daily_by_city")).select(*list(report[0].asDict())[:-1], "pickup_date")
    assert {tuple(row)[:-1] for row in report} <= {tuple(row)[:-1] for row in daily.collect()}
    build_marts(wh, run_tests=False)
    assert mart_rows(wh) == refreshed


def test_a_stopped_refresh_is_made_good(spark, monkeypatch):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, made_up_trips(spark, (10, 11), 8), maintain=False)
    build_marts(wh, run_tests=False)
    run_incremental_load(wh, made_up_trips(spark, (11,), 9), maintain=False)
    with monkeypatch.context() as patch:
        patch.setattr("farebox.plans.marts._publish_months", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh_marts(wh)
    refresh_marts(wh)
    for name in ("agg_rides_daily_by_city", "agg_rides_monthly_by_city"):
        assert wh.spark.table(wh.name(name)).selectExpr("sum(ride_count)").first()[0] == 12


def test_cities_of_both_ends(spark):
    """Every ride shows the city of its ZIPs by a plain lookup through both dimensions."""
    zips = [(1, "07001", 10), (2, "07002", 11), (3, "07003", None), (4, "07004", 99)]
    cities = [(10, "A", "NJ"), (11, "B", None)]
    rides = [(str(p * 10 + d), p, d) for p in (1, 2, 3, 4, 42) for d in (1, 2, 3, 4, 42)]
    found = fct_rides(
        spark.createDataFrame(rides, "ride_key string, pickup_zipcode_key bigint, dropoff_zipcode_key bigint").selectExpr(
            "*", "20250310 as pickup_date_key", "null::timestamp as pickup_ts", "null::timestamp as dropoff_ts", "1.00 as fare_amount"
        ),
        spark.createDataFrame(zips, "zipcode_key bigint, zipcode string, city_key bigint"),
        spark.createDataFrame(cities, "city_key bigint, city_name string, state_code string"),
        spark.createDataFrame([], schemas.DIM_DATE),
    )
    place = {key: (code, *next(((name, state) for city_key, name, state in cities if city_key == city), (None, None))) for key, code, city in zips}
    columns = [f"{end}_{part}" for end in ("pickup", "dropoff") for part in ("zipcode", "city", "state")]
    nowhere = (None, None, None)
    assert {row[0]: tuple(row)[1:] for row in found.select("ride_key", *columns).collect()} == {
        key: (*place.get(p, nowhere), *place.get(d, nowhere)) for key, p, d in rides
    }
