"""Reports and merges on made-up rows, against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox import schemas
from farebox.operators.dimensions import merge_cities, merge_zipcodes, zipcode_rows
from farebox.operators.enrichment import merge_reference
from farebox.operators.fares import audit_fares
from farebox.operators.marts import city_flows, monthly_report
from farebox.operators.reports import enrich_summary, table_counts, unresolved_zip_rides
from farebox.plans.enrich import run_city_enrichment
from farebox.plans.load import run_incremental_load
from farebox.plans.repair import recover_lost_rides
from farebox.plans.replay import replay_days
from farebox.plans.runs import daily_job, scratch_warehouse

UTC = timezone.utc
MART = (
    "pickup_year int, pickup_month int, pickup_city string, pickup_state string, dropoff_city string, dropoff_state string,"
    " fare_amount decimal(12,2), trip_duration_seconds bigint"
)


@pytest.fixture(scope="module")
def mart():
    draw = random.Random(2)
    months = [(2024, 12), (2025, 1), (2025, 3), (None, None)]
    places = [("A", "NY"), ("A", "NJ"), ("B", None), (None, None)]
    return [
        (*draw.choice(months), *draw.choice(places), *draw.choice(places), Decimal(draw.randrange(-4, 9)) / 4, draw.choice([None, *range(20)]))
        for _ in range(600)
    ]


def test_monthly_report(spark, mart):
    groups = defaultdict(list)
    for row in mart:
        groups[row[:4]].append(row)

    def reaching(values, percent):
        values = sorted(values)
        return next((value for i, value in enumerate(values) if 100 * (i + 1) >= percent * len(values)), None)

    def previous(year, month, *place):
        if year is None:
            return None
        before = (year, month - 1) if month > 1 else (year - 1, 12)
        return len(groups.get((*before, *place), []))

    expected = {
        key: (
            len(rows), reaching([row[6] for row in rows], 50), reaching([row[7] for row in rows if row[7] is not None], 95),
            previous(*key), 1 + sum(len(other) > len(rows) for name, other in groups.items() if name[:2] == key[:2]),
        )
        for key, rows in groups.items()
    }
    found = monthly_report(spark.createDataFrame(mart, MART)).collect()
    assert {tuple(row)[:4]: tuple(row)[4:] for row in found} == expected and len(found) == len(expected)


def test_flows_and_their_returns(spark, mart):
    rides, fares = Counter(row[:6] for row in mart), defaultdict(Decimal)
    for row in mart:
        fares[row[:6]] += row[6]
    found = city_flows(spark.createDataFrame(mart, MART)).collect()
    assert {tuple(row)[:6]: tuple(row)[6:] for row in found} == {
        key: (count, fares[key], rides[(*key[:2], *key[4:], *key[2:4])]) for key, count in rides.items()
    }


def test_rides_of_zips_without_a_city(spark):
    zips = spark.createDataFrame([("1", 1, 0), ("2", 2, 0), ("3", 3, 9), ("4", 4, 0)], "zipcode string, zipcode_key bigint, city_key bigint")
    fact = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (3, 2), (None, 1), (42, 42)], "pickup_zipcode_key bigint, dropoff_zipcode_key bigint")
    assert sorted(map(tuple, unresolved_zip_rides(zips, fact).collect())) == [("1", 3, 2), ("2", 0, 2), ("4", 0, 0)]


def stamped(spark, rows, schema, day):
    return spark.createDataFrame([(*row, datetime(2025, 1, day, tzinfo=UTC)) for row in rows], schema)


def changed(frame, *columns):
    """Rows with their outcome and whether they carry the newer time (the 2nd)."""
    stamp = frame.columns[-2]
    return sorted(tuple(row) for row in frame.select(*columns, "action", (F.dayofmonth(stamp) == 2)).collect())


def test_upserts_of_cities_zips_and_the_reference(spark):
    """Only rows that differ are written anew; a comparison with null changes nothing."""
    target = stamped(spark, [(1, "A", "NY"), (2, "B", "NJ"), (3, "C", None)], schemas.DIM_CITY, 1)
    source = stamped(spark, [(1, "A", "NY"), (2, "B", "PA"), (4, "D", "")], schemas.DIM_CITY, 2)
    assert changed(merge_cities(target, source), "city_key") == [
        (1, "unchanged", False), (2, "updated", True), (3, "unchanged", False), (4, "inserted", True),
    ]
    target = stamped(spark, [(1, "07001", 0), (2, "07002", 5), (3, "07003", None)], schemas.DIM_ZIPCODE, 1)
    source = stamped(spark, [(1, "07001", 8), (2, "07002", 5), (3, "07003", 8), (4, "07004", 0)], schemas.DIM_ZIPCODE, 2)
    assert [row[1:] for row in changed(merge_zipcodes(target, source), "zipcode", "city_key")] == [
        (8, "updated", True), (5, "unchanged", False), (None, "unchanged", False), (0, "inserted", True),
    ]
    target = stamped(spark, [("1", "UNKNOWN", "", "x"), ("2", "B", "NJ", "x")], schemas.ZIP_CITY_REFERENCE, 1)
    source = stamped(spark, [("1", "UNKNOWN", "", "y"), ("3", "C", "NY", "y")], schemas.ZIP_CITY_REFERENCE, 2)
    assert changed(merge_reference(target, source), "zipcode", "city_name", "source") == [
        ("1", "UNKNOWN", "y", "updated", True), ("2", "B", "x", "unchanged", False), ("3", "C", "y", "inserted", True),
    ]


def test_summaries_count_rows(spark):
    reference, cities = spark.range(4), spark.range(3)
    zips = spark.createDataFrame([(0,), (0,), (7,), (None,)], "city_key bigint")
    assert tuple(enrich_summary(reference, cities, zips).first()) == (4, 3, 4, 2)
    assert sorted(map(tuple, table_counts({"a": reference, "b": cities, "c": zips.limit(0)}).collect())) == [("a", 4), ("b", 3), ("c", 0)]


def trip(day, hour, fare=10.0, zips=(7001, 7002), landed=None, minutes=30, miles=1.0):
    start = datetime(2025, 3, day, hour, tzinfo=UTC)
    return (start, start + timedelta(minutes=minutes), miles, fare, *zips, landed or start + timedelta(hours=9))


class Source:
    """Made-up trips and lookup answers in place of a folder."""

    def __init__(self, spark):
        self.spark = spark

    def trips(self):
        return self.spark.createDataFrame([trip(10, 8), trip(10, 9, zips=(7003, None)), trip(11, 8, zips=(7004, 7005))], schemas.TRIPS)

    def lookup_responses(self):
        def place(name, state="NJ"):
            return f'{{"places": [{{"place name": "{name}", "state abbreviation": "{state}"}}]}}'

        moment = datetime(2025, 3, 12, tzinfo=UTC)
        rows = [(1, "07001", 200, place("New"), moment), (2, "07003", 200, place("Old"), moment), (3, "07003", 200, place(" ridge "), moment + timedelta(days=1)), (4, "07004", 404, "{}", moment)]
        return self.spark.createDataFrame(rows, schemas.LOOKUP_RESPONSES)


def test_enrichment_gives_every_zip_its_city(spark):
    source, wh = Source(spark), scratch_warehouse(spark)
    wh.create()
    known = [("07001", "Avenel", "NJ", "x"), ("07002", " unknown ", "", "x"), ("99999", "Far", "NY", "x")]
    wh.replace("zip_city_reference", stamped(spark, known, schemas.ZIP_CITY_REFERENCE, 1))
    result = run_city_enrichment(wh, source.trips(), source.lookup_responses())
    cities = {row.city_key: row.city_name for row in wh.table("dim_city").collect()}
    found = {row.zipcode: cities[row.city_key] for row in wh.table("dim_zipcode").collect()}
    assert found == {"07001": "AVENEL", "07002": "UNKNOWN", "07003": "RIDGE", "07004": "UNKNOWN", "07005": "UNKNOWN"}
    assert (result.reference_rows, result.zipcode_rows, result.unknown_zip_city_keys) == (6, 5, 3)
    assert zipcode_rows(spark.createDataFrame([("07003",)], "zipcode string"), wh.table("zip_city_reference"), F.current_timestamp()).first().city_key in cities


def test_a_failed_load_stops_the_daily_job(spark, monkeypatch):
    source, wh = Source(spark), scratch_warehouse(spark)
    wh.create()
    with monkeypatch.context() as patch:
        patch.setattr("farebox.plans.load.upsert_rides", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            daily_job(wh, source)
    assert wh.table("zip_city_reference").isEmpty()
    daily_job(wh, source)
    assert wh.table("zip_city_reference").count() == 5 and wh.table("fact_taxi_rides").count() == 3


def test_repair_after_a_clock_fault(spark):
    fault = (*trip(3, 8)[:1], datetime(2035, 1, 1, tzinfo=UTC), *trip(3, 8)[2:])
    lost = [trip(5, 8), trip(5, 9), (None, *trip(6, 8)[1:]), (None, None, 1.0, 3.0, 1, 2, datetime(2025, 3, 7, tzinfo=UTC))]
    trips = spark.createDataFrame([trip(2, 8), fault, *lost], schemas.TRIPS)
    wh, full = scratch_warehouse(spark), scratch_warehouse(spark)
    wh.create()
    replay_days(wh, trips)
    report = {row.pickup_date_key: tuple(row)[1:5] for row in recover_lost_rides(wh, trips).collect()}
    assert report == {20250305: (0, 2, 0, 20), None: (0, 2, 0, 13)}
    run_incremental_load(full, trips, maintain=False)
    columns = schemas.FACT_COLUMNS
    rides = [sorted(map(repr, one.table("fact_taxi_rides").select(*columns).collect())) for one in (wh, full)]
    assert rides[0] == rides[1]
    assert recover_lost_rides(wh, trips).isEmpty()

    def mark():
        return wh.table("etl_watermark").select(F.date_format("last_event_ts", "yyyy-MM-dd HH:mm")).first()[0]

    assert mark() == "2025-03-06 08:30"
    # The fault is in the next slice too, and no longer moves the watermark.
    run_incremental_load(wh, trips.union(spark.createDataFrame([trip(7, 8)], schemas.TRIPS)), maintain=False)
    assert mark() == "2025-03-07 08:30" and wh.table("fact_taxi_rides").count() == 7


def test_expected_fares_ignore_absurd_ones(spark):
    draw = random.Random(9)
    moment = datetime(2025, 3, 15, tzinfo=UTC)

    def fares(day, spoil):
        rows = []
        for _ in range(400):
            miles, minutes = draw.uniform(0.5, 15), draw.randrange(3, 60)
            fare = draw.choice([0.0, -20.0, 250_000.0]) if spoil and draw.random() < 0.2 else round(3 + 2.5 * miles + 0.4 * minutes, 2)
            rows.append(trip(day, draw.randrange(9), fare, minutes=minutes, miles=miles))
        return rows

    past, newer = fares(3, True), fares(20, False)
    odd = [trip(21, 1, None), (*trip(21, 2)[:2], None, *trip(21, 2)[3:]), trip(21, 3, minutes=0), trip(21, 4, minutes=1441)]
    found = audit_fares(spark.createDataFrame([*past, *newer, *odd], schemas.TRIPS), int(moment.timestamp()) * 1_000_000).collect()
    assert len(found) == 400 and max(abs(row.fare_gap) for row in found) < 0.05
    alone = audit_fares(spark.createDataFrame(newer, schemas.TRIPS), int(moment.timestamp()) * 1_000_000)
    assert alone.where("expected_fare is null and fare_gap is null").count() == 400
