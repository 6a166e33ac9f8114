"""Normalisation, keys, the slice filter and lookup parsing on hand-made rows."""

import hashlib
from datetime import datetime, timezone

from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions import city_key, lookup_fields
from farebox.operators.dimensions import city_source, latest_by, map_zips
from farebox.operators.enrichment import missing_zips
from farebox.operators.facts import fact_rows, keyed_rides
from farebox.operators.trips import Watermark, after_cutoff, incremental_slice, normalize_trips
from farebox.functions.keys import SENTINEL_MICROS, micros_literal

UTC = timezone.utc


def trips(spark, data):
    return spark.createDataFrame(data, schemas.TRIPS)


def ts(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_zip_text_fare_and_event_time(spark):
    land = ts(2025, 1, 2, 7)
    df = trips(
        spark,
        [
            (ts(2025, 1, 1, 10), ts(2025, 1, 1, 11), 1.0, 2.675, 6011, 123456, land),
            (None, None, 0.0, None, -1, None, land),
        ],
    )
    out = sorted(normalize_trips(df).collect(), key=lambda r: r.pickup_zipcode)
    assert [r.pickup_zipcode for r in out] == ["000-1", "06011"]
    assert out[1].dropoff_zipcode == "12345"
    assert str(out[1].fare_amount) == "2.68"
    assert out[0].event_ts.replace(tzinfo=None) == datetime(1900, 1, 1)
    assert out[0].raw_fare_missing


def test_ride_key_text_and_null_zip_key(spark):
    land = ts(2025, 1, 2, 7)
    df = trips(spark, [(ts(2025, 1, 1, 10, 0, 0, 500000), None, 1.0, -54.5, 7002, None, land)])
    row = fact_rows(normalize_trips(df), F.current_timestamp()).first()
    text = "2025-01-01 10:00:00.5||||07002||||-54.50"
    assert row.ride_key == hashlib.sha256(text.encode()).hexdigest()
    assert row.dropoff_zipcode_key == 42
    assert row.pickup_date_key == 20250101 and row.dropoff_date_key is None


def test_repeated_rows_collapse_to_one_ride(spark):
    land = ts(2025, 1, 2, 7)
    base = (ts(2025, 1, 1, 10), ts(2025, 1, 1, 11), 1.0, 10.0, 7002, 7003)
    df = trips(spark, [base + (land,), base + (ts(2025, 1, 5, 7),), base[:2] + (9.0,) + base[3:] + (land,)])
    assert keyed_rides(normalize_trips(df)).count() == 3
    assert fact_rows(normalize_trips(df), F.current_timestamp()).count() == 1


def test_first_slice_keeps_rows_without_timestamps(spark):
    land = ts(2025, 1, 2, 7)
    df = trips(spark, [(None, None, 0.0, 5.0, 7002, 7002, land), (ts(2025, 1, 1), None, 0.0, 5.0, 7002, 7002, land)])
    assert incremental_slice(df, Watermark(SENTINEL_MICROS)).count() == 2
    later = Watermark(int(ts(2025, 1, 1).timestamp() * 1_000_000))
    assert incremental_slice(df, later).count() == 1


def test_cutoff_is_strict(spark):
    mark = ts(2025, 1, 10)
    land = ts(2025, 1, 12)
    df = trips(
        spark,
        [
            (ts(2025, 1, 8), None, 0.0, 1.0, 1, 1, land),  # exactly mark - 2 days: excluded
            (ts(2025, 1, 8, 0, 0, 1), None, 0.0, 1.0, 1, 1, land),  # inside the lookback
            (ts(2025, 1, 7), None, 0.0, 1.0, 1, 1, land),  # behind it
        ],
    )
    got = incremental_slice(df, Watermark(int(mark.timestamp() * 1_000_000))).collect()
    assert [r.pickup_ts.replace(tzinfo=None) for r in got] == [datetime(2025, 1, 8, 0, 0, 1)]


def test_slice_filter_reaches_the_scan(spark, small):
    df = spark.read.schema(schemas.TRIPS).parquet(f"{small}/taxi_trips.parquet")
    cutoff = int(ts(2025, 6, 1).timestamp() * 1_000_000)
    plan = after_cutoff(df, cutoff)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(GreaterThan(tpep_pickup_datetime" in plan
    # Same rows as the plain event-time predicate.
    norm = normalize_trips(df)
    assert normalize_trips(after_cutoff(df, cutoff)).count() == norm.where(F.col("event_ts") > micros_literal(cutoff)).count()


def test_city_keys(spark):
    df = spark.createDataFrame([("A", None), ("A", ""), ("UNKNOWN", "NY")], "c string, s string")
    keys = [r[0] for r in df.select(city_key(F.col("c"), F.col("s"))).collect()]
    assert keys[0] == keys[1] and keys[0] > 0 and keys[2] == 0


def test_city_source_and_blank_reference_city(spark):
    # Made-up reference rows for the test.
    ref = spark.createDataFrame(
        [
            ("00001", "  new york ", "ny "),
            ("00002", "New York", "NY"),
            ("00003", " unknown ", ""),
            ("00004", " ", "NY"),
            ("00005", "Albany", None),
            ("00006", "ALBANY", ""),
        ],
        "zipcode string, city_name string, state_code string",
    )
    cities = sorted((r.city_name, r.state_code) for r in city_source(ref).collect())
    assert cities == [("ALBANY", ""), ("NEW YORK", "NY")]
    zips = spark.createDataFrame([("00004",), ("00009",)], "zipcode string")
    mapped = {r.zipcode: (r.city_name, r.city_key) for r in map_zips(zips, ref).collect()}
    assert mapped["00004"][0] == "" and mapped["00004"][1] != 0
    assert mapped["00009"] == ("UNKNOWN", 0)


def test_missing_zips_rule(spark):
    ref = spark.createDataFrame(
        [("00001", "unknown"), ("00002", "  unknown "), ("00003", None), ("00004", "Troy"), ("00005", "")],
        "zipcode string, city_name string",
    )
    universe = spark.createDataFrame([(f"0000{i}",) for i in range(1, 7)], "zipcode string")
    assert [r.zipcode for r in missing_zips(universe, ref).collect()] == ["00001", "00003", "00006"]


def test_lookup_parse(spark):
    # Made-up service responses for the test.
    responses = [
        (200, '{"places": [{"place name": " albany\\t", "state abbreviation": "ny"}]}', ("ALBANY", "NY")),
        (200, '{"places": [{"place name": "Troy"}, {"place name": "X", "state abbreviation": "NJ"}]}', ("TROY", "")),
        (200, '{"places": [{"place name": "  ", "state abbreviation": "NY"}]}', ("UNKNOWN", "NY")),
        (200, '{"places": []}', ("UNKNOWN", "")),
        (200, "{}", ("UNKNOWN", "")),
        (200, '{"places": [{"place name": "Tro', ("UNKNOWN", "")),
        (200, "<html>bad gateway</html>", ("UNKNOWN", "")),
        (200, '{"places": ["Troy"]}', ("UNKNOWN", "")),
        (404, "{}", ("UNKNOWN", "")),
        (None, None, ("UNKNOWN", "")),
        (503, '{"places": [{"place name": "Troy", "state abbreviation": "NY"}]}', ("UNKNOWN", "")),
    ]
    df = spark.createDataFrame([(i, st, p) for i, (st, p, _) in enumerate(responses)], "i int, st int, p string")
    _, city, state = lookup_fields(F.col("st"), F.col("p"))
    got = {r.i: (r.c, r.s) for r in df.select("i", city.alias("c"), state.alias("s")).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(responses)}


def test_latest_row_per_group_with_a_hot_group(spark):
    # Made-up fetch log: one ZIP holds most rows; null times rank lowest, fetch_id breaks ties.
    rows = [("A", i, ts(2024, 1, 1 + i % 20)) for i in range(3000)]
    rows += [("A", 5000, None), ("B", 7, None), ("B", 9, None), ("C", 1, ts(2024, 2, 1)), ("C", 2, ts(2024, 2, 1))]
    rows += [(None, 3, ts(2024, 3, 1)), (None, 4, ts(2023, 3, 1))]
    df = spark.createDataFrame(rows, "zipcode string, fetch_id int, fetched_at timestamp")
    got = {r.zipcode: r.fetch_id for r in latest_by(df, ["zipcode"], ["fetched_at", "fetch_id"]).collect()}
    assert got == {"A": 2999, "B": 9, "C": 2, None: 3}
