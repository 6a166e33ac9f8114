"""The resumable daily replay against running every day's load in plain Python."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from farebox import schemas
from farebox.functions import SENTINEL_MICROS
from farebox.operators.facts import keyed_rides
from farebox.operators.trips import normalize_trips
from farebox.plans.replay import journal, replay_days
from farebox.plans.runs import scratch_warehouse

UTC = timezone.utc
START = datetime(2025, 3, 1, tzinfo=UTC)
LOOKBACK = 2 * 24 * 3600 * 1_000_000


@pytest.fixture(scope="module")
def trips(spark):
    """Made-up trips over two weeks: late, repeated, without times or fares, and one far in the future."""
    draw, rows = random.Random(6), []
    for _ in range(400):
        pickup = START + timedelta(hours=draw.randrange(14 * 24))
        landed = pickup + timedelta(hours=8 + 24 * draw.choice([0, 0, 0, 0, 1, 2, 3, 5]))
        times = draw.choice([(pickup, pickup + timedelta(hours=1))] * 9 + [(None, pickup), (pickup, None), (None, None)])
        rows.append((*times, 1.0, draw.choice([5.0, 6.0, 7.0, None]), 7001, 7002, landed))
    rows += [(*row[:6], row[6] + timedelta(days=draw.choice([0, 1, 4]))) for row in rows[:60]]
    rows.append((START, datetime(2035, 1, 1, tzinfo=UTC), 1.0, 5.0, 7001, 7002, START + timedelta(days=11)))
    return spark.createDataFrame(rows, schemas.TRIPS)


@pytest.fixture(scope="module")
def expected(trips):
    """Per day: slice rows, new rides and the watermark after it; and all loaded rides."""
    event, day = "unix_micros(event_ts) as event", "to_date(ingested_at) as day"
    rows = normalize_trips(trips).selectExpr(event, day).collect()
    rides = keyed_rides(normalize_trips(trips)).selectExpr(event, day, "ride_key").collect()
    mark, loaded, days = SENTINEL_MICROS, set(), {}
    for today in sorted({row.day for row in rows}):
        seen = [row.event for row in rows if row.day <= today]
        new = {ride.ride_key for ride in rides if ride.day <= today and ride.event > mark - LOOKBACK} - loaded
        size = sum(event > mark - LOOKBACK for event in seen)
        mark, loaded = max(mark, *seen), loaded | new
        days[today] = (size, len(new), mark)
    return days, loaded


@pytest.mark.parametrize("batch_rows", [1, 150, 10_000])
def test_replay_equals_daily_loads(spark, trips, expected, batch_rows):
    days, loaded = expected
    stop = sorted(days)[6]
    wh = scratch_warehouse(spark)
    wh.create()
    if batch_rows == 1:  # One load per day; the last days are enough.
        replay_days(wh, trips.where("ingested_at < '2025-03-14'"))
        stop = None
    else:
        replay_days(wh, trips, batch_rows=batch_rows, stop_during=stop)
        assert journal(wh).where("load_date is not null").count() == 6
    replay_days(wh, trips, batch_rows=batch_rows)
    columns = ["load_date", "attempt", "slice_rows", "new_rides", "unix_micros(watermark_after)"]
    found = {row[0]: tuple(row[1:]) for row in journal(wh).where("load_date is not null").selectExpr(*columns).collect()}
    first = stop or datetime(2025, 3, 14).date()
    assert found == {day: (1 if day < first else 2, *figures) for day, figures in days.items()}
    assert sorted(row.ride_key for row in wh.table("fact_taxi_rides").collect()) == sorted(loaded)
    marks = wh.table("etl_watermark").selectExpr("unix_micros(last_event_ts)").collect()
    assert [row[0] for row in marks] == [max(figures[2] for figures in days.values())]
    # With every day in the journal there is nothing left to do.
    replay_days(wh, trips)
    assert journal(wh).where("load_date is not null").count() == len(days)
