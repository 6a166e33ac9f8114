"""Keyed ride rows and the ride-table merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import date_key, packed_key, ride_key, unpacked_key, zipcode_key
from farebox.operators.merge import Insert, WhenMatched, merge_into, s
from farebox.schemas import FACT_COLUMNS


# The normalised columns that make a ride; its key is their hash.
RIDE_COLUMNS = ["pickup_ts", "dropoff_ts", "pickup_zipcode", "dropoff_zipcode", "fare_amount"]
# A number by which normalised rows and stored rides are spread over tasks alike.
SPREAD = "__spread"


def _fact_columns() -> list[Column]:
    """FACT_COLUMNS of normalised rows."""
    return [
        ride_key(*[F.col(name) for name in RIDE_COLUMNS]).alias("ride_key"),
        F.col("pickup_ts"),
        F.col("dropoff_ts"),
        date_key(F.col("pickup_ts")).alias("pickup_date_key"),
        date_key(F.col("dropoff_ts")).alias("dropoff_date_key"),
        zipcode_key(F.col("pickup_zipcode")).alias("pickup_zipcode_key"),
        zipcode_key(F.col("dropoff_zipcode")).alias("dropoff_zipcode_key"),
        F.col("fare_amount"),
    ]


def keyed_rides(slice_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One keyed row per source row whose raw fare is not null (repeats kept).

    Adds ride_key, date keys and ZIP keys to the normalised row; keeps
    event_ts, ingested_at and the ``extra`` columns for reports.
    """
    return slice_rows.where(~F.col("raw_fare_missing")).select(*_fact_columns(), "event_ts", "ingested_at", *extra)


def current_rides(rows: DataFrame) -> DataFrame:
    """Keyed rides in which a corrected fare replaces the one delivered before.

    ``rows`` are normalised trips. Deliveries with the same times and ZIPs are
    one trip, of which the latest landed one counts (the greatest fare among
    equally late ones). With a null among those four a correction cannot be
    told from another ride, so each distinct ride stays. ``fare_versions``
    counts the different fares delivered.
    """
    trip = ["pickup_ts", "dropoff_ts", "pickup_zipcode", "dropoff_zipcode"]
    known = F.lit(True)
    for column in trip:
        known &= F.col(column).isNotNull()
    latest = F.max(F.struct("ingested_at", "fare_amount"))
    grouped = (
        rows.where(~F.col("raw_fare_missing"))
        .groupBy(*trip, F.when(~known, F.col("fare_amount")).alias("own_fare"), "event_ts")
        .agg(latest.alias("latest"), F.greatest(F.lit(1), F.count_distinct("fare_amount")).alias("fare_versions"))
    )
    one_each = grouped.select(*trip, "event_ts", "latest.*", F.lit(False).alias("raw_fare_missing"), "fare_versions")
    return keyed_rides(one_each, ("fare_versions",)).select(*FACT_COLUMNS, "fare_versions")


def fact_rows(slice_rows: DataFrame, loaded_at: Column, further: tuple[str, ...] = ()) -> DataFrame:
    """Ride-table rows of a slice: one row per distinct ride_key.

    Repeats of a ride agree on every business column (the key hashes them
    all), so they are collapsed on those columns. The key, several times as
    long, is made afterwards and never shuffled. ``further`` columns must follow
    from the business columns and are passed through.
    """
    rides = slice_rows.where(~F.col("raw_fare_missing")).select(*RIDE_COLUMNS, *further).distinct()
    return rides.select(*_fact_columns(), loaded_at.alias("dw_loaded_at"), *further)


def spread(rows: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Normalised rows or stored rides shared out by columns that both have.

    Equal rides of both meet in one task, so keys can be made after the shuffle. Joins
    on ``SPREAD`` and the key, run with ``joins_in_place``, move no row again. ``tasks`` may hold the number of tasks.
    """
    stored = "ride_key" in rows.columns
    moved = rows.withColumn(SPREAD, F.hash("pickup_ts", "dropoff_ts", "fare_amount"))
    if stored:
        moved = moved.withColumn("ride_key", packed_key(F.col("ride_key")))
    moved = moved.repartition(*tasks, SPREAD)
    return moved.withColumn("ride_key", unpacked_key(F.col("ride_key"))) if stored else moved


def merge_rides(fact: DataFrame, rides: DataFrame) -> DataFrame:
    """Upsert on ride_key: matched rides take the source values, new rides are inserted.

    ``rides`` has one row per ride_key, as ``fact_rows`` returns them.
    """
    update = WhenMatched({c: s(c) for c in FACT_COLUMNS[1:] + ["dw_loaded_at"]})
    keys = ["ride_key", SPREAD] if SPREAD in fact.columns else ["ride_key"]
    return merge_into(fact, rides, keys, [update], Insert(), distinct_keys=True)
