"""Date, ZIP and city dimensions: their rows and their merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import UNKNOWN_CITY, calendar_columns, city_key, clean_text, zipcode_key
from farebox.functions.keys import hashed_city_key
from farebox.operators.merge import Insert, WhenMatched, merge_into, s, t


def pooled(df: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Non-null values of two columns in one column, from a single scan (no UNION)."""
    return df.select(F.explode(F.array(F.col(first), F.col(second))).alias(name)).where(F.col(name).isNotNull())


# ---------------------------------------------------------------- dates


def ride_dates(rides: DataFrame) -> DataFrame:
    """Distinct UTC calendar dates of non-null pickup and dropoff timestamps."""
    return pooled(rides, "pickup_ts", "dropoff_ts", "ts").select(F.to_date("ts").alias("day")).distinct()


def date_rows(rides: DataFrame, loaded_at: Column) -> DataFrame:
    """Date-dimension rows for every pickup or dropoff date of ``rides``."""
    return ride_dates(rides).select(*calendar_columns(F.col("day")), loaded_at.alias("dw_loaded_at"))


def merge_dates(dim_date: DataFrame, new_dates: DataFrame) -> DataFrame:
    """Insert-only merge on date_key: new dates are added, existing rows never change."""
    return merge_into(dim_date, new_dates, ["date_key"])


# ---------------------------------------------------------------- ZIP codes


def zip_universe(rides: DataFrame) -> DataFrame:
    """Distinct ZIP texts used as pickup or dropoff (nulls excluded)."""
    return pooled(rides, "pickup_zipcode", "dropoff_zipcode", "zipcode").distinct()


def map_zips(zips: DataFrame, mapping: DataFrame, city: str = "city_name", state: str = "state_code") -> DataFrame:
    """ZIP rows mapped to a city through a ZIP-to-city table, with surrogate keys.

    ``mapping`` has ``zipcode`` and the given city/state columns. City is the
    cleaned mapping city, or UNKNOWN when no row matches or the city is null;
    state is the cleaned state. Returns zipcode, zipcode_key, city_key,
    city_name, state_code. The mapping is a small lookup table (one row per ZIP
    of the ZIP domain), joined on exact ZIP text.
    """
    m = mapping.select(
        F.col("zipcode").alias("__zip"),
        clean_text(F.col(city)).alias("__city"),
        clean_text(F.col(state)).alias("__state"),
    )
    joined = zips.join(m, zips["zipcode"] == m["__zip"], "left")
    city_name = F.coalesce(F.col("__city"), F.lit(UNKNOWN_CITY))
    return joined.select(
        F.col("zipcode"),
        zipcode_key(F.col("zipcode")).alias("zipcode_key"),
        city_key(city_name, F.col("__state")).alias("city_key"),
        city_name.alias("city_name"),
        F.col("__state").alias("state_code"),
    )


def zipcode_rows(zips: DataFrame, reference: DataFrame, loaded_at: Column) -> DataFrame:
    """dim_zipcode rows for distinct ZIP texts through the ZIP-to-city reference."""
    mapped = map_zips(zips.select("zipcode").distinct(), reference)
    return mapped.select("zipcode_key", "zipcode", "city_key", loaded_at.alias("dw_loaded_at"))


def merge_zipcodes(dim_zipcode: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert on zipcode_key, updating only rows whose city_key or zipcode differ.

    The comparison is plain ``<>``: a comparison with null is not true, so a
    target row with a null city_key is never repaired.
    """
    changed = (t("city_key") != s("city_key")) | (t("zipcode") != s("zipcode"))
    update = WhenMatched(
        {"zipcode": s("zipcode"), "city_key": s("city_key"), "dw_loaded_at": s("dw_loaded_at")},
        condition=changed,
    )
    return merge_into(dim_zipcode, new_rows, ["zipcode_key"], [update], Insert())


# ---------------------------------------------------------------- cities


def valid_city(city: Column) -> Column:
    """A usable city: after trimming spaces, neither null nor '' nor UNKNOWN (any case)."""
    trimmed = F.trim(city)
    return trimmed.isNotNull() & (trimmed != F.lit("")) & (F.upper(trimmed) != F.lit(UNKNOWN_CITY))


def distinct_cities(pairs: DataFrame, key: Callable[[Column, Column], Column] = city_key) -> DataFrame:
    """One row per city key of cleaned (city_name, state_code) pairs.

    A null and an '' state share a key; such a key shows '' when any of its
    rows has a non-null state, else null. The pairs are pre-aggregated per
    key (a small domain) before any further join.
    """
    return (
        pairs.select(
            key(F.col("city_name"), F.col("state_code")).alias("city_key"),
            F.col("city_name"),
            F.col("state_code"),
        )
        .groupBy("city_key")
        .agg(F.max("city_name").alias("city_name"), F.max("state_code").alias("state_code"))
    )


def city_source(reference: DataFrame) -> DataFrame:
    """Distinct valid cities of a ZIP-to-city reference with their keys (never key 0)."""
    pairs = reference.where(valid_city(F.col("city_name"))).select(
        clean_text(F.col("city_name")).alias("city_name"),
        clean_text(F.col("state_code")).alias("state_code"),
    )
    return distinct_cities(pairs)


def unknown_city_row(spark, loaded_at: Column) -> DataFrame:
    """The dimension member (0, 'UNKNOWN', null) that ZIPs without a city point to."""
    return spark.range(1).select(
        F.lit(0).cast("bigint").alias("city_key"),
        F.lit(UNKNOWN_CITY).alias("city_name"),
        F.lit(None).cast("string").alias("state_code"),
        loaded_at.alias("dw_loaded_at"),
    )


def seed_unknown_city(dim_city: DataFrame, loaded_at: Column) -> DataFrame:
    """dim_city with the UNKNOWN member inserted when key 0 is absent."""
    return merge_into(dim_city, unknown_city_row(dim_city.sparkSession, loaded_at), ["city_key"])


def merge_cities(dim_city: DataFrame, cities: DataFrame) -> DataFrame:
    """Upsert on city_key, updating only when the name differs or the state
    differs with null read as ''."""
    changed = (t("city_name") != s("city_name")) | (
        F.coalesce(t("state_code"), F.lit("")) != F.coalesce(s("state_code"), F.lit(""))
    )
    update = WhenMatched(
        {"city_name": s("city_name"), "state_code": s("state_code"), "dw_loaded_at": s("dw_loaded_at")},
        condition=changed,
    )
    return merge_into(dim_city, cities, ["city_key"], [update], Insert())


# ---------------------------------------------------------------- snapshot bootstrap


def snapshot_cities(snapshot: DataFrame, loaded_at: Column) -> DataFrame:
    """A city dimension rebuilt from the ZIP snapshot: UNKNOWN plus every
    distinct cleaned snapshot city that is neither null nor ''. A snapshot city
    that is itself called UNKNOWN gets a hashed key, so key 0 stays unique."""
    pairs = snapshot.select(
        clean_text(F.col("city")).alias("city_name"), clean_text(F.col("state")).alias("state_code")
    ).where(F.col("city_name").isNotNull() & (F.col("city_name") != F.lit("")))
    cities = distinct_cities(pairs, hashed_city_key).withColumn("dw_loaded_at", loaded_at)
    return unknown_city_row(snapshot.sparkSession, loaded_at).unionByName(cities)


def snapshot_zipcodes(zips: DataFrame, snapshot: DataFrame, loaded_at: Column) -> DataFrame:
    """A ZIP dimension rebuilt from the snapshot for the given ZIPs.

    One row per ZIP and distinct cleaned snapshot (city, state) of that exact
    ZIP text; a ZIP the snapshot lacks gets one row with city_key 0.
    """
    mapped = map_zips(zips.select("zipcode").distinct(), snapshot.distinct(), city="city", state="state")
    return mapped.select("zipcode_key", "zipcode", "city_key").distinct().withColumn("dw_loaded_at", loaded_at)


def snapshot_reference(snapshot: DataFrame, updated_at: Column) -> DataFrame:
    """A ZIP-to-city reference with one cleaned mapping per snapshot ZIP.

    Where a ZIP has several, the greatest (city, state) counts, nulls lowest.
    """
    pair = F.struct(clean_text(F.col("city")).alias("city_name"), clean_text(F.col("state")).alias("state_code"))
    best = snapshot.where("zipcode IS NOT NULL").groupBy("zipcode").agg(F.max(pair).alias("best"))
    return best.select("zipcode", "best.*", F.lit("zip_snapshot").alias("source"), updated_at.alias("updated_at"))


def latest_by(df: DataFrame, partition: list[str], order: list[str]) -> DataFrame:
    """The row of each group with the greatest ``order`` values, compared left
    to right with nulls lowest (as ``ORDER BY ... DESC NULLS LAST``, first row).

    An aggregate, not a window: each task keeps only its best row per group
    before the shuffle, so a group holding most of the rows never has to be
    gathered and sorted in one task.
    """
    rank = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*partition).agg(F.max_by(row, rank).alias("__row")).select("__row.*")
