"""Normalisation and key expressions of the ride warehouse.

The surrogate and content keys must be stable across runs and engines, so
their text forms are fixed here:

* ZIP text: the integer in decimal, left-padded with '0' to five characters
  and cut to five when longer (``lpad`` does both).
* ride key: lower-case hex SHA-256 of pickup, dropoff, pickup ZIP, dropoff ZIP
  and fare joined by ``'||'``, each null written as ``''``.
* ZIP key: ``abs(xxhash64(zip_text))`` with Spark's seed 42, so a null ZIP
  gets 42.
* city key: 0 for the UNKNOWN member, else ``abs(xxhash64(city || '|' || state))``
  with a null state written as ``''``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import FARE_TYPE

# The ride load's row in the control table.
PROCESS_NAME = "fact_taxi_rides"
# City name of the dimension member that stands for "no known city" (key 0).
UNKNOWN_CITY = "UNKNOWN"
# 1900-01-01 00:00:00 UTC in epoch microseconds: the event time of a row
# without timestamps and the watermark before the first load.
SENTINEL_MICROS = -2208988800 * 1_000_000
# Late-arrival lookback of every incremental slice.
LOOKBACK = timedelta(days=2)


def micros_literal(micros: int) -> Column:
    """A TIMESTAMP literal from epoch microseconds (independent of any zone)."""
    return F.timestamp_micros(F.lit(micros))


def sentinel_ts() -> Column:
    return micros_literal(SENTINEL_MICROS)


def zip_text(zip_int: Column) -> Column:
    """Five-character ZIP text of an integer ZIP (6011 -> '06011', 123456 -> '12345')."""
    return F.lpad(zip_int.cast("string"), 5, "0")


def fare_decimal(fare: Column) -> Column:
    """Fare as DECIMAL(12,2): the double's shortest decimal form rounded half up."""
    return fare.cast(FARE_TYPE)


def event_time(pickup: Column, dropoff: Column) -> Column:
    """Later of pickup and dropoff, each null replaced by the 1900 sentinel."""
    return F.greatest(F.coalesce(pickup, sentinel_ts()), F.coalesce(dropoff, sentinel_ts()))


def ride_key(pickup: Column, dropoff: Column, pickup_zip: Column, dropoff_zip: Column, fare: Column) -> Column:
    """Content hash of a ride; any change of a business column makes a new ride."""
    parts = [
        F.coalesce(pickup.cast("string"), F.lit("")),
        F.coalesce(dropoff.cast("string"), F.lit("")),
        F.coalesce(pickup_zip, F.lit("")),
        F.coalesce(dropoff_zip, F.lit("")),
        F.coalesce(fare.cast("string"), F.lit("")),
    ]
    return F.sha2(F.concat_ws("||", *parts), 256)


def packed_key(key: Column) -> Column:
    """A hex key as its bytes, half as long as the text, for rows on their way between tasks.

    Any other text becomes bytes that no key of 32 bytes equals; ``unpacked_key`` restores both.
    """
    packed = F.unhex(key)
    is_key = (F.length(packed) == 32) & (F.lower(F.hex(packed)) == key)
    other = F.concat(F.unhex(F.lit("00" * 33)), F.encode(key, "UTF-8"))
    return F.when(is_key, packed).otherwise(other)


def unpacked_key(packed: Column) -> Column:
    """The text of which ``packed_key`` made these bytes."""
    other = F.decode(F.substring(packed, 34, 2**31 - 1), "UTF-8")
    return F.when(F.length(packed) == 32, F.lower(F.hex(packed))).otherwise(other)


def zipcode_key(zipcode: Column) -> Column:
    return F.abs(F.xxhash64(zipcode))


def clean_text(value: Column) -> Column:
    """Spaces trimmed at both ends (tabs kept) and upper-cased."""
    return F.upper(F.trim(value))


def hashed_city_key(city: Column, state: Column) -> Column:
    """Surrogate key of a cleaned (city, state), whatever the city's name."""
    return F.abs(F.xxhash64(F.concat_ws("|", city, F.coalesce(state, F.lit("")))))


def city_key(city: Column, state: Column) -> Column:
    """Surrogate key of a cleaned (city, state); UNKNOWN maps to 0."""
    return F.when(city == F.lit(UNKNOWN_CITY), F.lit(0).cast("bigint")).otherwise(hashed_city_key(city, state))
