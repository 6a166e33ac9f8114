"""Column expressions shared by the warehouse operators (all JVM-side)."""

from farebox.functions.calendar import calendar_columns, date_key, trip_duration_seconds
from farebox.functions.keys import (
    LOOKBACK,
    PROCESS_NAME,
    SENTINEL_MICROS,
    UNKNOWN_CITY,
    city_key,
    clean_text,
    event_time,
    fare_decimal,
    micros_literal,
    packed_key,
    ride_key,
    sentinel_ts,
    unpacked_key,
    zip_text,
    zipcode_key,
)
from farebox.functions.lookup import lookup_fields, strip_white_space

__all__ = [
    "LOOKBACK",
    "PROCESS_NAME",
    "SENTINEL_MICROS",
    "UNKNOWN_CITY",
    "calendar_columns",
    "city_key",
    "clean_text",
    "date_key",
    "event_time",
    "fare_decimal",
    "lookup_fields",
    "micros_literal",
    "packed_key",
    "ride_key",
    "sentinel_ts",
    "strip_white_space",
    "trip_duration_seconds",
    "unpacked_key",
    "zip_text",
    "zipcode_key",
]
