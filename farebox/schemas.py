"""Typed schemas of the source tables and the warehouse tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FARE_TYPE = DecimalType(12, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landing table of trip records as the loader receives them.
TRIPS = _struct(
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("pickup_zip", IntegerType()),
    ("dropoff_zip", IntegerType()),
    ("ingested_at", TimestampType()),
)

# The exported ZIP snapshot: every column is text so leading zeros survive.
ZIP_SNAPSHOT = _struct(("zipcode", StringType()), ("city", StringType()), ("state", StringType()))

# Raw responses of the ZIP lookup service, one row per request.
LOOKUP_RESPONSES = _struct(
    ("fetch_id", LongType()),
    ("zipcode", StringType()),
    ("http_status", IntegerType()),
    ("payload", StringType()),
    ("fetched_at", TimestampType()),
)

# Warehouse tables.
ETL_WATERMARK = _struct(
    ("process_name", StringType()),
    ("last_event_ts", TimestampType()),
    ("updated_at", TimestampType()),
)

ZIP_CITY_REFERENCE = _struct(
    ("zipcode", StringType()),
    ("city_name", StringType()),
    ("state_code", StringType()),
    ("source", StringType()),
    ("updated_at", TimestampType()),
)

DIM_CITY = _struct(
    ("city_key", LongType()),
    ("city_name", StringType()),
    ("state_code", StringType()),
    ("dw_loaded_at", TimestampType()),
)

DIM_ZIPCODE = _struct(
    ("zipcode_key", LongType()),
    ("zipcode", StringType()),
    ("city_key", LongType()),
    ("dw_loaded_at", TimestampType()),
)

DIM_DATE = _struct(
    ("date_key", IntegerType()),
    ("full_date", DateType()),
    ("year_num", IntegerType()),
    ("quarter_num", IntegerType()),
    ("month_num", IntegerType()),
    ("day_of_month", IntegerType()),
    ("day_of_week", IntegerType()),
    ("day_name", StringType()),
    ("week_of_year", IntegerType()),
    ("dw_loaded_at", TimestampType()),
)

FACT_TAXI_RIDES = _struct(
    ("ride_key", StringType()),
    ("pickup_ts", TimestampType()),
    ("dropoff_ts", TimestampType()),
    ("pickup_date_key", IntegerType()),
    ("dropoff_date_key", IntegerType()),
    ("pickup_zipcode_key", LongType()),
    ("dropoff_zipcode_key", LongType()),
    ("fare_amount", FARE_TYPE),
    ("dw_loaded_at", TimestampType()),
)

# Business columns of the ride fact (everything but the load-time audit column).
FACT_COLUMNS = [f.name for f in FACT_TAXI_RIDES.fields if f.name != "dw_loaded_at"]

# Normalised trip rows, as every load step sees them.
NORMALIZED_COLUMNS = [
    "pickup_ts",
    "dropoff_ts",
    "pickup_zipcode",
    "dropoff_zipcode",
    "fare_amount",
    "event_ts",
    "ingested_at",
]
