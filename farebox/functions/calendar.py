"""Calendar attributes of the date dimension and ride durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(value: Column) -> Column:
    """yyyyMMdd integer of the (UTC) calendar date of a date or timestamp."""
    day = F.to_date(value)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def calendar_columns(day: Column) -> list[Column]:
    """The date dimension's attribute columns for a DATE column.

    day_of_week runs 1 = Sunday to 7 = Saturday, day_name is the English
    three-letter abbreviation and week_of_year the ISO-8601 week number.
    """
    return [
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).cast("int").alias("year_num"),
        F.quarter(day).cast("int").alias("quarter_num"),
        F.month(day).cast("int").alias("month_num"),
        F.dayofmonth(day).cast("int").alias("day_of_month"),
        F.dayofweek(day).cast("int").alias("day_of_week"),
        F.date_format(day, "E").alias("day_name"),
        F.weekofyear(day).cast("int").alias("week_of_year"),
    ]


def trip_duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Dropoff minus pickup in whole epoch seconds, each floored first."""
    return F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)
