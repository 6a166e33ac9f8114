"""The analytics model build over a loaded and enriched warehouse.

Steps, in this order: publish the four staging views; write the enriched
ride mart fct_rides as a table; write the daily city aggregate, computed from
the stored mart, and the monthly one, added up from the daily sums; run the
fourteen data tests. Later loads can refresh the dates that gained rides alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import date_key
from farebox.operators.marts import fct_rides, figures, restated_figures, ride_sums, summed
from farebox.operators.quality import suite
from farebox.sources.dated import in_dates
from farebox.sources.warehouse import Warehouse

STAGING = {
    "stg_taxi__rides": (
        "fact_taxi_rides",
        [
            "ride_key",
            "pickup_ts",
            "dropoff_ts",
            "pickup_date_key",
            "dropoff_date_key",
            "pickup_zipcode_key",
            "dropoff_zipcode_key",
            "fare_amount",
        ],
    ),
    "stg_taxi__cities": ("dim_city", ["city_key", "city_name", "state_code"]),
    "stg_taxi__zipcodes": ("dim_zipcode", ["zipcode_key", "zipcode", "city_key"]),
    "stg_taxi__dates": (
        "dim_date",
        [
            "date_key",
            "full_date",
            "year_num",
            "quarter_num",
            "month_num",
            "day_of_month",
            "day_of_week",
            "day_name",
            "week_of_year",
        ],
    ),
}

FCT_RIDES = "fct_rides"
AGG_DAILY = "agg_rides_daily_by_city"
AGG_MONTHLY = "agg_rides_monthly_by_city"
# The rides that the last refresh found to be new, and the daily figures it wrote.
NEW_RIDES = "mart_refresh_rides"
REFRESHED = "mart_refresh_figures"
# The marts' column of dates, and the property that names the state of the fact they hold.
MART_DATE = "pickup_day_key"
BUILT_FROM = "built_from"
DAILY_GROUP = ["pickup_date", "pickup_city", "pickup_state"]
DAILY_COLUMNS = [*DAILY_GROUP, "ride_count", "total_fare", "avg_fare", "avg_trip_seconds"]


@dataclass
class Marts:
    staging: dict[str, DataFrame]
    fct_rides: DataFrame
    daily: DataFrame
    monthly: DataFrame
    tests: DataFrame


def publish_staging(wh: Warehouse) -> dict[str, DataFrame]:
    """The staging views: pass-through column lists of the warehouse tables."""
    return {view: wh.create_view(view, table, columns) for view, (table, columns) in STAGING.items()}


def _mart_rides(stg: dict[str, DataFrame], rides: DataFrame) -> DataFrame:
    """Rows of the ride mart for staged rides, with their date key."""
    mart = fct_rides(rides, stg["stg_taxi__zipcodes"], stg["stg_taxi__cities"], stg["stg_taxi__dates"])
    return mart.withColumn(MART_DATE, date_key(F.col("pickup_date")))


def _daily_rows(rides: DataFrame, *further: Column) -> DataFrame:
    """Daily city figures of mart rides, with the sums that months are added up from."""
    rows = rides.groupBy(MART_DATE, *DAILY_GROUP).agg(*ride_sums(), *further)
    extra = [name for name in rows.columns if name not in (MART_DATE, *DAILY_GROUP, "ride_count")]
    return rows.select(*DAILY_GROUP, *figures(), *extra, MART_DATE)


def _publish_months(wh: Warehouse, daily: DataFrame) -> DataFrame:
    year, month = F.year("pickup_date").alias("pickup_year"), F.month("pickup_date").alias("pickup_month")
    group = ["pickup_year", "pickup_month", "pickup_city", "pickup_state"]
    return wh.publish(AGG_MONTHLY, summed(daily.withColumns({"pickup_year": year, "pickup_month": month}), *group).select(*group, *figures()))


def _finish(wh: Warehouse, rides_state: str) -> None:
    """Note which rides the marts hold. A stop before this makes the next refresh build them anew."""
    wh.set_property(AGG_DAILY, BUILT_FROM, rides_state)


def build_marts(wh: Warehouse, run_tests: bool = True) -> Marts:
    """Publish staging views, fct_rides and both aggregates; run the data tests.

    The test results are returned as a DataFrame (one row per test) and
    never raise, so every test runs even after a failure.
    """
    state = wh.fact.properties()["partitions"]
    stg = publish_staging(wh)
    rides = _mart_rides(stg, stg["stg_taxi__rides"])
    stored = wh.dated(FCT_RIDES, rides.drop(MART_DATE).schema, MART_DATE)
    stored.replace(rides)
    days = _daily_rows(stored.rows())
    stored_days = wh.dated(AGG_DAILY, days.drop(MART_DATE).schema, MART_DATE)
    stored_days.replace(days)
    monthly = _publish_months(wh, stored_days.frame())
    _finish(wh, state)
    fct, daily = stored.frame(), stored_days.frame().select(*DAILY_COLUMNS)
    tests = suite(stg, fct, daily, monthly)
    if run_tests:
        tests = wh.spark.createDataFrame(tests.collect(), tests.schema)
    return Marts(stg, fct, daily, monthly, tests)


def refresh_marts(wh: Warehouse) -> DataFrame:
    """Bring the marts up to the rides loaded since they were built.

    Only pickup dates that gained rides are computed and written. Returns their
    daily figures with ``new_rides``, the rides that each group gained. For rides
    alone: after a change of cities or ZIPs use ``build_marts``.
    """
    built_from = wh.fact.properties()["partitions"]
    before = wh.property(AGG_DAILY, BUILT_FROM) if wh.exists(AGG_DAILY) else None
    if before is None:
        build_marts(wh, run_tests=False)
    stg = publish_staging(wh)
    stored = wh.dated(FCT_RIDES, _mart_rides(stg, stg["stg_taxi__rides"]).drop(MART_DATE).schema, MART_DATE)
    changed = wh.fact.changed_since(before) if before else set()
    rides = wh.fact.dates(changed)
    # Rides without pickup time are on their dropoff date in the fact, and without date here.
    known = stored.dates({*changed, None}).select("ride_key")
    new = wh.publish(NEW_RIDES, rides.join(known, "ride_key", "left_anti").select("ride_key", "pickup_date_key"))
    keys = [row[0] for row in new.select("pickup_date_key").distinct().collect()]
    if keys:
        fresh = _mart_rides(stg, rides.where(in_dates(F.col("pickup_date_key"), keys)))
        if None in keys:
            fresh = fresh.unionByName(stored.dates([None]).where(~in_dates(date_key(F.col("dropoff_ts")), changed - {None})))
        stored.replace(fresh, keys)
    gained = stored.dates(keys).join(new.select("ride_key", F.lit(1).alias("is_new")), "ride_key", "left")
    report = wh.publish(REFRESHED, _daily_rows(gained, F.count("is_new").alias("new_rides")))
    days = wh.dated(AGG_DAILY, report.drop(MART_DATE, "new_rides").schema, MART_DATE)
    days.replace(report, keys)
    _publish_months(wh, days.frame())
    _finish(wh, built_from)
    return report.select(*DAILY_COLUMNS, "new_rides")


def restate_marts(wh: Warehouse) -> DataFrame:
    """Build the marts anew; returns the published daily figures this changes."""
    before = wh.publish(f"{AGG_DAILY}_before", wh.spark.table(wh.name(AGG_DAILY)).select(*DAILY_COLUMNS))
    return restated_figures(before, build_marts(wh, run_tests=False).daily)
