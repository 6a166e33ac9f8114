"""Repair after a clock fault.

An event dated far in the future moves the watermark past everything that
follows, so later rides are never loaded. The repair loads all rides that the
fact lacks, sets the watermark back to the latest event that had happened when
it landed, and makes later loads ignore the others for the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import PROCESS_NAME, SENTINEL_MICROS, event_time, micros_literal, ride_key
from farebox.operators.dimensions import date_rows, merge_dates, merge_zipcodes, zip_universe, zipcode_rows
from farebox.operators.facts import RIDE_COLUMNS, SPREAD, spread
from farebox.operators.layout import tasks_for
from farebox.operators.trips import is_process, normalize_trips, plausible
from farebox.plans.load import PLAUSIBLE_ONLY, profile_slice, upsert_rides
from farebox.session import joins_in_place, now_micros
from farebox.sources.warehouse import FACT, Warehouse

REPORT = "ride_repair_report"


def recover_lost_rides(wh: Warehouse, trips: DataFrame, process: str = PROCESS_NAME) -> DataFrame:
    """Load the rides that the fact lacks and repair the watermark.

    Returns rides and fares before and after per pickup date that gained rides
    (null for rides without pickup time), with the repaired watermark. The
    watermark is written last, so a repair that stops can be run again.
    """
    loaded_at, rows = micros_literal(now_micros()), normalize_trips(trips)
    tasks = tasks_for(wh.spark, trips.count())
    known = spread(wh.table(FACT), tasks).select("ride_key", SPREAD)
    given = spread(rows.where(~F.col("raw_fare_missing")).select(*RIDE_COLUMNS), tasks)
    keyed = given.withColumn("ride_key", ride_key(*[F.col(name) for name in RIDE_COLUMNS]))
    missing = keyed.join(known, ["ride_key", SPREAD], "left_anti").select(
        *RIDE_COLUMNS, event_time(F.col("pickup_ts"), F.col("dropoff_ts")).alias("event_ts"), F.lit(False).alias("raw_fare_missing")
    )
    try:
        with joins_in_place(wh.spark):
            lost = wh.stage("lost", missing)
        wh.replace("dim_date", merge_dates(wh.table("dim_date"), date_rows(lost, loaded_at)).drop("action"))
        zips = zipcode_rows(zip_universe(lost), wh.table("zip_city_reference"), loaded_at)
        wh.replace("dim_zipcode", merge_zipcodes(wh.table("dim_zipcode"), zips).drop("action"))
        upsert_rides(wh, lost, loaded_at, profile_slice(lost).touched_dates)
    finally:
        wh.unstage()
    mark = plausible(rows).agg(F.max(F.unix_micros("event_ts"))).first()[0]
    mark = micros_literal(SENTINEL_MICROS if mark is None else mark)
    # The load time tells this repair's rides from those before it.
    new = F.col("dw_loaded_at") == loaded_at
    after = wh.table(FACT).groupBy("pickup_date_key").agg(
        F.count("*").alias("rides_after"), F.sum("fare_amount").cast("decimal(22,2)").alias("fare_after"),
        F.count_if(new).alias("rides"), F.sum(F.when(new, F.col("fare_amount"))).alias("fare"),
    )
    report = after.where("rides > 0").select(
        "pickup_date_key", (F.col("rides_after") - F.col("rides")).alias("rides_before"), "rides_after",
        (F.col("fare_after") - F.col("fare")).cast("decimal(22,2)").alias("fare_before"), "fare_after", mark.alias("watermark_ts"),
    )
    report = wh.publish(REPORT, report)
    wh.set_property("etl_watermark", PLAUSIBLE_ONLY, "true")
    control, mine = wh.table("etl_watermark"), is_process(process)
    moved = {"last_event_ts": F.when(mine, mark).otherwise(F.col("last_event_ts")), "updated_at": F.when(mine, loaded_at).otherwise(F.col("updated_at"))}
    wh.replace("etl_watermark", control.withColumns(moved))
    return report
