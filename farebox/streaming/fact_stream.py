"""The ride load as a Structured Streaming job.

Landed trip files are read as a file stream; every micro-batch is
normalised, keyed and merged into the warehouse exactly like a nightly
slice: its dates are inserted into dim_date, its ZIPs upserted into
dim_zipcode, its rides upserted into the touched fact partitions. The
stream's checkpoint (in the shared folder) records which files were
processed, so a restarted query continues where it stopped; since every
merge is keyed, a batch replayed after a failure changes nothing.

No row is dropped for lateness: the stream's own progress, not event time,
decides what is new.

Optionally the job keeps a daily per-city aggregate current. Its state holds
additive measures (count, fare sum, duration sum and count) per ride date,
pickup date, city and state. After a batch the rows of the touched ride dates
are computed anew from the stored rides and replace theirs; other dates are
neither read nor written.
The published figures are summed from the state, so they equal the batch
aggregate over the whole fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox import schemas
from farebox.functions import micros_literal, trip_duration_seconds
from farebox.operators.dimensions import date_rows, merge_dates, merge_zipcodes, zip_universe, zipcode_rows
from farebox.operators.marts import figures, ride_sums, small_side, summed, zip_cities
from farebox.operators.trips import normalize_trips
from farebox.plans.load import now_micros, profile_slice, seed_tables, upsert_rides
from farebox.sources.dated import DatedTable
from farebox.sources.warehouse import FACT_PARTITION, Warehouse

DAILY_STATE = "agg_rides_daily_by_city_state"
GROUP = ["pickup_date", "pickup_city", "pickup_state"]


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jvm_path).isDirectory()


def trip_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 200) -> DataFrame:
    """Trip rows of the Parquet files landing under ``landing`` as a stream.

    ``landing`` is a folder that trip files land in; a single Parquet file
    is streamed from its folder with a file-name filter. A batch takes at most
    ``max_files_per_trigger`` files (None: all that have landed).
    """
    reader = spark.readStream.schema(schemas.TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, landing):
        return reader.parquet(landing)
    folder, _, name = landing.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def _state_table(wh: Warehouse) -> DatedTable:
    columns = "pickup_date date, pickup_city string, pickup_state string, ride_count bigint, fare_sum decimal(38,2), "
    return wh.dated(DAILY_STATE, StructType.fromDDL(columns + "duration_sum decimal(38,0), duration_count bigint"), FACT_PARTITION)


@dataclass
class BatchMerger:
    """The ``foreachBatch`` function: merges one micro-batch into the warehouse."""

    wh: Warehouse
    daily: bool = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        try:
            # Written once: every step below reads the same rows.
            self._merge(wh.stage("batch", normalize_trips(batch)), micros_literal(now_micros()))
        finally:
            wh.unstage()

    def _merge(self, rows: DataFrame, loaded_at: Column) -> None:
        wh = self.wh
        profile = profile_slice(rows)
        wh.replace("dim_date", merge_dates(wh.table("dim_date"), date_rows(rows, loaded_at)).drop("action"))
        zips = zipcode_rows(zip_universe(rows), wh.table("zip_city_reference"), loaded_at)
        wh.replace("dim_zipcode", merge_zipcodes(wh.table("dim_zipcode"), zips).drop("action"))
        if profile.touched_dates:
            upsert_rides(wh, rows, loaded_at, profile.touched_dates)
            if self.daily:
                self.refresh_daily(profile.touched_dates)

    def refresh_daily(self, touched: list[int | None]) -> None:
        """Recompute the state of the given ride dates from the stored rides.

        Nothing is added to earlier sums, so a batch that is run again after
        a stop anywhere leaves the same figures.
        """
        wh = self.wh
        zc = small_side(zip_cities(wh.table("dim_zipcode"), wh.table("dim_city")))
        pick = zc.select(F.col("zipcode_key").alias("__pk"), F.col("city_name").alias("pickup_city"), F.col("state_code").alias("pickup_state"))
        dates = small_side(wh.table("dim_date").select(F.col("date_key").alias("__d"), F.col("full_date").alias("pickup_date")))
        stored = wh.fact.dates(touched)
        rides = stored.join(pick, stored["pickup_zipcode_key"] == pick["__pk"], "left").join(
            dates, stored["pickup_date_key"] == dates["__d"], "left"
        )
        seconds = trip_duration_seconds(F.col("pickup_ts"), F.col("dropoff_ts"))
        fresh = rides.withColumn("trip_duration_seconds", seconds).groupBy(FACT_PARTITION, *GROUP).agg(*ride_sums())
        _state_table(wh).replace(fresh, touched)


def run_fact_stream(
    wh: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    *,
    daily: bool = False,
    available_now: bool = True,
) -> None:
    """Run the streaming ride load until the landed files are processed.

    ``checkpoint`` is the query's checkpoint folder in shared storage; run
    again with the same folder to resume.
    """
    wh.create()
    seed_tables(wh, micros_literal(now_micros()))
    writer = stream.writeStream.foreachBatch(BatchMerger(wh, daily)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    writer.start().awaitTermination()


def daily_city_metrics(state: DataFrame) -> DataFrame:
    """The daily per-city aggregate derived from the additive state."""
    return summed(state, *GROUP).select(*GROUP, *figures())


__all__ = ["BatchMerger", "daily_city_metrics", "run_fact_stream", "trip_stream"]
