"""Trip normalisation, the watermark, and the incremental slice.

The watermark is a one-row scalar: it is read on the driver first and the
slice is filtered with a literal cutoff, so the predicate reaches the Parquet
scan (row groups entirely before the cutoff are skipped) instead of becoming a
nested-loop join with the control table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import (
    LOOKBACK,
    PROCESS_NAME,
    SENTINEL_MICROS,
    event_time,
    fare_decimal,
    micros_literal,
    sentinel_ts,
    zip_text,
)
from farebox.schemas import NORMALIZED_COLUMNS


def normalize_trips(trips: DataFrame, *further: str) -> DataFrame:
    """Typed trip rows: timestamps, five-character ZIP text, DECIMAL(12,2) fare, event time.

    One output row per input row; ``raw_fare_missing`` is kept so that the
    fact load can drop rows whose raw fare is null (the test is on the raw
    value, before the cast). A source without ``ingested_at`` gives nulls there.
    ``further`` source columns are passed through.
    """
    pickup = F.col("tpep_pickup_datetime").cast("timestamp")
    dropoff = F.col("tpep_dropoff_datetime").cast("timestamp")
    return trips.select(
        pickup.alias("pickup_ts"),
        dropoff.alias("dropoff_ts"),
        zip_text(F.col("pickup_zip")).alias("pickup_zipcode"),
        zip_text(F.col("dropoff_zip")).alias("dropoff_zipcode"),
        fare_decimal(F.col("fare_amount")).alias("fare_amount"),
        event_time(pickup, dropoff).alias("event_ts"),
        (F.col("ingested_at") if "ingested_at" in trips.columns else F.lit(None).cast("timestamp")).alias("ingested_at"),
        F.col("fare_amount").isNull().alias("raw_fare_missing"),
        *further,
    )


def normalized_view(trips: DataFrame) -> DataFrame:
    """The normalised columns only, as reports show them."""
    return normalize_trips(trips).select(*NORMALIZED_COLUMNS)


def is_process(name: str = PROCESS_NAME) -> Column:
    """Exact match on the process name (case and spaces matter)."""
    return F.col("process_name") == F.lit(name)


def watermark_micros(control: DataFrame, process: str = PROCESS_NAME) -> int:
    """The process's high-water mark in epoch microseconds, or the 1900 sentinel.

    The greatest non-null mark among the process's rows counts. The control
    table holds one row per process, so collecting this one value is cheap.
    """
    row = (
        control.where(is_process(process))
        .agg(F.coalesce(F.max("last_event_ts"), sentinel_ts()).alias("w"))
        .select(F.unix_micros("w").alias("w"))
        .first()
    )
    return SENTINEL_MICROS if row is None or row["w"] is None else int(row["w"])


@dataclass(frozen=True)
class Watermark:
    """A watermark and the cutoff of the next slice (``mark - lookback``)."""

    mark_micros: int
    lookback: timedelta = LOOKBACK

    @property
    def cutoff_micros(self) -> int:
        return self.mark_micros - int(self.lookback.total_seconds() * 1_000_000)

    def frame(self, spark) -> DataFrame:
        """One row: last_event_ts and cutoff_ts."""
        return spark.range(1).select(
            micros_literal(self.mark_micros).alias("last_event_ts"),
            micros_literal(self.cutoff_micros).alias("cutoff_ts"),
        )


def read_watermark(control: DataFrame, lookback: timedelta = LOOKBACK, process: str = PROCESS_NAME) -> Watermark:
    return Watermark(watermark_micros(control, process), lookback)


def after_cutoff(trips: DataFrame, cutoff_micros: int) -> DataFrame:
    """Raw trip rows whose event time is strictly after the cutoff.

    For a cutoff at or after the 1900 sentinel, ``event_ts > c`` is the same as
    ``pickup > c OR dropoff > c``, which Parquet can push down. Before the
    sentinel (first load) every row passes, rows without timestamps included.
    """
    if cutoff_micros < SENTINEL_MICROS:
        return trips
    c = micros_literal(cutoff_micros)
    return trips.where((F.col("tpep_pickup_datetime") > c) | (F.col("tpep_dropoff_datetime") > c))


def incremental_slice(trips: DataFrame, watermark: Watermark) -> DataFrame:
    """Normalised rows the next load must process (event_ts > cutoff, strictly)."""
    return normalize_trips(after_cutoff(trips, watermark.cutoff_micros))


def plausible(rows: DataFrame) -> DataFrame:
    """Normalised rows whose event had happened when they landed; others are clock faults."""
    return rows.where(F.col("event_ts") <= F.col("ingested_at"))


def source_high_water(trips: DataFrame) -> DataFrame:
    """One row: max_event_ts over all rows, or the sentinel for an empty source.

    Computed as the greater of max(pickup) and max(dropoff), which equals the
    greatest event time and needs only the two timestamp columns.
    """
    return trips.agg(
        F.greatest(
            F.coalesce(F.max("tpep_pickup_datetime"), sentinel_ts()),
            F.coalesce(F.max("tpep_dropoff_datetime"), sentinel_ts()),
        ).alias("max_event_ts")
    )


def advance_watermark(control: DataFrame, high_water: Column, updated_at: Column, process: str = PROCESS_NAME) -> DataFrame:
    """The control table after moving the process's mark monotonically to ``high_water``.

    Every row of the process takes the greater of its own mark and the high
    water (a null own mark takes the high water); without such a row one is
    added. Other processes are unchanged. ``high_water`` must be a literal
    or a scalar expression.
    """
    mine = is_process(process)
    updated = control.select(
        F.col("process_name"),
        F.when(mine, F.greatest(F.col("last_event_ts"), high_water)).otherwise(F.col("last_event_ts")).alias("last_event_ts"),
        F.when(mine, updated_at).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    seed = control.sparkSession.range(1).select(
        F.lit(process).alias("process_name"),
        high_water.alias("last_event_ts"),
        updated_at.alias("updated_at"),
    )
    missing = seed.join(control.where(mine).select("process_name"), "process_name", "left_anti")
    return updated.unionByName(missing)


def seed_watermark(control: DataFrame, updated_at: Column, process: str = PROCESS_NAME) -> DataFrame:
    """The control table with ``(process, 1900-01-01)`` added when no row has that name."""
    seed = control.sparkSession.range(1).select(
        F.lit(process).alias("process_name"),
        sentinel_ts().alias("last_event_ts"),
        updated_at.alias("updated_at"),
    )
    missing = seed.join(control.where(is_process(process)).select("process_name"), "process_name", "left_anti")
    return control.select("process_name", "last_event_ts", "updated_at").unionByName(missing)
