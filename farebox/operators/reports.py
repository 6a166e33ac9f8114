"""Operational reports over the source and the warehouse.

Every report is a DataFrame plan over whole tables; one-row reports combine
single-row aggregates by a union and a global aggregate, never a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import PROCESS_NAME, UNKNOWN_CITY, clean_text, micros_literal
from farebox.operators.dimensions import pooled, valid_city
from farebox.operators.enrichment import parse_responses
from farebox.operators.facts import keyed_rides
from farebox.operators.trips import Watermark, is_process, normalize_trips, source_high_water
from farebox.schemas import NORMALIZED_COLUMNS


def one_row(**parts: DataFrame) -> DataFrame:
    """Combine one-row, one-column aggregates into a single row.

    Each keyword names the output column; its DataFrame's only column becomes
    that column's value.
    """
    frames = [df.select(F.col(df.columns[0]).alias(name)) for name, df in parts.items()]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.agg(*[F.max(name).alias(name) for name in parts])


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- source profile


def zip_texts(trips: DataFrame) -> DataFrame:
    """Non-null ZIP texts of both sides of every trip (one row per occurrence)."""
    return pooled(normalize_trips(trips), "pickup_zipcode", "dropoff_zipcode", "zipcode")


def source_profile(trips: DataFrame) -> DataFrame:
    """Rows of the source and distinct ZIP texts over both sides."""
    return one_row(
        ride_rows=row_count(trips),
        distinct_zipcodes=zip_texts(trips).agg(F.count_distinct("zipcode")),
    )


def source_profile_approx(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct ZIP texts.

    ``rsd`` is the sketch's relative standard deviation; the estimate is
    deterministic for the same input.
    """
    return one_row(
        ride_rows=row_count(trips),
        distinct_zipcodes_approx=zip_texts(trips).agg(F.approx_count_distinct("zipcode", rsd)),
    )


def distinct_rides_approx(trips: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows with a fare and an estimate of distinct ride keys among them."""
    rides = keyed_rides(normalize_trips(trips))
    return one_row(
        rows_with_fare=row_count(rides),
        distinct_rides_approx=rides.agg(F.approx_count_distinct("ride_key", rsd)),
    )


def duplicate_source_rides(trips: DataFrame) -> DataFrame:
    """Ride keys the source carries more than once, with first and last landing times."""
    return (
        keyed_rides(normalize_trips(trips))
        .groupBy("ride_key")
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("source_rows") > 1)
    )


def future_dated_rows(trips: DataFrame) -> DataFrame:
    """Normalised rows whose event time lies after their landing time."""
    return normalize_trips(trips).where(F.col("event_ts") > F.col("ingested_at")).select(*NORMALIZED_COLUMNS)


def null_fare_rows(slice_rows: DataFrame) -> DataFrame:
    """Slice rows the fact load drops because their raw fare is null."""
    return slice_rows.where(F.col("raw_fare_missing")).select(*NORMALIZED_COLUMNS)


def invalid_zip(value: Column) -> Column:
    """True for a non-null raw ZIP that is not a positive five-digit code."""
    return value.isNotNull() & ((value <= F.lit(0)) | (value > F.lit(99999)))


def invalid_zip_rows(trips: DataFrame) -> DataFrame:
    """Source rows with an impossible pickup or dropoff ZIP, with the bad side."""
    bad_p = invalid_zip(F.col("pickup_zip"))
    bad_d = invalid_zip(F.col("dropoff_zip"))
    side = F.when(bad_p & bad_d, F.lit("both")).when(bad_p, F.lit("pickup")).otherwise(F.lit("dropoff"))
    return trips.where(bad_p | bad_d).select("pickup_zip", "dropoff_zip", "ingested_at", side.alias("bad_side"))


# ---------------------------------------------------------------- freshness and late data


def late_rows(trips: DataFrame, control: DataFrame, mark: Watermark, process: str = PROCESS_NAME) -> DataFrame:
    """Rows landed after the last load whose event lies at or before its watermark.

    The last load's time is the greatest updated_at of the process's rows.
    ``within_lookback`` rows are still taken by the next load, ``beyond_lookback``
    rows never will be.
    """
    last_load = _scalar_micros(control.where(is_process(process)).agg(F.max("updated_at")))
    rows = normalize_trips(trips).select(*NORMALIZED_COLUMNS)
    w = micros_literal(mark.mark_micros)
    cutoff = micros_literal(mark.cutoff_micros)
    if last_load is None:
        landed_after = F.lit(True)
    else:
        landed_after = F.col("ingested_at") > micros_literal(last_load)
    late = rows.where(landed_after & (F.col("event_ts") <= w))
    status = F.when(F.col("event_ts") > cutoff, F.lit("within_lookback")).otherwise(F.lit("beyond_lookback"))
    return late.select(*NORMALIZED_COLUMNS, status.alias("late_status"))


def watermark_lag(trips: DataFrame, control: DataFrame, process: str = PROCESS_NAME) -> DataFrame:
    """Per process: its mark and last write; for the ride load also the source's
    high-water mark, the rows pending beyond the mark and the lag in seconds."""
    marks = control.groupBy("process_name").agg(
        F.max("last_event_ts").alias("last_event_ts"), F.max("updated_at").alias("written_at")
    )
    # The ride load's mark is one value, read first and compared as a literal.
    mark = _scalar_micros(control.where(is_process(process)).agg(F.max("last_event_ts")))
    events = normalize_trips(trips).select("event_ts")
    beyond = F.lit(True) if mark is None else F.col("event_ts") > micros_literal(mark)
    pending = events.agg(F.count_if(beyond).alias("pending_rows")).select(
        F.lit(process).alias("process_name"), "pending_rows"
    )
    high = source_high_water(trips).select(F.lit(process).alias("process_name"), F.col("max_event_ts").alias("source_high_water"))
    joined = marks.join(pending, "process_name", "left").join(high, "process_name", "left")
    is_mine = is_process(process)
    lag = F.floor(
        (F.unix_micros("source_high_water") - F.unix_micros("last_event_ts")) / F.lit(1_000_000)
    ).cast("bigint")
    return joined.select(
        "process_name",
        "last_event_ts",
        "written_at",
        F.when(is_mine, F.col("source_high_water")).alias("source_high_water"),
        F.when(is_mine, F.coalesce(F.col("pending_rows"), F.lit(0).cast("bigint"))).alias("pending_rows"),
        F.when(is_mine, lag).alias("lag_seconds"),
    )


# ---------------------------------------------------------------- ZIP reference audits


def _scalar_micros(one_value: DataFrame) -> int | None:
    """The single timestamp of a one-row aggregate, in epoch microseconds."""
    return one_value.select(F.unix_micros(F.col(one_value.columns[0]))).first()[0]


def five_digits(value: Column) -> Column:
    return value.rlike(r"^[0-9]{5}\z")


def reference_drift(snapshot: DataFrame, reference: DataFrame) -> DataFrame:
    """Snapshot mappings that differ from the current reference in city or state."""
    snap = snapshot.select(
        F.col("zipcode"),
        clean_text(F.col("city")).alias("snapshot_city"),
        F.coalesce(clean_text(F.col("state")), F.lit("")).alias("snapshot_state"),
    ).where(
        five_digits(F.col("zipcode"))
        & F.col("snapshot_city").isNotNull()
        & (F.col("snapshot_city") != F.lit(""))
        & (F.col("snapshot_city") != F.lit(UNKNOWN_CITY))
    )
    ref = reference.where(valid_city(F.col("city_name"))).select(
        F.col("zipcode"),
        clean_text(F.col("city_name")).alias("reference_city"),
        F.coalesce(clean_text(F.col("state_code")), F.lit("")).alias("reference_state"),
    )
    return (
        snap.distinct()
        .join(ref, "zipcode", "inner")
        .where((F.col("snapshot_city") != F.col("reference_city")) | (F.col("snapshot_state") != F.col("reference_state")))
        .select("zipcode", "snapshot_city", "snapshot_state", "reference_city", "reference_state")
    )


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Each response with one outcome: resolved, no_city, bad_payload, http_error or timeout."""
    parsed = parse_responses(responses)
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != F.lit(200), F.lit("http_error"))
        .when(~F.col("succeeded"), F.lit("bad_payload"))
        .when(F.col("city_name") == F.lit(UNKNOWN_CITY), F.lit("no_city"))
        .otherwise(F.lit("resolved"))
    )
    return parsed.withColumn("outcome", outcome)


def lookup_service_health(responses: DataFrame) -> DataFrame:
    """Responses and distinct ZIPs per UTC fetch date and outcome."""
    return (
        lookup_outcomes(responses)
        .groupBy(F.to_date("fetched_at").alias("fetch_date"), "outcome")
        .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("zipcode").alias("distinct_zips"))
    )


# ---------------------------------------------------------------- warehouse reports


def unresolved_zip_rides(dim_zipcode: DataFrame, fact: DataFrame) -> DataFrame:
    """ZIPs with city key 0 and how many rides start or end in each.

    Rides are counted per pair of ZIPs first, so the join sees one row per ZIP.
    """
    unknown = dim_zipcode.where(F.col("city_key") == 0).select("zipcode", "zipcode_key")
    routes = fact.groupBy("pickup_zipcode_key", "dropoff_zipcode_key").agg(F.count(F.lit(1)).alias("n"))
    ends = [
        F.struct(F.col(f"{end}_zipcode_key").alias("key"), *[F.when(F.lit(end == side), F.col("n")).alias(side) for side in ("pickup", "dropoff")])
        for end in ("pickup", "dropoff")
    ]
    counts = routes.select(F.inline(F.array(*ends))).groupBy("key").agg(F.sum("pickup").alias("pickup"), F.sum("dropoff").alias("dropoff"))
    rides = [F.coalesce(side, F.lit(0)).cast("bigint").alias(f"{side}_rides") for side in ("pickup", "dropoff")]
    return unknown.join(counts, unknown["zipcode_key"] == counts["key"], "left").select("zipcode", *rides)


def null_zip_rides(fact: DataFrame, null_key: int = 42) -> DataFrame:
    """Rides whose pickup or dropoff ZIP key is the key a null ZIP receives."""
    return fact.where(
        (F.col("pickup_zipcode_key") == F.lit(null_key)) | (F.col("dropoff_zipcode_key") == F.lit(null_key))
    ).select("ride_key", "pickup_zipcode_key", "dropoff_zipcode_key")


def enrich_summary(reference: DataFrame, dim_city: DataFrame, dim_zipcode: DataFrame) -> DataFrame:
    """Reference, city and ZIP sizes and the ZIPs still mapped to city key 0."""
    return one_row(
        reference_rows=row_count(reference),
        city_rows=row_count(dim_city),
        zipcode_rows=row_count(dim_zipcode),
        unknown_zip_city_keys=dim_zipcode.agg(F.count_if(F.col("city_key") == 0)),
    )


__all__ = [
    "distinct_rides_approx",
    "duplicate_source_rides",
    "enrich_summary",
    "future_dated_rows",
    "invalid_zip_rows",
    "late_rows",
    "lookup_outcomes",
    "lookup_service_health",
    "null_fare_rows",
    "null_zip_rides",
    "one_row",
    "reference_drift",
    "row_count",
    "source_profile",
    "source_profile_approx",
    "table_counts",
    "unresolved_zip_rides",
    "watermark_lag",
]


def peak_rides_under_way(fct: DataFrame, longest_hours: int = 24, tasks: Sequence[int] = ()) -> DataFrame:
    """Most rides under way at once per UTC date, pickup city and state, and when.

    Rides that do not end after their start, or last longer than
    ``longest_hours`` (at most 24), are clock faults and left out. A ride is
    under way from its pickup until just before its dropoff; one across
    midnight counts on both dates. Each ride is moved once, to the task of its
    date and city, and parts into its start and end only there. ``tasks`` may
    hold the number of tasks.
    """
    lasts = F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")
    counted = fct.where((lasts > 0) & (lasts <= longest_hours * 3_600_000_000))
    first, last = F.to_date("pickup_ts"), F.to_date(F.expr("dropoff_ts - INTERVAL 1 MICROSECOND"))
    group = ["ride_date", "pickup_city", "pickup_state"]
    days = counted.withColumn("ride_date", F.explode(F.array_distinct(F.array(first, last))))
    placed = days.select(*group, "pickup_ts", "dropoff_ts").repartition(*tasks, *group)
    start = F.greatest("pickup_ts", F.col("ride_date").cast("timestamp"))
    end = F.when(F.to_date("dropoff_ts") == F.col("ride_date"), F.col("dropoff_ts"))
    moves = F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))
    steps = placed.select(*group, F.inline(moves)).where("at IS NOT NULL")
    # The sum takes in all starts and ends of the same instant.
    under_way = F.sum("step").over(Window.partitionBy(*group).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    peak = F.max(F.struct(F.col("under_way"), (-F.unix_micros("at")).alias("early")))
    found = steps.withColumn("under_way", under_way).groupBy(*group).agg(F.count_if(F.col("step") == 1).alias("rides"), peak.alias("peak"))
    return found.select(*group, "rides", F.col("peak.under_way").alias("peak_rides"), F.timestamp_micros(-F.col("peak.early")).alias("peak_at"))
