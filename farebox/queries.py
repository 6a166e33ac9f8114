"""The warehouse's jobs and reports as functions of (spark, folder).

Each function reads the input tables stored as Parquet under ``folder``
(``taxi_trips``, ``zip_city_snapshot``, ``zip_city_reference``,
``zip_lookup_responses``, ``etl_watermark``), runs one job or report of the
warehouse on Spark, and returns its result as a DataFrame. Jobs that write
tables do so in a fresh warehouse namespace under the session's shared
folder, so a call never disturbs another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import city_key, clean_text, micros_literal, zipcode_key
from farebox.operators.backfill import landing_day_marks, quarter_starts
from farebox.operators.dimensions import (
    city_source,
    date_rows,
    merge_dates,
    merge_zipcodes,
    snapshot_cities,
    valid_city,
    zip_universe,
    zipcode_rows,
)
from farebox.operators.enrichment import latest_per_zip, missing_zips as missing_zip_rows, parse_responses
from farebox.operators.facts import current_rides as latest_rides, fact_rows, keyed_rides
from farebox.operators.layout import analyze, cluster_table, recorded_size, recorded_stats, tasks_for
from farebox.operators.fares import audit_fares
from farebox.operators.marts import city_flows as flows_of, fct_rides, monthly_report, reconciliation, small_side
from farebox.operators.quality import fact_foreign_keys
from farebox.operators.reports import (
    distinct_rides_approx as approx_distinct_rides,
    duplicate_source_rides as repeated_rides,
    future_dated_rows,
    invalid_zip_rows as impossible_zip_rows,
    late_rows,
    lookup_service_health as service_health,
    null_fare_rows as fare_missing_rows,
    null_zip_rides,
    peak_rides_under_way as peak_rides,
    reference_drift,
    source_profile as profile,
    source_profile_approx as approx_profile,
    table_counts,
    unresolved_zip_rides as rides_of_unresolved_zips,
    watermark_lag,
)
from farebox.operators.snapshot import clean_snapshot, quarantined_snapshot
from farebox.operators.trips import (
    advance_watermark,
    incremental_slice as slice_rows,
    normalize_trips,
    normalized_view,
    read_watermark,
    source_high_water as high_water,
)
from farebox.plans.enrich import run_city_enrichment, summary_frame, updated_reference
from farebox.plans.load import load_summary as load_counts
from farebox.plans.load import now_micros, run_incremental_load, seed_tables
from farebox.plans.marts import build_marts, publish_staging
from farebox.plans.repair import recover_lost_rides
from farebox.plans.replay import replay_days
from farebox.plans.runs import bootstrap_dimensions, daily_job, enriched, full_load, given_warehouse, load_and_clean_up
from farebox.schemas import FACT_COLUMNS, LOOKUP_RESPONSES, NORMALIZED_COLUMNS
from farebox.session import use_utc
from farebox.sources.tables import SourceTables
from farebox.sources.warehouse import FACT, Warehouse
from farebox.streaming.fact_stream import DAILY_STATE, daily_city_metrics, run_fact_stream, trip_stream

# 2025-07-01 00:00:00 UTC: rides landed before are learned from, later ones audited.
AUDIT_START = 1_751_328_000_000_000
WAREHOUSE_TABLES = ["dim_city", "dim_zipcode", "dim_date", "fact_taxi_rides"]


def _src(spark: SparkSession, folder: str) -> SourceTables:
    use_utc(spark)
    return SourceTables(spark, folder)


def _now():
    return micros_literal(now_micros())


def _fact(wh) -> DataFrame:
    return wh.table(FACT).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- source and slice


def trips_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip row typed and normalised (ZIP text, two-decimal fare, event time)."""
    return normalized_view(_src(spark, folder).trips())


def watermark_read(spark: SparkSession, folder: str) -> DataFrame:
    """The ride load's high-water mark and the next slice's cutoff."""
    return read_watermark(_src(spark, folder).control()).frame(spark)


def incremental_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised source rows with event time strictly after the cutoff."""
    src = _src(spark, folder)
    return slice_rows(src.trips(), read_watermark(src.control())).select(*NORMALIZED_COLUMNS)


def source_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest event time of the whole source."""
    return high_water(_src(spark, folder).trips())


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The control table after moving the ride load's mark to the source's high water."""
    src = _src(spark, folder)
    high = high_water(src.trips()).select(F.unix_micros("max_event_ts")).first()[0]
    control = advance_watermark(src.control(), micros_literal(high), _now())
    return control.select("process_name", "last_event_ts")


def null_fare_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows the ride load drops for a missing fare."""
    src = _src(spark, folder)
    return fare_missing_rows(slice_rows(src.trips(), read_watermark(src.control())))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed after the last load behind its watermark, inside or beyond the lookback."""
    src = _src(spark, folder)
    control = src.control()
    return late_rows(src.trips(), control, read_watermark(control))


def watermark_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each process's mark; for the ride load the source's lead over it."""
    src = _src(spark, folder)
    return watermark_lag(src.trips(), src.control())


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows and distinct ZIP texts."""
    return profile(_src(spark, folder).trips())


def source_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows and a sketch estimate of distinct ZIP texts."""
    return approx_profile(_src(spark, folder).trips())


def distinct_rides_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a fare and a sketch estimate of distinct ride keys."""
    return approx_distinct_rides(_src(spark, folder).trips())


def duplicate_source_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Ride keys the source delivers more than once."""
    return repeated_rides(_src(spark, folder).trips())


def future_dated_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose event time lies after their landing time."""
    return future_dated_rows(_src(spark, folder).trips())


def invalid_zip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a ZIP that cannot be a five-digit code."""
    return impossible_zip_rows(_src(spark, folder).trips())


def fare_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rides landed since July 2025 beside the fare that earlier rides suggest."""
    return audit_fares(_src(spark, folder).trips(), AUDIT_START)


def zip_universe_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ZIP texts of all rides."""
    return zip_universe(normalize_trips(_src(spark, folder).trips()))


# ---------------------------------------------------------------- dimensions and keys


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows of every pickup or dropoff date of the source."""
    rows = date_rows(normalize_trips(_src(spark, folder).trips()), _now())
    return rows.drop("dw_loaded_at")


def dim_zipcode_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The slice's ZIPs mapped to cities through the reference, with surrogate keys."""
    src = _src(spark, folder)
    rows = slice_rows(src.trips(), read_watermark(src.control()))
    return zipcode_rows(zip_universe(rows), src.zip_reference(), _now()).select("zipcode", "zipcode_key", "city_key")


def fact_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed ride rows of the slice, one per ride key."""
    src = _src(spark, folder)
    return fact_rows(slice_rows(src.trips(), read_watermark(src.control())), _now()).select(*FACT_COLUMNS)


def current_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride once, with its latest fare and the number of fares delivered for it."""
    return latest_rides(normalize_trips(_src(spark, folder).trips()))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP and city natural values with their surrogate keys."""
    src = _src(spark, folder)
    zips = zip_universe(normalize_trips(src.trips())).select(
        F.lit("zip").alias("kind"), F.col("zipcode").alias("natural"), zipcode_key(F.col("zipcode")).alias("surrogate")
    )
    # Distinct by name, not by key: two names with one key must both show.
    city, state = clean_text(F.col("city_name")), F.coalesce(clean_text(F.col("state_code")), F.lit(""))
    cities = src.zip_reference().where(valid_city(F.col("city_name"))).select(
        F.lit("city").alias("kind"), F.concat_ws("|", city, state).alias("natural"), city_key(city, state).alias("surrogate")
    )
    return zips.unionByName(cities.distinct())


def bootstrap_dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """A city dimension rebuilt from the ZIP snapshot (UNKNOWN plus every snapshot city)."""
    return snapshot_cities(_src(spark, folder).zip_snapshot(), _now()).select("city_key", "city_name", "state_code")


def bootstrap_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """City and ZIP dimensions of the full-load warehouse replaced from the ZIP snapshot."""
    src = _src(spark, folder)
    wh, _ = full_load(src)
    bootstrap_dimensions(wh, src.zip_snapshot())
    return wh.table("dim_zipcode").select("zipcode", "zipcode_key", "city_key")


def zip_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Usable cleaned mappings of the ZIP snapshot; the other rows go to the table zip_snapshot_quarantine."""
    src = _src(spark, folder)
    wh = given_warehouse(src, control=False, reference=False)
    wh.publish("zip_snapshot_quarantine", quarantined_snapshot(src.zip_snapshot()))
    return clean_snapshot(src.zip_snapshot())


def zip_reference_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot mappings that differ from the current reference."""
    src = _src(spark, folder)
    return reference_drift(src.zip_snapshot(), src.zip_reference())


# ---------------------------------------------------------------- enrichment


def missing_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ZIPs whose reference mapping is absent or UNKNOWN."""
    src = _src(spark, folder)
    return missing_zip_rows(zip_universe(normalize_trips(src.trips())), src.zip_reference())


def lookup_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup response parsed into a cleaned city and state."""
    parsed = parse_responses(_src(spark, folder).lookup_responses())
    return parsed.select("fetch_id", "zipcode", "fetched_at", "city_name", "state_code")


def lookup_parse_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup responses with white space of every Unicode kind, parsed like the others."""
    responses = spark.read.schema(LOOKUP_RESPONSES).parquet(_src(spark, folder).path("zip_lookup_unicode_responses"))
    return parse_responses(responses).select("fetch_id", "zipcode", "fetched_at", "city_name", "state_code")


def lookup_latest_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed latest response per ZIP."""
    return latest_per_zip(parse_responses(_src(spark, folder).lookup_responses()))


def lookup_service_health(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup responses per fetch date and outcome."""
    return service_health(_src(spark, folder).lookup_responses())


def reference_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The reference after writing the lookup answers of its missing ZIPs."""
    src = _src(spark, folder)
    merged = updated_reference(src.zip_reference(), src.trips(), src.lookup_responses(), _now())
    return merged.drop("action")


def dim_city_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid cities of the reference with their keys."""
    return city_source(_src(spark, folder).zip_reference())


def zipcode_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The full-load ZIP dimension refreshed for every source ZIP through the updated reference."""
    src = _src(spark, folder)
    wh, _ = full_load(src)
    loaded_at = _now()
    reference = updated_reference(src.zip_reference(), src.trips(), src.lookup_responses(), loaded_at).drop("action")
    rows = zipcode_rows(zip_universe(normalize_trips(src.trips())), reference, loaded_at)
    merged = merge_zipcodes(wh.table("dim_zipcode"), rows)
    return merged.select("zipcode", "zipcode_key", "city_key", "action")


def city_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP dimension after the full load and the city enrichment."""
    wh, _ = enriched(_src(spark, folder))
    return wh.table("dim_zipcode").select("zipcode", "zipcode_key", "city_key")


def enrich_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts reported at the end of the city enrichment."""
    wh, _ = enriched(_src(spark, folder))
    return summary_frame(wh)


def unresolved_zip_rides(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs still without a city after enrichment and their ride counts."""
    wh, _ = enriched(_src(spark, folder))
    return rides_of_unresolved_zips(wh.table("dim_zipcode"), wh.table(FACT))


def daily_load_and_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled job (ride load, then city enrichment) and its enrichment counts."""
    src = _src(spark, folder)
    wh = given_warehouse(src)
    daily_job(wh, src)
    return summary_frame(wh)


# ---------------------------------------------------------------- loads


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse tables where absent and seed UNKNOWN and the watermark row."""
    wh = given_warehouse(_src(spark, folder), reference=False)
    seed_tables(wh, _now())
    return wh.table("etl_watermark").select("process_name", "last_event_ts")


def initial_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ride table after the first load into an empty warehouse."""
    wh, _ = full_load(_src(spark, folder))
    return _fact(wh)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ride table after the nightly load from the given watermark."""
    src = _src(spark, folder)
    wh = given_warehouse(src)
    run_incremental_load(wh, src.trips())
    return _fact(wh)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Table sizes and the new watermark at the end of the nightly load."""
    src = _src(spark, folder)
    wh = given_warehouse(src)
    run_incremental_load(wh, src.trips())
    return load_counts(wh)


def fact_null_zip_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rides whose ZIP was null (ZIP key 42)."""
    wh, _ = full_load(_src(spark, folder))
    return null_zip_rides(wh.table(FACT))


def backfill_warehouse(src: SourceTables) -> Warehouse:
    """A warehouse loaded as if the nightly load had run once per landing day."""
    wh = given_warehouse(src, control=False)
    replay_days(wh, src.trips())
    return wh


def backfill_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The ride table after replaying the nightly load once per landing day."""
    return _fact(backfill_warehouse(_src(spark, folder)))


def lost_ride_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Dates that gain rides when everything the daily replay lost is loaded, and the repaired watermark."""
    src = _src(spark, folder)
    return recover_lost_rides(backfill_warehouse(src), src.trips())


def lookback_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rides the daily replay never loads although the full load has them.

    Each keyed row is flagged with whether the run of its landing day takes it
    (one broadcast lookup of the per-day cutoffs); a ride is lost when none of
    its rows is taken. One grouping by ride key, no anti join.
    """
    src = _src(spark, folder)
    marks = landing_day_marks(src.trips())
    rows = keyed_rides(normalize_trips(src.trips()))
    cutoffs = small_side(marks.select(F.col("landing_date").alias("__day"), F.col("cutoff_ts").alias("__cutoff")))
    flagged = rows.join(cutoffs, F.to_date(rows["ingested_at"]) == cutoffs["__day"], "left")
    taken = F.coalesce(F.col("event_ts") > F.col("__cutoff"), F.lit(False))
    per_ride = flagged.groupBy("ride_key").agg(
        F.max(taken).alias("__taken"),
        F.first("pickup_ts").alias("pickup_ts"),
        F.first("dropoff_ts").alias("dropoff_ts"),
        F.first("fare_amount").alias("fare_amount"),
        F.first("event_ts").alias("event_ts"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    lost = per_ride.where(~F.col("__taken"))
    at_landing = marks.select(F.col("landing_date"), F.col("watermark_at_start").alias("watermark_at_landing"))
    return lost.join(small_side(at_landing), F.to_date(lost["first_ingested_at"]) == at_landing["landing_date"], "left").select(
        "ride_key", "pickup_ts", "dropoff_ts", "fare_amount", "event_ts", "first_ingested_at", "watermark_at_landing"
    )


def cluster_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The full-load ride table after clustering the four warehouse tables."""
    wh, _ = full_load(_src(spark, folder))
    for table in WAREHOUSE_TABLES:
        cluster_table(wh, table)
    return _fact(wh)


def version_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each table before and after quarterly loads that are each followed by a clean-up.

    The rows before a load are read from the version it replaced, after the clean-up.
    """
    src = _src(spark, folder)
    wh, tables = given_warehouse(src, control=False), [FACT, "dim_date", "dim_zipcode"]
    counts = []
    for moment in quarter_starts(src.trips()):
        load_and_clean_up(wh, src.trips(), moment)
        for table in tables:
            counts.append((moment, table, recorded_size(wh, table)[0], wh.before(table, moment).count()))
    rows = spark.createDataFrame(counts, "load_ts bigint, table_name string, rows_now bigint, rows_before bigint")
    return rows.withColumn("load_ts", F.timestamp_micros("load_ts"))


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics recorded for the enriched warehouse's tables."""
    wh, _ = enriched(_src(spark, folder))
    for table in WAREHOUSE_TABLES:
        analyze(wh, table)
    return recorded_stats(wh, WAREHOUSE_TABLES)


def runbook_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each warehouse table after load and enrichment."""
    wh, _ = enriched(_src(spark, folder))
    return table_counts({t: wh.table(t) for t in WAREHOUSE_TABLES})


# ---------------------------------------------------------------- marts and data tests


def _marts(spark: SparkSession, folder: str, run_tests: bool = False):
    wh, _ = enriched(_src(spark, folder))
    return wh, build_marts(wh, run_tests)


def mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched ride mart (after the full model build and its tests)."""
    return _marts(spark, folder, run_tests=True)[1].fct_rides


def peak_rides_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """The most rides under way at once per day and pickup city, and when."""
    rides = _marts(spark, folder)[1].fct_rides
    return peak_rides(rides, tasks=tasks_for(spark, rides.count()))


def agg_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ride metrics by pickup city and state."""
    return _marts(spark, folder)[1].daily


def agg_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ride metrics by pickup city and state."""
    return _marts(spark, folder)[1].monthly


def city_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Typical fare, long trips, growth and rank of each pickup city per month."""
    return monthly_report(_marts(spark, folder)[1].fct_rides)


def city_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Rides between cities per month beside those in the opposite direction."""
    return flows_of(_marts(spark, folder)[1].fct_rides)


def staging_rides(spark: SparkSession, folder: str) -> DataFrame:
    """The staging view of the ride fact."""
    wh, _ = enriched(_src(spark, folder))
    return publish_staging(wh)["stg_taxi__rides"]


def dim_city_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride's pickup and dropoff ZIP resolved to city and state."""
    wh, _ = enriched(_src(spark, folder))
    fct = fct_rides(wh.table(FACT), wh.table("dim_zipcode"), wh.table("dim_city"), wh.table("dim_date"))
    return fct.select(
        "ride_key", "pickup_zipcode", "pickup_city", "pickup_state", "dropoff_zipcode", "dropoff_city", "dropoff_state"
    )


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ride count and fare total of fact, mart and aggregates side by side."""
    wh, marts = _marts(spark, folder)
    return reconciliation(wh.table(FACT), marts.fct_rides, marts.daily, marts.monthly)


def dq_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All fourteen data tests, one row each."""
    return _marts(spark, folder, run_tests=True)[1].tests


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    return dq_suite(spark, folder).where(F.col("test") == "unique").select("model", "column_name", "failures")


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return dq_suite(spark, folder).where(F.col("test") == "not_null").select("model", "column_name", "failures")


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return dq_suite(spark, folder).where(F.col("test") == "relationships").select("model", "column_name", "failures")


def dq_fact_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null and dangling fact rows per foreign key column."""
    wh, _ = enriched(_src(spark, folder))
    return fact_foreign_keys(wh.table(FACT), wh.table("dim_date"), wh.table("dim_zipcode"))


def monthly_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly city metrics over the ride table the daily replay leaves."""
    src = _src(spark, folder)
    wh = backfill_warehouse(src)
    run_city_enrichment(wh, src.trips(), src.lookup_responses())
    return build_marts(wh, run_tests=False).monthly



# ---------------------------------------------------------------- streaming


def streaming_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ride table after streaming every landed trip row through the ride load."""
    src = _src(spark, folder)
    wh = given_warehouse(src, control=False)
    run_fact_stream(wh, trip_stream(spark, src.path("taxi_trips")), f"{wh.root}/_checkpoints/fact_stream")
    return _fact(wh)


def streaming_daily_city_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-city ride metrics kept current by the streaming ride load."""
    src = _src(spark, folder)
    wh = given_warehouse(src, control=False)
    run_city_enrichment(wh, src.trips(), src.lookup_responses(), maintain=False)
    run_fact_stream(wh, trip_stream(spark, src.path("taxi_trips")), f"{wh.root}/_checkpoints/fact_stream", daily=True)
    return daily_city_metrics(spark.table(wh.name(DAILY_STATE)))


# ---------------------------------------------------------------- merge outcomes


def keyed_merge_semantics(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts of the keyed merge in the enrichment's two reference-driven upserts.

    One row per (merge, action): the reference upsert of the lookup answers,
    and the ZIP dimension refresh from the given reference to the updated one.
    """
    src = _src(spark, folder)
    loaded_at = _now()
    given = src.zip_reference()
    reference = updated_reference(given, src.trips(), src.lookup_responses(), loaded_at)
    zips = zip_universe(normalize_trips(src.trips()))
    refreshed = merge_zipcodes(zipcode_rows(zips, given, loaded_at), zipcode_rows(zips, reference.drop("action"), loaded_at))
    counts = [
        frame.groupBy("action").count().select(F.lit(name).alias("merge"), "action", F.col("count").alias("rows"))
        for name, frame in (("zip_city_reference", reference), ("dim_zipcode", refreshed))
    ]
    return counts[0].unionByName(counts[1])
