"""ZIP-to-city enrichment: which ZIPs lack a city, and what the lookup service answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import UNKNOWN_CITY, lookup_fields
from farebox.operators.dimensions import latest_by
from farebox.operators.merge import Insert, WhenMatched, merge_into, s

LOOKUP_SOURCE = "zip_lookup_api"


def missing_zips(universe: DataFrame, reference: DataFrame) -> DataFrame:
    """Universe ZIPs whose reference mapping is absent, null or UNKNOWN.

    The UNKNOWN test upper-cases without trimming, so ' unknown ' and blank
    cities are not retried. Ordered by ZIP text.
    """
    ref = reference.select(F.col("zipcode").alias("__zip"), F.col("city_name").alias("__city"))
    joined = universe.join(ref, universe["zipcode"] == ref["__zip"], "left")
    missing = joined.where(
        F.col("__zip").isNull() | (F.upper(F.coalesce(F.col("__city"), F.lit(UNKNOWN_CITY))) == F.lit(UNKNOWN_CITY))
    )
    return missing.select("zipcode").distinct().orderBy("zipcode")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Each response with its parsed city_name/state_code and a success flag."""
    succeeded, city_name, state_code = lookup_fields(F.col("http_status"), F.col("payload"))
    return responses.select(
        "fetch_id",
        "zipcode",
        "fetched_at",
        "http_status",
        succeeded.alias("succeeded"),
        city_name.alias("city_name"),
        state_code.alias("state_code"),
    )


def latest_per_zip(parsed: DataFrame) -> DataFrame:
    """The parsed answer of each ZIP's latest response (greatest fetched_at, then fetch_id)."""
    return latest_by(parsed, ["zipcode"], ["fetched_at", "fetch_id"]).select(
        "zipcode", "fetch_id", "fetched_at", "city_name", "state_code"
    )


def lookup_batch(missing: DataFrame, latest: DataFrame, updated_at: Column) -> DataFrame:
    """Reference rows for the missing ZIPs: the latest lookup answer, or UNKNOWN/''."""
    answers = latest.select(F.col("zipcode").alias("__zip"), F.col("city_name").alias("__city"), F.col("state_code").alias("__state"))
    joined = missing.join(answers, missing["zipcode"] == answers["__zip"], "left")
    return joined.select(
        F.col("zipcode"),
        F.coalesce(F.col("__city"), F.lit(UNKNOWN_CITY)).alias("city_name"),
        F.coalesce(F.col("__state"), F.lit("")).alias("state_code"),
        F.lit(LOOKUP_SOURCE).alias("source"),
        updated_at.alias("updated_at"),
    )


def merge_reference(reference: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert lookup results on zipcode; untouched reference rows stay as they are."""
    update = WhenMatched({c: s(c) for c in ["city_name", "state_code", "source", "updated_at"]})
    return merge_into(reference, batch, ["zipcode"], [update], Insert())
