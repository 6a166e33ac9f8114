"""The nightly city enrichment.

Steps, in this order: seed the UNKNOWN city; find the ZIPs the rides use whose
reference mapping is absent or UNKNOWN; take each one's latest answer of the
ZIP lookup service (a table of recorded responses stands in for the
service); upsert those answers into zip_city_reference; upsert dim_city from
the whole reference; refresh dim_zipcode for every ZIP the source uses (no
watermark); cluster and analyse dim_city and dim_zipcode; report.

Nothing is collected to the driver: the missing ZIPs, the answers and the
upserts stay DataFrames joined on ZIP text. Every write is an atomic table
swap and every upsert is keyed, so a run that stopped anywhere is finished by
running the job again: ZIPs it resolved are no longer missing, ZIPs it left
UNKNOWN are looked up again and take the same latest answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import micros_literal
from farebox.operators.dimensions import (
    city_source,
    merge_cities,
    merge_zipcodes,
    seed_unknown_city,
    zip_universe,
    zipcode_rows,
)
from farebox.operators.enrichment import latest_per_zip, lookup_batch, merge_reference, missing_zips, parse_responses
from farebox.operators.layout import maintain_tables
from farebox.operators.reports import enrich_summary
from farebox.operators.trips import normalize_trips
from farebox.sources.warehouse import Warehouse

STEPS = ("seed", "zip_city_reference", "dim_city", "dim_zipcode")


def source_zips(trips: DataFrame) -> DataFrame:
    """Every ZIP text the source uses, whatever its event time."""
    return zip_universe(normalize_trips(trips))


def updated_reference(reference: DataFrame, trips: DataFrame, responses: DataFrame, loaded_at: Column) -> DataFrame:
    """The reference after writing the latest lookup answers of its missing ZIPs."""
    missing = missing_zips(source_zips(trips), reference)
    batch = lookup_batch(missing, latest_per_zip(parse_responses(responses)), loaded_at)
    return merge_reference(reference, batch)


def cities_of(reference: DataFrame, loaded_at: Column) -> DataFrame:
    """dim_city source rows of a reference, stamped with the load time."""
    return city_source(reference).withColumn("dw_loaded_at", loaded_at)


@dataclass
class EnrichResult:
    reference_rows: int
    city_rows: int
    zipcode_rows: int
    unknown_zip_city_keys: int


def run_city_enrichment(
    wh: Warehouse,
    trips: DataFrame,
    responses: DataFrame,
    *,
    load_micros: int | None = None,
    maintain: bool = True,
    stop_after: str | None = None,
) -> EnrichResult:
    """Run the enrichment against a persisted warehouse.

    ``responses`` holds the lookup service's answers (zipcode, http_status,
    payload, fetched_at, fetch_id). ``stop_after`` (one of ``STEPS``) ends the
    run after that write, as a failure there would.
    """
    from farebox.plans.load import now_micros

    load_micros = now_micros() if load_micros is None else load_micros
    loaded_at = micros_literal(load_micros)
    wh.create()
    dim_city = wh.table("dim_city")
    if dim_city.where(F.col("city_key") == 0).isEmpty():
        wh.replace("dim_city", seed_unknown_city(dim_city, loaded_at).drop("action"))
    if stop_after == "seed":
        return summary(wh)

    reference = updated_reference(wh.table("zip_city_reference"), trips, responses, loaded_at)
    wh.replace("zip_city_reference", reference.drop("action"))
    if stop_after == "zip_city_reference":
        return summary(wh)

    reference = wh.table("zip_city_reference")
    wh.replace("dim_city", merge_cities(wh.table("dim_city"), cities_of(reference, loaded_at)).drop("action"))
    if stop_after == "dim_city":
        return summary(wh)

    rows = zipcode_rows(source_zips(trips), reference, loaded_at)
    wh.replace("dim_zipcode", merge_zipcodes(wh.table("dim_zipcode"), rows).drop("action"))
    if stop_after == "dim_zipcode":
        return summary(wh)
    if maintain:
        maintain_tables(wh, ["dim_city", "dim_zipcode"])
    return summary(wh)


def summary_frame(wh: Warehouse) -> DataFrame:
    return enrich_summary(wh.table("zip_city_reference"), wh.table("dim_city"), wh.table("dim_zipcode"))


def summary(wh: Warehouse) -> EnrichResult:
    row = summary_frame(wh).first()
    return EnrichResult(row["reference_rows"], row["city_rows"], row["zipcode_rows"], row["unknown_zip_city_keys"])
