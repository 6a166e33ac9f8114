"""Warehouse states that several jobs and reports start from.

Every job runs against a warehouse namespace of its own, created under the
cluster's shared folder (``spark.checkpoint.dir``), so runs never see each
other's tables.
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import LOOKBACK, micros_literal
from farebox.operators.dimensions import snapshot_cities, snapshot_reference, snapshot_zipcodes, zipcode_rows
from farebox.operators.layout import maintain_tables
from farebox.plans.enrich import EnrichResult, run_city_enrichment
from farebox.plans.load import LoadResult, now_micros, run_incremental_load, seed_tables
from farebox.session import run_id, shared_folder, use_utc
from farebox.sources.tables import SourceTables
from farebox.sources.warehouse import Warehouse


# How long replaced table versions stay readable.
KEEP_VERSIONS = timedelta(days=7)


def scratch_warehouse(spark: SparkSession, prefix: str = "farebox") -> Warehouse:
    """A new, empty warehouse namespace rooted under the shared folder."""
    use_utc(spark)
    namespace = f"{prefix}_" + re.sub(r"[^0-9a-z]", "_", run_id().lower())
    return Warehouse(spark, namespace, f"{shared_folder(spark)}/{prefix}/{namespace}")


def given_warehouse(src: SourceTables, *, control: bool = True, reference: bool = True) -> Warehouse:
    """A new warehouse holding the given control table and/or ZIP reference; other tables empty."""
    wh = scratch_warehouse(src.spark)
    wh.create()
    if control:
        wh.replace("etl_watermark", src.control())
    if reference:
        wh.replace("zip_city_reference", src.zip_reference())
    return wh


def full_load(src: SourceTables, lookback: timedelta = LOOKBACK) -> tuple[Warehouse, LoadResult]:
    """The first load into an empty warehouse (no watermark row) with the given reference."""
    wh = given_warehouse(src, control=False)
    return wh, run_incremental_load(wh, src.trips(), lookback=lookback)


def enriched(src: SourceTables) -> tuple[Warehouse, EnrichResult]:
    """The full load followed by the city enrichment."""
    wh, _ = full_load(src)
    return wh, run_city_enrichment(wh, src.trips(), src.lookup_responses())


def load_and_clean_up(wh: Warehouse, trips: DataFrame, moment: int, keep: timedelta = KEEP_VERSIONS) -> LoadResult:
    """The ride load of the rows landed before ``moment``, as it would have run then.

    Afterwards the table versions replaced more than ``keep`` before it go.
    """
    result = run_incremental_load(wh, trips.where(F.col("ingested_at") < micros_literal(moment)), load_micros=moment)
    wh.remove_replaced(moment - int(keep.total_seconds()) * 1_000_000)
    return result


@contextmanager
def run_lock(wh: Warehouse, job: str, stale_after: timedelta = timedelta(hours=12)):
    """Hold the job's lock for the duration of a run.

    The lock is a catalog table: creating it fails when it exists, so a
    second run of the same job cannot start while the first one holds it. It
    records when the run started; a lock older than ``stale_after`` belongs to
    a run that was killed and is taken over.
    """
    name, run = wh.name(f"{job}_run_lock"), run_id()
    create = f"CREATE TABLE {name} (holder STRING) USING PARQUET TBLPROPERTIES ('run' = '{run}', 'started' = '{now_micros()}')"

    def holder() -> dict[str, str]:
        if not wh.exists(f"{job}_run_lock"):
            return {}
        return {row["key"]: row["value"] for row in wh.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}

    try:
        wh.spark.sql(create)
    except AnalysisException:
        if now_micros() - int(holder().get("started", 0)) < stale_after.total_seconds() * 1_000_000:
            raise
        wh.spark.sql(f"DROP TABLE IF EXISTS {name}")
        wh.spark.sql(create)
    try:
        yield
    finally:
        # A run that took too long may have lost the lock to another one.
        if holder().get("run") == run:
            wh.spark.sql(f"DROP TABLE {name}")


def daily_job(wh: Warehouse, src: SourceTables) -> EnrichResult:
    """The scheduled job: the ride load, then (only if it succeeded) the city enrichment.

    Table versions that were replaced over a week ago go at the end.
    """
    with run_lock(wh, "daily_load_and_enrich"):
        run_incremental_load(wh, src.trips())
        result = run_city_enrichment(wh, src.trips(), src.lookup_responses())
        wh.remove_replaced(now_micros() - int(KEEP_VERSIONS.total_seconds()) * 1_000_000)
        return result


def bootstrap_dimensions(
    wh: Warehouse, snapshot: DataFrame, load_micros: int | None = None, *, fill_reference: bool = False
) -> None:
    """Replace dim_city and dim_zipcode from the ZIP snapshot.

    Both are written in full before either is switched; a failure anywhere
    leaves the old tables as they were. With ``fill_reference`` the snapshot
    also becomes the ZIP-to-city reference, through which the ZIPs are mapped,
    so that later loads keep the cities.
    """
    loaded_at = micros_literal(now_micros() if load_micros is None else load_micros)
    zips = wh.table("dim_zipcode").select("zipcode").where("zipcode IS NOT NULL")
    contents = {"dim_city": snapshot_cities(snapshot, loaded_at)}
    if fill_reference:
        reference = snapshot_reference(snapshot, loaded_at)
        contents |= {"zip_city_reference": reference, "dim_zipcode": zipcode_rows(zips, reference, loaded_at)}
    else:
        contents["dim_zipcode"] = snapshot_zipcodes(zips, snapshot, loaded_at)
    wh.replace_together(contents)
    maintain_tables(wh, ["dim_city", "dim_zipcode"])


__all__ = [
    "bootstrap_dimensions",
    "daily_job",
    "enriched",
    "full_load",
    "given_warehouse",
    "run_lock",
    "scratch_warehouse",
    "seed_tables",
]
