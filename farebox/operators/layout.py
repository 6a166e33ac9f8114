"""Table layout and statistics.

Rows with close values share files, which lets Parquet min/max statistics skip
files. Dimensions are sorted by their columns with every write. The ride fact is split by ride date and, within a date, by ranges of the
Z-order value of its two ZIP keys, so that a filter on either key skips files.
Rows are never changed, only moved. Ranges are drawn from a sample of the rows, so
tasks get equal shares however busy a date or ZIP is. Their number follows the number
of rows; for few rows Spark joins small ranges up to
``spark.sql.adaptive.advisoryPartitionSizeInBytes``.

Statistics of dimensions are recorded in the catalog with ``ANALYZE TABLE``. Those
of the fact are added up from its dates, each counted when it was written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import date_key, packed_key, ride_key, unpacked_key, zipcode_key
from farebox.operators.marts import BROADCAST_ROW_LIMIT
from farebox.sources.warehouse import FACT, FACT_PARTITION, Warehouse, ride_date_key

BITS = 8
ZIP_KEYS = ("pickup_zipcode_key", "dropoff_zipcode_key")
# Rides that one task of a load merges, sorts and writes.
TASK_ROWS = 500_000
Z_ORDER = "__z"
MADE_KEY = "__made_key"


def tasks_for(spark: SparkSession, rows: int) -> list[int]:
    """The number of tasks for so many rides, as first argument of a repartitioning.

    Empty for few rides, which Spark may share out by its own settings. A fixed number
    of tasks would need more memory, and then spill, with every load that is larger.
    """
    return [max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))] if rows > TASK_ROWS else []


def zip_order(bits: int = BITS, keys: Sequence[Column | str] = ZIP_KEYS) -> Column:
    """Z-order value of the fact's two ZIP keys: the interleaved top bits of each.

    The keys are uniform non-negative 63-bit hashes, so their top bits split
    the rides evenly without sampling.
    """
    z = F.lit(0).cast("bigint")
    for i, key in enumerate(keys):
        bucket = F.shiftright(F.coalesce(F.col(key) if isinstance(key, str) else key, F.lit(0)).cast("bigint"), 63 - bits)
        for bit in range(bits):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)), bit * len(keys) + i))
    return z


def fact_layout(rides: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rides with their partition column, arranged for the fact's ``replace``.

    Rides between the same two ZIPs on one date may be spread by their key, so no
    route can overfill a task.
    """
    placed = _placed(rides.withColumn("ride_key", packed_key(F.col("ride_key"))), rows, "ride_key")
    return placed.withColumn("ride_key", unpacked_key(F.col("ride_key")))


def _placed(rides: DataFrame, rows: int, *further: str) -> DataFrame:
    """Rides with their partition column in ranges of date, Z-order and ``further`` columns, sorted."""
    order = [FACT_PARTITION, Z_ORDER]
    date = ride_date_key(F.col("pickup_date_key"), F.col("dropoff_date_key"))
    placed = rides.withColumns({FACT_PARTITION: date, Z_ORDER: zip_order()})
    placed = placed.repartitionByRange(*tasks_for(rides.sparkSession, rows), *order, *further)
    return placed.sortWithinPartitions(*order).drop(Z_ORDER)


def clustered_rides(rides: DataFrame, zipcodes: DataFrame, rows: int) -> DataFrame:
    """Stored rides laid out like ``fact_layout`` does, without moving keys that can be made again.

    A ride's key, half of its bytes, follows from its other columns and the texts of its
    ZIPs, which ``zipcodes`` holds. Such a key is left out of the shuffle and made again after
    it. Any other key, as of a ride whose ZIP is not in ``zipcodes``, is moved.
    """
    texts = zipcodes.groupBy("zipcode_key").agg(F.min("zipcode").alias("text"))
    if texts.count() > BROADCAST_ROW_LIMIT:
        texts = texts.where("false")
    columns = rides.columns

    def with_made_key(rows: DataFrame) -> DataFrame:
        for end in ("pickup", "dropoff"):
            zips = texts.select(F.col("zipcode_key").alias(f"{end}_zipcode_key"), F.col("text").alias(f"__{end}_zip"))
            rows = rows.join(F.broadcast(zips), f"{end}_zipcode_key", "left")
        return rows.withColumn(MADE_KEY, ride_key(*[F.col(name) for name in ("pickup_ts", "dropoff_ts", "__pickup_zip", "__dropoff_zip", "fare_amount")]))

    # No packed key is empty, so empty bytes stand for a key to be made again.
    key, made = F.col("ride_key"), F.col(MADE_KEY)
    light = with_made_key(rides).withColumn("ride_key", F.when(key == made, F.lit(b"")).otherwise(packed_key(key))).select(*columns)
    placed = with_made_key(_placed(light, rows, "pickup_ts", "dropoff_ts", "ride_key"))
    return placed.withColumn("ride_key", F.when(F.length(key) == 0, made).otherwise(unpacked_key(key))).select(*columns, FACT_PARTITION)


def placed_slice(slice_rows: DataFrame, rows: int) -> DataFrame:
    """Normalised rows shared out like ``fact_layout`` does, before they have keys.

    Adds the partition column and the Z-order value. Repeats of a ride meet in one task,
    so ``fact_rows`` can collapse them without moving them again.
    """
    date = ride_date_key(date_key(F.col("pickup_ts")), date_key(F.col("dropoff_ts")))
    order = [FACT_PARTITION, Z_ORDER, "pickup_ts", "dropoff_ts"]
    zips = [zipcode_key(F.col(name)) for name in ("pickup_zipcode", "dropoff_zipcode")]
    placed = slice_rows.withColumns({FACT_PARTITION: date, Z_ORDER: zip_order(keys=zips)})
    return placed.repartitionByRange(*tasks_for(slice_rows.sparkSession, rows), *order)


def cluster_table(wh: Warehouse, table: str) -> None:
    """Rewrite one warehouse table clustered on its columns (same rows)."""
    if table == FACT:
        parts = wh.fact.current()
        rides = clustered_rides(wh.table(FACT), wh.table("dim_zipcode"), sum(part.rows for part in parts))
        wh.fact.replace(rides, [part.date_key for part in parts])
    else:
        wh.replace(table, wh.table(table))


_STATS = re.compile(r"(\d+) bytes(?:, (\d+) rows)?")


def analyze(wh: Warehouse, table: str) -> None:
    """Record size and row count of a table in the catalog; the fact's are always current."""
    if table != FACT:
        wh.spark.sql(f"ANALYZE TABLE {wh.name(table)} COMPUTE STATISTICS")


def recorded_size(wh: Warehouse, table: str) -> tuple[int | None, int | None]:
    """Rows and bytes of a table as the catalog records them."""
    if table == FACT:
        facts = wh.fact.properties()
        return int(facts["rows"]), int(facts["bytes"])
    info = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name(table)}").where(F.col("col_name") == "Statistics")
    text = info.select("data_type").first()
    found = _STATS.search(text[0]) if text else None
    return (int(found[2]) if found[2] else None, int(found[1])) if found else (None, None)


def recorded_stats(wh: Warehouse, tables: Sequence[str]) -> DataFrame:
    """table_name, row_count and size_in_bytes as the catalog records them."""
    rows = [(table, *recorded_size(wh, table)) for table in tables]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, size_in_bytes bigint")


def maintain_tables(wh: Warehouse, tables: Sequence[str]) -> None:
    """Analyse the given tables, as every job does at its end.

    None is rewritten: every write lays its rows out already.
    """
    for table in tables:
        analyze(wh, table)
