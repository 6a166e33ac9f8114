"""Tables with one partition per date: layout, what a write touches, and old versions."""

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from farebox import schemas
from farebox.operators.layout import recorded_stats, zip_order
from farebox.plans.load import load_summary, run_incremental_load
from farebox.plans.runs import scratch_warehouse
from farebox.sources.warehouse import FACT, Warehouse

UTC = timezone.utc


def trips(spark, *days, hour=8, zips=1):
    """Made-up trips in March 2025: ``zips`` of them on each day, between different ZIPs."""
    rows = []
    for day in days:
        start = datetime(2025, 3, day, hour, tzinfo=UTC)
        rows += [(start, start + timedelta(minutes=9), 1.0, 5.0, 10_000 + i, 10_000 + 7 * i % 90_000, start) for i in range(zips)]
    return spark.createDataFrame(rows, schemas.TRIPS)


def files_of(wh):
    return [path.removeprefix("file://") for path in wh.table(FACT).inputFiles()]


def test_files_of_a_busy_date_hold_separate_zip_ranges(spark):
    wh = scratch_warehouse(spark)
    sizes = {"advisoryPartitionSizeInBytes": "64k", "coalescePartitions.minPartitionSize": "16k"}
    for name, size in sizes.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", size)
    try:
        run_incremental_load(wh, trips(spark, 10, 12, zips=8000), maintain=False)
    finally:
        for name in sizes:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    rides = wh.fact.dates([20250310]).withColumn("z", zip_order()).groupBy(F.input_file_name()).agg(F.min("z"), F.max("z"))
    ranges = sorted((low, high) for _, low, high in rides.collect())
    assert len(ranges) > 2
    assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:]))


def test_a_load_reads_and_writes_only_its_own_dates(spark):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, trips(spark, 10, 11, 12), maintain=False)
    before = {part.date_key: part for part in wh.fact.current()}
    # Nothing can read the other dates' files from here on.
    for path in files_of(wh):
        if "ride_date_key=20250312" not in path:
            with open(path, "w") as file:
                file.write("not Parquet")
    more = trips(spark, 12, hour=9)
    result = run_incremental_load(wh, more.unionByName(trips(spark, 12)))
    after = {part.date_key: part for part in wh.fact.current()}
    assert result.fact_rows == 4 and wh.fact.dates([20250312]).count() == 2
    assert {key for key in before if before[key] != after[key]} == {20250312}


def test_recorded_rows_equal_counted_rows(spark, odd):
    source = spark.read.schema(schemas.TRIPS).parquet(os.path.join(odd, "taxi_trips.parquet"))
    wh = scratch_warehouse(spark)
    for part in (source.where("pickup_zip % 2 = 0"), source.where("pickup_zip % 3 = 0 or fare_amount < 9"), source):
        with_nulls = part.withColumn("tpep_pickup_datetime", F.expr("if(fare_amount = 7.5, null, tpep_pickup_datetime)"))
        run_incremental_load(wh, with_nulls, lookback=timedelta(days=50_000))
        stats = {row.table_name: row for row in recorded_stats(wh, [FACT, "dim_date", "dim_zipcode"]).collect()}
        assert all(stats[name].row_count == wh.table(name).count() and stats[name].size_in_bytes > 0 for name in stats)
        assert stats[FACT].size_in_bytes == sum(os.path.getsize(path) for path in files_of(wh))
        assert load_summary(wh).first().fact_rows == stats[FACT].row_count


def test_old_versions_go_and_younger_ones_stay_readable(spark):
    wh, seen = scratch_warehouse(spark), {}
    tables = (FACT, "dim_date", "dim_zipcode")
    wh.create()
    for moment, days in ((100, (10, 11)), (200, (11, 12)), (300, (12,)), (400, (13, 10))):
        seen[moment] = {name: sorted(wh.table(name).collect()) for name in tables}
        run_incremental_load(wh, trips(spark, *days, hour=moment // 100), load_micros=moment, lookback=timedelta(days=50_000))
    now = {name: sorted(wh.table(name).collect()) for name in tables}
    for moment in seen:
        assert {name: sorted(wh.before(name, moment).collect()) for name in tables} == seen[moment]
    assert wh.remove_replaced(300) == []
    for moment in (300, 400):
        assert {name: sorted(wh.before(name, moment).collect()) for name in tables} == seen[moment]
    assert {name: sorted(wh.table(name).collect()) for name in tables} == now
    # Of each table, the files of kept versions and no others are left.
    left = defaultdict(int)
    for folder, _, files in os.walk(os.path.join(wh.root, FACT)):
        left[folder.rpartition("=")[2]] += any(name.endswith(".parquet") for name in files)
    assert {date: count for date, count in left.items() if date.isdigit()} == {"20250310": 2, "20250311": 1, "20250312": 2, "20250313": 1}


def test_files_of_another_run_are_only_named(spark):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, trips(spark, 10), load_micros=100, maintain=False)
    later = Warehouse(spark, wh.namespace, wh.root)
    run_incremental_load(later, trips(spark, 10, hour=9), load_micros=200, maintain=False)
    first = next(part.folder for part in later.fact.partitions() if part.replaced_at)
    assert first in later.remove_replaced(300) and os.path.exists(first)
    assert later.table(FACT).count() == 2
