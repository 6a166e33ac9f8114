"""What loads and tests of rides move between tasks: made-up trips, and plans instead of sizes."""

import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions import packed_key, unpacked_key
from farebox.operators.layout import TASK_ROWS, cluster_table, clustered_rides, tasks_for
from farebox.operators.quality import check_unique
from farebox.operators.reports import peak_rides_under_way
from farebox.plans.load import run_incremental_load
from farebox.plans.runs import scratch_warehouse
from farebox.session import joins_in_place
from farebox.sources.dated import DatedTable
from farebox.sources.warehouse import FACT, FACT_PARTITION

START = datetime(2025, 3, 10, 8, tzinfo=timezone.utc)


def trips(spark, *minutes):
    rows = [(START + timedelta(minutes=m), START + timedelta(minutes=m + 9), 1.0, 5.0, 10_001, None, START) for m in minutes]
    return spark.createDataFrame(rows, schemas.TRIPS)


def plan(rows):
    with joins_in_place(rows.sparkSession):
        return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Plans of what is written to the ride table."""
    plans, replace = [], DatedTable.replace

    def noted(table, content, keys=None):
        if table.name == FACT:
            plans.append(plan(content))
        replace(table, content, keys)

    monkeypatch.setattr(DatedTable, "replace", noted)
    return plans


def test_keys_are_made_after_the_only_shuffle_of_a_first_load(spark, written):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, trips(spark, 0, 0, 1, 2), maintain=False)
    above, *below = re.split(r"Exchange ", written[0])
    assert len(below) == 1 and "ride_key" in above and "ride_key" not in below[0]
    assert wh.table(FACT).count() == 3


def test_a_merge_moves_new_rides_once_before_they_have_keys(spark, written):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, trips(spark, 0, 1), load_micros=100, maintain=False)
    run_incremental_load(wh, trips(spark, 1, 1, 2), load_micros=200, maintain=False)
    # One shuffle of each side by columns that both have, one of the merged rides.
    assert written[1].count("Exchange ") == 3 and "ride_key" not in written[1].rpartition("Exchange ")[2]
    found = wh.table(FACT).select("pickup_ts", F.unix_micros("dw_loaded_at")).collect()
    assert sorted(loaded for _, loaded in found) == [100, 200, 200]


def test_tasks_follow_the_rides(spark):
    few, many = tasks_for(spark, 1000 * TASK_ROWS), tasks_for(spark, 6000 * TASK_ROWS)
    assert (few, many) == ([1000], [6000]) and tasks_for(spark, 10) == []


def test_packed_keys_keep_every_text(spark):
    # Made-up values: a key, and texts that only look like one.
    values = ["0f" * 32, "0F" * 32, "0f" * 31, "f", "", "é" * 32, "x" * 32, None]
    rows = spark.createDataFrame([(value,) for value in values], "k string").withColumn("packed", packed_key(F.col("k")))
    found = rows.select("k", unpacked_key(F.col("packed")).alias("back"), F.length("packed").alias("size")).collect()
    assert [row.back for row in found] == values
    assert [row.k for row in found if row.size == 32] == ["0f" * 32]


def test_unique_test_moves_packed_keys(spark):
    rows = spark.createDataFrame([("0f" * 32,), ("0f" * 32,), ("a",), ("A",)], "k string")
    assert check_unique(rows, "m", "k").first().failures == 1
    assert "unhex" in plan(check_unique(rows, "m", "k")).rpartition("Exchange ")[2]


def test_unique_test_compares_keys_only_if_a_hash_repeats(spark):
    def repeated(*keys):
        tested = check_unique(spark.createDataFrame([(key,) for key in keys], "k string"), "m", "k")
        assert "xxhash64" in plan(tested)
        return tested.first().failures

    assert repeated("0f" * 32, "f0" * 32, "a", None, None) == 0
    assert repeated("0f" * 32, "0f" * 32, "a", "a", "a", "A", None, None) == 2
    assert repeated(None) == 0


def test_clustering_leaves_keys_that_can_be_made_again_where_they_are(spark, written):
    wh = scratch_warehouse(spark)
    run_incremental_load(wh, trips(spark, *range(50)), maintain=False)
    stored = wh.table(FACT)
    # Made-up keys that do not follow from their rides, as another system may have stored them.
    odd = F.when(F.minute("pickup_ts") == 3, "x").when(F.minute("pickup_ts") == 4, F.lit(None)).otherwise(F.col("ride_key"))
    cluster_table(wh, FACT)
    assert sorted(wh.table(FACT).collect()) == sorted(stored.collect())
    rides = stored.withColumn("ride_key", odd)
    for zips in (wh.table("dim_zipcode"), wh.table("dim_zipcode").limit(0)):
        found = clustered_rides(rides, zips, 50).drop(FACT_PARTITION)
        assert found.exceptAll(rides).isEmpty() and rides.exceptAll(found).isEmpty()
    assert "sha2" in written[1].partition("Exchange rangepartitioning")[0]


def test_rides_under_way_are_moved_once_and_whole(spark):
    # 20 rides a minute apart, each of 9 minutes.
    rides = [(START + timedelta(minutes=m), START + timedelta(minutes=m + 9), "A", "NY") for m in range(20)]
    table = spark.createDataFrame(rides, "pickup_ts timestamp, dropoff_ts timestamp, pickup_city string, pickup_state string")
    found = peak_rides_under_way(table, tasks=[3])
    above, *below = re.split(r"Exchange ", plan(found))
    # Starts and ends are told apart after the only shuffle, which has the tasks asked for.
    assert len(below) == 1 and "step" in above and "step" not in below[0] and found.rdd.getNumPartitions() == 3
    assert [tuple(row) for row in found.select("rides", "peak_rides", F.unix_micros("peak_at")).collect()] == [
        (20, 9, int((START + timedelta(minutes=8)).timestamp()) * 1_000_000)
    ]
