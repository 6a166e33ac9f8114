"""Data tests on made-up rows of which some fail, against counts by hand."""

import pytest

from farebox.operators.quality import fact_foreign_keys, not_null_tests, suite

RIDES = "ride_key string, pickup_date_key int, dropoff_date_key int, pickup_zipcode_key bigint, dropoff_zipcode_key bigint"


@pytest.fixture(scope="module")
def failing(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    staged = {
        "stg_taxi__rides": table([("a",), ("a",), ("b",), ("b",), ("b",), (None,)], "ride_key string"),
        "stg_taxi__cities": table([(0,), (5,), (5,), (None,), (None,)], "city_key bigint"),
        "stg_taxi__zipcodes": table([(1, 0), (2, 5), (3, 6), (3, 6), (4, None)], "zipcode_key bigint, city_key bigint"),
        "stg_taxi__dates": table([(20250310,), (None,)], "date_key int"),
    }
    rides = table([("a", None), ("b", "1.00"), ("c", None), (None, "2.00")], "ride_key string, fare_amount string")
    return staged, rides, table([(1,), (None,), (None,)], "ride_count bigint"), table([(3,)], "ride_count bigint")


def test_every_test_counts_its_failures(failing):
    found = {(row.test, row.model, row.column_name): (row.failures, row.passed) for row in suite(*failing).collect()}
    expected = {
        ("unique", "stg_taxi__rides", "ride_key"): 2,
        ("unique", "stg_taxi__cities", "city_key"): 1,
        ("unique", "stg_taxi__zipcodes", "zipcode_key"): 1,
        ("unique", "stg_taxi__dates", "date_key"): 0,
        ("unique", "fct_rides", "ride_key"): 0,
        ("not_null", "stg_taxi__rides", "ride_key"): 1,
        ("not_null", "stg_taxi__cities", "city_key"): 2,
        ("not_null", "stg_taxi__zipcodes", "zipcode_key"): 0,
        ("not_null", "stg_taxi__dates", "date_key"): 1,
        ("not_null", "fct_rides", "ride_key"): 1,
        ("not_null", "fct_rides", "fare_amount"): 2,
        ("not_null", "agg_rides_daily_by_city", "ride_count"): 2,
        ("not_null", "agg_rides_monthly_by_city", "ride_count"): 0,
        ("relationships", "stg_taxi__zipcodes", "city_key"): 2,
    }
    assert found == {key: (failures, failures == 0) for key, failures in expected.items()}


def test_each_table_is_scanned_once_for_its_nulls(failing):
    plan = not_null_tests(*failing)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 7


def test_foreign_keys_of_the_fact(spark):
    rides = [("a", 1, 2, 7, 7), ("b", 1, None, 7, 42), ("c", 9, 9, None, 42), ("d", None, 2, 8, 42)]
    dates = spark.createDataFrame([(1,), (2,), (None,)], "date_key int")
    zips = spark.createDataFrame([(7,), (7,), (8,)], "zipcode_key bigint")
    found = fact_foreign_keys(spark.createDataFrame(rides, RIDES), dates, zips)
    assert {row.column_name: (row.null_rows, row.dangling_rows) for row in found.collect()} == {
        "pickup_date_key": (1, 1), "dropoff_date_key": (1, 1), "pickup_zipcode_key": (1, 0), "dropoff_zipcode_key": (0, 3),
    }
