"""Data tests of the warehouse and the marts: unique, not_null, relationships.

Each test is a one-row DataFrame (model, column_name, test, failures); a
suite is their union. A failing test is reported, never raised, so every
test of a suite runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farebox.functions import packed_key


def _row(df: DataFrame, model: str, column: str, test: str) -> DataFrame:
    return df.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` that occur in more than one row.

    Equal values have equal hashes, so hashes are counted first. Text, which is longer, is
    only shuffled and compared if some hash occurs twice.
    """
    text = isinstance(df.schema[column].dataType, StringType)
    values = df.where(F.col(column).isNotNull()).select((packed_key(F.col(column)) if text else F.col(column)).alias("value"))
    if text:
        hashes = values.groupBy(F.xxhash64("value")).agg(F.count(F.lit(1)).alias("n"))
        values = values.where(hashes.agg(F.coalesce(F.max("n"), F.lit(0)) > 1).scalar())
    repeated = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("failures"))
    return _row(repeated, model, column, "unique")


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str, model: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` matches no ``key`` of ``parent``."""
    keys = parent.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    dangling = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__key"), "left_anti")
    return _row(dangling.agg(F.count(F.lit(1)).alias("failures")), model, column, "relationships")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_tests(stg: dict[str, DataFrame], fct: DataFrame) -> DataFrame:
    return union_all(
        [
            check_unique(stg["stg_taxi__rides"], "stg_taxi__rides", "ride_key"),
            check_unique(stg["stg_taxi__cities"], "stg_taxi__cities", "city_key"),
            check_unique(stg["stg_taxi__zipcodes"], "stg_taxi__zipcodes", "zipcode_key"),
            check_unique(stg["stg_taxi__dates"], "stg_taxi__dates", "date_key"),
            check_unique(fct, "fct_rides", "ride_key"),
        ]
    )


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Rows where each of the columns is null, from one scan."""
    counts = df.agg(*[F.count_if(F.col(column).isNull()).alias(column) for column in columns])
    rows = [F.struct(F.lit(column).alias("column_name"), F.col(column).alias("failures")) for column in columns]
    tests = counts.select(F.inline(F.array(*rows)))
    return tests.select(F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("test"), "failures")


def not_null_tests(stg: dict[str, DataFrame], fct: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    return union_all(
        [
            check_not_null(stg["stg_taxi__rides"], "stg_taxi__rides", ["ride_key"]),
            check_not_null(stg["stg_taxi__cities"], "stg_taxi__cities", ["city_key"]),
            check_not_null(stg["stg_taxi__zipcodes"], "stg_taxi__zipcodes", ["zipcode_key"]),
            check_not_null(stg["stg_taxi__dates"], "stg_taxi__dates", ["date_key"]),
            check_not_null(fct, "fct_rides", ["ride_key", "fare_amount"]),
            check_not_null(daily, "agg_rides_daily_by_city", ["ride_count"]),
            check_not_null(monthly, "agg_rides_monthly_by_city", ["ride_count"]),
        ]
    )


def relationship_tests(stg: dict[str, DataFrame]) -> DataFrame:
    return check_relationship(
        stg["stg_taxi__zipcodes"], "city_key", stg["stg_taxi__cities"], "city_key", "stg_taxi__zipcodes"
    )


def suite(stg: dict[str, DataFrame], fct: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """All fourteen tests, one row each, with ``passed``."""
    tests = union_all([unique_tests(stg, fct), not_null_tests(stg, fct, daily, monthly), relationship_tests(stg)])
    return tests.withColumn("passed", F.col("failures") == F.lit(0))


def fact_foreign_keys(fact: DataFrame, dim_date: DataFrame, dim_zipcode: DataFrame) -> DataFrame:
    """Null and dangling rows per fact foreign key column.

    Each key column is pre-aggregated to (key, rows) before it meets the
    dimension, so the join sees one row per distinct key.
    """
    checks = [
        ("pickup_date_key", dim_date, "date_key"),
        ("dropoff_date_key", dim_date, "date_key"),
        ("pickup_zipcode_key", dim_zipcode, "zipcode_key"),
        ("dropoff_zipcode_key", dim_zipcode, "zipcode_key"),
    ]
    frames = []
    for column, dim, key in checks:
        per_key = fact.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        keys = dim.select(F.col(key).alias("__key")).distinct()
        flagged = per_key.join(keys, per_key["k"] == keys["__key"], "left")
        frames.append(
            flagged.agg(
                F.lit(column).alias("column_name"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
                F.coalesce(
                    F.sum(F.when(F.col("k").isNotNull() & F.col("__key").isNull(), F.col("n"))), F.lit(0)
                ).cast("bigint").alias("dangling_rows"),
            )
        )
    return union_all(frames)
