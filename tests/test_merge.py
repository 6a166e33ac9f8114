"""The keyed merge operator on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from farebox.operators.merge import Insert, WhenMatched, conflicting_keys, merge_into, s, t

SCHEMA = "k string, v int"


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_update_insert_keep(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], SCHEMA)
    source = spark.createDataFrame([("b", 20), ("d", 40)], SCHEMA)
    out = merge_into(target, source, ["k"], [WhenMatched({"v": s("v")})], Insert())
    assert rows(out, "k", "v", "action") == [
        ("a", 1, "unchanged"),
        ("b", 20, "updated"),
        ("c", 3, "unchanged"),
        ("d", 40, "inserted"),
    ]


def test_first_true_clause_applies_and_null_condition_is_false(spark):
    target = spark.createDataFrame([("a", 1), ("b", None), ("c", 5)], SCHEMA)
    source = spark.createDataFrame([("a", 10), ("b", 20), ("c", 5)], SCHEMA)
    clauses = [
        WhenMatched({"v": s("v") + F.lit(100)}, condition=t("v") != s("v")),
        WhenMatched({"v": F.lit(-1)}, condition=t("v") == s("v")),
    ]
    out = merge_into(target, source, ["k"], clauses, Insert())
    # b: both conditions are null (compare with null), so nothing applies.
    assert rows(out, "k", "v", "action") == [("a", 110, "updated"), ("b", None, "unchanged"), ("c", -1, "updated")]


def test_two_source_rows_on_one_target_row_raise(spark):
    target = spark.createDataFrame([("a", 1)], SCHEMA)
    source = spark.createDataFrame([("a", 2), ("a", 3)], SCHEMA)
    out = merge_into(target, source, ["k"], [WhenMatched({"v": s("v")})], Insert())
    with pytest.raises(Exception, match="merge conflict"):
        out.collect()
    with pytest.raises(Exception, match="merge conflict"):
        out.count()


def test_repeated_unmatched_source_rows_insert(spark):
    target = spark.createDataFrame([("a", 1)], SCHEMA)
    source = spark.createDataFrame([("b", 2), ("b", 2)], SCHEMA)
    out = merge_into(target, source, ["k"], [WhenMatched({"v": s("v")})], Insert())
    assert rows(out, "k", "v") == [("a", 1), ("b", 2), ("b", 2)]


def test_insert_only_never_raises_and_keeps_existing(spark):
    target = spark.createDataFrame([("a", 1)], SCHEMA)
    source = spark.createDataFrame([("a", 9), ("a", 8), ("z", 26)], SCHEMA)
    out = merge_into(target, source, ["k"])
    assert rows(out, "k", "v", "action") == [("a", 1, "unchanged"), ("z", 26, "inserted")]


def test_null_keys_never_match_unless_null_safe(spark):
    target = spark.createDataFrame([(None, 1)], SCHEMA)
    source = spark.createDataFrame([(None, 2)], SCHEMA)
    plain = merge_into(target, source, ["k"], [WhenMatched({"v": s("v")})], Insert())
    assert rows(plain, "v", "action") == [(1, "unchanged"), (2, "inserted")]
    safe = merge_into(target, source, ["k"], [WhenMatched({"v": s("v")})], Insert(), null_safe=True)
    assert rows(safe, "v", "action") == [(2, "updated")]


def test_conflicting_keys_lists_only_target_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA)
    source = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("z", 1), ("z", 1)], SCHEMA)
    assert rows(conflicting_keys(target, source, ["k"]), "k", "source_rows") == [("a", 2)]


def test_one_much_repeated_key(spark):
    """Rows of a repeated key are spread: no task of the merge reads most of them."""
    target = spark.createDataFrame([("a", 1)], SCHEMA)
    source = spark.range(200_000).selectExpr("if(id % 3 = 0, 'hot', concat('k', id)) as k", "cast(id as int) as v")
    out = merge_into(target, source, ["k"], [WhenMatched({"v": s("v")})], Insert())
    found = out.groupBy("action", (F.col("k") == "hot").alias("hot")).count().collect()
    assert {(row.action, row.hot): row["count"] for row in found} == {("unchanged", False): 1, ("inserted", True): 66_667, ("inserted", False): 133_333}
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()


def test_updates_inserts_and_repeated_rows_together(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], SCHEMA)
    source = spark.createDataFrame([("a", 10), ("n", 1), ("n", 1), ("n", 2), (None, 5), (None, 5), ("o", -1), ("o", -1), ("p", -1)], SCHEMA)
    out = merge_into(target, source, ["k"], [WhenMatched({"v": s("v")})], Insert(condition=s("v") > 0))
    expected = [("a", 10, "updated"), ("b", 2, "unchanged"), (None, 3, "unchanged"), *[("n", v, "inserted") for v in (1, 1, 2)], *[(None, 5, "inserted")] * 2]
    assert sorted(repr(tuple(row)) for row in out.select("k", "v", "action").collect()) == sorted(map(repr, expected))
