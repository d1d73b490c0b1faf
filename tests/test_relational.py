"""Relational building blocks."""

import re

import pytest
from pyspark.sql import functions as F

from ridelens.operators.relational import hot_keys, most_frequent_per_key, skew_safe_join
from tests.builders import booking, frame
from tests.compare import normalise


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # One key holds a third of the big side's rows.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id").alias("v"))
    small = spark.createDataFrame([("HOT", 1), ("HOT", 2), ("5", 3), ("nope", 4)], "k string, w int")
    assert [r.k for r in hot_keys(big, "k", 0.1).collect()] == ["HOT"]
    got = skew_safe_join(big, small, "k", salts=8, share=0.1)
    assert normalise(got.collect()) == normalise(big.join(small, "k").collect())


def test_most_frequent_ties_to_lowest_value_null_last(spark):
    df = spark.createDataFrame([(1, 7), (1, 7), (1, 3), (1, 3), (2, None), (2, None), (2, 9), (2, 9),
                                (3, None)], "u int, r int")
    got = {r.u: (r.r, r.n) for r in most_frequent_per_key(df, "u", "r").collect()}
    assert got == {1: (3, 2), 2: (9, 2), 3: (None, 1)}


def test_extreme_per_key_ignores_null_order(spark):
    from ridelens.operators.relational import extreme_per_key
    df = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (1, None, "c"), (2, None, "d"), (3, 1, None)],
                               "u int, t int, v string")
    assert {r.u: r.v for r in extreme_per_key(df, "u", "t", "v").collect()} == {1: "b", 3: None}
    assert {r.u: r.v for r in extreme_per_key(df, "u", "t", "v", latest=False).collect()} == {1: "a", 3: None}


def test_conform_casts_to_declared_types(spark):
    from ridelens.sources.tables import conform
    raw = spark.createDataFrame([(1, 0, "x", 5), (2, 1, None, None)],
                                "USER_ID int, is_delete int, device_id string, created_time int")
    out = conform(raw, "user_devices")
    assert [f.simpleString() for f in out.schema.fields] == [
        "user_id:bigint", "device_id:string", "created_time:bigint", "is_delete:boolean"]
    assert [(r.user_id, r.is_delete) for r in out.orderBy("user_id").collect()] == [(1, False), (2, True)]


def test_conform_names_a_missing_column(spark):
    from ridelens.sources.tables import conform
    raw = spark.createDataFrame([(1, "x", 5)], "user_id long, device_id string, created_time long")
    with pytest.raises(ValueError, match="is_delete"):
        conform(raw, "user_devices")


def test_extreme_per_key_breaks_ties_by_value(spark):
    from ridelens.operators.relational import extreme_per_key
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "c"), (1, 5, "a")], "u int, t int, v string")
    assert extreme_per_key(df, "u", "t", "v").first().v == "c"
    assert extreme_per_key(df, "u", "t", "v", latest=False).first().v == "a"


def test_a_shuffled_cohort_join_splits_each_users_bookings(spark):
    from ridelens.operators import rides
    bookings = frame(spark, "bookings", [booking(i, 1 + i % 7 // 6) for i in range(40)])
    cohort = spark.createDataFrame([(1,), (1,), (3,)], "user_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = rides.total_rides(cohort, bookings)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(user_id[^,]*, cast\(pmod\(xxhash64\(booking_id", plan)
        assert [tuple(r) for r in out.orderBy("user_id").collect()] == [(1, 35), (1, 35), (3, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
