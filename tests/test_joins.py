"""Joins to grouped lookups: a hot key is split between tasks, and matches are those of a plain join."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import frequent_keys, join_lookup

SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def no_broadcasts(spark):
    before = {name: spark.conf.get(name, None) for name in SPLIT_SMALL_PARTITIONS}
    for name, value in SPLIT_SMALL_PARTITIONS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_rows_of_a_hot_key_spread_over_tasks(spark, no_broadcasts):
    key = F.when(F.col("id") % 2 == 0, F.lit(9999)).otherwise(F.col("id"))
    rows = spark.range(60_000).repartition(8).select(key.alias("key"), F.col("id").alias("value"))
    lookup = spark.range(60_000).groupBy(F.col("id").alias("_key")).agg(F.max("id").alias("found"))
    joined = join_lookup(rows, lookup, F.col("key"), "_key").withColumn("task", F.spark_partition_id()).collect()
    assert len(joined) == 60_000 and all(r.found == r.key for r in joined)
    assert len({r.task for r in joined if r.key == 9999}) > 1


def test_null_and_unknown_keys_match_nothing(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup = spark.createDataFrame([(1, "one"), (None, "none")], "_key long, found string")
    assert {(r.key, r.found) for r in join_lookup(rows, lookup, F.col("key"), "_key").collect()} == {(1, "one"), (2, None), (None, None)}
    assert [r.key for r in join_lookup(rows, lookup, F.col("key"), "_key", "left_semi").collect()] == [1]


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_rows_of_frequent_keys_are_dealt_out(spark, no_broadcasts, fixed_plans):
    """Also where adaptive execution, which splits only large partitions, would leave them whole."""
    key = F.when(F.col("id") % 2 == 0, F.lit(9999)).when(F.col("id") % 5 != 0, F.col("id"))
    rows = spark.range(60_000).repartition(8).select(key.alias("key"), F.col("id").alias("value"))
    lookup = spark.range(60_000).groupBy(F.col("id").alias("_key")).agg(F.max("id").alias("found"))
    (frequent,) = frequent_keys(rows, F.col("key"))
    assert frequent == [9999]
    joined = join_lookup(rows, lookup, F.col("key"), "_key", frequent=frequent, share_by="value").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.value for r in joined) == list(range(60_000)) and all(r.found == r.key for r in joined)
    assert max(Counter(r.task for r in joined).values()) < 15_000


def test_no_frequent_keys_in_an_empty_table(spark):
    assert frequent_keys(spark.createDataFrame([], "a string, b long"), F.col("a"), F.col("b")) == [[], []]
