"""Tests that skew-resistant windows and joins match the native ones without skewed partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators import skew
from riskloom.operators.skew import (
    SlicedWindow,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from tests.comparison import assert_same_rows

NUM_ROWS = 24_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: two thirds of the rows share a hot key, and half of those share a value.

    Adaptive query execution is disabled so that shuffle partitions are not coalesced or split
    and their sizes can be measured.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 'busy' WHEN id % 7 > 0 THEN string(id % 500) END AS key",
        "CASE WHEN id % 3 = 1 THEN 42 WHEN id % 11 > 0 THEN pmod(hash(id), 900) END AS value",
        "IF(id % 5 = 0, NULL, id % 13) AS weight",
    )


def largest_task_share(df, result_col):
    stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(result_col)
    )
    return max(partition.rows for partition in stats_df.collect()) / NUM_ROWS


@pytest.mark.parametrize("by", [["key"], []], ids=["per key", "whole table"])
def test_rank(lopsided, by):
    result_df = SlicedWindow(lopsided, by, [F.col("value")], spread_by="id").rank(
        "rank"
    )
    expected_col = F.rank().over(Window.partitionBy(*by).orderBy("value")).cast("long")
    assert_same_rows(result_df, lopsided.withColumn("rank", expected_col))
    assert largest_task_share(result_df, "rank") < 0.3


@pytest.mark.parametrize("by", [["key"], []], ids=["per key", "whole table"])
def test_running_sum(lopsided, by):
    window = SlicedWindow(lopsided, by, [F.col("value")], spread_by="id")
    result_df = window.running_sums(total="weight")
    expected_col = F.sum("weight").over(Window.partitionBy(*by).orderBy("value"))
    assert_same_rows(result_df, lopsided.withColumn("total", expected_col))
    assert largest_task_share(result_df, "total") < 0.3


def test_lag_preserves_nulls_across_slices(lopsided):
    result_df = SlicedWindow(lopsided, ["key"], [F.col("value"), F.col("id")]).lag(
        "weight", "before"
    )
    expected_col = F.lag("weight").over(
        Window.partitionBy("key").orderBy("value", "id")
    )
    assert_same_rows(result_df, lopsided.withColumn("before", expected_col))
    assert largest_task_share(result_df, "before") < 0.3


@pytest.mark.parametrize("unlike", ["false", "key <> 'busy'", "value > 800"])
def test_biased_sample_does_not_change_result(lopsided, unlike, monkeypatch):
    choose_cuts = skew._choose_cuts
    monkeypatch.setattr(
        skew, "_choose_cuts", lambda df, pos: choose_cuts(df.where(unlike), pos)
    )
    window = SlicedWindow(lopsided, ["key"], [F.col("value")], "id")
    expected_col = F.sum("weight").over(Window.partitionBy("key").orderBy("value"))
    assert_same_rows(
        window.running_sums(total="weight"), lopsided.withColumn("total", expected_col)
    )


def test_salted_join_matches_null_keys_and_distributes_hot_key(lopsided):
    joined_df = salted_join(lopsided, lopsided.groupBy("key").count(), ["key"], "id")
    expected_col = F.count("*").over(Window.partitionBy("key"))
    assert_same_rows(joined_df, lopsided.withColumn("count", expected_col))
    assert largest_task_share(joined_df, "count") < 0.3


@pytest.mark.parametrize("claimed_rows", [1, 10**9], ids=["broadcast", "salted"])
def test_lookup_join_returns_same_rows_when_broadcast_or_salted(lopsided, claimed_rows):
    counts_df = lopsided.groupBy("key").count().where("key IS DISTINCT FROM '3'")
    joined_df = lookup_join(
        lopsided, counts_df, claimed_rows, ["key"], "id", keep_unmatched=True
    )
    expected_col = F.when(
        ~F.col("key").eqNullSafe("3"), F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(joined_df, lopsided.withColumn("count", expected_col))


def test_prefilter_keeps_matching_keys_and_is_skipped_above_broadcast_limit(
    lopsided, monkeypatch
):
    batch_df = lopsided.where("key IS NULL OR key = '3'")
    assert_same_rows(prefilter_by_keys(lopsided, batch_df, ["key"]), batch_df)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    assert prefilter_by_keys(lopsided, batch_df, ["key"]) is lopsided
