"""Approximate queries over the raw log. They have no reference SQL; tests check error bounds."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import sketches
from riskloom.sources.tables import load


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th, 95th and 99th amount percentiles, overall and per channel."""
    return sketches.amount_quantiles(load(spark, data_dir, "txn_log"))


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and receiver counts per day, per week and overall."""
    return sketches.active_accounts(load(spark, data_dir, "txn_log"))


def heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: accounts that receive at least 0.2% of all transactions."""
    return sketches.heavy_receivers(load(spark, data_dir, "txn_log"))
