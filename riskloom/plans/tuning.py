"""Threshold tuning: find the minimum-cost alert threshold and publish the alert rules."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import thresholds
from riskloom.policy import DEFAULT_COSTS, Costs
from riskloom.sources.records import read_record, write_record
from riskloom.sources.tables import read_csv, write_csv

SWEEP_TABLE = "threshold_sweep"
ALERT_RULES_DIR = "alert_rules"


def run(scores: DataFrame, output: str, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Write the threshold sweep as CSV and ``alert_rules`` as JSON; return the recommendation."""
    sweep_df = thresholds.sweep_thresholds(scores, costs)
    sweep_path = f"{output}/csv/{SWEEP_TABLE}"
    write_csv(sweep_df, sweep_path)
    written_df = read_csv(
        scores.sparkSession, sweep_path, sweep_df.schema, multi_line=False
    )
    recommendation_df = thresholds.recommend_threshold(written_df, costs)
    rules_df = write_record(
        thresholds.alert_rules(recommendation_df, costs), f"{output}/{ALERT_RULES_DIR}"
    )
    return thresholds.flatten_rules(rules_df)


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alert rules that ``run`` wrote to ``folder``."""
    return read_record(
        spark, f"{folder}/{ALERT_RULES_DIR}", thresholds.ALERT_RULES_SCHEMA
    )
