"""Reporting outputs: the alert queue and the executive report metrics."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.operators import kpis, risk, thresholds
from riskloom.plans import tuning
from riskloom.plans.training import METRICS_DIR
from riskloom.sources import files
from riskloom.sources.records import (
    materialize_record,
    read_record,
    with_runtime,
    write_record,
)
from riskloom.sources.tables import publish_table, write_csv

ALERT_QUEUE_TABLE = "alert_queue"


def publish_alert_queue(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the alert queue and its CSV export (sorted by queue position); return the queue."""
    return publish_table(
        risk.alert_queue(scored_df),
        output_dir,
        ALERT_QUEUE_TABLE,
        order=["queue_position"],
    )


def write_score_log_metrics(scores_df: DataFrame, folder: str) -> DataFrame:
    """Write the metrics record for a score log, including the time taken to compute it."""
    start_time = time.monotonic()
    metrics_df = materialize_record(
        kpis.compute_score_log_metrics(risk.add_risk_columns(scores_df))
    )
    return write_record(with_runtime(metrics_df, start_time), f"{folder}/{METRICS_DIR}")


def write_executive_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build the report sections from the records in ``folder`` and write them under ``report``.

    'summary', 'headline' and 'run' come from the metrics record of a training run or a score log;
    'alerting' and 'alert_tiers' come from the alert rules. Sections whose source record is missing
    or partially written are skipped.
    """
    sections = {}
    if files.is_complete(spark, f"{folder}/{METRICS_DIR}"):
        metrics_df = read_record(spark, f"{folder}/{METRICS_DIR}", kpis.METRICS_SCHEMA)
        sections["summary"] = kpis.extract_summary_metrics(metrics_df)
        sections["headline"] = kpis.format_report_metrics(
            metrics_df, kpis.HEADLINE_METRICS
        )
        sections["run"] = kpis.format_report_metrics(metrics_df, kpis.RUN_METRICS)
    if files.is_complete(spark, f"{folder}/{tuning.ALERT_RULES_DIR}"):
        rules_df = tuning.read_rules(spark, folder)
        sections["alerting"] = kpis.format_report_metrics(
            rules_df, kpis.ALERTING_METRICS
        )
        sections["alert_tiers"] = thresholds.alert_tiers(rules_df)
    if not sections:
        raise FileNotFoundError(
            f"{folder} holds neither a metrics record nor alert rules"
        )
    run_concurrently(
        spark,
        *[
            partial(write_csv, df, f"{folder}/report/{name}")
            for name, df in sections.items()
        ],
    )
    return sections
