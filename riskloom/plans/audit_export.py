"""Run every monitoring query against one clean table and export the results."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame

from riskloom.concurrency import run_concurrently
from riskloom.operators import behaviour, cleaning, monitoring
from riskloom.operators.skew import has_heavy_key
from riskloom.plans.clean_table import CLEAN_TABLE
from riskloom.sources.records import count_rows_by_table, union_by_name
from riskloom.sources.tables import read_csv, write_bucketed, write_csv
from riskloom.sources.workspace import Scratch

EXPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monitor_running_totals": partial(behaviour.running_totals, is_stored=True),
    "monitor_amount_ranks": partial(behaviour.amount_ranks, is_stored=True),
    "monitor_previous_amounts": partial(behaviour.previous_amounts, is_stored=True),
    "monitor_amount_spikes": behaviour.amount_spikes,
    "monitor_sender_averages": behaviour.sender_averages,
    "monitor_dormant_senders": behaviour.dormant_senders,
    "monitor_large_transactions": monitoring.large_transactions,
    "monitor_top_amounts": monitoring.top_amounts,
    "monitor_structuring_days": monitoring.structuring_days,
    "monitor_repeated_pairs": monitoring.repeated_pairs,
    "monitor_circular_pairs": monitoring.circular_pairs,
    "monitor_top_money_flows": monitoring.top_money_flows,
    "monitor_busiest_senders": monitoring.busiest_senders,
    "monitor_top_receivers": monitoring.top_receivers,
    "monitor_top_fraud_senders": monitoring.top_fraud_senders,
    "monitor_peak_fraud_hours": monitoring.peak_fraud_hours,
    "monitor_balance_exceptions": monitoring.balance_exceptions,
    "monitor_sender_error_counts": monitoring.sender_error_counts,
    "monitor_sender_risk_scores": monitoring.sender_risk_scores,
    "monitor_fraud_by_type": monitoring.fraud_by_type,
    "monitor_fraud_by_amount_range": monitoring.fraud_by_amount_range,
    "monitor_hourly_volume": monitoring.hourly_volume,
    "monitor_daily_activity": monitoring.daily_activity,
    "monitor_flag_versus_fraud": monitoring.flag_versus_fraud,
    "monitor_missed_fraud": monitoring.missed_fraud,
}
# Queries that can be computed independently for each sender.
_SENDER_HISTORY_EXPORTS = (
    "monitor_running_totals",
    "monitor_amount_ranks",
    "monitor_previous_amounts",
)
_SENDER_AGGREGATE_EXPORTS = ("monitor_structuring_days", "monitor_sender_error_counts")
# Queries that are rolled up from the per-segment aggregates.
_SEGMENT_EXPORTS = (
    "monitor_fraud_by_type",
    "monitor_fraud_by_amount_range",
    "monitor_flag_versus_fraud",
)
_ROWS_PER_BUCKET = 1_000_000


def run(raw: DataFrame, output: str) -> DataFrame:
    """Write the clean table and one CSV export per query under ``exports``.

    The log is cleaned once, so all exports describe the same rows. The per-sender, per-pair and
    per-hour aggregates are cached first, so Spark reuses them in every query built on them. The
    reports by channel, amount range and label share a small materialised aggregate table. The
    clean table is bucketed by sender, so sender history queries sample and shuffle only the rows
    of skewed senders that are too large for one task. Returns the row count of each export when
    read back.
    """
    spark, row_count = raw.sparkSession, raw.count()
    is_skewed = has_heavy_key(raw, "name_orig", row_count)
    bucketed = _write_clean_table(raw, row_count, is_skewed, f"{output}/{CLEAN_TABLE}")
    # Reading without bucketing splits the table evenly across tasks, regardless of sender skew.
    clean = spark.read.schema(bucketed.schema).parquet(f"{output}/{CLEAN_TABLE}")

    def run_with_skew_split(
        unskewed_query: Callable, skewed_query: Callable
    ) -> DataFrame:
        if is_skewed is None:
            return unskewed_query(bucketed)
        return union_by_name(
            [
                unskewed_query(bucketed.where(~is_skewed)),
                skewed_query(clean.where(is_skewed)),
            ]
        )

    def run_query(name: str, segments: DataFrame) -> DataFrame:
        query = EXPORTS[name]
        if name in _SEGMENT_EXPORTS:
            return query(segments)
        if name in _SENDER_HISTORY_EXPORTS:
            return run_with_skew_split(partial(query, is_even=True), query)
        if query is monitoring.top_amounts:
            return query(clean, segments=segments)
        if query is behaviour.amount_spikes:
            sender_totals = monitoring.per_sender(clean)
            unskewed_query = partial(
                behaviour.spikes_against, totals=sender_totals, is_even=True
            )
            return run_with_skew_split(unskewed_query, query)
        return (
            run_with_skew_split(query, query)
            if name in _SENDER_AGGREGATE_EXPORTS
            else query(clean)
        )

    def export(name: str, segments: DataFrame) -> DataFrame:
        result = run_query(name, segments)
        path = f"{output}/exports/{name}"
        write_csv(result, path)
        return read_csv(spark, path, result.schema, multi_line=True)

    aggregators = (monitoring.per_sender, monitoring.per_pair, monitoring.per_hour)
    with Scratch(spark, "audit-totals") as scratch:
        segments = scratch.save(monitoring.aggregate_by_segment(clean))
        cached_aggregates = [aggregate(clean).persist() for aggregate in aggregators]
        try:
            run_concurrently(spark, *[df.count for df in cached_aggregates])
            exported = run_concurrently(
                spark, *[partial(export, name, segments) for name in EXPORTS]
            )
        finally:
            for df in cached_aggregates:
                df.unpersist()
    return count_rows_by_table(dict(zip(EXPORTS, exported)), "export_name")


def _write_clean_table(
    raw: DataFrame, row_count: int, is_skewed: Column | None, path: str
) -> DataFrame:
    """Clean the raw log and write it bucketed by sender.

    Duplicates have the same sender, so one shuffle serves both deduplication and bucketing.
    """
    shuffle_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(shuffle_partitions, math.ceil(row_count / _ROWS_PER_BUCKET))
    unskewed = raw if is_skewed is None else raw.where(~is_skewed)
    clean = cleaning.clean(unskewed.repartition(num_buckets, "name_orig"))
    if is_skewed is not None:
        clean = clean.union(cleaning.clean(raw.where(is_skewed)))
    return write_bucketed(clean, path, "name_orig", num_buckets)
