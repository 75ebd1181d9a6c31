"""Audit export of all monitoring query results."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import audit_export
from riskloom.queries import behaviour, monitoring
from riskloom.sources.tables import load
from riskloom.sources.workspace import new_scratch_path


def export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log, export every monitoring query result, and return the row count per export."""
    return audit_export.run(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "audit")
    )


SQL_BY_EXPORT = {
    "monitor_large_transactions": monitoring.LARGE_TRANSACTIONS_SQL,
    "monitor_top_amounts": monitoring.TOP_AMOUNTS_SQL,
    "monitor_structuring_days": monitoring.STRUCTURING_DAYS_SQL,
    "monitor_repeated_pairs": monitoring.REPEATED_PAIRS_SQL,
    "monitor_circular_pairs": monitoring.CIRCULAR_PAIRS_SQL,
    "monitor_top_money_flows": monitoring.TOP_MONEY_FLOWS_SQL,
    "monitor_busiest_senders": monitoring.BUSIEST_SENDERS_SQL,
    "monitor_top_receivers": monitoring.TOP_RECEIVERS_SQL,
    "monitor_top_fraud_senders": monitoring.TOP_FRAUD_SENDERS_SQL,
    "monitor_peak_fraud_hours": monitoring.PEAK_FRAUD_HOURS_SQL,
    "monitor_balance_exceptions": monitoring.BALANCE_EXCEPTIONS_SQL,
    "monitor_sender_error_counts": monitoring.SENDER_ERROR_COUNTS_SQL,
    "monitor_sender_risk_scores": monitoring.SENDER_RISK_SCORES_SQL,
    "monitor_fraud_by_type": monitoring.FRAUD_BY_TYPE_SQL,
    "monitor_fraud_by_amount_range": monitoring.FRAUD_BY_AMOUNT_RANGE_SQL,
    "monitor_hourly_volume": monitoring.HOURLY_VOLUME_SQL,
    "monitor_daily_activity": monitoring.DAILY_ACTIVITY_SQL,
    "monitor_flag_versus_fraud": monitoring.FLAG_VERSUS_FRAUD_SQL,
    "monitor_missed_fraud": monitoring.MISSED_FRAUD_SQL,
    "monitor_sender_averages": behaviour.SENDER_AVERAGES_SQL,
    "monitor_amount_spikes": behaviour.AMOUNT_SPIKES_SQL,
    "monitor_dormant_senders": behaviour.DORMANT_SENDERS_SQL,
    "monitor_running_totals": behaviour.RUNNING_TOTALS_SQL,
    "monitor_amount_ranks": behaviour.AMOUNT_RANKS_SQL,
    "monitor_previous_amounts": behaviour.PREVIOUS_AMOUNTS_SQL,
}
EXPORT_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS export_name, count(*) AS row_count FROM ({sql})"
    for name, sql in SQL_BY_EXPORT.items()
)
