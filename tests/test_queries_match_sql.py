"""Check every query that has a SQL equivalent against DuckDB's result for that SQL."""

import pytest

from riskloom.concurrency import run_concurrently
from riskloom.queries import (
    alerts,
    audit,
    behaviour,
    cleaning,
    evaluation,
    features,
    monitoring,
    network,
    reporting,
    streams,
    thresholds,
)
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    cleaning.ingest_landed_lines: cleaning.INGEST_LANDED_LINES_SQL,
    cleaning.load_by_header: cleaning.LOAD_RECORD_SQL,
    cleaning.publish_sql_tables: cleaning.COLUMN_PROFILE_SQL,
    cleaning.build_clean_table: cleaning.CLEAN_TABLE_SQL,
    cleaning.merge_daily_deliveries: cleaning.MERGED_DELIVERIES_SQL,
    cleaning.remove_exact_duplicates: cleaning.EXACT_DUPLICATES_SQL,
    cleaning.duplicate_key_counts: cleaning.DUPLICATE_KEY_COUNTS_SQL,
    cleaning.validation_violations: cleaning.VALIDATION_VIOLATIONS_SQL,
    cleaning.data_quality_counters: cleaning.DATA_QUALITY_COUNTERS_SQL,
    audit.export_all: audit.EXPORT_SIZES_SQL,
    monitoring.large_transactions: monitoring.LARGE_TRANSACTIONS_SQL,
    monitoring.top_amounts: monitoring.TOP_AMOUNTS_SQL,
    monitoring.structuring_days: monitoring.STRUCTURING_DAYS_SQL,
    monitoring.repeated_pairs: monitoring.REPEATED_PAIRS_SQL,
    monitoring.circular_pairs: monitoring.CIRCULAR_PAIRS_SQL,
    monitoring.top_money_flows: monitoring.TOP_MONEY_FLOWS_SQL,
    monitoring.busiest_senders: monitoring.BUSIEST_SENDERS_SQL,
    monitoring.top_receivers: monitoring.TOP_RECEIVERS_SQL,
    monitoring.top_fraud_senders: monitoring.TOP_FRAUD_SENDERS_SQL,
    monitoring.peak_fraud_hours: monitoring.PEAK_FRAUD_HOURS_SQL,
    monitoring.balance_exceptions: monitoring.BALANCE_EXCEPTIONS_SQL,
    monitoring.sender_error_counts: monitoring.SENDER_ERROR_COUNTS_SQL,
    monitoring.sender_risk_scores: monitoring.SENDER_RISK_SCORES_SQL,
    monitoring.fraud_by_type: monitoring.FRAUD_BY_TYPE_SQL,
    monitoring.fraud_by_amount_range: monitoring.FRAUD_BY_AMOUNT_RANGE_SQL,
    monitoring.hourly_volume: monitoring.HOURLY_VOLUME_SQL,
    monitoring.daily_activity: monitoring.DAILY_ACTIVITY_SQL,
    monitoring.flag_versus_fraud: monitoring.FLAG_VERSUS_FRAUD_SQL,
    monitoring.missed_fraud: monitoring.MISSED_FRAUD_SQL,
    monitoring.fraud_trend_report: monitoring.FRAUD_TREND_SQL,
    monitoring.high_risk_type_counts: monitoring.HIGH_RISK_TYPE_COUNTS_SQL,
    monitoring.large_high_risk_transactions: monitoring.LARGE_HIGH_RISK_TRANSACTIONS_SQL,
    monitoring.sender_mismatches: monitoring.SENDER_MISMATCHES_SQL,
    monitoring.receiver_mismatches: monitoring.RECEIVER_MISMATCHES_SQL,
    behaviour.sender_averages: behaviour.SENDER_AVERAGES_SQL,
    behaviour.amount_spikes: behaviour.AMOUNT_SPIKES_SQL,
    behaviour.dormant_senders: behaviour.DORMANT_SENDERS_SQL,
    behaviour.running_totals: behaviour.RUNNING_TOTALS_SQL,
    behaviour.amount_ranks: behaviour.AMOUNT_RANKS_SQL,
    behaviour.previous_amounts: behaviour.PREVIOUS_AMOUNTS_SQL,
    behaviour.reactivations: behaviour.REACTIVATIONS_SQL,
    behaviour.fed_cash_outs: behaviour.TRANSFER_FUNDED_CASH_OUTS_SQL,
    behaviour.rule_profile: behaviour.RULE_PROFILE_SQL,
    features.engineered_features: features.ENGINEERED_FEATURES_SQL,
    features.model_input_vectors: features.MODEL_INPUT_VECTORS_SQL,
    features.standardization: features.STANDARDIZATION_SQL,
    features.feature_drift: features.FEATURE_DRIFT_SQL,
    features.exploration_counts: features.EXPLORATION_COUNTS_SQL,
    features.amount_histogram: features.AMOUNT_HISTOGRAM_SQL,
    features.feature_correlations: features.FEATURE_CORRELATIONS_SQL,
    evaluation.ranking_quality: evaluation.RANKING_QUALITY_SQL,
    evaluation.roc_curve_points: evaluation.ROC_CURVE_POINTS_SQL,
    evaluation.precision_recall_points: evaluation.PRECISION_RECALL_POINTS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.outlier_recall: evaluation.OUTLIER_RECALL_SQL,
    evaluation.daily_errors: evaluation.DAILY_ERRORS_SQL,
    evaluation.metrics_history: evaluation.METRICS_HISTORY_SQL,
    evaluation.detector_coverage: evaluation.DETECTOR_COVERAGE_SQL,
    thresholds.sweep: thresholds.SWEEP_SQL,
    thresholds.sweep_series: thresholds.SWEEP_SERIES_SQL,
    thresholds.tune: thresholds.RECOMMENDATION_SQL,
    thresholds.cheapest_per_cost_setting: thresholds.BEST_THRESHOLD_PER_SETTING_SQL,
    thresholds.weekly_recalibration: thresholds.WEEKLY_RECALIBRATION_SQL,
    alerts.risk_scores: alerts.RISK_SCORES_SQL,
    alerts.level_summary: alerts.LEVEL_SUMMARY_SQL,
    alerts.riskiest_transactions: alerts.RISKIEST_TRANSACTIONS_SQL,
    alerts.alert_queue: alerts.ALERT_QUEUE_SQL,
    alerts.drill_through: alerts.DRILL_THROUGH_SQL,
    alerts.investigation_tracker: alerts.INVESTIGATION_TRACKER_SQL,
    alerts.unmatched_edits: alerts.UNMATCHED_EDITS_SQL,
    alerts.sla_status: alerts.SLA_STATUS_SQL,
    alerts.feedback_summary: alerts.FEEDBACK_SUMMARY_SQL,
    reporting.compact_star: reporting.COMPACT_FACT_SQL,
    reporting.wide_star: reporting.WIDE_FACT_SQL,
    reporting.weekly_workload: reporting.WEEKLY_WORKLOAD_SQL,
    reporting.channel_ranking: reporting.CHANNEL_RANKING_SQL,
    reporting.type_dimension: reporting.TYPE_DIMENSION_SQL,
    reporting.time_dimension: reporting.TIME_DIMENSION_SQL,
    reporting.account_dimensions: reporting.ACCOUNT_DIMENSIONS_SQL,
    reporting.kpi_cards: reporting.KPI_CARDS_SQL,
    reporting.executive_figures: reporting.EXECUTIVE_METRICS_SQL,
    reporting.alerting_figures: reporting.ALERTING_METRICS_SQL,
    reporting.dashboard_measures: reporting.DASHBOARD_MEASURES_SQL,
    reporting.refreshed_dashboard_summary: reporting.DASHBOARD_SUMMARY_SQL,
    streams.structuring_alerts: streams.STRUCTURING_ALERTS_SQL,
    streams.hourly_volume: streams.HOURLY_VOLUME_SQL,
    streams.amount_spikes: streams.AMOUNT_SPIKES_SQL,
    streams.quick_round_trips: streams.QUICK_ROUND_TRIPS_SQL,
    streams.live_case_status: streams.LIVE_CASE_STATUS_SQL,
    network.flow_groups: network.TRANSFER_NETWORKS_SQL,
    network.flow_rings: network.TRANSFER_RINGS_SQL,
    network.three_party_flows: network.THREE_PARTY_CYCLES_SQL,
    network.fraud_funds_trace: network.FRAUD_FUNDS_TRACE_SQL,
}


def short_name(query):
    return f"{query.__module__.rpartition('.')[2]}.{query.__name__}"


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=short_name)
def test_query_matches_reference_sql(spark, query, typical_dir, awkward_dir, empty_dir):
    sql = QUERIES_WITH_SQL[query]
    run_concurrently(
        spark,
        lambda: assert_matches_sql(query(spark, typical_dir), sql, typical_dir),
        lambda: assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir),
        lambda: assert_matches_sql(query(spark, empty_dir), sql, empty_dir),
    )
