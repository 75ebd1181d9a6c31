"""Star schemas, dashboard measures and report metrics built from the score log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.operators import kpis, monitoring, star
from riskloom.plans import reports, star_export, tuning
from riskloom.plans.dashboard_refresh import DashboardSummary
from riskloom.queries.alerts import LEVELS_CTE
from riskloom.queries.evaluation import CLASSIFICATION_REPORT_SQL, RANKING_QUALITY_SQL
from riskloom.queries.inputs import (
    FRAUD_COUNT_SQL,
    SCORED_CTE,
    round_half_even_sql,
    load_scored_log,
)
from riskloom.queries.thresholds import RECOMMENDATION_SQL
from riskloom.sources.tables import load, publish_table
from riskloom.sources.workspace import new_scratch_path


def compact_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the compact star schema and KPIs, and return the fact table.

    The fact table has a sequential surrogate key and three dimensions.
    """
    return star_export.export_compact(
        load_scored_log(spark, data_dir), new_scratch_path(spark, "star")
    )


COMPACT_FACT_SQL = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY txn_id) AS transaction_id,
    step, floor(step / 24)::INT AS day, (step % 24 + 24) % 24 AS hour, txn_type AS type_key, amount,
    fraud_probability, anomaly_score_norm, risk_score, risk_level AS risk_level_key,
    predicted_fraud, is_fraud AS is_fraud_actual, name_orig, name_dest
FROM scored
"""


def weekly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the star schema by week, monitoring priority and analyst action.

    The measures are transaction count, fraud count and total amount.
    """
    scored = load_scored_log(spark, data_dir)
    attributes = ["week", "monitoring_priority", "action"]
    totals = scored.groupBy("txn_type", "step").agg(*star.additive_aggregates())
    dimensions = star.build_compact_dimensions(totals)
    return star.compute_measures_by_attribute(
        star.select_fact_columns(scored), dimensions, attributes
    )


WEEKLY_WORKLOAD_SQL = f"""
WITH {SCORED_CTE}, {LEVELS_CTE}
SELECT floor(step / 168)::INT + 1 AS week,
    CASE upper(trim(txn_type, ' ')) IN ('TRANSFER', 'CASH_OUT')
        WHEN true THEN 'High' WHEN false THEN 'Standard' END AS monitoring_priority,
    action, count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count,
    sum(amount)::DECIMAL(25,2) AS total_amount
FROM scored JOIN levels USING (risk_level) GROUP BY ALL
"""


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the channels (transaction types) in the score log by fraud rate."""
    return monitoring.rank_channels(load(spark, data_dir, "score_log"))


CHANNEL_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY fraud_rate_pct DESC, txn_type) AS rank, *
FROM (
    SELECT upper(trim(txn_type, ' ')) AS txn_type, count(*) AS txn_count,
        {FRAUD_COUNT_SQL} AS fraud_count,
        round(1000000 * fraud_count / txn_count) / 10000 AS fraud_rate_pct,
        (round((sum(amount) * 100)::BIGINT / count(amount)) / 100)::DECIMAL(15,2) AS avg_amount
    FROM score_log GROUP BY 1
)
"""


def wide_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide fact table and its five dimensions, and return the fact table."""
    return star_export.export_wide(
        load_scored_log(spark, data_dir), new_scratch_path(spark, "wide-star")
    )


WIDE_FACT_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_id::TEXT AS transaction_id, step AS time_step, 'T' || hex(txn_type) AS type_id,
    'O' || hex(name_orig) AS origin_customer_id, 'D' || hex(name_dest) AS destination_customer_id,
    'R' || hex(risk_level) AS risk_level_id,
    amount, old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest,
    is_fraud, is_flagged_fraud, fraud_probability, anomaly_score, risk_score AS composite_risk_score
FROM scored
"""


def type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction type dimension with volume, amount, fraud and average risk metrics."""
    return star.type_dimension(load_scored_log(spark, data_dir))


TYPE_DIMENSION_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_type AS type_key, count(amount) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(25,2) AS total_amount, {FRAUD_COUNT_SQL} AS frauds,
    {round_half_even_sql("sum(round(risk_score * 100))", "100 * count(*)", 2)} AS avg_risk,
    {round_half_even_sql("100 * frauds", "transactions")} AS fraud_rate_pct,
    if(upper(trim(txn_type, ' ')) IN ('TRANSFER', 'CASH_OUT'), 'High', 'Standard')
        AS monitoring_priority
FROM scored WHERE txn_type IS NOT NULL GROUP BY txn_type
"""


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension (day, hour, week, period of day) for each step in the score log."""
    return star.build_time_dimension(load(spark, data_dir, "score_log"))


TIME_DIMENSION_SQL = """
SELECT DISTINCT step, floor(step / 24)::INT AS day, (step % 24 + 24) % 24 AS hour,
    floor(day / 7)::INT + 1 AS week,
    ['night', 'morning', 'afternoon', 'evening'][hour // 6 + 1] AS period_label
FROM score_log WHERE step IS NOT NULL
"""


def account_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the origin and destination account dimensions, and return their union."""
    return star_export.export_accounts(
        load(spark, data_dir, "score_log"), new_scratch_path(spark, "accounts")
    )


ACCOUNT_DIMENSIONS_SQL = """
SELECT role, account, count(*) AS txn_count, min(step) AS first_step, max(step) AS last_step,
    max(if(is_fraud = 1, 1, 0)) AS fraud_flag, max(if(is_empty, 1, 0)) AS empty_flag,
    (account LIKE 'M%')::INT AS merchant_flag
FROM (
    SELECT *, unnest(['origin', 'destination']) AS role, unnest([name_orig, name_dest]) AS account,
        unnest([old_balance_orig > 0 AND new_balance_orig = 0, old_balance_dest = 0]) AS is_empty
    FROM score_log
)
WHERE account IS NOT NULL GROUP BY role, account
"""


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ten KPI cards."""
    cards = star_export.compute_kpis(load_scored_log(spark, data_dir))
    return publish_table(cards, new_scratch_path(spark, "kpis"), star_export.KPI_TABLE)


HEADLINE_METRICS_CTE = f"""{SCORED_CTE}, ranking AS ({RANKING_QUALITY_SQL}),
verdicts AS (FROM ({CLASSIFICATION_REPORT_SQL}) WHERE label = '1'), headlines AS (
    SELECT count(*) AS scored_rows, coalesce(sum(amount), 0) AS volume, {FRAUD_COUNT_SQL} AS frauds,
        {round_half_even_sql("100 * frauds", "count(*) FILTER (is_fraud IN (0, 1))")} AS fraud_rate,
        count(*) FILTER (risk_score > 50) AS flagged, count(*) FILTER (risk_score > 75) AS critical,
        (SELECT round_even(roc_auc, 4) FROM ranking WHERE model = 'classifier') AS rf_auc,
        (SELECT round_even(roc_auc, 4) FROM ranking WHERE model = 'anomaly') AS iso_auc,
        (SELECT coalesce({round_half_even_sql("correct", "support")}, 0) FROM verdicts) AS rf_recall,
        (SELECT coalesce({round_half_even_sql("correct", "predicted")}, 0) FROM verdicts) AS rf_precision
    FROM scored
)"""
KPI_CARDS_SQL = f"""
WITH {HEADLINE_METRICS_CTE}
SELECT unnest(['Total Transactions', 'Total Volume USD', 'Fraud Detected', 'Fraud Rate %',
        'High+Critical Flagged', 'Model Recall', 'Model Precision', 'Model ROC AUC']) AS metric,
    unnest([scored_rows, volume::DOUBLE, frauds, fraud_rate,
        flagged, rf_recall, rf_precision, rf_auc]) AS value
FROM headlines
UNION ALL
SELECT unnest(['Recommended Threshold', 'Expected Cost USD']),
    unnest([recommended_threshold, expected_cost_usd])
FROM ({RECOMMENDATION_SQL})
"""


def executive_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics and alert rules, and return the executive report's headline section."""
    scores = load(spark, data_dir, "score_log")
    output_dir = new_scratch_path(spark, "executive-report")
    run_concurrently(
        spark,
        lambda: reports.write_score_log_metrics(scores, output_dir),
        lambda: tuning.run(scores, output_dir),
    )
    return reports.write_executive_report(spark, output_dir)["headline"]


EXECUTIVE_METRICS_SQL = f"""
WITH {HEADLINE_METRICS_CTE}, figures AS (
    SELECT unnest(range(1, 9))::INT AS position,
        unnest({[label for label, _, _ in kpis.HEADLINE_METRICS]}) AS label,
        unnest([scored_rows, frauds, fraud_rate, flagged,
            rf_auc, rf_recall, rf_precision, iso_auc]) AS value
    FROM headlines
)
SELECT *, coalesce(CASE WHEN position = 3 THEN value::TEXT || '%'
    WHEN position <= 4 THEN printf('%,d', value::BIGINT)
    ELSE printf('%.4f', value) END, 'n/a') AS display
FROM figures
"""


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics record and return the values used in the executive report's summary."""
    output_dir = new_scratch_path(spark, "executive-report")
    reports.write_score_log_metrics(load(spark, data_dir, "score_log"), output_dir)
    return reports.write_executive_report(spark, output_dir)["summary"]


SUMMARY_METRICS_SQL = f"""
WITH {HEADLINE_METRICS_CTE}
SELECT scored_rows AS raw_rows, frauds AS fraud_count, fraud_rate, rf_auc,
    trunc(rf_recall * 100)::INT AS recall_pct, iso_auc,
    flagged AS high_risk_flagged, critical AS critical_flagged
FROM headlines
"""


def alerting_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert rules and return the report's cost, threshold and alert volume metrics."""
    output_dir = new_scratch_path(spark, "executive-report")
    tuning.run(load(spark, data_dir, "score_log"), output_dir)
    return reports.write_executive_report(spark, output_dir)["alerting"]


ALERTING_METRICS_SQL = f"""
WITH figures AS (
    SELECT unnest(range(1, 11))::INT AS position,
        unnest({[label for label, _, _ in kpis.ALERTING_METRICS]}) AS label,
        unnest([500, 8, recommended_threshold, frauds_caught, frauds_caught + frauds_missed, recall,
            alerts_per_period, expected_cost_usd, baseline_cost_ignore_everything,
            cost_saving_vs_ignore_pct + 0]) AS value
    FROM ({RECOMMENDATION_SQL})
)
SELECT *, CASE WHEN position IN (1, 2, 8, 9) THEN printf('$%,d', value::BIGINT)
    WHEN position IN (3, 6) THEN value::TEXT WHEN position = 10 THEN value::TEXT || '%'
    ELSE value::BIGINT::TEXT END AS display
FROM figures
"""


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube of dashboard measures over transaction type, risk level and day."""
    return star.build_measure_cube(load_scored_log(spark, data_dir))


DASHBOARD_MEASURES_SQL = f"""
WITH {SCORED_CTE}
SELECT grouping(txn_type, risk_level, day)::INT AS rolled_up, txn_type, risk_level, day,
    count(*) AS total_transactions, {FRAUD_COUNT_SQL} AS fraud_transactions,
    100 * fraud_transactions / total_transactions AS fraud_rate_pct,
    count(*) FILTER (risk_score >= 50) AS high_risk_alerts,
    count(*) FILTER (risk_score > 50) AS high_critical_alerts,
    count(*) FILTER (risk_score > 75) AS critical_alerts,
    sum(amount)::DECIMAL(25,2) AS total_amount,
    sum(amount) FILTER (is_fraud = 1)::DOUBLE / count(amount) FILTER (is_fraud = 1)
        AS avg_fraud_amount,
    sum(round(risk_score * 100)) / (100 * count(*)) AS avg_risk_score
FROM (SELECT *, floor(step / 24)::INT AS day FROM scored)
GROUP BY CUBE (txn_type, risk_level, day) HAVING total_transactions > 0
"""


def refreshed_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily summary from the scoring runs and return it."""
    summary = DashboardSummary(spark, new_scratch_path(spark, "dashboard"))
    summary.refresh(load(spark, data_dir, "score_log"))
    return summary.read()


DASHBOARD_SUMMARY_SQL = f"""
SELECT floor(step / 24)::INT AS day, txn_type, count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count,
    count(*) FILTER (fraud_probability >= 0.5) AS predicted_count,
    coalesce(sum(amount), 0)::DECIMAL(25,2) AS total_amount,
    count(DISTINCT run) AS run_count, max(run) AS last_run
FROM (SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS run FROM score_log) GROUP BY ALL
"""
