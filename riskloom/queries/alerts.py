"""Queries for risk scores, the alert queue and analyst case outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.risk import alert_tier
from riskloom.operators import cases, history, risk
from riskloom.plans.reports import publish_alert_queue
from riskloom.plans.tracker import InvestigationTracker
from riskloom.plans.training import TOP_RISK_TABLE
from riskloom.queries.inputs import FRAUD_COUNT_SQL, SCORED_CTE, load_scored_log
from riskloom.sources.tables import load, publish_table
from riskloom.sources.workspace import new_scratch_path


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score, risk level and alert tier of every scored transaction."""
    tier_col = alert_tier(F.col("risk_score")).alias("alert_tier")
    scored_df = load_scored_log(spark, data_dir)
    return scored_df.select(
        "txn_id",
        "anomaly_score_norm",
        "risk_score",
        "risk_level",
        tier_col,
        "predicted_fraud",
    )


RISK_SCORES_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_id, anomaly_score_norm, risk_score, risk_level,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][least(floor(risk_score / 25)::INT, 3) + 1] AS alert_tier,
    predicted_fraud
FROM scored
"""


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk level's definition, SLA, transaction volume and fraud count."""
    return risk.level_summary(load_scored_log(spark, data_dir))


LEVELS_CTE = """levels(risk_level, risk_order, score_min, score_max, sla_hours, action) AS (VALUES
    ('Low', 1, 0, 25, NULL, 'Auto-approve (sample 1%)'),
    ('Medium', 2, 25, 50, 24, 'Daily batch review'),
    ('High', 3, 50, 75, 1, 'Priority queue (SLA 1h)'),
    ('Critical', 4, 75, 100, 0, 'Immediate escalation / page on-call')
)"""
LEVEL_SUMMARY_SQL = f"""
WITH {SCORED_CTE}, {LEVELS_CTE}
SELECT levels.*, count(txn_id) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count,
    coalesce(sum(amount), 0)::DECIMAL(25,2) AS total_amount
FROM levels LEFT JOIN scored USING (risk_level) GROUP BY ALL
"""


def riskiest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 500 transactions by risk score."""
    top_risk_df = risk.get_top_risk_transactions(load_scored_log(spark, data_dir))
    return publish_table(
        top_risk_df, new_scratch_path(spark, "riskiest"), TOP_RISK_TABLE, order=["rank"]
    )


RISKIEST_TRANSACTIONS_SQL = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY risk_score DESC, txn_id)::INT AS rank,
    txn_id, step, txn_type, amount, name_orig, name_dest,
    old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest,
    fraud_probability, anomaly_score_norm, risk_score, risk_level, predicted_fraud, is_fraud
FROM scored QUALIFY rank <= 500
"""


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the auto-approved transactions."""
    return risk.sample_auto_approved(load_scored_log(spark, data_dir))


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the High and Critical alerts in priority order, with SLA deadlines."""
    return publish_alert_queue(
        load_scored_log(spark, data_dir), new_scratch_path(spark, "alert-queue")
    )


ALERTS_CTE = f"""{SCORED_CTE}, alerts AS (
    SELECT *, if(risk_level = 'High', 1, 0) AS sla_hours, scored_at + to_hours(sla_hours) AS due_at
    FROM scored WHERE risk_score > 50
)"""
ALERT_QUEUE_SQL = f"""
WITH {ALERTS_CTE}
SELECT txn_id, row_number() OVER (ORDER BY risk_score DESC, txn_id) AS queue_position,
    step, txn_type, amount, name_orig, name_dest, risk_score, risk_level, sla_hours, due_at
FROM alerts
"""


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its sender and receiver history as of the time it was scored."""
    return history.build_alert_histories(load_scored_log(spark, data_dir))


DRILL_THROUGH_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_id, name_orig, name_dest, amount, risk_score,
    if(name_orig IS NULL, NULL, count(*) OVER sent) AS sender_txns,
    if(name_orig IS NULL, NULL, count(*) FILTER (risk_score > 50) OVER sent) AS sender_alerts,
    if(name_orig IS NULL, NULL, coalesce(sum(amount) OVER sent, 0))::DECIMAL(25,2) AS sender_amount,
    if(name_dest IS NULL, NULL, count(*) OVER got) AS receiver_txns,
    if(name_dest IS NULL, NULL, count(*) FILTER (risk_score > 50) OVER got) AS receiver_alerts,
    if(name_dest IS NULL, NULL, coalesce(sum(amount) OVER got, 0))::DECIMAL(25,2)
        AS receiver_amount,
    if(name_dest IS NULL, NULL, count(DISTINCT name_orig) OVER got) AS receiver_senders,
    if(name_orig || name_dest IS NULL, NULL, count(*) OVER paired) AS pair_txns
FROM scored
WINDOW sent AS (PARTITION BY name_orig ORDER BY txn_id ROWS UNBOUNDED PRECEDING EXCLUDE GROUP),
    got AS (PARTITION BY name_dest ORDER BY txn_id ROWS UNBOUNDED PRECEDING EXCLUDE GROUP),
    paired AS (
        PARTITION BY name_orig, name_dest ORDER BY txn_id ROWS UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY risk_score > 50
"""


def _build_merged_tracker(spark: SparkSession, data_dir: str) -> InvestigationTracker:
    tracker = InvestigationTracker(spark, new_scratch_path(spark, "tracker"))
    tracker.open_cases(risk.select_alerts(load_scored_log(spark, data_dir)))
    tracker.merge(load(spark, data_dir, "case_edits"))
    return tracker


def investigation_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a case for every alert, merge in the analysts' edits, and return the stored cases."""
    return _build_merged_tracker(spark, data_dir).cases()


CASE_STATES_CTE = """states AS (
    SELECT txn_id,
        first(status ORDER BY age) FILTER (status <> '') AS case_status,
        first(assignee ORDER BY age) FILTER (assignee IS NOT NULL) AS assignee,
        first(note ORDER BY age) FILTER (note IS NOT NULL) AS note,
        count(DISTINCT edit_id) AS edit_count, max(edited_at) AS last_edited_at
    FROM (
        SELECT *, lower(trim(case_status, ' ')) AS status,
            rank() OVER (ORDER BY edited_at DESC NULLS LAST, edit_id DESC) AS age
        FROM case_edits WHERE txn_id IS NOT NULL
    )
    GROUP BY txn_id
)"""
INVESTIGATION_TRACKER_SQL = f"""
WITH {ALERTS_CTE}, {CASE_STATES_CTE}
SELECT txn_id, risk_score, case_status, assignee, note, coalesce(edit_count, 0) AS edit_count,
    last_edited_at
FROM alerts LEFT JOIN states USING (txn_id)
"""


def unmatched_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case edits that the tracker does not apply because they match no alert."""
    return _build_merged_tracker(spark, data_dir).unmatched_edits()


UNMATCHED_EDITS_SQL = f"""
WITH {ALERTS_CTE} SELECT DISTINCT * FROM case_edits ANTI JOIN alerts USING (txn_id)
"""


def sla_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each alert received a response within its SLA."""
    return cases.sla_status(
        load_scored_log(spark, data_dir), load(spark, data_dir, "case_edits")
    )


SLA_STATUS_SQL = f"""
WITH {ALERTS_CTE}
SELECT alerts.txn_id, risk_level, due_at, min(edited_at) AS first_response_at,
    (epoch_us(first_response_at) - epoch_us(scored_at)) // 1000000 AS response_seconds,
    CASE WHEN first_response_at <= due_at THEN 'met' WHEN first_response_at > due_at THEN 'late'
         ELSE 'unanswered' END AS sla_status
FROM alerts LEFT JOIN case_edits ON case_edits.txn_id = alerts.txn_id AND edited_at >= scored_at
GROUP BY alerts.txn_id, risk_level, due_at, scored_at
"""


def feedback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed, confirmed and dismissed cases per risk level."""
    return cases.feedback_summary(
        load_scored_log(spark, data_dir), load(spark, data_dir, "case_edits")
    )


FEEDBACK_SUMMARY_SQL = f"""
WITH {SCORED_CTE}, {LEVELS_CTE}, {CASE_STATES_CTE}
SELECT risk_level, count(scored.txn_id) AS txn_count, count(edit_count) AS reviewed,
    count(*) FILTER (case_status = 'confirmed_fraud') AS confirmed,
    count(*) FILTER (case_status = 'false_positive') AS dismissed,
    count(*) FILTER (case_status = 'confirmed_fraud' AND is_fraud = 0
        OR case_status = 'false_positive' AND is_fraud = 1) AS contradicted,
    confirmed / nullif(confirmed + dismissed, 0) AS confirmation_rate
FROM levels LEFT JOIN scored USING (risk_level) LEFT JOIN states USING (txn_id) GROUP BY risk_level
"""
