"""Input tables shared by several queries, and their equivalent SQL definitions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cleaning, risk
from riskloom.sources.tables import load


def load_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the transaction log for the monitoring rules."""
    return cleaning.clean(load(spark, data_dir, "txn_log"))


CLEAN_COLUMNS_SQL = """
    txn_id, step, upper(trim(txn_type, ' ')) AS txn_type, amount,
    name_orig, old_balance_orig, new_balance_orig, name_dest, old_balance_dest, new_balance_dest,
    is_fraud, is_flagged_fraud,
    (old_balance_orig - amount - new_balance_orig)::DECIMAL(17,2) AS balance_error,
    (new_balance_dest - old_balance_dest - amount)::DECIMAL(17,2) AS dest_balance_error,
    if(amount > 200000, 1, 0) AS high_amount_flag,
    if(upper(trim(txn_type, ' ')) IN ('TRANSFER', 'CASH_OUT'), 1, 0) AS suspicious_type_flag,
    trunc(step / 24)::INT AS day
"""
CLEAN_CTE = f"""clean AS (
    SELECT {CLEAN_COLUMNS_SQL} FROM txn_log
    WHERE amount > 0 OR amount IS NULL
    QUALIFY txn_id = min(txn_id) OVER (PARTITION BY step, name_orig, name_dest, amount)
)"""


def load_deduplicated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction log without exact duplicates, as used by the models."""
    return cleaning.drop_exact_duplicates(load(spark, data_dir, "txn_log"))


DISTINCT_CTE = """distinct_rows AS (
    SELECT min(txn_id) AS txn_id, * EXCLUDE (txn_id) FROM txn_log GROUP BY ALL
)"""


def load_scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score log and add risk scores and levels."""
    return risk.add_risk_columns(load(spark, data_dir, "score_log"))


SCORED_CTE = """normalised AS (
    SELECT *, coalesce(round_even(
        (anomaly_score - min(anomaly_score) OVER ())
        / nullif(max(anomaly_score) OVER () - min(anomaly_score) OVER (), 0) * 100 * 100, 0
    ) / 100, 0) AS anomaly_score_norm
    FROM score_log
), scored AS (
    SELECT *,
        round_even(
            (0.7::DOUBLE * fraud_probability * 100 + 0.3::DOUBLE * anomaly_score_norm) * 100, 0)
            / 100 AS risk_score,
        CASE WHEN risk_score <= 25 THEN 'Low' WHEN risk_score <= 50 THEN 'Medium'
             WHEN risk_score <= 75 THEN 'High' ELSE 'Critical' END AS risk_level,
        if(fraud_probability >= 0.5, 1, 0) AS predicted_fraud
    FROM normalised
)"""
LABELLED_CTE = "labelled AS (SELECT * FROM score_log WHERE is_fraud IN (0, 1))"
FRAUD_COUNT_SQL = "count(*) FILTER (is_fraud = 1)"


def round_half_even_sql(numerator: str, denominator: str, digits: int = 4) -> str:
    """Build SQL for an integer ratio rounded half to even. Scaling first keeps ties exact."""
    scale = 10**digits
    return f"(round_even(({numerator})::DOUBLE * {scale} / nullif({denominator}, 0), 0) / {scale})"
