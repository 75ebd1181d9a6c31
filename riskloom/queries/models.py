"""Model training, validation and scoring queries. Model scores have no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.split import stratified_split
from riskloom.plans import governance, scoring, training
from riskloom.plans.full_refresh import run as run_full_refresh
from riskloom.queries.inputs import CLEAN_CTE, DISTINCT_CTE, load_deduplicated_log
from riskloom.sources.schemas import BALANCE_COLUMNS
from riskloom.sources.tables import load
from riskloom.sources.workspace import materialize, new_scratch_path


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 75/25 train/test split of the labelled transactions, stratified by class."""
    labels = materialize(
        load_deduplicated_log(spark, data_dir).select("txn_id", "is_fraud"), "holdout"
    )
    return stratified_split(labels).dropna(subset="split")


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job and return the scored transactions."""
    scored = training.run(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "training-run")
    ).scored
    txn_columns = [
        "txn_id",
        "step",
        "txn_type",
        "amount",
        "name_orig",
        "name_dest",
        *BALANCE_COLUMNS,
    ]
    score_columns = [
        "fraud_probability",
        "anomaly_score",
        "anomaly_score_norm",
        "risk_score",
        "risk_level",
    ]
    return scored.select(
        *txn_columns, "is_fraud", "split", *score_columns, "predicted_fraud"
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score, then return the run metrics without the runtime column."""
    raw_df = load(spark, data_dir, "txn_log")
    output_dir = new_scratch_path(spark, "run-metrics")
    return training.run(raw_df, output_dir, measure_only=True).metrics.drop(
        "runtime_sec"
    )


def score_feed_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on the log, then score the feed using only the saved artifacts."""
    output_dir = new_scratch_path(spark, "batch-scoring")
    model_dir = f"{output_dir}/{training.MODELS_DIR}"
    training.train_for_serving(load(spark, data_dir, "txn_log"), model_dir)
    scored = scoring.score_batch(
        load(spark, data_dir, "txn_feed"), model_dir, output_dir
    )
    return scored.select(
        "txn_id",
        "amount",
        "is_fraud",
        "fraud_probability",
        "anomaly_score",
        "predicted_fraud",
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw log and return the row count of each published table."""
    return run_full_refresh(
        spark, f"{data_dir}/txn_log.parquet", new_scratch_path(spark, "full-refresh")
    )


REFRESHED_TABLE_SIZES_SQL = f"""
WITH {CLEAN_CTE}, {DISTINCT_CTE}
SELECT 'clean_transactions' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT unnest(['scored_transactions', 'fact_transactions']), count(*) FROM distinct_rows
UNION ALL SELECT 'top_high_risk', least(count(*), 500) FROM distinct_rows
UNION ALL SELECT 'dim_transaction_type', count(DISTINCT txn_type) FROM txn_log
UNION ALL SELECT 'dim_date', count(DISTINCT step) FROM txn_log
UNION ALL VALUES ('dim_risk_level', 4), ('threshold_sweep', 99),
    ('alert_rules', 1), ('kpi_measures', 10)
"""


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the isolation forest score and outlier flag for each distinct transaction."""
    return governance.detect_anomalies(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "anomaly-scores")
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by importance."""
    return governance.rank_features(load(spark, data_dir, "txn_log"))


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's transactions with a classifier trained only on earlier weeks."""
    return governance.validate_out_of_time(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "later-period")
    )


def feedback_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with a classifier retrained on analyst feedback."""
    history, edits, feed = (
        load(spark, data_dir, table_name)
        for table_name in ("score_log", "case_edits", "txn_feed")
    )
    return governance.retrain_with_feedback(
        history, edits, feed, new_scratch_path(spark, "retrained")
    )
