"""Queries for model evaluation metrics, computed from the score log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import evaluation
from riskloom.plans.governance import update_metrics_history
from riskloom.queries.inputs import FRAUD_COUNT_SQL, LABELLED_CTE, round_half_even_sql
from riskloom.sources.tables import load
from riskloom.sources.workspace import new_scratch_path

CURVE_CTE = f"""{LABELLED_CTE}, models AS (
    SELECT unnest(['classifier', 'anomaly']) AS model
), ranked AS (
    SELECT is_fraud, unnest(['classifier', 'anomaly']) AS model,
        unnest([fraud_probability, anomaly_score]) AS threshold
    FROM labelled
), curve AS (
    SELECT model, threshold, sum(is_fraud) AS frauds, count(*) - frauds AS legitimate,
        (sum(frauds) OVER falling)::BIGINT AS tp, (sum(legitimate) OVER falling)::BIGINT AS fp,
        nullif(sum(frauds) OVER (PARTITION BY model), 0) AS all_frauds,
        nullif(sum(legitimate) OVER (PARTITION BY model), 0) AS all_legitimate
    FROM ranked GROUP BY model, threshold
    WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC)
)"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of both models."""
    return evaluation.compute_ranking_metrics(load(spark, data_dir, "score_log"))


RANKING_QUALITY_SQL = f"""
WITH {CURVE_CTE}
SELECT model, coalesce(max(tp), 0) AS positives, coalesce(max(fp), 0) AS negatives,
    sum(frauds * (all_legitimate - fp + legitimate / 2))
        / max(all_frauds * all_legitimate) AS roc_auc,
    sum(frauds * tp / (tp + fp)) / max(all_frauds) AS average_precision
FROM models LEFT JOIN curve USING (model) GROUP BY model
"""


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curves of both models."""
    return evaluation.roc_curves(load(spark, data_dir, "score_log"))


ROC_CURVE_POINTS_SQL = f"""
WITH {CURVE_CTE}
SELECT model, threshold, tp, fp, tp / all_frauds AS tpr, fp / all_legitimate AS fpr FROM curve
UNION ALL SELECT model, NULL, 0, 0, 0, 0 FROM models
"""


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full precision-recall curve of the classifier."""
    return evaluation.precision_recall_curve(load(spark, data_dir, "score_log"))


PRECISION_RECALL_POINTS_SQL = f"""
WITH {CURVE_CTE}
SELECT threshold, tp + fp AS alerts, tp, tp / (tp + fp) AS "precision", tp / all_frauds AS recall
FROM curve WHERE model = 'classifier'
UNION ALL SELECT NULL, 0, 0, 1, 0
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 confusion matrix of classifier predictions against labels."""
    return evaluation.confusion_matrix(load(spark, data_dir, "score_log"))


CONFUSION_MATRIX_SQL = """
SELECT actual, predicted, count(txn_id) AS txn_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN score_log ON is_fraud = actual AND (fraud_probability > 0.5)::INT = predicted
GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, macro and weighted averages, and accuracy."""
    return evaluation.classification_report(load(spark, data_dir, "score_log"))


CLASSIFICATION_REPORT_SQL = f"""
WITH cells AS ({CONFUSION_MATRIX_SQL}), counts AS (
    SELECT actual::TEXT AS label, sum(txn_count)::BIGINT AS support,
        sum(txn_count) FILTER (predicted = actual)::BIGINT AS correct,
        (SELECT sum(txn_count) FROM cells said WHERE said.predicted = cells.actual)::BIGINT
            AS predicted
    FROM cells GROUP BY actual
), classes AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS "precision",
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * correct / nullif(predicted + support, 0), 0) AS f1,
        coalesce(sum(correct) OVER () / nullif(sum(support) OVER (), 0), 0) AS accuracy,
        coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share
    FROM counts
)
SELECT * EXCLUDE (share) FROM classes
UNION ALL
SELECT average, sum(support)::BIGINT, sum(correct)::BIGINT, sum(predicted)::BIGINT,
    sum("precision" * weight), sum(recall * weight), sum(f1 * weight), max(accuracy)
FROM (
    SELECT *, unnest(['macro avg', 'weighted avg']) AS average, unnest([0.5, share]) AS weight
    FROM classes
)
GROUP BY average
"""


def outlier_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly model's recall with contamination set to the observed fraud rate."""
    return evaluation.outlier_recall(load(spark, data_dir, "score_log"))


OUTLIER_RECALL_SQL = f"""
WITH {LABELLED_CTE}, totals AS (
    SELECT count(*) AS n, {FRAUD_COUNT_SQL} AS frauds,
        list(anomaly_score ORDER BY anomaly_score) AS scores,
        (n - 1) * (n - frauds) / nullif(n, 0) AS place
    FROM labelled
), limits AS (
    SELECT frauds, frauds / nullif(n, 0) AS contamination, scores[floor(place)::INT + 1] AS below,
        below + (scores[ceil(place)::INT + 1] - below) * (place - floor(place)) AS cutoff
    FROM totals
)
SELECT contamination, cutoff, count(txn_id) AS outliers, {FRAUD_COUNT_SQL} AS frauds_caught,
    coalesce({round_half_even_sql("frauds_caught", "frauds")}, 0) AS recall
FROM limits LEFT JOIN labelled ON anomaly_score > cutoff GROUP BY contamination, cutoff, frauds
"""


def daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily false positives, false negatives and their cost at the operating threshold."""
    return evaluation.daily_errors(load(spark, data_dir, "score_log"))


DAILY_ERRORS_SQL = """
SELECT floor(step / 24)::INT AS day,
    count(*) FILTER (is_fraud = 1 AND fraud_probability >= 0.06) AS tp,
    count(*) FILTER (is_fraud = 0 AND fraud_probability >= 0.06) AS fp,
    count(*) FILTER (is_fraud = 1) - tp AS fn, count(*) FILTER (is_fraud = 0) - fp AS tn,
    count(*) - tp - fp - fn - tn AS unlabelled, (500 * fn + 8 * fp)::DOUBLE AS expected_cost,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM score_log GROUP BY 1
"""


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classifier's weekly metrics and return the stored table."""
    return update_metrics_history(
        load(spark, data_dir, "score_log"), new_scratch_path(spark, "metrics-history")
    )


METRICS_HISTORY_SQL = f"""
WITH {LABELLED_CTE}, weeks AS (
    SELECT *, floor(step / 168)::INT + 1 AS week,
        rank() OVER rising + count(*) OVER rising AS twice_mean_rank
    FROM labelled WHERE step IS NOT NULL
    WINDOW rising AS (PARTITION BY floor(step / 168) ORDER BY fraud_probability)
), counts AS (
    SELECT week, threshold, sum(is_fraud) AS frauds,
        count(*) FILTER (fraud_probability >= threshold) AS alerts,
        count(*) FILTER (fraud_probability >= threshold AND is_fraud = 1) AS tp
    FROM (SELECT *, unnest([0.06, 0.5])::DOUBLE AS threshold FROM weeks) GROUP BY ALL
), rank_sums AS (
    SELECT week, sum(is_fraud) AS p, count(*) - p AS n, sum(is_fraud * twice_mean_rank) AS ranks
    FROM weeks GROUP BY week
)
SELECT week, 'roc_auc' AS metric, NULL::DOUBLE AS threshold,
    {round_half_even_sql("ranks - p * (p + 1)", "2 * p * n")} AS value
FROM rank_sums
UNION ALL
SELECT week, 'precision', threshold, coalesce({round_half_even_sql("tp", "alerts")}, 0) FROM counts
UNION ALL SELECT week, 'recall', threshold, coalesce({round_half_even_sql("tp", "frauds")}, 0) FROM counts
UNION ALL
SELECT week, 'f1', threshold, coalesce({round_half_even_sql("2 * tp", "alerts + frauds")}, 0) FROM counts
"""


def detector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's fraud coverage and cost with the rule-based detectors."""
    return evaluation.detector_coverage(load(spark, data_dir, "score_log"))


DETECTOR_COVERAGE_SQL = f"""
WITH {LABELLED_CTE}, judged AS (
    SELECT is_fraud, list_distinct([
        if(fraud_probability >= 0.5, 'model', NULL),
        if(is_flagged_fraud = 1, 'legacy_flag', NULL),
        if(amount > 200000, 'large_amount', NULL),
        if(abs(old_balance_orig - amount - new_balance_orig) > 1, 'sender_mismatch', NULL),
        if(abs(new_balance_dest - old_balance_dest - amount) > 1, 'receiver_mismatch', NULL),
        if(name_orig IS NOT NULL
            AND amount::DECIMAL(19,2) * count(*) FILTER (amount > 0) OVER sender
            > 3 * sum(amount) FILTER (amount > 0) OVER sender, 'amount_spike', NULL)
    ]) AS firing
    FROM labelled WINDOW sender AS (PARTITION BY name_orig)
)
SELECT detector, count(*) FILTER (detector IN firing) AS alerts,
    count(*) FILTER (detector IN firing AND is_fraud = 1) AS frauds_caught,
    count(*) FILTER (firing = [detector] AND is_fraud = 1) AS caught_alone,
    (500 * ({FRAUD_COUNT_SQL} - frauds_caught) + 8 * (alerts - frauds_caught))::DOUBLE AS expected_cost
FROM unnest([
    'model', 'legacy_flag', 'large_amount', 'sender_mismatch', 'receiver_mismatch', 'amount_spike'
]) detectors(detector)
LEFT JOIN judged ON true GROUP BY detector
"""
