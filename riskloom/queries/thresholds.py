"""Alert threshold tuning queries over the score log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import thresholds
from riskloom.plans import tuning
from riskloom.queries.inputs import LABELLED_CTE, round_half_even_sql
from riskloom.sources.tables import load
from riskloom.sources.workspace import new_scratch_path

DECISIONS_CTE = f"""{LABELLED_CTE}, decisions AS (
    SELECT round(cut, 3) AS threshold, step, is_fraud, fraud_probability >= cut AS alerted
    FROM (SELECT i * 0.01::DOUBLE + 0.01::DOUBLE AS cut FROM range(99) cuts(i))
    LEFT JOIN labelled ON true
)"""


def sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, alert count, precision/recall/F1 and cost at 99 thresholds."""
    return thresholds.sweep_thresholds(load(spark, data_dir, "score_log"))


SWEEP_SQL = f"""
WITH {DECISIONS_CTE}
SELECT threshold,
    count(*) FILTER (alerted AND is_fraud = 1) AS tp,
    count(*) FILTER (alerted AND is_fraud = 0) AS fp,
    count(*) FILTER (is_fraud = 1) - tp AS fn, count(*) FILTER (is_fraud = 0) - fp AS tn,
    tp + fp AS alerts,
    coalesce({round_half_even_sql("tp", "tp + fp")}, 0) AS "precision",
    coalesce({round_half_even_sql("tp", "tp + fn")}, 0) AS recall,
    coalesce({round_half_even_sql("2 * tp", "2 * tp + fp + fn")}, 0) AS f1,
    (500 * fn + 8 * fp)::DOUBLE AS expected_cost
FROM decisions GROUP BY threshold
"""


def sweep_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the threshold sweep metrics to long format for charting."""
    return thresholds.unpivot_sweep(sweep(spark, data_dir))


SWEEP_SERIES_SQL = f"""
SELECT series, threshold, value
FROM ({SWEEP_SQL}) UNPIVOT (value FOR series IN (expected_cost, "precision", recall, f1, alerts))
"""


def tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the threshold sweep and alert rules, and return the recommendation."""
    return tuning.run(
        load(spark, data_dir, "score_log"), new_scratch_path(spark, "tuning")
    )


RECOMMENDATION_SQL = f"""
WITH sweep AS (SELECT *, greatest(500 * (tp + fn), 1) AS baseline FROM ({SWEEP_SQL}))
SELECT threshold AS recommended_threshold, alerts AS alerts_per_period, tp AS frauds_caught,
    fn AS frauds_missed, fp AS false_alarms, expected_cost AS expected_cost_usd,
    "precision", recall, f1,
    (SELECT first(threshold ORDER BY f1 DESC, threshold) FROM sweep) AS max_f1_threshold,
    (8 * (tp + fp + fn + tn))::DOUBLE AS baseline_cost_review_everything,
    (500 * (tp + fn))::DOUBLE AS baseline_cost_ignore_everything,
    {round_half_even_sql("100 * (baseline - expected_cost)", "baseline", 1)} AS cost_saving_vs_ignore_pct
FROM sweep ORDER BY expected_cost, threshold LIMIT 1
"""


def cheapest_per_cost_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost threshold for each business cost setting."""
    cost_settings = load(spark, data_dir, "cost_settings")
    return thresholds.find_best_threshold_per_setting(
        load(spark, data_dir, "score_log"), cost_settings
    )


BEST_THRESHOLD_PER_SETTING_SQL = f"""
SELECT setting_id, cheapest.*
FROM cost_settings, LATERAL (
    SELECT threshold, alerts, fn AS frauds_missed, fp AS false_alarms,
        (missed_fraud_usd * fn + false_alarm_usd * fp)::DECIMAL(25,2) AS expected_cost,
        (missed_fraud_usd * (tp + fn))::DECIMAL(25,2) AS cost_ignore_everything,
        (false_alarm_usd * (tp + fp + fn + tn))::DECIMAL(25,2) AS cost_review_everything
    FROM ({SWEEP_SQL}) ORDER BY 5, threshold LIMIT 1
) cheapest
WHERE missed_fraud_usd IS NOT NULL AND false_alarm_usd IS NOT NULL
"""


def weekly_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's lowest-cost threshold and the cost of keeping the previous week's."""
    return thresholds.recalibrate_weekly(load(spark, data_dir, "score_log"))


WEEKLY_RECALIBRATION_SQL = f"""
WITH {DECISIONS_CTE}, costs AS (
    SELECT floor(step / 168)::INT + 1 AS week, threshold,
        sum(if(alerted, 8 * (1 - is_fraud), 500 * is_fraud))::DOUBLE AS cost
    FROM decisions WHERE step IS NOT NULL GROUP BY ALL
), best AS (
    SELECT week, first(threshold ORDER BY cost, threshold) AS best_threshold,
        min(cost) AS best_cost,
        lag(best_threshold) OVER (ORDER BY week) AS carried_threshold
    FROM costs GROUP BY week
)
SELECT best.*, max(cost) FILTER (threshold = carried_threshold) AS carried_cost,
    max(cost) FILTER (threshold = 0.5) AS default_cost
FROM best JOIN costs USING (week) GROUP BY ALL
"""
