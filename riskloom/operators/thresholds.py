"""Select the fraud probability threshold that minimises business cost.

Scores are scanned once, regardless of the number of thresholds or cost assumptions. Each row is
binned by the highest threshold it reaches, and all metrics are derived from that 100-bin histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import clock
from riskloom.functions.aggregates import sums
from riskloom.functions.numeric import MONEY_TOTAL_TYPE, to_hundredths, rounded_ratio
from riskloom.operators.evaluation import precision_recall_f1, with_class_counts
from riskloom.policy import DEFAULT_COSTS, RISK_LEVELS, Costs

# The candidate thresholds are 0.01, 0.02, ... 0.99.
THRESHOLD_COUNT = 99
THRESHOLD_STEP = 0.01


def _threshold_value(index: Column) -> Column:
    """Return the unrounded threshold used in comparisons.

    Floating-point error puts the sixth slightly above 0.06, although it is reported as 0.06.
    """
    return index * THRESHOLD_STEP + THRESHOLD_STEP


def _threshold_indexes() -> Column:
    return F.sequence(F.lit(0), F.lit(THRESHOLD_COUNT - 1))


def _compute_confusion_counts(
    class_counts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute tp, fp, fn and tn per group and threshold. ``cut`` is the threshold index."""
    probability = F.col("fraud_probability")
    nearest_index = F.rint(probability / THRESHOLD_STEP).cast("int") - 1
    bin_index = F.when(
        probability >= _threshold_value(nearest_index), nearest_index
    ).otherwise(nearest_index - 1)
    histograms = (
        class_counts.groupBy(*group_columns, bin_index.alias("reached"))
        .agg(*sums("frauds", "legitimate"))
        .groupBy(*group_columns)
        .agg(F.collect_list(F.struct("reached", "frauds", "legitimate")).alias("bins"))
    )

    def count_class(label: str, alerted: bool) -> Column:
        matching_bins = F.filter(
            "bins", lambda entry: (entry.reached >= F.col("cut")) == alerted
        )
        return F.aggregate(
            matching_bins, F.lit(0).cast("long"), lambda acc, entry: acc + entry[label]
        )

    return histograms.withColumn("cut", F.explode(_threshold_indexes())).select(
        *group_columns,
        "cut",
        F.round(_threshold_value(F.col("cut")), 3).alias("threshold"),
        count_class("frauds", alerted=True).alias("tp"),
        count_class("legitimate", alerted=True).alias("fp"),
        count_class("frauds", alerted=False).alias("fn"),
        count_class("legitimate", alerted=False).alias("tn"),
    )


def sweep_thresholds(scores: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Compute confusion counts, alert volume, precision, recall, F1 and cost per threshold."""
    return sweep_thresholds_from_counts(with_class_counts(scores), costs)


def sweep_thresholds_from_counts(
    class_counts: DataFrame, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute the threshold sweep from (fraud_probability, frauds, legitimate) rows."""
    return (
        _compute_confusion_counts(class_counts)
        .drop("cut")
        .withColumn("alerts", F.col("tp") + F.col("fp"))
        .withColumns(precision_recall_f1())
        .withColumn("expected_cost", costs.total(F.col("fn"), F.col("fp")))
    )


def unpivot_sweep(sweep: DataFrame) -> DataFrame:
    """Unpivot a sweep to long format for charting, with one row per series and threshold."""
    series = ["expected_cost", "precision", "recall", "f1", "alerts"]
    return sweep.unpivot("threshold", series, "series", "value").select(
        "series", "threshold", "value"
    )


def recommend_threshold(sweep: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Return one row with the lowest-cost threshold, its metrics and no-model baseline costs."""
    best = sweep.agg(
        F.min_by(F.struct("*"), F.struct("expected_cost", "threshold")).alias("best"),
        F.min_by("threshold", F.struct(-F.col("f1"), "threshold")).alias(
            "max_f1_threshold"
        ),
    ).select("best.*", "max_f1_threshold")
    frauds = F.col("tp") + F.col("fn")
    ignore_all_cost = costs.total(frauds, 0)
    baseline_cents = to_hundredths(F.greatest(ignore_all_cost, F.lit(1.0)))
    savings_cents = baseline_cents - to_hundredths(F.col("expected_cost"))
    return best.select(
        F.col("threshold").alias("recommended_threshold"),
        F.col("alerts").alias("alerts_per_period"),
        F.col("tp").alias("frauds_caught"),
        F.col("fn").alias("frauds_missed"),
        F.col("fp").alias("false_alarms"),
        F.col("expected_cost").alias("expected_cost_usd"),
        "precision",
        "recall",
        "f1",
        "max_f1_threshold",
        costs.total(0, frauds + F.col("fp") + F.col("tn")).alias(
            "baseline_cost_review_everything"
        ),
        ignore_all_cost.alias("baseline_cost_ignore_everything"),
        rounded_ratio(savings_cents * 100, baseline_cents, digits=1).alias(
            "cost_saving_vs_ignore_pct"
        ),
    )


# Schema of the published alert rules, which downstream alerting systems read.
ALERT_RULES_SCHEMA = """
    cost_assumptions struct<missed_fraud_FN_usd: double, false_alarm_FP_usd: double>,
    recommended_threshold double,
    at_recommended struct<
        alerts_per_period: bigint,
        frauds_caught: bigint, frauds_missed: bigint, false_alarms: bigint,
        expected_cost_usd: double, precision: double, recall: double, f1: double>,
    max_f1_threshold double,
    baseline_cost_review_everything double,
    baseline_cost_ignore_everything double,
    cost_saving_vs_ignore_pct double,
    kpi_alert_tiers map<string, string>
"""
_COMPARISON_FIELDS = (
    "max_f1_threshold",
    "baseline_cost_review_everything",
    "baseline_cost_ignore_everything",
    "cost_saving_vs_ignore_pct",
)


def alert_rules(recommendation: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Convert the output of ``recommend_threshold`` to a nested ``ALERT_RULES_SCHEMA`` record."""
    metric_columns = [
        name
        for name in recommendation.columns
        if name not in ("recommended_threshold", *_COMPARISON_FIELDS)
    ]
    levels_desc = RISK_LEVELS[::-1]
    return recommendation.select(
        F.struct(
            F.lit(float(costs.missed_fraud)).alias("missed_fraud_FN_usd"),
            F.lit(float(costs.false_alarm)).alias("false_alarm_FP_usd"),
        ).alias("cost_assumptions"),
        "recommended_threshold",
        F.struct(*metric_columns).alias("at_recommended"),
        *_COMPARISON_FIELDS,
        F.map_from_arrays(
            F.lit([level.name.upper() for level in levels_desc]),
            F.lit(
                [
                    f"risk_score from {level.score_min}: {level.action}"
                    for level in levels_desc
                ]
            ),
        ).alias("kpi_alert_tiers"),
    )


def flatten_rules(rules: DataFrame) -> DataFrame:
    """Flatten an alert rules record back to the output of ``recommend_threshold``."""
    return rules.select(
        "recommended_threshold", "at_recommended.*", *_COMPARISON_FIELDS
    )


def alert_tiers(rules: DataFrame) -> DataFrame:
    """Explode an alert rules record into one row per tier, with its rule and action."""
    tiers = rules.select(F.explode("kpi_alert_tiers").alias("tier", "text"))
    parts = F.split("text", ": ", 2)
    return tiers.select("tier", parts[0].alias("rule"), parts[1].alias("action"))


def find_best_threshold_per_setting(
    scores: DataFrame, settings: DataFrame
) -> DataFrame:
    """Find the lowest-cost threshold for each cost setting, with costs as exact decimals.

    Settings where either cost is null are skipped.
    """
    fn_cost = F.col("missed_fraud_usd")
    fp_cost = F.col("false_alarm_usd")
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    outcome = F.struct(
        "threshold",
        (tp + fp).alias("alerts"),
        fn.alias("frauds_missed"),
        fp.alias("false_alarms"),
        (fn_cost * fn + fp_cost * fp).cast(MONEY_TOTAL_TYPE).alias("expected_cost"),
        (fn_cost * (tp + fn)).cast(MONEY_TOTAL_TYPE).alias("cost_ignore_everything"),
        (fp_cost * (tp + fp + fn + tn))
        .cast(MONEY_TOTAL_TYPE)
        .alias("cost_review_everything"),
    )
    return (
        settings.dropna(subset=["missed_fraud_usd", "false_alarm_usd"])
        .withColumn("cut", F.explode(_threshold_indexes()))
        .join(F.broadcast(_compute_confusion_counts(with_class_counts(scores))), "cut")
        .withColumn("outcome", outcome)
        .groupBy("setting_id")
        .agg(
            F.min_by("outcome", F.struct("outcome.expected_cost", "cut")).alias("best")
        )
        .select("setting_id", "best.*")
    )


def recalibrate_weekly(scores: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Compare each week's lowest-cost threshold with the previous week's and with the default.

    The lag window is unpartitioned, but processes only one row per week.
    """
    scores_with_week = scores.dropna(subset="step").withColumn("week", clock.week())
    cost_curves = (
        _compute_confusion_counts(with_class_counts(scores_with_week), ["week"])
        .withColumn("cost", costs.total(F.col("fn"), F.col("fp")))
        .groupBy("week")
        .agg(
            F.min_by("threshold", F.struct("cost", "cut")).alias("best_threshold"),
            F.min("cost").alias("best_cost"),
            F.map_from_entries(F.collect_list(F.struct("threshold", "cost"))).alias(
                "cost_at"
            ),
        )
        .withColumn(
            "carried_threshold", F.lag("best_threshold").over(Window.orderBy("week"))
        )
    )
    return cost_curves.withColumns(
        {
            "carried_cost": F.try_element_at("cost_at", "carried_threshold"),
            "default_cost": F.try_element_at(
                "cost_at", F.lit(policy.DEFAULT_THRESHOLD)
            ),
        }
    ).drop("cost_at")
