"""Headline metrics for the metrics record, the KPI cards and the executive report."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.numeric import or_zero, rounded_ratio
from riskloom.operators import evaluation, star
from riskloom.sources.records import as_metric_rows, cross_join_records

# Schema of the stored metrics record. rf is the random forest, iso the isolation forest.
METRICS_SCHEMA = """
    raw_rows bigint, clean_rows bigint, dup_removed bigint, fraud_count bigint, fraud_rate double,
    tp bigint, fp bigint, fn bigint, tn bigint, rf_precision double, rf_recall double, rf_f1 double,
    rf_auc double, rf_ap double, iso_auc double, iso_recall double,
    high_risk_flagged bigint, critical_flagged bigint, runtime_sec double
"""


def compute_portfolio_counters(scored: DataFrame) -> DataFrame:
    """Aggregate a scored table into one row of transaction, amount, fraud and alert totals."""
    return compute_counters_from_totals(scored.agg(*star.additive_aggregates()))


def compute_counters_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up ``star.additive_aggregates`` at any grain into the portfolio counters."""

    def sum_or_zero(name: str) -> Column:
        return or_zero(F.sum(name))

    frauds = sum_or_zero("frauds")
    return totals.agg(
        sum_or_zero("txn_count").alias("clean_rows"),
        sum_or_zero("total_amount").alias("total_amount"),
        frauds.alias("fraud_count"),
        rounded_ratio(frauds * 100, frauds + sum_or_zero("legitimate")).alias(
            "fraud_rate"
        ),
        sum_or_zero("alerts").alias("high_risk_flagged"),
        sum_or_zero("critical_alerts").alias("critical_flagged"),
    )


def compute_model_quality(
    scores: DataFrame, models: Mapping[str, str] = evaluation.MODEL_SCORE_COLUMNS
) -> DataFrame:
    """Return one row with the confusion matrix counts and the models' rounded quality metrics."""
    return compute_quality_from_curve(
        evaluation.score_curve(evaluation.with_class_counts(scores), models)
    )


def compute_quality_from_curve(curve: DataFrame) -> DataFrame:
    """Derive the ``compute_model_quality`` metrics from an ``evaluation.score_curve``."""

    def model_metric(model: str, metric: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.col(metric)))

    def confusion_count(label: str, predicted_fraud: bool) -> Column:
        is_predicted_fraud = F.col("threshold") > policy.DEFAULT_THRESHOLD
        return or_zero(
            F.sum(F.when(is_predicted_fraud == predicted_fraud, F.col(label)))
        )

    confusion_matrix = curve.where(F.col("model") == "classifier").agg(
        confusion_count("frauds", predicted_fraud=True).alias("tp"),
        confusion_count("legitimate", predicted_fraud=True).alias("fp"),
        confusion_count("frauds", predicted_fraud=False).alias("fn"),
        confusion_count("legitimate", predicted_fraud=False).alias("tn"),
    )
    ratios = {
        f"rf_{name}": value for name, value in evaluation.precision_recall_f1().items()
    }
    auc_metrics = evaluation.compute_auc_metrics(curve, divide=rounded_ratio).agg(
        model_metric("classifier", "roc_auc").alias("rf_auc"),
        F.bround(model_metric("classifier", "average_precision"), 4).alias("rf_ap"),
        model_metric("anomaly", "roc_auc").alias("iso_auc"),
    )
    return cross_join_records(confusion_matrix.withColumns(ratios), auc_metrics)


def compute_score_log_metrics(scored: DataFrame) -> DataFrame:
    """Build a metrics record for externally scored transactions, evaluated on all rows."""
    counters = compute_portfolio_counters(scored).withColumn(
        "raw_rows", F.col("clean_rows")
    )
    return cross_join_records(
        counters.drop("total_amount"), compute_model_quality(scored)
    )


def build_kpi_cards(
    counters: DataFrame, quality: DataFrame, recommended: DataFrame
) -> DataFrame:
    """Build the ten (metric, value) KPI cards from counters, quality and recommended threshold."""
    cards = {
        "Total Transactions": "clean_rows",
        "Total Volume USD": "total_amount",
        "Fraud Detected": "fraud_count",
        "Fraud Rate %": "fraud_rate",
        "High+Critical Flagged": "high_risk_flagged",
        "Model Recall": "rf_recall",
        "Model Precision": "rf_precision",
        "Model ROC AUC": "rf_auc",
        "Recommended Threshold": "recommended_threshold",
        "Expected Cost USD": "expected_cost_usd",
    }
    record = cross_join_records(
        counters, quality.select("rf_recall", "rf_precision", "rf_auc"), recommended
    )
    return as_metric_rows(
        record.select(*[F.col(field).alias(card) for card, field in cards.items()])
    )


def extract_summary_metrics(metrics: DataFrame) -> DataFrame:
    """Select the metrics quoted in the report's opening paragraph.

    Recall is truncated to a whole percent so that the report never overstates it.
    """
    return metrics.select(
        "raw_rows",
        "fraud_count",
        "fraud_rate",
        "rf_auc",
        (F.col("rf_recall") * 100).cast("int").alias("recall_pct"),
        "iso_auc",
        "high_risk_flagged",
        "critical_flagged",
        "runtime_sec",
    )


def _format_plain(value: Column) -> Column:
    return value.cast("string")


def _format_decimal(value: Column) -> Column:
    return F.call_function("format_number", value, F.lit("0.0###"))


def _format_count(value: Column) -> Column:
    return F.format_number(value, 0)


def _format_score(value: Column) -> Column:
    return F.format_number(value, 4)


def _format_percent(value: Column) -> Column:
    return F.concat(_format_decimal(value), F.lit("%"))


def _format_dollars(value: Column) -> Column:
    return F.concat(F.lit("$"), _format_count(value))


def _format_seconds(value: Column) -> Column:
    return F.concat(F.format_number(value, 1), F.lit(" sec"))


MetricSpec = tuple[str, str, Callable[[Column], Column]]

# Executive report metrics as (label, SQL expression over the record, formatter).
HEADLINE_METRICS = (
    ("Transactions scored", "raw_rows", _format_count),
    ("Confirmed fraud detected", "fraud_count", _format_count),
    ("Overall fraud rate", "fraud_rate", _format_percent),
    ("High / Critical risk flagged", "high_risk_flagged", _format_count),
    ("Random Forest ROC-AUC", "rf_auc", _format_score),
    ("Random Forest recall", "rf_recall", _format_score),
    ("Random Forest precision", "rf_precision", _format_score),
    ("Isolation Forest ROC-AUC", "iso_auc", _format_score),
)
RUN_METRICS = (
    ("Critical cases", "critical_flagged", _format_count),
    ("Pipeline runtime", "runtime_sec", _format_seconds),
)
ALERTING_METRICS = (
    ("Loss per missed fraud", "cost_assumptions.missed_fraud_FN_usd", _format_dollars),
    ("Cost per false alarm", "cost_assumptions.false_alarm_FP_usd", _format_dollars),
    ("Chosen threshold", "recommended_threshold", _format_decimal),
    ("Frauds caught", "at_recommended.frauds_caught", _format_plain),
    (
        "Frauds in all",
        "at_recommended.frauds_caught + at_recommended.frauds_missed",
        _format_plain,
    ),
    ("Recall at the threshold", "at_recommended.recall", _format_decimal),
    ("Alerts per period", "at_recommended.alerts_per_period", _format_plain),
    ("Expected cost", "at_recommended.expected_cost_usd", _format_dollars),
    ("Cost of ignoring fraud", "baseline_cost_ignore_everything", _format_dollars),
    ("Cost saving", "cost_saving_vs_ignore_pct", _format_percent),
)


def format_report_metrics(record: DataFrame, specs: Sequence[MetricSpec]) -> DataFrame:
    """Return one numbered report row per metric, with its numeric value and display string."""
    metric_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            F.expr(expression).cast("double").alias("value"),
            F.coalesce(formatter(F.expr(expression)), F.lit("n/a")).alias("display"),
        )
        for position, (label, expression, formatter) in enumerate(specs, start=1)
    ]
    return record.select(F.inline(F.array(*metric_structs)))
