"""Evaluation metrics for fraud scores and rules.

Metrics use only labelled rows, with no binning or sampling: the curves have a point for every
distinct score, and their cumulative counts are computed across the cluster.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import clock, transactions
from riskloom.functions.aggregates import sums, txn_count
from riskloom.functions.numeric import flag, or_zero, ratio, rounded_ratio
from riskloom.functions.transactions import is_fraud, is_labelled, is_legitimate
from riskloom.operators.behaviour import is_spike, sender_totals
from riskloom.operators.quantiles import compute_interpolated_quantile
from riskloom.operators.skew import SlicedWindow, salted_join
from riskloom.policy import DEFAULT_COSTS, Costs
from riskloom.sources.records import create_local_dataframe, union_by_name

CLASSIFIER_SCORE_COLUMNS = {"classifier": "fraud_probability"}
MODEL_SCORE_COLUMNS = {**CLASSIFIER_SCORE_COLUMNS, "anomaly": "anomaly_score"}
TRACKED_THRESHOLDS = (policy.OPERATING_THRESHOLD, policy.DEFAULT_THRESHOLD)

DivideFn = Callable[[Column, Column], Column]


def is_predicted_fraud() -> Column:
    """Check whether fraud is the more probable class; ties are classified as legitimate."""
    return F.col("fraud_probability") > policy.DEFAULT_THRESHOLD


def confusion_counts(is_alert: Column) -> list[Column]:
    """Return the tp, fp, fn and tn aggregate expressions for an alert condition."""
    fraud, legitimate = is_fraud(), is_legitimate()
    return [
        F.count_if(is_alert & fraud).alias("tp"),
        F.count_if(is_alert & legitimate).alias("fp"),
        F.count_if(~is_alert & fraud).alias("fn"),
        F.count_if(~is_alert & legitimate).alias("tn"),
    ]


def precision_recall_f1(divide: DivideFn = rounded_ratio) -> dict[str, Column]:
    """Return precision, recall and F1 from the tp, fp and fn columns; 0 where undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": or_zero(divide(tp, tp + fp)),
        "recall": or_zero(divide(tp, tp + fn)),
        "f1": or_zero(divide(2 * tp, 2 * tp + fp + fn)),
    }


def confusion(scores: DataFrame) -> DataFrame:
    """Return a single row with tp, fp, fn and tn for the classifier's predictions."""
    return scores.agg(*confusion_counts(is_predicted_fraud()))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Return the four cells of the confusion matrix as rows, including zero counts."""
    return confusion(scores).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, txn_count)"
    )


def classification_report(scores: DataFrame) -> DataFrame:
    """Compute per-class counts and metrics, their macro and weighted averages, and accuracy.

    Each class is treated as the positive class in turn and contributes to three report rows:
    its own and the two averages.
    """
    per_class_df = confusion(scores).selectExpr(
        "stack(2, '0', tn, fn, fp, '1', tp, fp, fn) AS (class, hits, false_hits, misses)",
        "tp + tn AS all_correct",
        "tp + tn + fp + fn AS all_rows",
    )
    per_class_df = per_class_df.withColumnsRenamed(
        {"hits": "tp", "false_hits": "fp", "misses": "fn"}
    )
    metrics = precision_recall_f1(ratio)
    support = F.col("tp") + F.col("fn")
    report_labels = F.explode(
        F.array("class", F.lit("macro avg"), F.lit("weighted avg"))
    )
    weight = F.when(F.col("label") == "weighted avg", support).otherwise(1)
    return (
        per_class_df.withColumn("label", report_labels)
        .groupBy("label")
        .agg(
            F.sum(support).alias("support"),
            F.sum("tp").alias("correct"),
            F.sum(F.col("tp") + F.col("fp")).alias("predicted"),
            *[
                or_zero(ratio(F.sum(value * weight), F.sum(weight))).alias(name)
                for name, value in metrics.items()
            ],
            or_zero(ratio(F.max("all_correct"), F.max("all_rows"))).alias("accuracy"),
        )
    )


def with_class_counts(scores: DataFrame) -> DataFrame:
    """Filter to labelled rows and add the 0/1 count columns ``frauds`` and ``legitimate``.

    Downstream results are the same if rows with equal scores are pre-aggregated.
    """
    counts = {
        "frauds": is_fraud().cast("long"),
        "legitimate": is_legitimate().cast("long"),
    }
    return scores.where(is_labelled()).withColumns(counts)


def score_curve(
    class_counts_df: DataFrame,
    models: Mapping[str, str] = MODEL_SCORE_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute class counts per model and distinct score, with cumulative tp and fp at or above it."""
    id_cols = [*by, "frauds", "legitimate"]
    wide_df = class_counts_df.select(
        *id_cols, *[F.col(score_col).alias(name) for name, score_col in models.items()]
    )
    long_df = wide_df.unpivot(id_cols, list(models), "model", "threshold")
    threshold_counts_df = long_df.groupBy(*by, "model", "threshold").agg(
        *sums("frauds", "legitimate")
    )
    descending_window = SlicedWindow(
        threshold_counts_df, [*by, "model"], [-F.col("threshold")]
    )
    return descending_window.running_sums(tp="frauds", fp="legitimate")


def _count_classes(scores: DataFrame) -> tuple[int, int]:
    return tuple(
        scores.agg(F.count_if(is_fraud()), F.count_if(is_legitimate())).first()
    )


def roc_curves(
    scores: DataFrame,
    models: Mapping[str, str] = MODEL_SCORE_COLUMNS,
    curve: DataFrame | None = None,
) -> DataFrame:
    """Return every point of each model's ROC curve; the origin has a null threshold.

    Pass a materialised ``score_curve`` of ``scores`` as ``curve`` to avoid recomputing it.
    """
    fraud_count, legitimate_count = _count_classes(scores)
    curve = score_curve(with_class_counts(scores), models) if curve is None else curve
    points_df = curve.select(
        "model",
        "threshold",
        "tp",
        "fp",
        ratio(F.col("tp"), F.lit(fraud_count)).alias("tpr"),
        ratio(F.col("fp"), F.lit(legitimate_count)).alias("fpr"),
    )
    origins = [(model, None, 0, 0, 0.0, 0.0) for model in models]
    return points_df.union(
        create_local_dataframe(
            scores.sparkSession, origins, points_df.schema.toNullable()
        )
    )


def precision_recall_curve(
    scores: DataFrame, curve: DataFrame | None = None
) -> DataFrame:
    """Return the classifier's full PR curve; the zero-alert endpoint has a null threshold."""
    fraud_count, _ = _count_classes(scores)
    tp = F.col("tp")
    alert_count = F.col("tp") + F.col("fp")
    curve = (
        score_curve(with_class_counts(scores), CLASSIFIER_SCORE_COLUMNS)
        if curve is None
        else curve
    )
    points_df = curve.where(F.col("model").isin(*CLASSIFIER_SCORE_COLUMNS)).select(
        "threshold",
        alert_count.alias("alerts"),
        "tp",
        ratio(tp, alert_count).alias("precision"),
        ratio(tp, F.lit(fraud_count)).alias("recall"),
    )
    endpoint = [(None, 0, 0, 1.0, 0.0)]
    return points_df.union(
        create_local_dataframe(
            scores.sparkSession, endpoint, points_df.schema.toNullable()
        )
    )


def compute_auc_metrics(
    curve: DataFrame, by: Sequence[str] = (), divide: DivideFn = ratio
) -> DataFrame:
    """Compute ROC AUC and average precision per group and model from a ``score_curve``.

    AUC is the fraction of (fraud, legitimate) pairs ranked correctly, with ties counting as half
    (the normalised Mann-Whitney U statistic). Pairs are counted per distinct score, using
    decimals to avoid 64-bit overflow.
    """
    fraud_count, tp = F.col("frauds"), F.col("tp")
    doubled_u_term = F.col("legitimate").cast("decimal(18,0)") * (2 * tp - fraud_count)
    totals_df = curve.groupBy(*by, "model").agg(
        F.sum(fraud_count).alias("positives"),
        F.sum("legitimate").alias("negatives"),
        F.sum(doubled_u_term).alias("half_wins"),
        F.sum(fraud_count * ratio(tp, tp + F.col("fp"))).alias("precision_sum"),
    )
    doubled_pair_count = (
        F.col("positives").cast("decimal(18,0)") * F.col("negatives") * 2
    )
    return totals_df.select(
        *by,
        "model",
        "positives",
        "negatives",
        divide(F.col("half_wins"), doubled_pair_count).alias("roc_auc"),
        ratio(F.col("precision_sum"), F.col("positives")).alias("average_precision"),
    )


def compute_ranking_metrics(
    scores: DataFrame, models: Mapping[str, str] = MODEL_SCORE_COLUMNS
) -> DataFrame:
    """Return ``compute_auc_metrics`` with a row for every model, even if no rows are labelled."""
    models_df = create_local_dataframe(
        scores.sparkSession, [(model,) for model in models], "model string"
    )
    auc_df = F.broadcast(
        compute_auc_metrics(score_curve(with_class_counts(scores), models))
    )
    return models_df.join(auc_df, "model", "left").fillna(0, ["positives", "negatives"])


def compute_fraud_rate(df: DataFrame) -> Fraction | None:
    """Return the exact fraud rate among labelled rows, or None if there are none."""
    fraud_count, legitimate_count = _count_classes(df)
    return (
        Fraction(fraud_count, fraud_count + legitimate_count)
        if fraud_count + legitimate_count
        else None
    )


def outlier_cutoff(scores: DataFrame, contamination: Fraction | None) -> float | None:
    """Return the ``1 - contamination`` anomaly score quantile, or the maximum if it is None."""
    return compute_interpolated_quantile(
        scores, "anomaly_score", 1 - Fraction(contamination or 0)
    )


def outlier_recall(scores: DataFrame) -> DataFrame:
    """Compute the anomaly detector's recall with contamination set to the observed fraud rate."""
    labelled_df = scores.where(is_labelled())
    fraud_rate = compute_fraud_rate(labelled_df)
    cutoff = F.lit(outlier_cutoff(labelled_df, fraud_rate)).cast("double")
    is_outlier = F.col("anomaly_score") > cutoff
    tp = F.count_if(is_outlier & is_fraud())
    return labelled_df.agg(
        ratio(F.count_if(is_fraud()), F.count("*")).alias("contamination"),
        cutoff.alias("cutoff"),
        F.count_if(is_outlier).alias("outliers"),
        tp.alias("frauds_caught"),
        or_zero(rounded_ratio(tp, F.count_if(is_fraud()))).alias("recall"),
    )


def daily_errors(
    scores: DataFrame,
    threshold: float = policy.OPERATING_THRESHOLD,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Compute daily confusion counts, precision, recall and misclassification cost at a threshold."""
    counts = confusion_counts(F.col("fraud_probability") >= threshold)
    daily_df = scores.groupBy(clock.day().alias("day")).agg(
        *counts,
        (F.count("*") - F.count_if(is_labelled())).alias("unlabelled"),
    )
    with_cost_df = daily_df.withColumn(
        "expected_cost", costs.total(F.col("fn"), F.col("fp"))
    )
    return with_cost_df.withColumns(precision_recall_f1(ratio)).drop("f1")


def weekly_metrics(
    scores: DataFrame, thresholds: Sequence[float] = TRACKED_THRESHOLDS
) -> DataFrame:
    """Compute the classifier's weekly AUC, plus precision, recall and F1 at each threshold."""
    labelled_df = (
        scores.where(is_labelled())
        .dropna(subset="step")
        .withColumn("week", clock.week())
    )
    curves_df = score_curve(
        with_class_counts(labelled_df), CLASSIFIER_SCORE_COLUMNS, ["week"]
    )
    auc_df = compute_auc_metrics(curves_df, ["week"], rounded_ratio)
    counts = confusion_counts(F.col("fraud_probability") >= F.col("threshold"))
    metrics = precision_recall_f1()
    threshold_metrics_df = (
        labelled_df.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("week", "threshold")
        .agg(*counts)
        .withColumns(metrics)
    )
    return union_by_name(
        [
            auc_df.unpivot("week", "roc_auc", "metric", "value"),
            threshold_metrics_df.unpivot(
                ["week", "threshold"], list(metrics), "metric", "value"
            ),
        ]
    ).select("week", "metric", "threshold", "value")


def detector_coverage(scores: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Compare the classifier and five fixed rules on alerts, detections, unique detections and cost.

    Rows are pre-aggregated by label and detector flags (at most 128 combinations), and each
    detector's metrics are derived from those counts.
    """
    labelled_df = scores.where(is_labelled())
    totals_df = sender_totals(
        labelled_df.where(F.col("amount") > 0).dropna(subset="name_orig")
    )
    joined_df = salted_join(
        labelled_df,
        totals_df,
        ["name_orig"],
        "txn_id",
        keep_unmatched=True,
        like=scores,
    )
    detectors = {
        "model": F.col("fraud_probability") >= policy.DEFAULT_THRESHOLD,
        "legacy_flag": F.col("is_flagged_fraud") == 1,
        "large_amount": F.col("amount") > policy.REPORTING_LIMIT,
        "sender_mismatch": transactions.is_mismatch(
            transactions.sender_balance_error()
        ),
        "receiver_mismatch": transactions.is_mismatch(
            transactions.receiver_balance_error()
        ),
        "amount_spike": is_spike(),
    }
    flag_counts_df = (
        joined_df.groupBy(
            "is_fraud",
            *[flag(condition).alias(name) for name, condition in detectors.items()],
        )
        .agg(txn_count("rows"))
        .withColumn("firing", reduce(add, map(F.col, detectors)))
    )

    def count_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("rows"))))

    def summarise_detector(name: str) -> Column:
        is_alert = F.col(name) == 1
        cost = costs.total(
            count_where(~is_alert & is_fraud()), count_where(is_alert & is_legitimate())
        )
        return F.struct(
            F.lit(name).alias("detector"),
            count_where(is_alert).alias("alerts"),
            count_where(is_alert & is_fraud()).alias("frauds_caught"),
            count_where(is_alert & is_fraud() & (F.col("firing") == 1)).alias(
                "caught_alone"
            ),
            cost.alias("expected_cost"),
        )

    return flag_counts_df.agg(
        F.array(*map(summarise_detector, detectors)).alias("lines")
    ).select(F.inline("lines"))
