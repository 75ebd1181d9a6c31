"""The main batch job: train both models, score every transaction and publish the results."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import or_zero, rounded_ratio
from riskloom.functions.transactions import is_fraud
from riskloom.models import split
from riskloom.models.bundle import ModelBundle
from riskloom.models.encoding import FeatureEncoder
from riskloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from riskloom.operators import cleaning, evaluation, kpis, risk, star
from riskloom.operators.risk import AnomalyRange
from riskloom.operators.spreading import repartition_if_small
from riskloom.plans import explore
from riskloom.sources import schemas
from riskloom.sources.records import (
    as_metric_rows,
    cross_join_records,
    materialize_record,
    with_runtime,
    write_record,
)
from riskloom.sources.tables import write_csv, write_table
from riskloom.sources.workspace import Scratch

SCORED_TABLE = "scored_transactions"
TOP_RISK_TABLE = "top_high_risk"
METRICS_DIR = "metrics"
MODELS_DIR = "models"
SUMMARY_TOP_ROWS = 200


@dataclass(frozen=True)
class TrainingRun:
    """The fitted models, scored table and metrics record produced by a training run."""

    models: ModelBundle
    scored: DataFrame
    metrics: DataFrame


def fit_on_train_split(
    deduped_df: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    with_detector: bool = True,
) -> tuple[ModelBundle, DataFrame]:
    """Fit on the training split; return the models and all rows with a ``split`` column."""
    deduped_df, encoder = _split_and_encode(deduped_df, settings)
    train_df = split.training_rows(deduped_df)
    return (
        ModelBundle.fit(train_df, encoder, settings, with_detector=with_detector),
        deduped_df,
    )


def train_for_serving(
    raw_df: DataFrame, folder: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> ModelBundle:
    """Train and save both models, without writing the scores and reports of a full run."""
    with Scratch(raw_df.sparkSession, "training") as scratch:
        deduped_df = scratch.save(cleaning.drop_exact_duplicates(raw_df))
        models, _ = fit_on_train_split(deduped_df, settings)
        anomaly_scores_df = replace(models, forest=None).score(
            repartition_if_small(deduped_df, "txn_id")
        )
        models = replace(models, anomaly_range=AnomalyRange.of(anomaly_scores_df))
    models.save(raw_df.sparkSession, folder)
    return models


def run(
    raw_df: DataFrame,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    measure_only: bool = False,
) -> TrainingRun:
    """Write ``scored_transactions``, the ``metrics`` record, the ``models`` and the CSV reports.

    With ``measure_only``, a trial run leaves out the saved models and the reports. The metrics
    are written last, so that their run time covers everything else.
    """
    spark = raw_df.sparkSession
    start_time = time.monotonic()

    def run_with_exports(
        action: Callable[[], Any], *export_tasks: Callable[[], object]
    ) -> Any:
        return run_concurrently(spark, action, *([] if measure_only else export_tasks))[
            0
        ]

    def make_export_task(
        name: str, report_fn: Callable[..., DataFrame], *args, **kwargs
    ) -> Callable:
        return lambda: write_csv(report_fn(*args, **kwargs), f"{output}/{name}")

    def evaluate() -> DataFrame:
        test_df = split.filter_test_rows(scored_df)
        return run_with_exports(
            lambda: materialize_record(
                _build_metrics_record(
                    raw_df, scored_df, curve_df, models.outlier_cutoff
                )
            ),
            make_export_task(
                "evaluation/roc_curves", evaluation.roc_curves, test_df, curve=curve_df
            ),
            make_export_task(
                "evaluation/precision_recall_curve",
                evaluation.precision_recall_curve,
                test_df,
                curve=curve_df,
            ),
            make_export_task(
                "evaluation/classification_report",
                evaluation.classification_report,
                test_df,
            ),
            make_export_task(
                "evaluation/confusion_matrix", evaluation.confusion_matrix, test_df
            ),
        )

    with Scratch(spark, "training") as scratch:
        deduped_df = scratch.save(cleaning.drop_exact_duplicates(raw_df))
        split_df, encoder = _split_and_encode(deduped_df, settings)
        models, scored_df, curve_df = run_with_exports(
            lambda: _train_and_score(
                split_df, encoder, f"{output}/{SCORED_TABLE}", settings, scratch
            ),
            lambda: explore.run(
                deduped_df, encoder.high_amount_cutoff, f"{output}/exploration"
            ),
        )
        metrics_df = run_with_exports(
            evaluate,
            lambda: models.save(spark, f"{output}/{MODELS_DIR}"),
            lambda: write_csv(scored_df, f"{output}/csv/{SCORED_TABLE}"),
            lambda: _export_top_lists(
                scratch.save(risk.get_top_risk_transactions(scored_df)), output
            ),
            make_export_task("summary/by_type", star.type_dimension, scored_df),
            make_export_task("summary/risk_levels", risk.level_summary, scored_df),
            make_export_task(
                "summary/feature_importance", models.feature_importances, spark
            ),
        )
    metrics_df = with_runtime(metrics_df, start_time).select(
        *StructType.fromDDL(kpis.METRICS_SCHEMA).names
    )
    written_metrics_df, _ = run_concurrently(
        spark,
        lambda: write_record(metrics_df, f"{output}/{METRICS_DIR}"),
        make_export_task("summary/kpis", as_metric_rows, metrics_df),
    )
    return TrainingRun(models, scored_df, written_metrics_df)


def _split_and_encode(
    df: DataFrame, settings: ModelSettings
) -> tuple[DataFrame, FeatureEncoder]:
    actions = partial(split.stratified_split, df, settings), partial(
        FeatureEncoder.fit, df
    )
    return tuple(run_concurrently(df.sparkSession, *actions))


def _train_and_score(
    split_df: DataFrame,
    encoder: FeatureEncoder,
    path: str,
    settings: ModelSettings,
    scratch: Scratch,
) -> tuple[ModelBundle, DataFrame, DataFrame]:
    """Train and score; return the models, the scored table and the test split's score curve.

    Model outputs are materialized first because the risk score needs the min and max anomaly score.
    """
    models, repartitioned_df, fraud_rate = run_concurrently(
        split_df.sparkSession,
        lambda: ModelBundle.fit(split.training_rows(split_df), encoder, settings),
        lambda: repartition_if_small(split_df, "txn_id"),
        lambda: evaluation.compute_fraud_rate(split_df),
    )
    scores_df = scratch.save(models.score(repartitioned_df))

    def write_scored_table() -> tuple[AnomalyRange, DataFrame]:
        score_range = AnomalyRange.of(scores_df)
        timestamped_df = scores_df.withColumn("scored_at", F.lit(datetime.now(UTC)))
        scored_df = risk.add_risk_columns(timestamped_df, score_range).select(
            *schemas.SCORED_TRANSACTIONS.names
        )
        return score_range, write_table(scored_df, path)

    test_df = evaluation.with_class_counts(split.filter_test_rows(scores_df))
    (anomaly_range, written_df), cutoff, curve_df = run_concurrently(
        split_df.sparkSession,
        write_scored_table,
        lambda: evaluation.outlier_cutoff(split.training_rows(scores_df), fraud_rate),
        lambda: scratch.save(evaluation.score_curve(test_df)),
    )
    return (
        replace(models, anomaly_range=anomaly_range, outlier_cutoff=cutoff),
        written_df,
        curve_df,
    )


def _export_top_lists(top_risk_df: DataFrame, output: str) -> None:
    write_csv(top_risk_df, f"{output}/csv/{TOP_RISK_TABLE}")
    summary_df = top_risk_df.where(F.col("rank") <= SUMMARY_TOP_ROWS)
    write_csv(summary_df, f"{output}/summary/{TOP_RISK_TABLE}")


def _build_metrics_record(
    raw_df: DataFrame,
    scored_df: DataFrame,
    test_curve_df: DataFrame,
    outlier_cutoff: float,
) -> DataFrame:
    """Compute load and alert counts over all rows, and model quality over the test split only."""
    true_positives = F.count_if(is_fraud() & (F.col("anomaly_score") > outlier_cutoff))
    outlier_recall = or_zero(
        rounded_ratio(true_positives, F.count_if(is_fraud()))
    ).alias("iso_recall")
    metrics_df = cross_join_records(
        raw_df.agg(F.count("*").alias("raw_rows")),
        kpis.compute_portfolio_counters(scored_df),
        kpis.compute_quality_from_curve(test_curve_df),
        split.filter_test_rows(scored_df).agg(outlier_recall),
    )
    return metrics_df.withColumn("dup_removed", F.col("raw_rows") - F.col("clean_rows"))
