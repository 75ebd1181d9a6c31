"""Jobs for model validation, monitoring and retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import flag
from riskloom.functions.risk import predicted_fraud
from riskloom.functions.transactions import is_fraud, is_labelled
from riskloom.models import split
from riskloom.models.bundle import ModelBundle
from riskloom.models.encoding import FeatureEncoder
from riskloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from riskloom.operators import cases, cleaning, evaluation, kpis
from riskloom.operators.spreading import repartition_if_small
from riskloom.plans.feature_tables import OUT_OF_TIME_START_STEP
from riskloom.plans.scoring import deduplicate_and_score
from riskloom.plans.training import MODELS_DIR, fit_on_train_split
from riskloom.sources import schemas
from riskloom.sources.records import write_record
from riskloom.sources.tables import read_or_empty, write_table
from riskloom.sources.workspace import Scratch


def detect_anomalies(
    raw_df: DataFrame, output_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return ``anomaly_scores``, and save the detector with its outlier cutoff.

    Labels are only used to set the fraction of training rows flagged as outliers.
    """
    spark = raw_df.sparkSession
    with Scratch(spark, "anomalies") as scratch:
        deduped_df = scratch.save(cleaning.drop_exact_duplicates(raw_df))
        split_df, encoder, fraud_rate = run_concurrently(
            spark,
            lambda: split.random_split(deduped_df, settings),
            lambda: FeatureEncoder.fit(deduped_df),
            lambda: evaluation.compute_fraud_rate(deduped_df),
        )
        models = ModelBundle.fit(
            split.training_rows(split_df), encoder, settings, with_forest=False
        )
        scored_df = models.score(repartition_if_small(split_df, "txn_id"))
        scores_df = scratch.save(
            scored_df.select("txn_id", "is_fraud", "split", "anomaly_score")
        )
        cutoff = evaluation.outlier_cutoff(split.training_rows(scores_df), fraud_rate)
        flagged_df = scores_df.withColumn(
            "is_outlier", flag(F.col("anomaly_score") > cutoff)
        )
        written_df, _ = run_concurrently(
            spark,
            lambda: write_table(flagged_df, f"{output_dir}/anomaly_scores"),
            lambda: replace(models, outlier_cutoff=cutoff).save(
                spark, f"{output_dir}/{MODELS_DIR}"
            ),
        )
    return written_df


def rank_features(
    raw_df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the classifier as in the main training job and rank its features by importance."""
    with Scratch(raw_df.sparkSession, "importance") as scratch:
        deduped_df = scratch.save(cleaning.drop_exact_duplicates(raw_df))
        models, _ = fit_on_train_split(deduped_df, settings, with_detector=False)
    return models.feature_importances(raw_df.sparkSession)


def validate_out_of_time(
    raw_df: DataFrame,
    output_dir: str,
    test_start_step: int = OUT_OF_TIME_START_STEP,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the steps before ``test_start_step`` and evaluate on the remaining steps.

    Writes ``later_scores`` and ``later_metrics``, and returns the scores. The amount cutoff,
    transaction types and scaling are also fitted on the training period only, to prevent data
    leakage.
    """
    is_test_period = F.col("step") >= test_start_step
    with Scratch(raw_df.sparkSession, "out-of-time") as scratch:
        labelled_df = scratch.save(
            cleaning.drop_exact_duplicates(raw_df).where(is_labelled())
        )
        train_df = labelled_df.where(~is_test_period)
        encoder = FeatureEncoder.fit(train_df)
        models = ModelBundle.fit(train_df, encoder, settings, with_detector=False)
        predictions_df = (
            models.score(
                repartition_if_small(labelled_df.where(is_test_period), "txn_id")
            )
            .select("txn_id", "step", "is_fraud", "fraud_probability")
            .withColumn("predicted_fraud", predicted_fraud())
        )
        scores_df = write_table(predictions_df, f"{output_dir}/later_scores")
    metrics_df = kpis.compute_model_quality(
        scores_df, evaluation.CLASSIFIER_SCORE_COLUMNS
    ).drop("iso_auc")
    write_record(metrics_df, f"{output_dir}/later_metrics")
    return scores_df


def retrain_with_feedback(
    history_df: DataFrame,
    edits_df: DataFrame,
    new_txns_df: DataFrame,
    output_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain with analyst verdicts as labels, save the model and score new transactions.

    Writes and returns ``rescored``, which includes the training set's row counts as provenance.
    """
    spark = history_df.sparkSession
    with Scratch(spark, "retraining") as scratch:
        relabelled_df = cases.relabel(
            history_df.select(*schemas.TXN_LOG.names), edits_df
        )
        train_df = scratch.save(relabelled_df.where(is_labelled()))
        counts = train_df.agg(
            F.count("*").alias("training_rows"),
            F.count_if(is_fraud()).alias("training_frauds"),
            F.count_if("relabelled").alias("relabelled_rows"),
        ).first()
        encoder = FeatureEncoder.fit(train_df)
        models = ModelBundle.fit(train_df, encoder, settings, with_detector=False)
    provenance_cols = [
        F.lit(count).cast("long").alias(name) for name, count in counts.asDict().items()
    ]
    scores_df = deduplicate_and_score(models, new_txns_df).select(
        "txn_id", "is_fraud", "fraud_probability", *provenance_cols
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(scores_df, f"{output_dir}/rescored"),
        lambda: models.save(spark, f"{output_dir}/{MODELS_DIR}"),
    )
    return written_df


def update_metrics_history(scores_df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the weekly metrics partitions covered by ``scores_df``; return the full table.

    ``scores_df`` must contain all rows for each week it covers.
    """
    weekly_df = evaluation.weekly_metrics(scores_df)
    writer = weekly_df.repartition("week").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="week")
    return read_or_empty(scores_df.sparkSession, path, weekly_df.schema)
