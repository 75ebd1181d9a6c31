"""Batch scoring of new transactions with saved models."""

from pyspark.sql import DataFrame

from riskloom.functions.risk import predicted_fraud
from riskloom.models.bundle import ModelBundle
from riskloom.operators.risk import add_risk_columns
from riskloom.operators.spreading import repartition_if_small
from riskloom.sources.tables import write_table


def deduplicate_and_score(models: ModelBundle, df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows before scoring, so a redelivered transaction is scored once."""
    return models.score(repartition_if_small(df.distinct(), "txn_id", df.count()))


def score_batch(df: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Write and return ``scored_batch``. The model directory is the only training artifact needed.

    Risk scores use the anomaly range of the training data, so they are comparable across
    batches. A classifier-only bundle produces just the probability and the prediction.
    """
    models = ModelBundle.load(df.sparkSession, model_dir)
    scores_df = deduplicate_and_score(models, df)
    if models.forest and models.anomaly_range:
        scores_df = add_risk_columns(scores_df, models.anomaly_range)
    elif models.forest:
        scores_df = scores_df.withColumn("predicted_fraud", predicted_fraud())
    return write_table(scores_df, f"{output_dir}/scored_batch")
