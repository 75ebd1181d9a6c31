"""Write feature tables for use outside the training job."""

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.models.encoding import FeatureEncoder, Scaler
from riskloom.operators import cleaning, features
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import Scratch

# The first 24 days are the training period; later steps are the out-of-time holdout.
OUT_OF_TIME_START_STEP = 576


def write_features(raw: DataFrame, output: str) -> DataFrame:
    """Write and return ``features``, with named feature columns for each distinct transaction."""
    with Scratch(raw.sparkSession, "features") as scratch:
        deduplicated = scratch.save(cleaning.drop_exact_duplicates(raw))
        return write_table(
            features.build_feature_table(deduplicated), f"{output}/features"
        )


def write_vectors(raw: DataFrame, output: str) -> DataFrame:
    """Write and return the ``model_input`` feature vectors, and save their ``feature_names``."""
    with Scratch(raw.sparkSession, "vectors") as scratch:
        deduplicated = scratch.save(cleaning.drop_exact_duplicates(raw))
        encoder = FeatureEncoder.fit(deduplicated)
        encoder.save(raw.sparkSession, f"{output}/feature_names")
        vectors = encoder.transform(deduplicated).select(
            "txn_id", "features", "is_fraud"
        )
        return write_table(vectors, f"{output}/model_input")


def standardize(
    raw: DataFrame, output: str, split_step: int = OUT_OF_TIME_START_STEP
) -> DataFrame:
    """Fit a ``scaler`` on steps before ``split_step``; write all rows as ``standardized_features``.

    Returns each feature's mean and scale, and the minimum and maximum of its standardised values.
    """
    spark = raw.sparkSession
    feature_names = features.NUMERIC_FEATURES
    with Scratch(spark, "standardize") as scratch:
        deduplicated = scratch.save(cleaning.drop_exact_duplicates(raw))
        vectors = FeatureEncoder(features.high_amount_cutoff(deduplicated)).transform(
            deduplicated
        )
        scaler = Scaler.fit(vectors.where(F.col("step") < split_step))
        columns = [
            F.get("features", index).alias(name)
            for index, name in enumerate(feature_names)
        ]
        scaled = scaler.transform(vectors).select("txn_id", *columns)
        scaled_table, _ = run_concurrently(
            spark,
            lambda: write_table(scaled, f"{output}/standardized_features"),
            lambda: scaler.save(spark, f"{output}/scaler"),
        )
    scaled_ranges = (
        scaled_table.unpivot([], list(feature_names), "feature", "value")
        .groupBy("feature")
        .agg(F.min("value").alias("scaled_min"), F.max("value").alias("scaled_max"))
    )
    param_rows = zip_longest(feature_names, scaler.means, scaler.scales)
    scaler_params = create_local_dataframe(
        spark, param_rows, "feature string, mean double, scale double"
    )
    return scaler_params.join(F.broadcast(scaled_ranges), "feature", "left")
