"""Tests for training the classifier on binned, aggregated rows, as used for large tables."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskloom.models import classifier
from riskloom.models.binning import MAX_BINS, MAX_ROWS_PER_EXAMPLE, FeatureBins
from tests.samples import SMALL_MODEL_SETTINGS

ROWS, FRAUDS = 300_000, 3_000
SETTINGS = replace(SMALL_MODEL_SETTINGS, classifier_trees=4, classifier_depth=6)


@pytest.fixture(scope="module")
def vectors(spark):
    """Build vectors where fraud is the top 1% of feature 0; feature 1 is noise, 2 is constant."""
    return spark.range(ROWS).selectExpr(
        "id AS txn_id",
        f"int(id >= {ROWS - FRAUDS}) AS is_fraud",
        "array(id / 7 - 1000, pmod(hash(id), 5), 2D) AS features",
        "'PAYMENT' AS txn_type",
        "1 AS amount",
        *[
            f"0 AS {age}_balance_{side}"
            for age in ("old", "new")
            for side in ("orig", "dest")
        ],
    )


def probabilities(forest, df):
    scored_df = classifier.with_probability(forest, df.where("txn_id % 37 = 0"))
    return dict(scored_df.select("txn_id", "fraud_probability").collect())


def test_aggregation_reduces_examples_and_preserves_class_weights(vectors, monkeypatch):
    class_stats = []
    original_fit = classifier._ForestEstimator.fit

    def spy_fit(estimator, examples_df):
        class_stats.append(
            examples_df.groupBy("label").agg(F.count("*"), F.sum("weight")).collect()
        )
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(classifier._ForestEstimator, "fit", spy_fit)
    actual = probabilities(classifier.fit(vectors, SETTINGS), vectors)
    assert sum(count for _, count, _ in class_stats[0]) < ROWS / 50
    assert [weight for *_, weight in class_stats[0]] == [ROWS - FRAUDS] * 2
    misclassified = [
        txn_id
        for txn_id, prob in actual.items()
        if (prob >= 0.5) != (txn_id >= ROWS - FRAUDS)
    ]
    assert len(misclassified) <= 3


def test_predictions_match_on_raw_and_binned_features(vectors, monkeypatch):
    captured_args = []
    original_unbinned = classifier.Forest.unbinned

    def spy_unbinned(forest, spark, bins):
        captured_args.extend([forest, bins])
        return original_unbinned(forest, spark, bins)

    monkeypatch.setattr(classifier.Forest, "unbinned", spy_unbinned)
    noisy_df = vectors.withColumn(
        "is_fraud", F.expr(f"int(pmod(hash(txn_id), {ROWS}) < txn_id)")
    )
    actual = probabilities(classifier.fit(noisy_df, SETTINGS), noisy_df)
    binned_forest, bins = captured_args
    binned_df = noisy_df.withColumn("features", bins.numbers().cast("array<double>"))
    assert actual == probabilities(binned_forest, binned_df)
    assert len(set(actual.values())) > 20
    assert actual == probabilities(
        classifier.fit(noisy_df.repartition(3), SETTINGS), noisy_df
    )


def test_bins_are_class_balanced_and_rows_per_example_are_capped(vectors):
    bins = FeatureBins.fit(vectors, (ROWS - FRAUDS, FRAUDS), seed=0)
    continuous_edges, discrete_edges, constant_edges = bins.edges
    assert (len(continuous_edges), discrete_edges, constant_edges) == (
        MAX_BINS - 1,
        (0.5, 1.5, 2.5, 3.5),
        (),
    )
    assert (
        sum(edge > (ROWS - FRAUDS) / 7 - 1000 for edge in continuous_edges)
        == MAX_BINS // 2 - 1
    )
    row_counts = bins.merge(vectors).agg(F.sum("rows"), F.max("rows")).first()
    assert row_counts == (ROWS, MAX_ROWS_PER_EXAMPLE)
