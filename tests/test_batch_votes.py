"""Tests for batch inference of the classifier's probabilities."""

from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from riskloom.models import classifier
from riskloom.models.encoding import FeatureEncoder
from riskloom.models.tree_walk import MAX_DEPTH
from riskloom.sources.tables import load
from tests.samples import SMALL_MODEL_SETTINGS


@pytest.fixture(scope="module")
def vectors(spark, typical_dir):
    labelled_df = load(spark, typical_dir, "txn_log").where("is_fraud IN (0, 1)")
    return FeatureEncoder(1e6, ("CASH_OUT", "TRANSFER")).transform(labelled_df)


@pytest.mark.parametrize("depth", [1, 8, 12, MAX_DEPTH + 1])
def test_batch_probabilities_match_spark_ml_exactly(vectors, depth, monkeypatch):
    forest = classifier.fit(
        vectors, replace(SMALL_MODEL_SETTINGS, classifier_depth=depth)
    )
    spark_ml_df = forest.transform(
        vectors.withColumn("vector", array_to_vector("features"))
    )
    expected_df = spark_ml_df.select("txn_id", vector_to_array("probability")[1])
    if depth <= MAX_DEPTH:
        monkeypatch.setattr(forest, "transform", None)
    actual_df = classifier.with_probability(forest, vectors).select(
        "txn_id", "fraud_probability"
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_subsequent_batches_reuse_cached_trees(vectors, monkeypatch):
    forest = classifier.fit(vectors, SMALL_MODEL_SETTINGS)
    first_batch = classifier.with_probability(forest, vectors).take(100)
    monkeypatch.setattr(forest, "_nodes", None)
    assert classifier.with_probability(forest, vectors).take(100) == first_batch
