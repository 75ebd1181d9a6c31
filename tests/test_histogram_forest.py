"""Tests for level-wise, histogram-based forest training, as used for many distinct examples."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from riskloom.models import classifier, histogram_forest
from tests.samples import SMALL_MODEL_SETTINGS

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def examples(spark):
    """Build examples with two binned features, where the fraud rate increases with the first."""
    return spark.range(NUM_ROWS).selectExpr(
        "array(tinyint(id % 32 + 1), tinyint(pmod(hash(id), 32) + 1)) AS bins",
        "int(pmod(hash(id, 1), 32) < id % 32) AS is_fraud",
        "double(1 + id % 3) AS weight",
        "xxhash64(id) AS ticket",
    )


def test_each_tree_is_trained_on_its_own_full_size_bootstrap_sample(examples):
    nodes = histogram_forest.grow_forest(
        examples, NUM_ROWS, 2, SMALL_MODEL_SETTINGS
    ).collect()
    nodes_by_id = {(node.tree, node.id): node for node in nodes}
    roots = [node for node in nodes if node.id == 0]
    root_weights = {root.legitimate + root.fraud for root in roots}
    assert list(root_weights) == pytest.approx(
        [2 * NUM_ROWS] * SMALL_MODEL_SETTINGS.classifier_trees, rel=0.02
    )
    assert all(root.feature == 0 and 14 <= root.limit <= 18 for root in roots)
    for node in (node for node in nodes if node.left >= 0):
        children = [nodes_by_id[node.tree, node.left + side] for side in (0, 1)]
        weights = np.array([[child.legitimate, child.fraud] for child in children])
        gini = 1 - (weights**2).sum(1) / weights.sum(1) ** 2
        assert weights.sum(0).tolist() == [node.legitimate, node.fraud]
        assert [child.impurity for child in children] == pytest.approx(gini)
        assert node.gain == pytest.approx(
            node.impurity - np.average(gini, weights=weights.sum(1))
        )


def test_forest_is_independent_of_partitioning_and_parallelism(examples, monkeypatch):
    forests = []
    for parallelism, df in [(1, examples), (5, examples.repartition(3))]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        forests.append(
            histogram_forest.grow_forest(
                df, NUM_ROWS, 2, SMALL_MODEL_SETTINGS
            ).collect()
        )
    assert forests[0] == forests[1]


@pytest.fixture(scope="module")
def flagged(examples):
    """Add six sparse binary features, one of which rules out fraud, and a constant feature."""
    flags = [f"tinyint(if(pmod(hash(ticket, {n}), 12) = 0, 2, 1))" for n in range(6)]
    extended_df = examples.withColumn(
        "bins", F.expr(f"concat(bins, array({', '.join(flags)}, 1Y))")
    )
    return extended_df.withColumn("is_fraud", F.expr("if(bins[2] = 2, 0, is_fraud)"))


def test_histogram_subtraction_finds_best_splits_for_both_children(
    flagged, monkeypatch
):
    levels = []
    heap_arrays = []
    original_best_splits = histogram_forest._best_splits
    original_node_table = histogram_forest._node_table

    def spy_best_splits(histograms, trees, *args):
        levels.append(trees)
        return original_best_splits(histograms, trees, *args)

    def spy_node_table(*arrays):
        heap_arrays.extend(arrays)
        return original_node_table(*arrays)

    monkeypatch.setattr(histogram_forest, "_best_splits", spy_best_splits)
    monkeypatch.setattr(histogram_forest, "_node_table", spy_node_table)
    monkeypatch.setattr(histogram_forest, "_prune", lambda *_: None)
    histogram_forest.grow_forest(flagged, NUM_ROWS, 9, SMALL_MODEL_SETTINGS)

    bins, labels, weights, row_hashes = map(np.array, zip(*flagged.collect()))
    poisson_cdf = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
    scanned_row_counts = []
    for tree_index, (features, thresholds, class_weights) in enumerate(
        zip(*heap_arrays)
    ):
        uniform_draws = row_hashes.view(np.uint64) * levels[0][
            tree_index
        ].multiplier >> np.uint64(48)
        bootstrap_weights = weights * poisson_cdf.searchsorted(
            (uniform_draws + 0.5) / 65_536
        )
        weights_by_class = np.eye(2)[labels] * bootstrap_weights[:, None]
        node_ids = np.ones(NUM_ROWS, int)
        for level, trees in enumerate(levels):
            tree = trees[tree_index]
            scanned_row_counts.append(
                np.isin(node_ids, tree.counted + (1 << level)).sum()
            )
            for node, candidates in zip(
                tree.open_nodes + (1 << level), tree.candidates.T
            ):
                node_bins, node_weights = (
                    bins[node_ids == node],
                    weights_by_class[node_ids == node],
                )
                splits = [
                    node_bins[:, n] <= threshold
                    for n in candidates
                    for threshold in range(1, 33)
                ]
                split_impurity = weighted_gini_impurity(
                    node_weights, node_bins[:, features[node]] <= thresholds[node]
                )
                assert class_weights[node].tolist() == node_weights.sum(0).tolist()
                assert split_impurity == pytest.approx(
                    min(weighted_gini_impurity(node_weights, split) for split in splits)
                )
            node_ids = 2 * node_ids + (
                bins[np.arange(NUM_ROWS), features[node_ids]] > thresholds[node_ids]
            )
    assert np.mean(scanned_row_counts) < NUM_ROWS / 2


def weighted_gini_impurity(class_weights, left_mask):
    """Return the sum of the Gini impurities of both sides of a split, each scaled by its weight."""
    sides = [side @ class_weights for side in (left_mask, ~left_mask)]
    return sum(2 * side.prod() / side.sum() for side in sides if side.any())


def test_bundling_binary_features_does_not_change_forest(flagged, monkeypatch):
    bundled_forest = histogram_forest.grow_forest(
        flagged, NUM_ROWS, 9, SMALL_MODEL_SETTINGS
    ).collect()
    monkeypatch.setattr(histogram_forest, "_MAX_PATTERNS", 1)
    monkeypatch.setattr(histogram_forest, "_BLOCK_EXAMPLES", 640)
    monkeypatch.setattr(histogram_forest, "_STRETCH_EXAMPLES", 50)
    assert (
        histogram_forest.grow_forest(
            flagged, NUM_ROWS, 9, SMALL_MODEL_SETTINGS
        ).collect()
        == bundled_forest
    )


def test_single_class_produces_single_leaf_trees(examples):
    nodes = histogram_forest.grow_forest(
        examples.where("is_fraud = 1"), NUM_ROWS, 2, SMALL_MODEL_SETTINGS
    ).collect()
    assert len(nodes) == SMALL_MODEL_SETTINGS.classifier_trees
    assert all(node.left == -1 and node.fraud > node.legitimate == 0 for node in nodes)


def test_many_distinct_examples_use_histogram_training(spark, monkeypatch):
    monkeypatch.delattr(classifier, "_grow")
    features = F.array(
        *[F.pmod(F.xxhash64("txn_id", F.lit(n)), 30) / 7 for n in range(4)]
    )
    vectors_df = spark.range(260_000).toDF("txn_id").withColumn("features", features)
    vectors_df = vectors_df.withColumn(
        "is_fraud", F.expr("int(features[1] > 3 AND features[3] < 1)")
    )
    forest = classifier.fit(
        vectors_df, replace(SMALL_MODEL_SETTINGS, classifier_depth=6)
    )
    scored_df = forest.transform(
        vectors_df.withColumn("vector", classifier.array_to_vector("features"))
    )
    prediction = classifier.vector_to_array("probability")[1] > 0.5
    assert scored_df.where(prediction.cast("int") != F.col("is_fraud")).isEmpty()
    assert forest.getNumTrees == SMALL_MODEL_SETTINGS.classifier_trees
    assert forest.featureImportances[1] + forest.featureImportances[3] > 0.99
