"""Tests for vectorized traversal of isolation trees."""

import numpy as np
import pytest

from riskloom.models import isolation_tree


def reference_path_length(point, features, thresholds, leaf_lengths):
    node = 1
    while node < len(leaf_lengths):
        node = 2 * node + int(point[features[node]] > thresholds[node])
    return leaf_lengths[node - len(leaf_lengths)]


@pytest.mark.parametrize("height", [0, 1, 7, 8, 9])
@pytest.mark.parametrize("count", [1, 64, 130])
def test_vectorized_path_lengths_match_scalar_reference(height, count):
    rng = np.random.default_rng(0)
    trees = [
        isolation_tree.grow_tree(rng.normal(size=(256, 3)), height, rng)
        for _ in range(5)
    ]
    split_values = np.concatenate(
        [thresholds[thresholds < np.inf] for _, thresholds, _ in trees]
    )
    points = rng.choice(np.append(split_values, rng.normal(size=50)), (count, 3))
    expected = [
        sum(reference_path_length(point, *tree) for tree in trees) for point in points
    ]
    assert isolation_tree.make_path_length_scorer(trees)(points.T).tolist() == expected
