"""Tests for comparing a batch of rows against the split thresholds of a tree ensemble."""

import numpy as np
import pytest

from riskloom.models.tree_walk import TreeTraversal


class UnsearchableThresholds(np.ndarray):
    """Threshold array with `searchsorted` disabled, so that a binary search fails the test."""

    searchsorted = None


@pytest.mark.parametrize("rows", [1, 64, 333])
@pytest.mark.parametrize("edges", [1, 31, 100])
def test_binary_search_is_used_only_with_many_thresholds(edges, rows):
    thresholds = np.arange(edges) / 4
    traversal = TreeTraversal(
        np.tile([-1, 0], (edges, 1)), np.column_stack([thresholds] * 2), 1
    )
    if edges < 100:
        traversal._edges[0] = traversal._edges[0].view(UnsearchableThresholds)
    values = np.resize([0.0, np.inf, -np.inf, np.nan, *np.arange(-2, 210) / 8], rows)
    above_threshold = traversal.compare(values[None])
    for tree_index, threshold in enumerate(thresholds):
        goes_right = np.isnan(values) | (values > threshold)
        assert (
            traversal.places(tree_index, above_threshold)[:rows].tolist()
            == goes_right.tolist()
        )
