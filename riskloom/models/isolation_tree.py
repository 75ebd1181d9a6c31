"""Build and traverse an isolation tree (Liu, Ting and Zhou, 2008) inside a Spark task.

A tree is stored as a complete binary heap: node ``i`` has the children ``2i`` and ``2i + 1``.
Every row then takes the same number of steps, so traversal can be vectorised over a batch.
"""

from collections.abc import Callable, Sequence

import numpy as np

from riskloom.models.tree_walk import TreeTraversal


def expected_depth(size: int) -> float:
    """Return the average number of random splits needed to isolate one of ``size`` points."""
    if size <= 2:
        return float(max(size - 1, 0))
    return float(2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size)


def grow_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a tree and return its split features, split thresholds and leaf path lengths.

    A node that stops splitting before ``max_depth`` keeps an infinite threshold, which routes
    rows to its leftmost descendant.
    """
    num_leaves = 1 << max_depth
    features = np.zeros(num_leaves, np.int32)
    thresholds = np.full(num_leaves, np.inf)
    lengths = np.zeros(num_leaves)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        mins = node_points.min(axis=0)
        maxs = node_points.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not splittable_features.size:
            lengths[(node << (max_depth - depth)) - num_leaves] = (
                depth + expected_depth(len(node_points))
            )
            continue
        feature = splittable_features[rng.integers(splittable_features.size)]
        split_value = rng.uniform(mins[feature], maxs[feature])
        features[node] = feature
        thresholds[node] = split_value if split_value < maxs[feature] else mins[feature]
        right_mask = node_points[:, feature] > thresholds[node]
        stack += [
            (2 * node, depth + 1, node_points[~right_mask]),
            (2 * node + 1, depth + 1, node_points[right_mask]),
        ]
    return features, thresholds, lengths


def make_path_length_scorer(
    trees: Sequence[tuple[np.ndarray, ...]],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums each point's path lengths; its input has one row per feature."""
    features, thresholds, lengths = map(np.stack, zip(*trees))
    max_depth = lengths.shape[1].bit_length() - 1
    traversal = TreeTraversal(
        np.where(thresholds < np.inf, features, -1), thresholds, max_depth
    )
    return lambda columns: traversal.total(columns, lengths)


def path_lengths(
    columns: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return each point's path length in one tree; ``columns`` has one row per feature."""
    return make_path_length_scorer([(features, thresholds, lengths)])(columns)
