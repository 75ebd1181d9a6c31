"""Vectorised decision tree traversal inside a Spark task, packing 64 rows per machine word.

A tree is a complete binary heap: the root is node 1, and node ``i`` has the children ``2i`` and
``2i + 1``. The rows that reach a node and the rows above a threshold are both stored as bitsets,
so one bitwise AND splits a whole level.
"""

import numpy as np

# Heap size doubles with every level, even if the tree is sparse.
MAX_DEPTH = 14

# Up to this many thresholds, direct comparison is cheaper than binning rows by binary search.
_SMALL_EDGE_COUNT = 32
_WORD_DTYPE = np.dtype("<u8")
_SHIFTS = np.arange(8, dtype=_WORD_DTYPE)[::-1, None]


class TreeTraversal:
    """Traverse the first ``depth`` levels of several trees, given as one heap per array row.

    Rows above a node's threshold go right. A node with a negative feature index routes all rows
    to its leftmost descendant. Each distinct (feature, threshold) pair is assigned a predicate id.
    """

    def __init__(self, features: np.ndarray, thresholds: np.ndarray, depth: int):
        features = features[:, : 1 << depth]
        thresholds = thresholds[:, : 1 << depth]
        is_split = features >= 0
        split_features = features[is_split]
        split_thresholds = thresholds[is_split]
        predicate_ids = np.empty(len(split_features), np.intp)
        self._edges = {}
        self._question_count = 0
        for feature in np.unique(split_features):
            edges, ranks = np.unique(
                split_thresholds[split_features == feature], return_inverse=True
            )
            predicate_ids[split_features == feature] = self._question_count + ranks
            self._edges[feature] = edges
            self._question_count += len(edges)
        self._questions = node_predicates = np.full(features.shape, -1, np.int32)
        node_predicates[is_split] = predicate_ids
        self._depth = depth
        self._routes = [_plan_traversal(tree, depth) for tree in node_predicates]

    def compare(self, columns: np.ndarray) -> np.ndarray:
        """Return a bitset of the rows above each threshold; ``columns`` has one row per feature."""
        word_indices, bits = np.divmod(np.arange(columns.shape[1]), 64)
        bits = np.uint64(1) << bits.astype(_WORD_DTYPE)
        num_words = columns.shape[1] // 64 + 1
        predicate_masks = np.zeros((self._question_count, num_words), _WORD_DTYPE)
        start = 0
        for feature, edges in self._edges.items():
            values = np.ascontiguousarray(columns[feature])
            feature_masks = predicate_masks[start : start + len(edges)]
            if len(edges) <= _SMALL_EDGE_COUNT:
                packed = np.packbits(
                    ~(values <= edges[:, None]), axis=1, bitorder="little"
                )
                feature_masks.view(np.uint8)[:, : packed.shape[1]] = packed
            else:
                bin_masks = np.zeros((len(edges) + 1, num_words), _WORD_DTYPE)
                np.add.at(
                    bin_masks.ravel(),
                    edges.searchsorted(values) * num_words + word_indices,
                    bits,
                )
                np.bitwise_or.accumulate(bin_masks[:0:-1], out=feature_masks[::-1])
            start += len(edges)
        return predicate_masks

    def places(self, tree: int, predicate_masks: np.ndarray) -> np.ndarray:
        """Return each row's leaf index (0 is leftmost), padded to a multiple of 64 rows."""
        right_masks = np.zeros((self._depth, predicate_masks.shape[1]), _WORD_DTYPE)
        node_masks = ~right_masks[:1]
        for right_mask, (parent_indices, predicate_ids) in zip(
            right_masks, self._routes[tree]
        ):
            node_masks = _split_bitsets(
                node_masks, parent_indices, predicate_masks, predicate_ids
            )
            np.bitwise_or.reduce(node_masks[len(parent_indices) :], out=right_mask)
        # Unpack to one byte per row, so eight levels can be shifted together without a carry.
        unpacked = np.unpackbits(
            right_masks.view(np.uint8), axis=1, bitorder="little"
        ).view(_WORD_DTYPE)
        leaf_indices = np.zeros(
            64 * predicate_masks.shape[1], np.min_scalar_type(1 << self._depth)
        )
        for start in range(0, self._depth, 8):
            levels = unpacked[start : start + 8]
            levels <<= _SHIFTS[-len(levels) :]
            leaf_indices *= 1 << len(levels)
            leaf_indices += np.bitwise_or.reduce(levels).view(np.uint8)
        return leaf_indices

    def reaching(
        self,
        tree: int,
        predicate_masks: np.ndarray,
        row_count: int,
        target_leaves: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``target_leaves`` that any row reaches, and their row bitsets.

        ``target_leaves`` must be sorted ascending and contain only children of split nodes.
        Branches with no rows are pruned.
        """
        nodes = np.ones(1, np.intp)
        node_masks = ~np.zeros((1, predicate_masks.shape[1]), _WORD_DTYPE)
        node_masks[0, -1] = (1 << row_count % 64) - 1
        for _ in range(self._depth):
            predicate_ids = self._questions[tree].take(nodes)
            [parent_indices] = np.logical_and(
                predicate_ids >= 0, node_masks.max(axis=1)
            ).nonzero()
            node_masks = _split_bitsets(
                node_masks,
                parent_indices,
                predicate_masks,
                predicate_ids[parent_indices],
            )
            left = 2 * nodes[parent_indices]
            nodes = np.concatenate([left, left + 1])
        leaf_indices = nodes - (1 << self._depth)
        positions = target_leaves.searchsorted(leaf_indices)
        is_found = np.logical_and(
            target_leaves.take(positions, mode="clip") == leaf_indices,
            node_masks.max(axis=1),
        )
        return positions[is_found], node_masks[is_found]

    def total(self, columns: np.ndarray, leaf_values: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        predicate_masks = self.compare(columns)
        row_count = columns.shape[1]
        total = np.zeros((row_count, *leaf_values.shape[2:]))
        for tree, tree_values in enumerate(leaf_values):
            total += tree_values.take(
                self.places(tree, predicate_masks)[:row_count], 0, mode="clip"
            )
        return total


def _split_bitsets(
    node_masks: np.ndarray,
    parent_indices: np.ndarray,
    predicate_masks: np.ndarray,
    predicate_ids: np.ndarray,
) -> np.ndarray:
    """Return the child bitsets of ``node_masks[parent_indices]``, left children first."""
    left, right = children = np.empty(
        (2, len(parent_indices), predicate_masks.shape[1]), _WORD_DTYPE
    )
    node_masks.take(parent_indices, 0, left, "clip")
    predicate_masks.take(predicate_ids, 0, right, "clip")
    right &= left
    left ^= right
    return children.reshape(-1, predicate_masks.shape[1])


def _plan_traversal(
    node_predicates: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the indices and predicate ids of the split nodes at each level.

    Indices refer to the children of the previous level's split nodes, left children first.
    """
    plan, nodes = [], np.ones(1, np.intp)
    for _ in range(depth):
        parent_indices = np.flatnonzero(node_predicates[nodes] >= 0)
        if not len(parent_indices):
            break
        nodes = nodes[parent_indices]
        plan.append((parent_indices, node_predicates[nodes]))
        nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
    return plan
