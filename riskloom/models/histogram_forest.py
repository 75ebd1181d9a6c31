"""Histogram-based random forest training on millions of binned examples, one Spark job per level.

The algorithm matches Spark ML's: Poisson bootstrap samples of all examples, a random subset of
sqrt(feature count) features per node, and the split with the largest decrease in Gini impurity.
Tasks build histograms of class weights per node, feature and bin, one block of examples at a time.
Spark then merges each tree's partial histograms, and only the best splits reach the driver.

Most splits are very unbalanced, so training uses histogram subtraction: each level's histograms are
stored, the next level builds one only for the smaller child of each split, and the sibling's is
derived by subtracting it from the parent's.

Sampling is based on hashes of the examples and the sums are exact, so the forest does not depend on
how the examples are partitioned.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.binning import MAX_BINS
from riskloom.models.settings import ModelSettings
from riskloom.models.tree_walk import TreeTraversal
from riskloom.sources.workspace import Scratch

_EXAMPLES_PER_TASK = 1_000_000
_BLOCK_EXAMPLES = 65_000
# Examples accumulated per chunk; small enough to keep their histogram cells in the CPU cache.
_STRETCH_EXAMPLES = 3_000
_DRAW_BITS = 16
# Binary features with more value patterns than this are not bundled, but counted individually.
_MAX_PATTERNS = 4096
_BLOCK_SCHEMA = (
    "bins binary, labels binary, weights binary, tickets binary, top_bins array<long>"
)
_HISTOGRAM_SCHEMA = "tree long, of_parents boolean, cells binary, weights binary"
_SPLIT_SCHEMA = (
    "node array<long>, feature array<long>, limit array<long>, children array<double>"
)


@dataclass(frozen=True)
class _TreeState:
    """A tree's bootstrap hash multiplier, its nodes to split next and their candidate features.

    ``counted`` lists the nodes whose histograms are built from examples, and ``parents`` the nodes
    of the previous level whose histograms are stored. All node arrays hold ascending indices within
    their level.
    """

    multiplier: np.uint64
    open_nodes: np.ndarray
    candidates: np.ndarray
    counted: np.ndarray
    parents: np.ndarray


class _HistogramLayout:
    """The flat layout of a node's histogram.

    ``numbers`` maps (feature, class, bin) to a cell index. Unused bins share the empty cell 0.
    """

    def __init__(self, max_bins: np.ndarray):
        is_used = np.repeat(np.arange(MAX_BINS) < max_bins[:, None, None], 2, axis=1)
        self.numbers = is_used.cumsum(dtype=np.int32).reshape(is_used.shape) * is_used
        self.count = int(is_used.sum()) + 1
        self.is_flag = max_bins <= 2


def grow_forest(
    examples_df: DataFrame,
    example_count: int,
    feature_count: int,
    settings: ModelSettings,
) -> DataFrame:
    """Train a forest and return the nodes of all its trees.

    The input has the columns ``bins``, ``is_fraud``, ``weight`` and ``ticket`` (a hash of the
    example). The weights must sum exactly in floating point, as multiples of a power of two do.

    Each output row has ``tree``, ``id``, the class weights ``legitimate`` and ``fraud``,
    ``impurity`` and ``gain``. Examples whose bin for ``feature`` is at most ``limit`` go to node
    ``left`` and the rest to ``left + 1``; for a leaf, ``left`` is -1.
    """
    spark = examples_df.sparkSession
    depth = settings.classifier_depth
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(example_count / (_EXAMPLES_PER_TASK * num_cores))
    rng = np.random.default_rng(settings.seed % (1 << 64))
    features = np.full((settings.classifier_trees, 1 << depth), -1, np.int32)
    limits = np.full(features.shape, MAX_BINS, np.int8)
    weights = np.zeros((len(features), 2 << depth, 2))
    multipliers = rng.integers(
        1 << 64, size=len(features), dtype=np.uint64
    ) | np.uint64(1)
    mean_weights = dict(examples_df.groupBy("is_fraud").avg("weight").collect())
    examples_per_weight = 1 / np.array(
        [mean_weights.get(label) or 1 for label in (0, 1)]
    )

    def get_open_nodes(tree_idx: int, level: int) -> np.ndarray:
        is_impure = (weights[tree_idx, 1 << level : 2 << level] > 0).all(axis=1)
        return np.flatnonzero(is_impure | (level == 0))

    def build_tree_state(tree_idx: int, level: int) -> _TreeState:
        nodes = get_open_nodes(tree_idx, level)
        shuffled_features = rng.random((feature_count, len(nodes))).argsort(axis=0)
        candidates = shuffled_features[: math.ceil(math.sqrt(feature_count))].astype(
            np.int32
        )
        if level == 0:
            return _TreeState(
                multipliers[tree_idx], nodes, candidates, nodes, nodes[:0]
            )
        node_sizes = weights[tree_idx, 1 << level : 2 << level] @ examples_per_weight
        left = np.unique(nodes & ~1)
        smaller_children = left + (node_sizes[left + 1] < node_sizes[left])
        return _TreeState(
            multipliers[tree_idx],
            nodes,
            candidates,
            smaller_children,
            get_open_nodes(tree_idx, level - 1),
        )

    blocks_df = (
        examples_df.repartition(num_tasks, "ticket")
        .mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        .persist()
    )
    try:
        max_bins = (
            blocks_df.select(F.posexplode("top_bins"))
            .groupBy("pos")
            .max("col")
            .collect()
        )
        layout, level_df = (
            _HistogramLayout(np.array([top for _, top in sorted(max_bins)])),
            None,
        )
        with Scratch(spark, "node-sums") as scratch:
            for level in range(depth):
                trees = [
                    build_tree_state(tree_idx, level)
                    for tree_idx in range(len(features))
                ]
                active_trees = [
                    idx for idx, tree in enumerate(trees) if len(tree.open_nodes)
                ]
                if not active_trees:
                    break
                traversal = TreeTraversal(features, limits, level)
                histograms_df = blocks_df.mapInArrow(
                    partial(_build_histograms, traversal, trees, layout),
                    _HISTOGRAM_SCHEMA,
                )
                if (parents_df := level_df) is not None:
                    active_parents_df = parents_df.where(
                        F.col("tree").isin(active_trees)
                    )
                    histograms_df = histograms_df.union(
                        active_parents_df.select(histograms_df.columns)
                    )
                level_df = scratch.save(
                    _best_splits(
                        histograms_df.repartition(num_cores, "tree"), trees, layout
                    )
                )
                if parents_df is not None:
                    scratch.drop(parents_df)
                _record_splits(level_df, level, features, limits, weights)
    finally:
        blocks_df.unpersist()
    _prune(features, weights)
    return spark.createDataFrame(_node_table(features, limits, weights))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's examples into one row per block, with bins in feature-major order.

    Examples are sorted by class and then by the features with the fewest bins, so that each block
    reaches only a few nodes.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    bins = (
        table["bins"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .T.copy()
    )
    labels = table["is_fraud"].to_numpy().astype(np.int8)
    max_bins = bins.max(axis=1)
    arrays = bins, labels, table["weight"].to_numpy(), table["ticket"].to_numpy()
    order = np.lexsort([*bins[max_bins.argsort(kind="stable")[::-1]], labels])
    for block in np.array_split(order, math.ceil(len(order) / _BLOCK_EXAMPLES)):
        columns = [[array.take(block, -1).tobytes()] for array in arrays] + [
            [max_bins.tolist()]
        ]
        yield pa.record_batch(
            columns, ["bins", "labels", "weights", "tickets", "top_bins"]
        )


def _build_histograms(
    walk: TreeTraversal,
    trees: Sequence[_TreeState],
    cells: _HistogramLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's sparse partial histograms for each tree's ``counted`` nodes."""
    blocks = [
        _ExampleBlock(row, cells) for batch in batches for row in batch.to_pylist()
    ]
    poisson_cdf = np.cumsum(
        [1 / (math.e * math.factorial(count)) for count in range(12)]
    )
    poisson_table = np.searchsorted(
        poisson_cdf * (1 << _DRAW_BITS), np.arange(1 << _DRAW_BITS) + 0.5
    )
    poisson_table = poisson_table.astype(np.int8)
    comparisons = [walk.compare(block.bins) for block in blocks]
    for tree_idx, tree in enumerate(trees):
        if not (blocks and len(tree.counted)):
            continue
        histograms = np.zeros((len(tree.counted), cells.count))
        for block, above_threshold in zip(blocks, comparisons):
            node_idx, bitsets = walk.reaching(
                tree_idx, above_threshold, len(block.weights), tree.counted
            )
            if len(node_idx):
                histograms[node_idx] += block.sums(
                    bitsets, tree.multiplier, poisson_table
                )
        yield pa.RecordBatch.from_pylist(
            [{"tree": tree_idx, "of_parents": False, **_to_sparse(histograms)}]
        )


class _ExampleBlock:
    """A packed block of examples, with the histogram cells that each example contributes to.

    Most features are binary flags, such as the one-hot encoded type, and together they form few
    distinct patterns. These are bundled: an example updates one extra cell for its pattern instead
    of one cell per flag.
    """

    def __init__(self, row: dict, cells: _HistogramLayout):
        labels = np.frombuffer(row["labels"], np.int8)
        self.bins = np.frombuffer(row["bins"], np.int8).reshape(-1, len(labels))
        self.weights = np.frombuffer(row["weights"])
        self._tickets = np.frombuffer(row["tickets"], np.uint64)

        def get_cell_indices(
            features: np.ndarray, example_idx: np.ndarray | slice
        ) -> np.ndarray:
            bins = self.bins[features][:, example_idx].T
            return cells.numbers[features, labels[example_idx, None], bins - 1]

        # The block is sorted by class and flags, so each pattern is one contiguous run of examples.
        pattern_keys = np.vstack([labels, self.bins[cells.is_flag]])
        is_run_start = np.diff(pattern_keys, prepend=np.int8(-1)).any(axis=0)
        is_bundled = cells.is_flag & (is_run_start.sum() <= _MAX_PATTERNS)
        is_run_start[1:] &= is_bundled.any()
        bundled_cells = get_cell_indices(
            np.flatnonzero(is_bundled), np.flatnonzero(is_run_start)
        )
        self._flag_cells = np.unique(bundled_cells)
        self._patterns = np.zeros((len(bundled_cells), len(self._flag_cells)))
        np.put_along_axis(
            self._patterns, self._flag_cells.searchsorted(bundled_cells), 1, axis=1
        )
        pattern_cells = is_run_start.cumsum(dtype=np.int32) + (cells.count - 1)
        unbundled_cells = get_cell_indices(np.flatnonzero(~is_bundled), slice(None))
        self._cells = np.ascontiguousarray(
            np.column_stack([unbundled_cells, pattern_cells])
        )
        self._cell_count = cells.count

    def sums(
        self, bitsets: np.ndarray, multiplier: np.uint64, poisson_table: np.ndarray
    ) -> np.ndarray:
        """Return one histogram per bitset, summing example weights times bootstrap counts."""
        set_idx, example_idx = _find_set_bits(bitsets)
        hashes = _take_unchecked(self._tickets, example_idx) * multiplier >> np.uint64(
            64 - _DRAW_BITS
        )
        counts = _take_unchecked(poisson_table, hashes.view(np.int64))
        in_bag = np.flatnonzero(counts > 0)
        set_idx, example_idx, counts = (
            _take_unchecked(values, in_bag) for values in (set_idx, example_idx, counts)
        )
        width = self._cell_count + len(self._patterns)
        cells_per_example = self._cells.shape[1]
        weights = _take_unchecked(self.weights, example_idx) * counts
        histograms = np.zeros((len(bitsets), width))
        for start in range(0, len(example_idx), _STRETCH_EXAMPLES):
            chunk = slice(start, start + _STRETCH_EXAMPLES)
            first_set = set_idx[start]
            cells = np.repeat((set_idx[chunk] - first_set) * width, cells_per_example)
            cells += _take_unchecked(self._cells, example_idx[chunk]).ravel()
            chunk_sums = np.bincount(
                cells, np.repeat(weights[chunk], cells_per_example)
            )
            histograms[first_set:].ravel()[: len(chunk_sums)] += chunk_sums
        histograms[:, self._flag_cells] = (
            histograms[:, self._cell_count :] @ self._patterns
        )
        return histograms[:, : self._cell_count]


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and bit position of every set bit."""
    nonzero_words = np.flatnonzero(bitsets != 0)
    bits = np.unpackbits(
        _take_unchecked(bitsets.ravel(), nonzero_words).view(np.uint8),
        bitorder="little",
    )
    bits = np.flatnonzero(bits.view(bool))
    (set_idx, word_idx), nonzero_idx = (
        np.divmod(nonzero_words, bitsets.shape[1]),
        bits >> 6,
    )
    return _take_unchecked(set_idx, nonzero_idx), _take_unchecked(
        word_idx << 6, nonzero_idx
    ) + (bits & 63)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without the cost of bounds checking."""
    return values.take(indices, 0, mode="clip")


def _to_sparse(histograms: np.ndarray) -> dict[str, bytes]:
    """Serialise the non-zero entries as flat indices (``cells``) and values (``weights``)."""
    cells = np.flatnonzero(histograms > 0).astype(np.int32)
    return {
        "cells": cells.tobytes(),
        "weights": _take_unchecked(histograms.ravel(), cells).tobytes(),
    }


def _best_splits(
    partial_sums: DataFrame, trees: Sequence[_TreeState], cells: _HistogramLayout
) -> DataFrame:
    """Return each tree's open node histograms, best splits and child class weights.

    The feature is -1 for nodes where no split reduces impurity.
    """

    def find_splits(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_idx = key[0].as_py()
        tree = trees[tree_idx]
        histograms = _open_node_histograms(tree, cells, batches)
        node_idx = np.arange(len(tree.open_nodes))
        # Axes: candidate feature, open node, class, bin.
        candidate_histograms = histograms[
            node_idx[:, None, None], cells.numbers[tree.candidates]
        ]
        left = (
            candidate_histograms.cumsum(axis=3)
            .transpose(2, 1, 0, 3)
            .reshape(2, len(node_idx), -1)
        )
        right = left[:, :, -1:] - left
        # Within a node, the score is proportional to the decrease in Gini impurity.
        cross_diff = left[0] * right[1] - left[1] * right[0]
        weight_product = sum(left) * sum(right)
        scores = cross_diff**2 / np.where(weight_product > 0, weight_product, 1)
        best = scores.argmax(axis=1)
        has_gain = scores[node_idx, best] > 0
        splits = {
            "node": tree.open_nodes,
            "feature": np.where(
                has_gain, tree.candidates[best // MAX_BINS, node_idx].astype(int), -1
            ),
            "limit": np.where(has_gain, best % MAX_BINS + 1, MAX_BINS),
            "children": np.concatenate(
                [left[:, node_idx, best], right[:, node_idx, best]]
            ).T.ravel(),
        }
        row = {"tree": tree_idx, "of_parents": True, **_to_sparse(histograms), **splits}
        yield pa.RecordBatch.from_pylist([row])

    return partial_sums.groupBy("tree").applyInArrow(
        find_splits, f"{_HISTOGRAM_SCHEMA}, {_SPLIT_SCHEMA}"
    )


def _open_node_histograms(
    tree: _TreeState, cells: _HistogramLayout, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return each open node's histogram, merged from partials or derived as parent - sibling."""
    counted, parents = (
        np.zeros((len(nodes), cells.count)) for nodes in (tree.counted, tree.parents)
    )
    for batch in batches:
        for row in batch.to_pylist():
            histograms = (parents if row["of_parents"] else counted).ravel()
            histograms[np.frombuffer(row["cells"], np.int32)] += np.frombuffer(
                row["weights"]
            )
    pair_idx = np.searchsorted(tree.counted // 2, tree.open_nodes // 2)
    histograms = counted[pair_idx]
    is_derived = tree.counted[pair_idx] != tree.open_nodes
    parent_idx = tree.parents.searchsorted(tree.open_nodes[is_derived] // 2)
    histograms[is_derived] = parents[parent_idx] - histograms[is_derived]
    return histograms


def _record_splits(
    splits_df: DataFrame,
    level: int,
    features: np.ndarray,
    limits: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Write a level's splits and child class weights into the heap-layout arrays, in place."""
    tree_indices = F.array_repeat("tree", F.size("node"))
    splits = splits_df.select(
        tree_indices, "node", "feature", "limit", "children"
    ).toArrow()
    tree_idx, node_offset, feature, limit, child_weights = (
        column.combine_chunks().flatten().to_numpy() for column in splits.columns
    )
    node = node_offset + (1 << level)
    child_weights = child_weights.reshape(-1, 2, 2)
    features[tree_idx, node], limits[tree_idx, node] = feature, limit
    weights[tree_idx, node] = child_weights.sum(axis=1)
    for side in (0, 1):
        weights[tree_idx, 2 * node + side] = child_weights[:, side] * (
            feature[:, None] >= 0
        )


def _prune(features: np.ndarray, weights: np.ndarray) -> None:
    """Prune splits whose two leaves predict the same class, as Spark ML does."""
    is_leaf = np.hstack([features < 0, np.ones(features.shape, bool)])
    predictions = weights.argmax(axis=2)
    for node in range(features.shape[1] - 1, 0, -1):
        left, right = 2 * node, 2 * node + 1
        same_prediction = predictions[:, left] == predictions[:, right]
        is_leaf[:, node] |= is_leaf[:, left] & is_leaf[:, right] & same_prediction
    features[is_leaf[:, : features.shape[1]]] = -1


def _node_table(
    features: np.ndarray, limits: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Convert the heap-layout arrays to a node table, with breadth-first ids within each tree."""
    exists = np.repeat(features >= 0, 2, axis=1)
    exists[:, 1] = True
    ids = exists.cumsum(axis=1, dtype=np.int32) - 1
    total_weights = np.maximum(weights.sum(axis=2), np.finfo(float).eps)
    weighted_gini = 2 * weights.prod(axis=2) / total_weights
    tree, node = np.nonzero(exists)
    # Heap index 0 is unused, so it serves as a sentinel for nodes at max depth, which never split.
    parent = np.where(node < features.shape[1], node, 0)
    is_split = features[tree, parent] >= 0
    decrease = (
        weighted_gini[tree, node]
        - weighted_gini[tree, 2 * parent]
        - weighted_gini[tree, 2 * parent + 1]
    )
    return pa.table(
        {
            "tree": tree.astype(np.int32),
            "id": ids[tree, node],
            "legitimate": weights[tree, node, 0],
            "fraud": weights[tree, node, 1],
            "impurity": weighted_gini[tree, node] / total_weights[tree, node],
            "gain": np.where(
                is_split, np.maximum(decrease, 0) / total_weights[tree, node], -1
            ),
            "left": np.where(is_split, ids[tree, 2 * parent], -1),
            "feature": features[tree, parent],
            "limit": limits[tree, parent],
        }
    )
