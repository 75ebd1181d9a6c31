"""Quantile binning of features and aggregation of training rows with identical bins.

Spark ML's trees split a feature only between at most 32 quantile bins. Rows of the same class with
identical bins follow the same path through every tree, so they can be aggregated into a single
weighted example. The number of such examples grows far more slowly than the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import uniform_draw
from riskloom.functions.numeric import constant_array

MAX_BINS = 32
# Sample size per class; matches the number of rows Spark ML samples to compute its bin edges.
_EDGE_SAMPLE_ROWS = 10_000
# Larger groups are split into several examples so that no bootstrap sample misses one entirely.
MAX_ROWS_PER_EXAMPLE = 64


@dataclass(frozen=True)
class FeatureBins:
    """Ascending bin edges for each feature. Bins are 1-based and include their upper edge."""

    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(
        cls, features_df: DataFrame, class_counts: Sequence[int], seed: int
    ) -> "FeatureBins":
        """Compute bin edges from class-balanced quantiles of ``features``."""
        fractions = F.lit([_EDGE_SAMPLE_ROWS / max(count, 1) for count in class_counts])
        is_sampled = uniform_draw("edges", seed, "txn_id") < F.get(
            fractions, "is_fraud"
        )
        sample = features_df.where(is_sampled).select("is_fraud", "features").toArrow()
        labels = sample["is_fraud"].to_numpy()
        matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(labels), -1)
        )
        weights = np.maximum(np.bincount(labels, minlength=2), 1)[1 - labels]
        return cls(tuple(_quantile_edges(values, weights) for values in matrix.T))

    def numbers(self) -> Column:
        """Return an array column with the bin number of each element of ``features``."""
        edges = self.edges

        @F.arrow_udf("array<tinyint>")
        def bin_numbers(features: pa.Array) -> pa.Array:
            matrix = features.flatten().to_numpy().reshape(len(features), len(edges))
            binned = np.empty(matrix.shape, np.int8)
            for feature_idx, feature_edges in enumerate(edges):
                binned[:, feature_idx] = (
                    np.searchsorted(feature_edges, matrix[:, feature_idx]) + 1
                )
            offsets = np.arange(0, binned.size + 1, len(edges), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, binned.ravel())

        return bin_numbers("features")

    def upper_edge(self, feature_idx: Column, bin_number: Column) -> Column:
        """Return the inclusive upper edge of bin ``bin_number`` for the given feature."""
        return constant_array(self.edges, "array<double>")[feature_idx][
            bin_number.cast("int") - 1
        ]

    def merge(self, features_df: DataFrame) -> DataFrame:
        """Aggregate rows into distinct weighted examples: (bins, is_fraud, part, rows).

        The ``rows`` column sums to the input row count.
        """
        binned_df = features_df.select(self.numbers().alias("bins"), "is_fraud")
        counts_df = binned_df.groupBy(binned_df.columns).count()
        remainders = F.sequence("count", F.lit(1), F.lit(-MAX_ROWS_PER_EXAMPLE))
        parts_df = counts_df.select(
            *binned_df.columns, F.explode(remainders).alias("part")
        )
        return parts_df.withColumn("rows", F.least("part", F.lit(MAX_ROWS_PER_EXAMPLE)))


def _quantile_edges(values: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Return the midpoints between adjacent distinct values as bin edges.

    If there are too many, keep only the midpoint nearest to each weighted quantile.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= MAX_BINS:
        cdf = np.bincount(inverse, weights).cumsum()[:-1] / weights.sum()
        quantiles = np.arange(1, MAX_BINS) / MAX_BINS
        midpoints = midpoints[np.abs(cdf - quantiles[:, None]).argmin(axis=1)]
    return tuple(np.unique(midpoints).tolist())
