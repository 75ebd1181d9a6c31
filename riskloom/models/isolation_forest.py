"""Isolation forest anomaly detector with distributed sampling, training and scoring on Spark."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.draws import uniform_draw
from riskloom.models import isolation_tree, tree_walk
from riskloom.models.settings import ModelSettings
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.tables import write_table

# Pickle the tree modules by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(isolation_tree)
cloudpickle.register_pickle_by_value(tree_walk)

_TREE_SCHEMA = (
    "tree int, sample_size int, "
    "features array<int>, thresholds array<double>, lengths array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest. Model size depends only on the settings (about 1 MB by default)."""

    sample_size: int
    trees: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]

    @classmethod
    def fit(cls, features_df: DataFrame, settings: ModelSettings) -> "IsolationForest":
        """Fit each tree on its own random sample. The input needs ``txn_id`` and ``features``."""
        row_count = features_df.count()
        if not row_count:
            raise ValueError("there are no rows to fit the isolation forest to")
        sample_size = min(settings.isolation_sample, row_count)
        seed = settings.seed
        max_depth = math.ceil(math.log2(sample_size))

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree"][0].as_py()
            sample = candidates.sort_by("ticket").slice(0, sample_size)
            values = sample["features"].combine_chunks().flatten().to_numpy()
            points = values.reshape(len(sample), -1)
            arrays = isolation_tree.grow_tree(
                points, max_depth, np.random.default_rng([seed, tree_id])
            )
            columns = [
                [np.int32(tree_id)],
                [np.int32(sample_size)],
                *([array] for array in arrays),
            ]
            return pa.table(
                columns, ["tree", "sample_size", "features", "thresholds", "lengths"]
            )

        candidates_df = _sample_candidates(features_df, row_count, settings)
        return cls._from_table(
            candidates_df.groupBy("tree").applyInArrow(fit_tree, _TREE_SCHEMA)
        )

    def with_score(self, features_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` in (0, 1]. Shorter path lengths give higher scores."""
        sum_path_lengths = isolation_tree.make_path_length_scorer(self.trees)
        expected_total = len(self.trees) * max(
            isolation_tree.expected_depth(self.sample_size), 1.0
        )

        @F.arrow_udf("double")
        def anomaly_score(features: pa.Array) -> pa.Array:
            points = features.flatten().to_numpy().reshape(len(features), -1)
            return pa.array(np.exp2(-sum_path_lengths(points.T) / expected_total))

        return features_df.withColumn("anomaly_score", anomaly_score("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as a Parquet table with one row per tree."""
        rows = [
            (tree_id, self.sample_size, *tree)
            for tree_id, tree in enumerate(self.trees)
        ]
        write_table(create_local_dataframe(spark, rows, _TREE_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        """Load a saved forest from Parquet."""
        return cls._from_table(spark.read.schema(_TREE_SCHEMA).parquet(path))

    @classmethod
    def _from_table(cls, trees_df: DataFrame) -> "IsolationForest":
        rows = sorted(trees_df.collect())
        trees = tuple(
            (np.array(row.features), np.array(row.thresholds), np.array(row.lengths))
            for row in rows
        )
        return cls(rows[0].sample_size, trees)


def _sample_candidates(
    features_df: DataFrame, row_count: int, settings: ModelSettings
) -> DataFrame:
    """Oversample candidate rows for each tree, returning (tree, ticket, features).

    ``ticket`` is a random sort key. A single scan downsamples the input to a pool about the size
    of all samples combined, and each tree samples only from that pool.
    """
    # Oversample by eight standard deviations, so an undersized sample is extremely unlikely.
    rows_per_tree = (
        settings.isolation_sample + 8 * math.sqrt(settings.isolation_sample) + 32
    )
    pool_size = min(row_count, settings.isolation_trees * rows_per_tree)
    pool_df = features_df.where(
        uniform_draw("pool", settings.seed, "txn_id") < pool_size / row_count
    )
    tree_ids = F.sequence(F.lit(0), F.lit(settings.isolation_trees - 1))
    return (
        pool_df.withColumn("tree", F.explode(tree_ids))
        .withColumn("ticket", uniform_draw("tree", settings.seed, "tree", "txn_id"))
        .where(F.col("ticket") < rows_per_tree / pool_size)
        .select("tree", "ticket", "features")
    )
