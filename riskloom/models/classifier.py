"""The fraud classifier: Spark ML's random forest with balanced class weights."""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions import transactions
from riskloom.functions.draws import uniform_draw
from riskloom.functions.numeric import or_zero, ratio
from riskloom.models import histogram_forest, tree_walk
from riskloom.models.binning import MAX_BINS, FeatureBins
from riskloom.models.settings import ModelSettings
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.workspace import Scratch

# Pickle the tree modules by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(histogram_forest)
cloudpickle.register_pickle_by_value(tree_walk)

# Multiples of 1/64 sum exactly in floating point, so task completion order cannot change a split.
_WEIGHT_QUANTISATION_SCALE = 64
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Number of sub-forests the trees are trained in, and the maximum rows per training partition.
_NUM_SUBFORESTS = 8
_ROWS_PER_PARTITION = 250_000
# Each partition sends statistics for every node, so large tables, whose trees have more nodes,
# use larger partitions.
_EXAMPLES_PER_PARTITION = 500_000
# Spark ML aggregates one example at a time, which is only efficient for small datasets.
_SMALL_DATASET_EXAMPLES = 50_000


class Forest(RandomForestClassificationModel):
    """Spark ML's random forest model, without the per-tree wrappers PySpark 4.1 eagerly creates.

    The wrappers are never used here, and creating 200 of them takes seconds on every fit and load.
    """

    trees = None
    _vote: Callable[[str], Column] | None = None

    @classmethod
    def load_from(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest saved in Spark ML's format."""
        return cls(
            RandomForestClassificationModel.read().session(spark)._jread.load(path)
        )

    @classmethod
    def of_groves(cls, spark: SparkSession, groves: Sequence["Forest"]) -> "Forest":
        """Combine sub-forests trained on the same features into a single forest."""
        jvm_package = spark._jvm.org.apache.spark.ml.classification
        trees = [tree for subforest in groves for tree in subforest._java_obj.trees()]
        java_trees = cls._new_java_array(
            trees, jvm_package.DecisionTreeClassificationModel
        )
        first_model = groves[0]._java_obj
        forest = jvm_package.RandomForestClassificationModel(
            first_model.uid(),
            java_trees,
            first_model.numFeatures(),
            first_model.numClasses(),
        ).copy(first_model.extractParamMap())
        return cls(forest.set(forest.numTrees(), len(trees)))

    @classmethod
    def of_nodes(
        cls, nodes_df: DataFrame, bins: FeatureBins, settings: ModelSettings
    ) -> "Forest":
        """Build a forest from the nodes that ``histogram_forest`` trained on ``bins``.

        Spark ML accepts pre-built trees only from its own files, so this saves a placeholder
        forest, overwrites its node data and reloads it.
        """
        spark = nodes_df.sparkSession
        is_leaf = F.col("left") < 0
        edge = bins.upper_edge(F.col("feature"), F.col("limit"))
        split = F.struct(
            F.col("feature").alias("featureIndex"),
            F.when(is_leaf, F.array())
            .otherwise(F.array(edge))
            .alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        )
        node_data = F.struct(
            "id",
            (F.col("fraud") > F.col("legitimate")).cast("double").alias("prediction"),
            "impurity",
            F.array("legitimate", "fraud").alias("impurityStats"),
            F.ceil(F.col("legitimate") + F.col("fraud")).alias("rawCount"),
            "gain",
            F.col("left").alias("leftChild"),
            F.when(is_leaf, -1).otherwise(F.col("left") + 1).alias("rightChild"),
            split.alias("split"),
        )
        placeholder_df = spark.range(0, 1, 1, 1).select(
            array_to_vector(F.array_repeat(F.lit(0.0), len(bins.edges))).alias(
                "vector"
            ),
            F.lit(0.0).alias("label", metadata=_BINARY_LABEL_METADATA),
        )
        estimator = _ForestEstimator(
            featuresCol="vector",
            numTrees=settings.classifier_trees,
            maxDepth=settings.classifier_depth,
            seed=settings.seed,
        )
        with Scratch(spark, "forest") as scratch:
            path = scratch.new_path()
            estimator.fit(placeholder_df).write().save(path)
            # Force a shuffle; otherwise the planner evaluates this small table itself, slowly.
            shuffled_df = nodes_df.repartition("tree").withColumnRenamed(
                "tree", "treeID"
            )
            node_data_df = shuffled_df.select("treeID", node_data.alias("nodeData"))
            node_data_df.write.parquet(f"{path}/data", mode="overwrite")
            return cls.load_from(spark, path)

    def unbinned(self, spark: SparkSession, bins: FeatureBins) -> "Forest":
        """Return an equivalent forest that splits on feature values instead of bin numbers."""
        feature = F.col("nodeData.split.featureIndex")
        field = "split.leftCategoriesOrThreshold"
        edges = F.transform(
            f"nodeData.{field}", lambda bin_num: bins.upper_edge(feature, bin_num)
        )
        node = F.col("nodeData").withField(field, edges)
        with Scratch(spark, "forest") as scratch:
            path = scratch.new_path()
            self.write().save(path)
            nodes_df = scratch.save(
                spark.read.parquet(f"{path}/data").withColumn("nodeData", node)
            )
            nodes_df.write.parquet(f"{path}/data", mode="overwrite")
            return self.load_from(spark, path)

    def fraud_probability(self, spark: SparkSession) -> Column:
        """Score ``features`` with a vectorised UDF whose output exactly matches ``transform``."""
        if self._vote is None:
            traversal, leaf_probabilities = _as_heaps(self._nodes(spark))

            @F.arrow_udf("double")
            def predict_probability(features: pa.Array) -> pa.Array:
                matrix = features.flatten().to_numpy().reshape(len(features), -1)
                legitimate, fraud = traversal.total(matrix.T, leaf_probabilities).T
                return pa.array(fraud / (legitimate + fraud))

            self._vote = predict_probability
        return self._vote("features")

    def _nodes(self, spark: SparkSession) -> pa.Table:
        """Return all nodes, sorted by tree and node id.

        Reading them from Spark ML's saved files is far faster than fetching each from the JVM.
        """
        legitimate, fraud = (F.col("impurityStats")[label] for label in (0, 1))
        with Scratch(spark, "forest") as scratch:
            path = scratch.new_path()
            self.write().save(path)
            node_data_df = spark.read.parquet(f"{path}/data").select(
                "treeID", "nodeData.*"
            )
            nodes_df = node_data_df.select(
                "treeID",
                "id",
                "leftChild",
                "rightChild",
                "split.featureIndex",
                or_zero(F.get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
                or_zero(ratio(legitimate, legitimate + fraud)).alias("legitimate"),
                or_zero(ratio(fraud, legitimate + fraud)).alias("fraud"),
            )
            return nodes_df.toArrow().sort_by(
                [("treeID", "ascending"), ("id", "ascending")]
            )


def _as_heaps(nodes: pa.Table) -> tuple[tree_walk.TreeTraversal, np.ndarray]:
    """Convert nodes to heap layout; return the traversal and the leaf class probabilities."""
    _, ids, left, right, features, thresholds, *probs = (
        col.to_numpy() for col in nodes.columns
    )
    idx = np.arange(len(ids))
    children = np.stack(
        [np.where(child < 0, idx, idx - ids + child) for child in (left, right)], 1
    )
    # The roots also pad index 0 of the heaps, which is unused.
    levels = [np.flatnonzero(ids == 0)[:, None]] * 2
    while (left[levels[-1]] >= 0).any():
        levels.append(children[levels[-1]].reshape(len(levels[0]), -1))
    heaps = np.hstack(levels[:-1])
    traversal = tree_walk.TreeTraversal(
        features[heaps], thresholds[heaps], len(levels) - 2
    )
    return traversal, np.stack(probs, 1)[levels[-1]]


class _ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


def fit(df: DataFrame, settings: ModelSettings) -> Forest:
    """Train on labelled transactions with a ``features`` column, using balanced class weights.

    The forest draws its bootstrap samples by row position within each partition. Partitioning and
    sort order are derived from the data alone, so the model does not depend on the input layout or
    the number of cores, and a lost partition is recomputed with the same samples.

    If the data exceeds one partition, rows with the same label and bins are first aggregated into
    weighted examples (see ``binning``). No row is dropped; the rows of an example enter a tree's
    bootstrap sample together. Large sets of examples are processed in vectorised blocks rather
    than one at a time (see ``histogram_forest``).
    """
    if settings.legitimate_share < 1:
        is_sampled = (
            uniform_draw("legitimate", settings.seed, "txn_id")
            < settings.legitimate_share
        )
        df = df.where(transactions.is_fraud() | is_sampled)
    row_count, fraud_count = df.agg(
        F.count("*"), F.count_if(transactions.is_fraud())
    ).first()
    if not row_count:
        raise ValueError("there are no labelled rows to train the classifier on")
    class_counts = (row_count - fraud_count, fraud_count)
    weights = [
        round(max(class_counts) / max(count, 1) * _WEIGHT_QUANTISATION_SCALE)
        / _WEIGHT_QUANTISATION_SCALE
        for count in class_counts
    ]
    class_weight = F.get(F.lit(weights), "is_fraud")
    if row_count <= _ROWS_PER_PARTITION:
        sorted_df = sort_for_cache_locality(df.repartition(1, "txn_id"))
        forest = _grow(sorted_df, class_weight, 1, settings)
    else:
        bins = FeatureBins.fit(df, class_counts, settings.seed)
        forest = _fit_binned_forest(df, bins, class_weight, settings)
    return forest.setRawPredictionCol("").setPredictionCol("")


def _fit_binned_forest(
    df: DataFrame, bins: FeatureBins, class_weight: Column, settings: ModelSettings
) -> Forest:
    spark = df.sparkSession
    with Scratch(spark, "examples") as scratch:
        merged_df = scratch.save(bins.merge(df))
        count = scratch.count(merged_df)
        weight = class_weight * F.col("rows")
        if (
            count > _SMALL_DATASET_EXAMPLES
            and 0 < settings.classifier_depth <= tree_walk.MAX_DEPTH
        ):
            example_hash = F.xxhash64("bins", "is_fraud", "part").alias("ticket")
            examples_df = merged_df.select(
                "bins", "is_fraud", weight.alias("weight"), example_hash
            )
            nodes_df = histogram_forest.grow_forest(
                examples_df, count, len(bins.edges), settings
            )
            return Forest.of_nodes(nodes_df, bins, settings)
        num_partitions = math.ceil(count / _EXAMPLES_PER_PARTITION)
        sorted_df = merged_df.repartition(
            num_partitions, *merged_df.columns
        ).sortWithinPartitions(merged_df.columns)
        examples_df = sorted_df.withColumn(
            "features", F.col("bins").cast("array<double>")
        )
        # Allow one extra bin: Spark ML may reserve a bin for zero, and bin numbers start at 1.
        forest = _grow(examples_df, weight, num_partitions, settings, MAX_BINS + 1)
    return forest.unbinned(spark, bins)


def _grow(
    df: DataFrame,
    weight: Column,
    num_partitions: int,
    settings: ModelSettings,
    max_bins: int = MAX_BINS,
) -> Forest:
    """Train the forest on a DataFrame that already has ``num_partitions`` partitions.

    Spark ML grows all trees one level at a time and waits for the slowest task after each level.
    Trees are independent, so they are trained as several concurrent sub-forests: no core sits idle,
    and each task's node statistics fit in the CPU cache. Each sub-forest caches its own copy of the
    data, so concurrency is limited to what keeps the cores busy.
    """
    examples_df = df.select(
        array_to_vector("features").alias("vector"),
        F.col("is_fraud")
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA),
        weight.alias("weight"),
    )
    estimator = _ForestEstimator(
        featuresCol="vector",
        weightCol="weight",
        maxDepth=settings.classifier_depth,
        maxBins=max_bins,
        cacheNodeIds=True,
        checkpointInterval=2 * settings.classifier_depth,
    )

    def fit_subforest(index: int) -> Forest:
        num_trees = len(range(index, settings.classifier_trees, _NUM_SUBFORESTS))
        # Each partition adds its index to the seed, so sub-forest seeds must be far apart.
        return (
            estimator.copy()
            .setNumTrees(num_trees)
            .setSeed(settings.seed + (index << 32))
            .fit(examples_df)
        )

    spark = df.sparkSession
    indices = range(min(_NUM_SUBFORESTS, settings.classifier_trees))
    max_concurrency = (
        math.ceil(spark.sparkContext.defaultParallelism / num_partitions) + 1
    )
    try:
        examples_df.persist().count()
        subforests = run_concurrently(
            spark,
            *[partial(fit_subforest, i) for i in indices],
            at_once=max_concurrency,
        )
    finally:
        examples_df.unpersist()
    return Forest.of_groves(spark, subforests)


def with_probability(forest: Forest, df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to transactions that have a ``features`` column."""
    if forest.getMaxDepth() <= tree_walk.MAX_DEPTH:
        probability = forest.fraud_probability(df.sparkSession)
        return df.withColumn("fraud_probability", probability)
    sorted_df = sort_for_cache_locality(df)
    predictions_df = forest.transform(
        sorted_df.withColumn("vector", array_to_vector("features"))
    )
    return predictions_df.select(
        *df.columns, vector_to_array("probability")[1].alias("fraud_probability")
    )


def get_feature_importances(
    spark: SparkSession, forest: Forest, names: Sequence[str]
) -> DataFrame:
    """Return the features ranked by their share of the forest's decrease in Gini impurity."""
    importances = dict(
        zip(names, forest.featureImportances.toArray().tolist(), strict=True)
    )
    ranked_names = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_names, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, rank int"
    )


def sort_for_cache_locality(df: DataFrame) -> DataFrame:
    """Sort each partition so that adjacent rows tend to pass through the same tree nodes.

    Those nodes then stay in the CPU cache, which cuts runtime by about a third. The sort key packs
    a hash of the transaction type and balance flags, the amount's order of magnitude and the
    sender's balance.
    """
    category_hash = F.hash(
        "txn_type",
        transactions.sender_was_emptied(),
        transactions.receiver_was_empty(),
        F.signum(transactions.sender_balance_error()),
        F.signum(transactions.receiver_balance_error()),
    )
    magnitude = F.floor(F.log1p(F.abs("amount")))
    balance = F.floor(F.log1p(F.abs("old_balance_orig")) * 1000)
    sort_key = (
        F.shiftleft(category_hash.cast("long"), 32)
        + F.shiftleft(magnitude, 16)
        + balance
    )
    keyed_df = df.withColumn("_likeness", sort_key)
    return keyed_df.sortWithinPartitions("_likeness", "txn_id").drop("_likeness")
