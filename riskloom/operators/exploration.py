"""Summary statistics for the exploratory charts."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import clock
from riskloom.functions.aggregates import fraud_count, sums, txn_count
from riskloom.functions.numeric import or_zero, percent
from riskloom.functions.transactions import is_fraud, is_labelled


def category_counts(df: DataFrame) -> DataFrame:
    """Count transactions and fraud by class, by raw transaction type and by day in one pass."""
    dimensions = {
        "class": F.col("is_fraud"),
        "type": F.col("txn_type"),
        "day": clock.day(),
    }
    count_cols = ["txn_count", "fraud_count", "labelled"]
    counts = df.groupBy(*[value.alias(name) for name, value in dimensions.items()]).agg(
        txn_count(), fraud_count(), F.count_if(is_labelled()).alias("labelled")
    )
    stringified = counts.withColumns(
        {name: F.col(name).cast("string") for name in dimensions}
    )
    return (
        stringified.unpivot(count_cols, list(dimensions), "dimension", "category")
        .dropna(subset="category")
        .groupBy("dimension", "category")
        .agg(*sums(*count_cols))
        .withColumn("fraud_rate", percent(F.col("fraud_count"), F.col("labelled")))
        .drop("labelled")
    )


def amount_histogram(
    df: DataFrame, legitimate_bins: int = 60, fraud_bins: int = 30
) -> DataFrame:
    """Compute the density of ln(1 + amount) per class, in equal-width bins over its own range."""
    log_amounts = df.where(is_labelled() & (F.col("amount") > -1)).select(
        "is_fraud", F.log1p("amount").alias("x")
    )
    is_constant = F.min("x") == F.max("x")
    margin = F.when(is_constant, 0.5).otherwise(0.0)
    num_bins = F.when(is_fraud(), fraud_bins).otherwise(legitimate_bins)
    class_stats = log_amounts.groupBy("is_fraud").agg(
        (F.min("x") - margin).alias("start"),
        ((F.max("x") - F.min("x") + 2 * margin) / num_bins).alias("width"),
        is_constant.alias("is_constant"),
        txn_count("class_rows"),
    )

    start = F.col("start")
    width = F.col("width")
    bin_no = F.col("bin_no")
    position = F.when(F.col("is_constant"), num_bins / 2).otherwise(
        (F.col("x") - start) / width
    )
    bin_counts = (
        log_amounts.join(F.broadcast(class_stats), "is_fraud")
        .groupBy(
            *class_stats.columns,
            F.least(F.floor(position), num_bins - 1).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy(*class_stats.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    count = or_zero(F.try_element_at("counts", bin_no))
    return bin_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), num_bins - 1))
    ).select(
        "is_fraud",
        "bin_no",
        (start + bin_no * width).alias("bin_start"),
        (start + (bin_no + 1) * width).alias("bin_end"),
        count.alias("txn_count"),
        (count / (F.col("class_rows") * width)).alias("density"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Spark ML's correlation matrix does not support pairwise null deletion, and a hundred ``corr``
    aggregates in one query are too wide for code generation. Instead, tasks reduce large chunks of
    rows to centred moments using matrix products, and Spark merges the partial results (Chan,
    Golub and LeVeque, 1979).
    """
    values = df.select(*[F.col(name).cast("double") for name in columns])
    # An all-null row gives every pair a group even on empty input, without affecting the results.
    null_row = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(None) for _ in columns])
    pair_window = Window.partitionBy("a", "b")

    def mean_offset(mean_col: str) -> Column:
        total, count = (
            F.sum(value).over(pair_window)
            for value in (F.col(mean_col) * F.col("n"), "n")
        )
        return F.col(mean_col) - F.try_divide(total, count)

    def merge_moments(moment_col: str, left_offset: str, right_offset: str) -> Column:
        return F.sum(
            F.col(moment_col) + F.col(left_offset) * F.col(right_offset) * F.col("n")
        )

    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    denominator = F.sqrt(merge_moments("aa", "off_a", "off_a")) * F.sqrt(
        merge_moments("bb", "off_b", "off_b")
    )
    coefficient = F.try_divide(merge_moments("ab", "off_a", "off_b"), denominator)
    clipped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    correlation = F.when(
        has_variance, F.when(F.col("a") == F.col("b"), 1.0).otherwise(clipped)
    )
    names = F.lit(list(columns))
    return (
        _pairwise_moments(values.union(null_row))
        .withColumns({"off_a": mean_offset("mean_a"), "off_b": mean_offset("mean_b")})
        .groupBy("a", "b")
        .agg(correlation.alias("correlation"))
        .select(
            *[F.get(names, side).alias(f"feature_{side}") for side in "ab"],
            "correlation",
        )
    )


def _pairwise_moments(df: DataFrame, batches_per_chunk: int = 16) -> DataFrame:
    """Compute the count, means, min/max and centred moments per chunk and column pair (a, b)."""
    fields = [
        "n",
        "ab",
        "aa",
        "bb",
        "mean_a",
        "mean_b",
        "low_a",
        "low_b",
        "high_a",
        "high_b",
    ]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            data = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(chunk)]
            )
            is_valid = ~np.isnan(data)
            # Shift by the medians to avoid catastrophic cancellation in the sums of squares.
            medians = [
                [np.median(row[mask]) if mask.any() else 0]
                for row, mask in zip(data, is_valid)
            ]
            shifted = np.where(is_valid, data - medians, 0)
            weights = is_valid.astype(float)
            n = weights @ weights.T
            total = shifted @ weights.T
            mean = total / np.maximum(n, 1)
            low, high = (
                np.array(
                    [
                        ufunc.reduce(data, 1, initial=initial, where=mask)
                        for mask in is_valid
                    ]
                ).T
                for ufunc, initial in ((np.fmin, np.inf), (np.fmax, -np.inf))
            )
            stats_a = [shifted**2 @ weights.T - total * mean, mean + medians, low, high]
            matrices = [n, shifted @ shifted.T - total * mean.T]
            matrices += [side for matrix in stats_a for side in (matrix, matrix.T)]
            outputs = [*np.indices(n.shape, np.int32), *matrices]
            yield pa.record_batch(
                [matrix.ravel() for matrix in outputs], ["a", "b", *fields]
            )

    schema = ", ".join(["a int", "b int", *(f"{field} double" for field in fields)])
    return df.mapInArrow(compute_moments, schema)
