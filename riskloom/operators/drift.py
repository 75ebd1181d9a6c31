"""Feature drift between a model's training data and its current input data."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import sums
from riskloom.functions.numeric import ratio
from riskloom.operators.features import money_features
from riskloom.operators.quantiles import compute_order_statistics
from riskloom.sources.records import create_local_dataframe, union_by_name

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 0.0001


def population_stability(
    baseline_df: DataFrame, current_df: DataFrame, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per money feature; null if an input is empty.

    Bin edges are the baseline's exact quantiles, and nulls go in a separate bin.
    """
    features = money_features()
    feature_names = list(features)

    def get_edge_ranks(count: int) -> list[int]:
        return [math.ceil(Fraction(count * k, bins)) - 1 for k in range(1, bins)]

    quantiles = compute_order_statistics(
        baseline_df, list(features.values()), get_edge_ranks
    )
    bin_indices = F.array(
        *[
            _bin_index(F.col(name), edges)
            for name, (_, edges) in zip(feature_names, quantiles)
        ]
    )

    def count_by_bin(df: DataFrame, count_col: str) -> DataFrame:
        features_df = df.select(
            *[value.alias(name) for name, value in features.items()]
        )
        binned_df = features_df.select(
            F.posexplode(bin_indices).alias("position", "bin")
        )
        return binned_df.groupBy("position", "bin").agg(F.count("*").alias(count_col))

    all_features_df = create_local_dataframe(
        baseline_df.sparkSession,
        [(i,) for i in range(len(feature_names))],
        "position int",
    )
    counts_df = (
        union_by_name(
            [
                count_by_bin(baseline_df, "baseline_rows"),
                count_by_bin(current_df, "new_rows"),
                all_features_df,
            ]
        )
        .fillna(0, ["baseline_rows", "new_rows"])
        .groupBy("position", "bin")
        .agg(*sums("baseline_rows", "new_rows"))
    )

    def bin_share(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy("position"))
        return F.when(
            total > 0, F.greatest(ratio(F.col(count_col), total), F.lit(MIN_SHARE))
        )

    expected = bin_share("baseline_rows")
    actual = bin_share("new_rows")
    return (
        counts_df.withColumn("psi", (actual - expected) * F.ln(actual / expected))
        .groupBy("position")
        .agg(*sums("baseline_rows", "new_rows", "psi"))
        .select(
            F.get(F.lit(feature_names), "position").alias("feature"),
            "baseline_rows",
            "new_rows",
            "psi",
        )
    )


def _bin_index(value: Column, edges: list) -> Column:
    bin_expr = F.when(value.isNull(), -1)
    for index, edge in enumerate(edges):
        bin_expr = bin_expr.when(value <= F.lit(edge), index)
    return bin_expr.otherwise(len(edges))
