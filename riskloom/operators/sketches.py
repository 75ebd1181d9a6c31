"""Single-pass estimates from mergeable sketches, whose size does not grow with the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import clock, transactions
from riskloom.functions.aggregates import sums, txn_count
from riskloom.operators.spreading import coalesce_for_aggregation

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14
# Counters per reportable receiver; keeps the count error well below one unit (rows / resolution).
COUNTERS_PER_UNIT = 10


def amount_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the positive amounts, overall and per transaction type."""
    amounts = raw.where(F.col("amount") > 0).withColumn(
        "txn_type", transactions.standardised_type()
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        coalesce_for_aggregation(amounts)
        .rollup("txn_type")
        .agg(
            F.when(F.grouping("txn_type") == 1, "all").otherwise("type").alias("scope"),
            txn_count("amount_count"),
            F.percentile_approx("amount", quantiles, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
    )
    return (
        estimates.where((F.col("scope") == "all") | F.col("txn_type").isNotNull())
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "scope",
            "txn_type",
            "amount_count",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("scope", "txn_type", "percentile", "amount_count", "estimate")
    )


def active_accounts(raw: DataFrame) -> DataFrame:
    """Estimate distinct sender and receiver counts per day, per week and overall.

    Only the daily sketches are built from rows; weekly and overall counts are unions of them.
    """
    roles = {"senders": "name_orig", "receivers": "name_dest"}

    def build_sketch(account_col: str) -> Column:
        # HLL sketches skip empty strings, so add a prefix to count them like any other name.
        return F.hll_sketch_agg(F.concat(F.lit("@"), account_col), REGISTER_BITS)

    def estimate_distinct(role: str) -> Column:
        # The estimate of an unmerged sketch depends on row order. Merging the sketch with itself
        # makes the estimate depend only on the set of names.
        merged = F.hll_union_agg(role)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(role)

    daily_sketches = (
        coalesce_for_aggregation(raw)
        .where(transactions.has_valid_amount())
        .dropna(subset="step")
        .groupBy(clock.week().alias("week"), clock.day().alias("day"))
        .agg(
            txn_count(),
            *[
                build_sketch(account_col).alias(role)
                for role, account_col in roles.items()
            ],
        )
    )
    grain = F.when(F.grouping("day") == 0, "day").when(F.grouping("week") == 0, "week")
    periods = daily_sketches.rollup("week", "day").agg(
        grain.otherwise("total").alias("grain"),
        *sums("txn_count"),
        *map(estimate_distinct, roles),
    )
    return periods.select(
        "grain", F.coalesce("day", "week").alias("period"), "txn_count", *roles
    )


def heavy_receivers(raw: DataFrame, resolution: int = 1000) -> DataFrame:
    """Find the most frequent receivers (heavy hitters) without keeping a count per account.

    One unit is the row count divided by ``resolution``. Receivers with at least two units are
    always reported, those below one unit never are, and the count error is under half a unit.
    """
    valid_df = (
        coalesce_for_aggregation(raw)
        .where(transactions.has_valid_amount())
        .dropna(subset="name_dest")
    )
    top_receivers = F.expr(
        f"approx_top_k(name_dest, {resolution:d}, {resolution * COUNTERS_PER_UNIT:d})"
    )
    return (
        valid_df.agg(top_receivers.alias("frequent"), txn_count("total_rows"))
        .select(
            F.inline("frequent").alias("name_dest", "estimated_count"), "total_rows"
        )
        .where(F.col("estimated_count") * resolution >= F.col("total_rows") * 1.5)
    )
