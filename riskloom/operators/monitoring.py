"""Anti-money-laundering rules and volume reports over the clean table.

These are filters, top-k queries and aggregates that Spark pre-aggregates before the shuffle, so a
skewed account adds only one row per task. Rules based on account history are in ``behaviour``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.aggregates import (
    fraud_count,
    mean_amount,
    sums,
    total_amount,
    txn_count,
)
from riskloom.functions.numeric import flag, percent
from riskloom.functions.transactions import (
    is_fraud,
    is_high_risk_type,
    is_mismatch,
    standardised_type,
)
from riskloom.operators.ranking import top_k

# Inclusive lower bounds of the 'Medium' and 'High' amount ranges.
MEDIUM_RANGE_START = 10_000
HIGH_RANGE_START = 100_000


def per_sender(clean: DataFrame) -> DataFrame:
    """Aggregate the totals shared by the sender rules. Spark prunes any unused aggregates."""
    amount_score = F.col("high_amount_flag") + flag(
        F.col("amount") > policy.ELEVATED_AMOUNT
    )
    return clean.groupBy("name_orig").agg(
        txn_count(),
        fraud_count(),
        total_amount("amount_total"),
        F.count("amount").alias("amount_count"),
        F.sum(amount_score).alias("basic_score"),
        F.sum(F.col("high_amount_flag") + F.col("suspicious_type_flag")).alias(
            "advanced_score"
        ),
    )


def per_pair(clean: DataFrame) -> DataFrame:
    """Aggregate the totals shared by the sender-receiver pair rules."""
    return clean.groupBy("name_orig", "name_dest").agg(
        txn_count("transfer_count"), total_amount()
    )


def per_hour(clean: DataFrame) -> DataFrame:
    """Aggregate the hourly totals shared by the time-series reports."""
    return clean.groupBy("step", "day").agg(txn_count(), fraud_count())


def aggregate_by_segment(clean: DataFrame) -> DataFrame:
    """Aggregate the totals shared by the channel, amount range and label reports.

    Each of those reports accepts the result in place of the clean table.
    """
    channel_cols = ("txn_type", "suspicious_type_flag")
    label_cols = ("is_fraud", "is_flagged_fraud")
    return _aggregate_volumes(clean, *channel_cols, "amount_range", *label_cols)


def _aggregate_volumes(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals by ``keys`` from either clean rows or ``aggregate_by_segment`` output."""
    if "txn_count" in df.columns:
        return df.groupBy(*keys).agg(
            *sums("txn_count", "fraud_count", "amount_total", "amount_count"),
            F.max("max_amount").alias("max_amount"),
        )
    amount = F.col("amount")
    bucket = F.when(amount < MEDIUM_RANGE_START, "Low").when(
        amount < HIGH_RANGE_START, "Medium"
    )
    bucketed = df.withColumn("amount_range", bucket.otherwise("High"))
    return bucketed.groupBy(*keys).agg(
        txn_count(),
        fraud_count(),
        total_amount("amount_total"),
        F.count(amount).alias("amount_count"),
        F.max(amount).alias("max_amount"),
    )


def large_transactions(
    clean: DataFrame, limit: float = policy.REPORTING_LIMIT
) -> DataFrame:
    """Return transactions above the reporting limit."""
    return clean.where(F.col("amount") > limit)


def find_large_high_risk_transactions(
    clean: DataFrame, limit: float = policy.REPORTING_LIMIT
) -> DataFrame:
    """Return transfers and cash-outs above the reporting limit."""
    return large_transactions(clean, limit).where(is_high_risk_type())


def top_amounts(
    clean: DataFrame, k: int = 10, segments: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` largest transactions by amount.

    ``segments`` is the table's ``aggregate_by_segment`` output. Its ``k`` highest maxima come from
    ``k`` distinct rows, so the scan can filter out all smaller amounts.
    """
    if segments is not None:
        maxima = (
            segments.select("max_amount").dropna().orderBy(F.desc("max_amount")).take(k)
        )
        if maxima and len(maxima) == k:
            clean = clean.where(F.col("amount") >= maxima[-1].max_amount)
    return top_k(clean.dropna(subset="amount"), k, F.desc("amount"), F.asc("txn_id"))


def count_high_risk_types(clean: DataFrame) -> DataFrame:
    """Count transactions for each high-risk transaction type."""
    return clean.where(is_high_risk_type()).groupBy("txn_type").agg(txn_count())


def structuring_days(
    clean: DataFrame,
    more_than: int = policy.STRUCTURING_COUNT_THRESHOLD,
    limit: float = policy.REPORTING_LIMIT,
) -> DataFrame:
    """Return sender-days with over ``more_than`` transactions that total more than ``limit``."""
    daily_totals = clean.groupBy("name_orig", "day").agg(txn_count(), total_amount())
    return daily_totals.where(
        (F.col("txn_count") > more_than) & (F.col("total_amount") > limit)
    )


def repeated_pairs(
    clean: DataFrame, more_than: int = policy.REPEATED_PAIR_THRESHOLD
) -> DataFrame:
    """Return sender-receiver pairs whose transaction count exceeds ``more_than``."""
    return (
        per_pair(clean).where(F.col("transfer_count") > more_than).drop("total_amount")
    )


def circular_pairs(clean: DataFrame) -> DataFrame:
    """Return ordered account pairs with transactions in both directions.

    Grouping both directions by the unordered pair avoids a self-join, whose row count would be
    the product of the two counts; that product is reported as ``match_count`` instead.
    """
    sender = F.col("name_orig")
    receiver = F.col("name_dest")
    pairs = (
        clean.dropna(subset=["name_orig", "name_dest"])
        .groupBy(
            F.least(sender, receiver).alias("low"),
            F.greatest(sender, receiver).alias("high"),
        )
        .agg(
            F.count_if(sender <= receiver).alias("up"),
            F.count_if(sender >= receiver).alias("down"),
        )
        .where((F.col("up") > 0) & (F.col("down") > 0))
    )

    def directed_pair(*columns: str) -> Column:
        names = ("name_orig", "name_dest", "forward_count", "reverse_count")
        return F.struct(
            *[F.col(column).alias(name) for column, name in zip(columns, names)]
        )

    forward = directed_pair("low", "high", "up", "down")
    reverse = directed_pair("high", "low", "down", "up")
    directions = F.when(F.col("low") == F.col("high"), F.array(forward)).otherwise(
        F.array(forward, reverse)
    )
    return pairs.select(
        F.inline(directions), (F.col("up") * F.col("down")).alias("match_count")
    )


def top_money_flows(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sender-receiver pairs by total amount."""
    flows = per_pair(clean).dropna(subset="total_amount")
    return _top_k_groups(flows, ["name_orig", "name_dest"], "total_amount", k)


def busiest_senders(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` senders by transaction count."""
    return _top_k_groups(per_sender(clean), ["name_orig"], "txn_count", k)


def top_receivers(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` receivers by transaction count."""
    receivers = clean.groupBy("name_dest").agg(txn_count("received_count"))
    return _top_k_groups(receivers, ["name_dest"], "received_count", k)


def top_fraud_senders(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` senders by fraud count."""
    return _top_k_groups(per_sender(clean), ["name_orig"], "fraud_count", k)


def peak_fraud_hours(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hours by fraud count."""
    return _top_k_groups(per_hour(clean), ["step"], "fraud_count", k)


def _top_k_groups(
    groups: DataFrame, keys: list[str], measure: str, k: int
) -> DataFrame:
    """Return the top ``k`` groups by ``measure``, breaking ties by ascending key, nulls last."""
    return top_k(
        groups.select(*keys, measure), k, F.desc(measure), *map(F.asc_nulls_last, keys)
    )


def find_sender_mismatches(
    clean: DataFrame, tolerance: float = policy.BALANCE_TOLERANCE
) -> DataFrame:
    """Return transactions whose sender balances do not reconcile with the amount."""
    return clean.where(is_mismatch(F.col("balance_error"), tolerance))


def find_receiver_mismatches(
    clean: DataFrame, tolerance: float = policy.BALANCE_TOLERANCE
) -> DataFrame:
    """Return transactions whose receiver balances do not reconcile with the amount."""
    return clean.where(is_mismatch(F.col("dest_balance_error"), tolerance))


def balance_exceptions(
    clean: DataFrame, tolerance: float = policy.BALANCE_TOLERANCE
) -> DataFrame:
    """Return one row per transaction and side whose balances do not reconcile with the amount."""

    def side_struct(side: str, account_col: str, error_col: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(account_col).alias("account"),
            F.col(error_col).alias("error_amount"),
        )

    sides = F.array(
        side_struct("sender", "name_orig", "balance_error"),
        side_struct("receiver", "name_dest", "dest_balance_error"),
    )
    return (
        clean.select("*", F.inline(sides))
        .where(is_mismatch(F.col("error_amount"), tolerance))
        .select(
            "txn_id", "side", "account", "step", "txn_type", "amount", "error_amount"
        )
    )


def sender_error_counts(
    clean: DataFrame, tolerance: float = policy.BALANCE_TOLERANCE
) -> DataFrame:
    """Count balance mismatches per sender, omitting senders with none."""
    return (
        find_sender_mismatches(clean, tolerance)
        .groupBy("name_orig")
        .agg(txn_count("error_count"))
    )


def sender_risk_scores(clean: DataFrame) -> DataFrame:
    """Return rule-based risk scores per sender: basic (amount) and advanced (amount and channel)."""
    return per_sender(clean).select("name_orig", "basic_score", "advanced_score")


def fraud_by_type(clean: DataFrame) -> DataFrame:
    """Compute volume, fraud count, fraud rate and average amount per transaction type."""
    keys = ("txn_type", "suspicious_type_flag")
    fraud_rate = percent(F.col("fraud_count"), F.col("txn_count")).alias("fraud_rate")
    return _aggregate_volumes(clean, *keys).select(
        *keys, "txn_count", "fraud_count", fraud_rate, mean_amount(from_totals=True)
    )


def rank_channels(df: DataFrame) -> DataFrame:
    """Rank channels by descending fraud rate. The global window sorts only one row per channel."""
    fraud_rate = F.round(percent(F.count_if(is_fraud()), F.count("*")), 4).alias(
        "fraud_rate_pct"
    )
    channels = df.groupBy(standardised_type().alias("txn_type")).agg(
        txn_count(), fraud_count(), fraud_rate, mean_amount()
    )
    rank_window = Window.orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_last("txn_type"))
    return channels.select(
        F.row_number().over(rank_window).cast("long").alias("rank"), "*"
    )


def fraud_by_amount_range(clean: DataFrame) -> DataFrame:
    """Count transactions and frauds in three amount ranges. Null amounts are treated as high."""
    return _aggregate_volumes(clean, "amount_range").select(
        "amount_range", "txn_count", "fraud_count"
    )


def hourly_volume(clean: DataFrame) -> DataFrame:
    """Rank hours by transaction count. The global window sorts one row per hour (8,760 a year)."""
    rank_window = Window.orderBy(F.desc("txn_count"), F.asc_nulls_last("step"))
    hourly_counts = per_hour(clean).select("step", "txn_count")
    return hourly_counts.withColumn(
        "rank", F.row_number().over(rank_window).cast("long")
    )


def daily_activity(clean: DataFrame) -> DataFrame:
    """Count transactions and frauds per day."""
    return per_hour(clean).groupBy("day").agg(*sums("txn_count", "fraud_count"))


def compute_fraud_trend(clean: DataFrame) -> DataFrame:
    """Aggregate fraud by day and type, by each alone and overall, cubed from the finest grain."""
    grain = F.get(
        F.lit(["day_type", "day", "type", "total"]), F.grouping_id().cast("int")
    )
    counts = clean.groupBy("day", "txn_type").agg(txn_count(), fraud_count())
    cubed = counts.cube("day", "txn_type").agg(
        grain.alias("grain"), *sums("txn_count", "fraud_count")
    )
    fraud_rate = percent(F.col("fraud_count"), F.col("txn_count")).alias("fraud_rate")
    return cubed.select(
        "grain", "day", "txn_type", "txn_count", "fraud_count", fraud_rate
    )


def flag_versus_fraud(clean: DataFrame) -> DataFrame:
    """Cross-tabulate the bank's legacy rule flag against the fraud label."""
    label_cols = ("is_fraud", "is_flagged_fraud")
    return _aggregate_volumes(clean, *label_cols).select(*label_cols, "txn_count")


def missed_fraud(clean: DataFrame) -> DataFrame:
    """Return fraudulent transactions that the bank's legacy rule did not flag."""
    return clean.where(is_fraud() & (F.col("is_flagged_fraud") == 0))
