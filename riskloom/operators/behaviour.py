"""Behavioural rules that compare a transaction with its sender's history.

The sender key is heavily skewed (one account may send a third of all rows), so these operators
avoid processing all of a sender's rows in one task. See ``skew`` for the ``like``, ``is_stored``
and ``is_even`` options.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.aggregates import total_amount, txn_count
from riskloom.functions.clock import HOURS_PER_WEEK
from riskloom.functions.numeric import MONEY_TOTAL_TYPE, flag, or_zero, ratio
from riskloom.operators import monitoring
from riskloom.operators.skew import SlicedWindow, salted_join
from riskloom.sources.records import union_by_name


def sender_totals(rows: DataFrame) -> DataFrame:
    """Aggregate the exact sum and count of amounts per sender, for deriving exact averages."""
    return rows.groupBy("name_orig").agg(
        total_amount("amount_total"), F.count("amount").alias("amount_count")
    )


def average_amount() -> Column:
    """Return the mean amount, derived from the ``sender_totals`` columns."""
    return ratio(F.col("amount_total"), F.col("amount_count")).alias("avg_amount")


def is_spike(factor: int = policy.SPIKE_FACTOR) -> Column:
    """Check whether the amount exceeds ``factor`` times the sender's mean, without dividing."""
    return F.col("amount") * F.col("amount_count") > F.col("amount_total") * factor


def sender_averages(clean: DataFrame) -> DataFrame:
    """Return the average amount per sender."""
    return monitoring.per_sender(clean).select(
        "name_orig", "amount_count", average_amount()
    )


def spikes_against(
    rows: DataFrame,
    totals: DataFrame,
    factor: int = policy.SPIKE_FACTOR,
    like: DataFrame | None = None,
    is_even: bool = False,
) -> DataFrame:
    """Return rows whose amount exceeds ``factor`` times their sender's average in ``totals``.

    Set ``is_even`` when the sender key is not skewed. The join then skips salting, so rows
    bucketed by sender need no shuffle.
    """
    non_null_df = rows.dropna(subset=["name_orig", "amount"])
    if is_even:
        joined_df = non_null_df.join(totals, "name_orig")
    else:
        joined_df = salted_join(non_null_df, totals, ["name_orig"], "txn_id", like=like)
    return joined_df.where(is_spike(factor)).select(*rows.columns, average_amount())


def amount_spikes(clean: DataFrame, factor: int = policy.SPIKE_FACTOR) -> DataFrame:
    """Return transactions above ``factor`` times their sender's average, which includes them."""
    return spikes_against(clean, monitoring.per_sender(clean), factor)


def dormant_senders(clean: DataFrame, fewer_than: int = 3) -> DataFrame:
    """Return senders whose transaction count is below ``fewer_than``."""
    senders_df = monitoring.per_sender(clean).select("name_orig", "txn_count")
    return senders_df.where(F.col("txn_count") < fewer_than)


def find_reactivations(
    clean: DataFrame, min_idle_hours: int = 2 * HOURS_PER_WEEK
) -> DataFrame:
    """Return the hours in which a sender resumed activity after at least ``min_idle_hours``.

    The window runs over one row per sender and hour, so the time range bounds its partition size.
    """
    by_sender_hour = clean.dropna(subset=["name_orig", "step"]).groupBy(
        "name_orig", "step"
    )
    previous_step = F.lag("step").over(Window.partitionBy("name_orig").orderBy("step"))
    return (
        by_sender_hour.agg(txn_count(), total_amount())
        .withColumn("previous_step", previous_step)
        .withColumn("idle_hours", F.col("step").cast("long") - F.col("previous_step"))
        .where(F.col("idle_hours") >= min_idle_hours)
        .select(
            "name_orig",
            "step",
            "previous_step",
            "idle_hours",
            "txn_count",
            "total_amount",
        )
    )


def _step_with_null_last() -> Column:
    return F.coalesce(F.col("step").cast("long"), F.lit(2**31))


def running_totals(
    clean: DataFrame, is_stored: bool = False, is_even: bool = False
) -> DataFrame:
    """Compute each sender's cumulative amount up to and including the transaction's hour."""
    txns_df = clean.select("txn_id", "name_orig", "step", "amount")
    order_by = [_step_with_null_last()]
    window = SlicedWindow(
        txns_df, ["name_orig"], order_by, "txn_id", is_stored, is_even
    )
    totals_df = window.running_sums(running_total="amount")
    return totals_df.select(
        "txn_id", "name_orig", "step", F.col("running_total").cast(MONEY_TOTAL_TYPE)
    )


def amount_ranks(
    clean: DataFrame, is_stored: bool = False, is_even: bool = False
) -> DataFrame:
    """Rank each sender's transactions by amount, descending with nulls first."""
    txns_df = clean.select("txn_id", "name_orig", "amount")
    window = SlicedWindow(
        txns_df, ["name_orig"], [-F.col("amount")], "txn_id", is_stored, is_even
    )
    return window.rank("rank")


def previous_amounts(
    clean: DataFrame, is_stored: bool = False, is_even: bool = False
) -> DataFrame:
    """Return each transaction with the amount of its sender's previous one as ``prev_amount``."""
    txns_df = clean.select("txn_id", "name_orig", "step", "amount")
    order_by = [_step_with_null_last(), F.col("txn_id")]
    window = SlicedWindow(
        txns_df, ["name_orig"], order_by, is_stored=is_stored, is_even=is_even
    )
    return window.lag("amount", "prev_amount")


def count_rule_hits_by_sender(clean: DataFrame) -> DataFrame:
    """Count hits per sender for each of six rules, omitting senders with no hits.

    The hits are unioned and counted in one aggregation to avoid a six-way join.
    """
    txns_df = clean.dropna(subset="name_orig")
    non_self_txns_df = txns_df.where(F.col("name_orig") != F.col("name_dest"))
    hits_by_rule = {
        "large_count": monitoring.large_transactions(txns_df),
        "structuring_days": monitoring.structuring_days(txns_df.dropna(subset="day")),
        "repeated_receivers": monitoring.repeated_pairs(
            txns_df.dropna(subset="name_dest")
        ),
        "circular_partners": monitoring.circular_pairs(non_self_txns_df),
        "spike_count": spikes_against(txns_df, sender_totals(txns_df)),
        "error_count": monitoring.find_sender_mismatches(txns_df),
    }
    all_hits_df = union_by_name(
        df.select("name_orig", F.lit(1).alias(rule))
        for rule, df in hits_by_rule.items()
    )
    counts_df = all_hits_df.groupBy("name_orig").agg(
        *[or_zero(F.sum(rule)).alias(rule) for rule in hits_by_rule]
    )
    return counts_df.withColumn(
        "rules_hit", reduce(add, (flag(F.col(rule) > 0) for rule in hits_by_rule))
    )
