"""Detect round trips: money sent to another account and returned within a short time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.clock import HOURS_PER_DAY
from riskloom.functions.transactions import has_valid_amount
from riskloom.operators.skew import prefilter_by_keys, salted_join
from riskloom.streaming import runtime
from riskloom.streaming.copies import deduplicate_stream
from riskloom.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger

ROUND_TRIP_SCHEMA = "first_txn_id bigint, second_txn_id bigint, name_orig string, name_dest string, hours_apart int"
_LEGS_SCHEMA = "txn_id bigint, step int, name_orig string, name_dest string, batch bigint, period bigint"


def start_round_trips(
    feed: DataFrame,
    path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    within_hours: int = HOURS_PER_DAY,
) -> StreamingQuery:
    """Append each pair of reciprocal transactions at most ``within_hours`` apart exactly once.

    A stream-stream join without a watermark would keep unbounded state for both sides and send
    a hot account pair to a single task. Instead, each micro-batch is appended to a Parquet table
    of legs and batch-joined against it. A pair is emitted in the batch of its last-arriving leg.
    The table is partitioned by period, so a late row scans three periods rather than every
    period since its event time.
    """
    spark = feed.sparkSession
    legs_path = f"{path}_legs"
    legs_df = (
        feed.where(has_valid_amount() & (F.col("name_orig") != F.col("name_dest")))
        .dropna(subset="step")
        .select("txn_id", "step", "name_orig", "name_dest")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_period_df = batch_df.withColumn(
            "period", F.floor(F.col("step") / within_hours)
        )
        rebalanced_df = with_period_df.hint("rebalance", "period")
        new_legs_df = runtime.write_batch(
            spark, rebalanced_df, legs_path, batch_id, partition_by="period"
        )
        [periods] = new_legs_df.agg(F.collect_set("period")).first()
        if not periods:
            return
        periods_to_scan = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        all_legs_df = spark.read.schema(_LEGS_SCHEMA).parquet(legs_path)
        pruned_legs_df = all_legs_df.where(F.col("period").isin(periods_to_scan))
        reversed_keys_df = new_legs_df.selectExpr(
            "name_dest AS name_orig", "name_orig AS name_dest"
        )
        reverse_legs_df = prefilter_by_keys(
            pruned_legs_df, reversed_keys_df, ["name_orig", "name_dest"]
        )
        candidates_df = reverse_legs_df.withColumn("is_old", F.col("batch") < batch_id)
        runtime.write_batch(
            spark,
            _find_round_trips(new_legs_df, candidates_df, within_hours),
            path,
            batch_id,
        )

    return runtime.start_foreach_batch_query(
        deduplicate_stream(legs_df, ["txn_id"]), path, process_batch, trigger
    )


def _find_round_trips(
    new_legs_df: DataFrame, candidates_df: DataFrame, within_hours: int
) -> DataFrame:
    """Join new legs to candidate legs in the opposite direction.

    Candidates include the current batch, but a pair of new legs is emitted only once. The period
    is part of the join key, so a leg only matches within its own and the two adjacent periods.
    """
    period = F.col("period")
    leg = F.struct("step", "txn_id", "name_orig", "name_dest")
    forward_df = new_legs_df.select(
        "name_orig",
        "name_dest",
        F.explode(F.sequence(period - 1, period + 1)).alias("period"),
        leg.alias("one"),
    )
    reverse_df = candidates_df.select(
        F.col("name_dest").alias("name_orig"),
        F.col("name_orig").alias("name_dest"),
        period,
        leg.alias("other"),
        "is_old",
    )
    first_leg = F.least("one", "other")
    second_leg = F.greatest("one", "other")
    return (
        salted_join(forward_df, reverse_df, ["name_orig", "name_dest", "period"], "one")
        .where(F.col("is_old") | (F.col("one") < F.col("other")))
        .select(
            first_leg.txn_id.alias("first_txn_id"),
            second_leg.txn_id.alias("second_txn_id"),
            first_leg.name_orig.alias("name_orig"),
            first_leg.name_dest.alias("name_dest"),
            (second_leg.step - first_leg.step).alias("hours_apart"),
        )
        .where(F.col("hours_apart") <= within_hours)
    )
