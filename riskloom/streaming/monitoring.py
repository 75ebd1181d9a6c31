"""Streaming jobs that clean and monitor the transaction feed.

Each ``start_*`` function takes the feed as a streaming DataFrame and returns the running query.
When restarted with the same path, the query resumes from its checkpoint.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import clock
from riskloom.functions.aggregates import fraud_count, total_amount, txn_count
from riskloom.functions.numeric import MONEY_TOTAL_TYPE
from riskloom.functions.transactions import has_valid_amount
from riskloom.operators import behaviour, cleaning, monitoring
from riskloom.operators.cleaning import DEDUP_KEY
from riskloom.operators.skew import prefilter_by_keys
from riskloom.sources import files
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import filter_new_rows, read_or_empty
from riskloom.sources.workspace import Scratch
from riskloom.streaming import runtime
from riskloom.streaming.copies import deduplicate_stream
from riskloom.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger

# Start time of step 0 in the feed.
FEED_EPOCH = datetime(2026, 3, 2, tzinfo=UTC)

SPIKE_SCHEMA = (
    "txn_id bigint, name_orig string, step int, amount decimal(15,2), avg_amount double"
)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Conform the feed to the clean table's schema and deduplicate, keeping the first arrival."""
    return cleaning.with_rule_columns(
        deduplicate_stream(cleaning.standardise(feed), DEDUP_KEY)
    )


def start_cleaning(
    feed: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append each transaction to a clean table exactly once, however late its duplicates arrive."""
    return runtime.start_append_query(clean_feed(feed), path, trigger)


def get_structuring_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``start_structuring_alerts``."""
    schema = (
        f"name_orig string, day int, txn_count bigint, total_amount {MONEY_TOTAL_TYPE}"
    )
    return KeyedTable(spark, path, schema, ["name_orig", "day"])


def start_structuring_alerts(
    feed: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert an alert with running totals for each sender and day that meets the structuring rule.

    Counts and sums increase monotonically, so alerts never need to be retracted.
    """
    valid_df = feed.where(has_valid_amount()).dropna(subset=["step", "name_orig"])
    deduped_df = deduplicate_stream(valid_df.select(*DEDUP_KEY), DEDUP_KEY)
    alerts_df = monitoring.structuring_days(
        deduped_df.withColumn("day", clock.truncated_day())
    )
    return runtime.start_upsert_query(
        alerts_df, get_structuring_table(feed.sparkSession, path), trigger
    )


def get_hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``start_hourly_volume``."""
    schema = (
        "step int, txn_count bigint, fraud_count bigint, "
        f"total_amount {MONEY_TOTAL_TYPE}, late_count bigint"
    )
    return KeyedTable(spark, path, schema, ["step"])


def start_hourly_volume(
    feed: DataFrame,
    path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    epoch: datetime = FEED_EPOCH,
) -> StreamingQuery:
    """Upsert the hourly transaction count, fraud count, total amount and late row count.

    A row is late if it was sent after its hour ended.
    """
    is_late = F.col("sent_at") >= clock.add_hours(
        F.lit(epoch), F.col("step").cast("long") + 1
    )
    valid_df = feed.where(has_valid_amount()).dropna(subset="step")
    messages_df = valid_df.select("txn_id", "sent_at", "step", "amount", "is_fraud")
    hourly_df = (
        deduplicate_stream(messages_df, ["txn_id"])
        .groupBy("step")
        .agg(
            txn_count(),
            fraud_count(),
            total_amount(),
            F.count_if(is_late).alias("late_count"),
        )
    )
    return runtime.start_upsert_query(
        hourly_df, get_hourly_table(feed.sparkSession, path), trigger
    )


def start_spike_alerts(
    feed: DataFrame,
    history_df: DataFrame,
    path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append transactions that are far above their sender's average in the raw ``history_df``.

    Sender totals are persisted on the first start, so all batches and restarts share a baseline.
    Each micro-batch filters the totals to its own senders, and previous alerts to its own
    transaction IDs, at scan time. This deduplicates alerts without any streaming state.
    """
    spark = feed.sparkSession
    totals_path = f"{path}_sender_totals"
    totals_df = behaviour.sender_totals(cleaning.clean(history_df))
    if not files.is_complete(spark, totals_path):
        totals_df.write.mode("overwrite").options(
            **files.SUCCESS_MARKER_OPTIONS
        ).parquet(totals_path)
    stored_totals_df = spark.read.schema(totals_df.schema).parquet(totals_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sender_totals_df = prefilter_by_keys(stored_totals_df, batch_df, ["name_orig"])
        alerts_df = read_or_empty(spark, path, "txn_id bigint, batch bigint")
        with Scratch(spark, "spikes") as scratch:
            spikes_df = scratch.save(
                behaviour.spikes_against(
                    batch_df.distinct(), sender_totals_df, like=batch_df
                )
            )
            prior_alerts_df = prefilter_by_keys(
                alerts_df.where(F.col("batch") < batch_id), spikes_df, ["txn_id"]
            )
            runtime.write_batch(
                spark,
                filter_new_rows(spikes_df, prior_alerts_df, ["txn_id"]),
                path,
                batch_id,
            )

    messages_df = feed.select("txn_id", "name_orig", "step", "amount")
    return runtime.start_foreach_batch_query(messages_df, path, process_batch, trigger)
