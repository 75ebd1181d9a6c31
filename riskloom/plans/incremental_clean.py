"""Incremental loading of daily feed batches into the clean table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import clock
from riskloom.operators import cleaning
from riskloom.operators.cleaning import DEDUP_KEY
from riskloom.operators.skew import prefilter_by_keys
from riskloom.sources import files, schemas
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.tables import append, filter_new_rows, read_or_empty
from riskloom.sources.workspace import Scratch


class IncrementalCleanTable:
    """An append-only table of clean transactions, partitioned by ``delivered_on``.

    Merges are idempotent because they only append rows whose deduplication key is not in the
    table yet. Replayed or resent rows are skipped, and an interrupted merge can be completed by
    rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schema = _clean_delivery(
            create_local_dataframe(spark, [], schemas.TXN_LOG), None
        ).schema

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return read_or_empty(self._spark, self._path, self._schema)

    def load_history(self, raw_df: DataFrame) -> None:
        """Backfill the table from the raw log, unless a previous backfill has completed."""
        history_path = f"{self._path}/load=history"
        if not files.is_complete(self._spark, history_path):
            writer = _sort_by_day(_clean_delivery(raw_df, None)).write.options(
                **files.SUCCESS_MARKER_OPTIONS
            )
            writer.parquet(history_path, mode="overwrite", partitionBy="delivered_on")

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Merge the feed as one batch per UTC date of ``sent_at``, oldest first.

        The feed is read once and staged by date, so each merge scans only its own partition.
        """
        sent_at = F.col("sent_at")
        with Scratch(self._spark, "deliveries") as scratch:
            staged_df = _partition_by_date(feed_df, scratch.new_path())
            batch_days_df = staged_df.groupBy(clock.utc_date(sent_at)).agg(
                F.collect_set(clock.truncated_day())
            )
            for delivered_on, days in sorted(batch_days_df.collect()):
                batch_df = staged_df.where(clock.is_on_utc_date(sent_at, delivered_on))
                self.merge(batch_df, delivered_on, days)

    def merge(
        self, batch_df: DataFrame, delivered_on: date, days: list[int] | None = None
    ) -> None:
        """Append new transactions, keeping the lowest ``txn_id`` among duplicates in the batch.

        Duplicates share the same ``day``, so the table is read only for the days in the batch.
        Pass the complete list as ``days`` to avoid an extra scan of the batch.
        """
        if days is None:
            [days] = batch_df.agg(F.collect_set(clock.truncated_day())).first()
        same_days_df = self.read().where(
            F.col("day").isin(days) | F.col("day").isNull()
        )
        existing_df = prefilter_by_keys(same_days_df, batch_df, DEDUP_KEY)
        new_df = filter_new_rows(
            _clean_delivery(batch_df, delivered_on), existing_df, DEDUP_KEY
        )
        append(_sort_by_day(new_df), self._path, partition_by="delivered_on")


def _partition_by_date(feed_df: DataFrame, path: str) -> DataFrame:
    """Stage the feed partitioned by UTC date and read it back.

    ``sent_at`` is truncated to UTC midnight, and rows where it is null are dropped.
    """
    dated_df = feed_df.dropna(subset="sent_at").select(
        *schemas.TXN_LOG.names, clock.utc_midnight(F.col("sent_at")).alias("sent_at")
    )
    # Partition names in local time would be ambiguous when daylight saving time ends.
    dated_df.write.option("timeZone", "UTC").parquet(path, partitionBy="sent_at")
    return (
        feed_df.sparkSession.read.schema(dated_df.schema)
        .option("timeZone", "UTC")
        .parquet(path)
    )


def _sort_by_day(df: DataFrame) -> DataFrame:
    """Sort each output file by day so that Parquet min/max statistics enable data skipping."""
    return df.sortWithinPartitions("delivered_on", "day")


def _clean_delivery(df: DataFrame, delivered_on: date | None) -> DataFrame:
    clean_df = cleaning.clean(df.select(*schemas.TXN_LOG.names))
    return clean_df.withColumn("delivered_on", F.lit(delivered_on).cast("date"))
