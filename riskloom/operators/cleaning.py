"""Cleaning and deduplication of the raw transaction log.

Monitoring uses ``clean``, which standardises the type, drops invalid amounts and deduplicates on
hour, accounts and amount. Modelling uses ``drop_exact_duplicates``, which removes only exact
duplicates, so that the models see the data as it really arrives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import clock, transactions
from riskloom.functions.aggregates import txn_count
from riskloom.functions.numeric import flag
from riskloom.operators.skew import salted_join
from riskloom.operators.spreading import coalesce_for_aggregation
from riskloom.sources.schemas import TRANSACTION_COLUMNS

# Natural key of a transaction. Amount comes first because it resolves most sort comparisons.
DEDUP_KEY = ("amount", "step", "name_orig", "name_dest")


def standardise(raw_df: DataFrame) -> DataFrame:
    """Drop zero and negative amounts, and standardise ``txn_type``."""
    valid_df = raw_df.where(transactions.has_valid_amount())
    return valid_df.withColumn("txn_type", transactions.standardised_type())


def with_rule_columns(df: DataFrame) -> DataFrame:
    """Add the balance error, risk flag and day columns used by the monitoring rules."""
    return df.withColumns(
        {
            "balance_error": transactions.sender_balance_error(),
            "dest_balance_error": transactions.receiver_balance_error(),
            "high_amount_flag": flag(F.col("amount") > policy.REPORTING_LIMIT),
            "suspicious_type_flag": flag(transactions.is_high_risk_type()),
            "day": clock.truncated_day(),
        }
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """Keep the row with the lowest ``txn_id`` for each key.

    Spark also applies a ``row_number() = 1`` filter before the shuffle, so each task shuffles at
    most one row per key, regardless of the number of duplicates.
    """
    numbered_df = df.withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*keys).orderBy("txn_id"))
    )
    return numbered_df.where(F.col("_copy") == 1).drop("_copy")


def clean(raw_df: DataFrame) -> DataFrame:
    """Build the clean table, retaining incomplete and inconsistent rows. This is idempotent."""
    return with_rule_columns(deduplicate_by_key(standardise(raw_df)))


def clean_largest(raw_df: DataFrame, k: int, probe_rows: int = 1000) -> DataFrame:
    """Return a subset of the clean table guaranteed to contain its top ``k`` amounts.

    If the top ``probe_rows`` raw rows contain at least ``k`` distinct transactions, smaller
    amounts are filtered out before cleaning. Otherwise, fall back to cleaning the whole log.
    """
    positive_df = coalesce_for_aggregation(raw_df.where(F.col("amount") > 0))
    top_df = positive_df.orderBy(F.desc("amount")).limit(probe_rows)
    distinct_keys_df = top_df.select(*DEDUP_KEY).distinct()
    distinct_count, min_amount = distinct_keys_df.agg(
        txn_count(), F.min("amount")
    ).first()
    return clean(
        raw_df.where(F.col("amount") >= min_amount) if distinct_count >= k else raw_df
    )


def deduplicate_with_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate on all eleven columns, keeping the lowest ``txn_id`` and counting ``copies``."""
    deduplicated_df = raw_df.groupBy(*TRANSACTION_COLUMNS).agg(
        F.min("txn_id").alias("txn_id"), txn_count("copies")
    )
    return deduplicated_df.select("txn_id", *TRANSACTION_COLUMNS, "copies")


def drop_exact_duplicates(raw_df: DataFrame) -> DataFrame:
    """Drop exact duplicates without applying any other cleaning."""
    return deduplicate_with_counts(raw_df).drop("copies")


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return the keys that ``clean`` deduplicates, with their row count and lowest ``txn_id``."""
    valid_df = raw_df.where(transactions.has_valid_amount())
    key_counts_df = valid_df.groupBy(*DEDUP_KEY).agg(
        txn_count("dup_count"), F.min("txn_id").alias("first_txn_id")
    )
    return key_counts_df.where(F.col("dup_count") > 1)


def mark_duplicates(raw_df: DataFrame) -> DataFrame:
    """Annotate each valid row with its key's row count and whether ``clean`` keeps it.

    Only the few duplicate keys are joined back; unmatched rows are unique and get a count of 1.
    """
    columns = ["txn_id", "step", "name_orig", "name_dest", "amount"]
    valid_df = raw_df.where(transactions.has_valid_amount()).select(*columns)
    joined_df = salted_join(
        valid_df,
        find_duplicate_keys(raw_df),
        DEDUP_KEY,
        "txn_id",
        keep_unmatched=True,
        like=raw_df,
    )
    return joined_df.select(
        *columns,
        F.coalesce("dup_count", F.lit(1)).alias("dup_count"),
        flag(F.col("txn_id") == F.coalesce("first_txn_id", "txn_id")).alias("kept"),
    )
