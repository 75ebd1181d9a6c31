"""Data quality checks that report on the raw transaction log without modifying or dropping rows."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import transactions
from riskloom.functions.aggregates import fraud_count, txn_count
from riskloom.functions.numeric import or_zero, rounded_ratio
from riskloom.operators.cleaning import DEDUP_KEY, deduplicate_with_counts
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.schemas import BALANCE_COLUMNS, TRANSACTION_COLUMNS


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def _build_failure_conditions() -> dict[str, Column]:
    """Map each check to its failure condition. Rows with an invalid amount skip other checks."""
    has_valid_amount = transactions.has_valid_amount()
    is_high_risk = transactions.is_high_risk_type()
    other_checks = {
        "missing_value": _any_null(["step", "txn_type", "amount"]),
        "unknown_type": ~F.col("txn_type").isin(*policy.TRANSACTION_TYPES),
        "negative_balance": F.least(*BALANCE_COLUMNS) < 0,
        "sender_balance": is_high_risk & (transactions.sender_balance_error() != 0),
        "receiver_balance": is_high_risk & (transactions.receiver_balance_error() != 0),
    }
    return {
        "invalid_amount": ~has_valid_amount,
        **{
            name: has_valid_amount & condition
            for name, condition in other_checks.items()
        },
    }


def find_failing_rows(raw: DataFrame, check_names: Iterable[str]) -> DataFrame:
    """Return each row once per check in ``check_names`` it fails, with one scan and no shuffle."""
    conditions = _build_failure_conditions()
    failed_checks = F.array(*[F.when(conditions[name], name) for name in check_names])
    standardised = raw.withColumn("txn_type", transactions.standardised_type())
    return standardised.withColumn("check_name", F.explode(failed_checks)).dropna(
        subset="check_name"
    )


def find_violations(raw: DataFrame) -> DataFrame:
    """Run all checks and return the ``txn_id`` and ``check_name`` of each failure."""
    return find_failing_rows(raw, _build_failure_conditions()).select(
        "txn_id", "check_name"
    )


def failures_per_check(violations: DataFrame) -> DataFrame:
    """Count the violations per check, reporting 0 for checks with no failures."""
    checks = create_local_dataframe(
        violations.sparkSession,
        [(name,) for name in _build_failure_conditions()],
        "check_name string",
    )
    counts = violations.groupBy("check_name").agg(txn_count("failures"))
    return checks.join(counts, "check_name", "left").fillna(0)


def compute_load_counters(raw: DataFrame) -> DataFrame:
    """Return one row reconciling the raw row count with the output of each cleaning method."""
    counts_per_key = (
        deduplicate_with_counts(raw)
        .groupBy(*DEDUP_KEY)
        .agg(
            F.sum("copies").alias("raw"),
            txn_count("distinct"),
            fraud_count("frauds"),
            F.count_if(transactions.is_labelled()).alias("labelled"),
            F.count_if(_any_null(TRANSACTION_COLUMNS)).alias("incomplete"),
        )
    )
    has_valid_amount = transactions.has_valid_amount()
    raw_rows, distinct_rows, fraud_rows = (
        or_zero(F.sum(name)) for name in ("raw", "distinct", "frauds")
    )
    valid_rows = or_zero(F.sum(F.when(has_valid_amount, F.col("raw"))))
    return counts_per_key.agg(
        raw_rows.alias("raw_rows"),
        distinct_rows.alias("clean_rows"),
        (raw_rows - distinct_rows).alias("dup_removed"),
        fraud_rows.alias("fraud_count"),
        rounded_ratio(fraud_rows * 100, F.sum("labelled")).alias("fraud_rate"),
        or_zero(F.sum("incomplete")).alias("incomplete_rows"),
        (raw_rows - valid_rows).alias("invalid_amount_rows"),
        F.count_if(has_valid_amount).alias("sql_clean_rows"),
        (valid_rows - F.count_if(has_valid_amount)).alias("key_dup_removed"),
    )
