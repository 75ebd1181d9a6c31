"""Validate the raw transaction log and build the clean table from it."""

from pyspark.sql import DataFrame

from riskloom.concurrency import run_concurrently
from riskloom.operators import cleaning, validation
from riskloom.sources.tables import write_csv, write_table

CLEAN_TABLE = "clean_transactions"

# Rows that fail these checks stay in the clean table and are reported for manual review.
REPORTED_CHECKS = ("missing_value", "sender_balance", "receiver_balance")


def validate(raw: DataFrame, output: str) -> DataFrame:
    """Write ``violations`` and ``failures_per_check``, and return the violations."""
    violations = write_table(validation.find_violations(raw), f"{output}/violations")
    write_csv(validation.failures_per_check(violations), f"{output}/failures_per_check")
    return violations


def build(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite the clean table and return it.

    Also writes ``findings/failing_rows``, which lists incomplete and inconsistent rows by check,
    and ``findings/repeated_keys``, which counts the rows per duplicate key before deduplication.
    """
    failing_rows = validation.find_failing_rows(raw, REPORTED_CHECKS)
    clean, *_ = run_concurrently(
        raw.sparkSession,
        lambda: write_table(cleaning.clean(raw), f"{output}/{CLEAN_TABLE}"),
        lambda: write_table(failing_rows, f"{output}/findings/failing_rows"),
        lambda: write_table(
            cleaning.find_duplicate_keys(raw), f"{output}/findings/repeated_keys"
        ),
    )
    return clean
