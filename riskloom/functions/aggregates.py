"""Aliased aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.transactions import is_fraud


def txn_count(alias: str = "txn_count") -> Column:
    """Count all rows, including those with a null amount."""
    return F.count("*").alias(alias)


def fraud_count(alias: str = "fraud_count") -> Column:
    """Count the rows labelled as fraud."""
    return F.count_if(is_fraud()).alias(alias)


def total_amount(alias: str = "total_amount") -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum("amount").alias(alias)


def mean_amount(alias: str = "avg_amount", from_totals: bool = False) -> Column:
    """Return the mean amount rounded half up to cents, or null if there are no amounts.

    Spark's ``avg`` rounds to six decimals first, and double rounding can be off by a cent.
    With ``from_totals``, use the pre-aggregated ``amount_total`` and ``amount_count`` columns.
    """
    total = F.col("amount_total") if from_totals else F.sum("amount")
    count = F.nullif(
        F.col("amount_count") if from_totals else F.count("amount"), F.lit(0)
    )
    abs_cents = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    signed_cents = F.when(total < 0, -abs_cents).otherwise(abs_cents)
    return (signed_cents.cast("decimal(20,0)") / 100).cast("decimal(15,2)").alias(alias)


def sums(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]
