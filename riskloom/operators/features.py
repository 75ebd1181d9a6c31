"""Numeric feature engineering for transactions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import clock, transactions
from riskloom.functions.numeric import flag, ratio
from riskloom.operators.quantiles import compute_interpolated_quantile
from riskloom.sources.schemas import MONEY_COLUMNS

HIGH_AMOUNT_QUANTILE = Fraction(99, 100)

# The model's numeric features, in feature vector order.
NUMERIC_FEATURES = (
    *MONEY_COLUMNS,
    "error_balance_orig",
    "error_balance_dest",
    "orig_zeroed_out",
    "dest_was_empty",
    "amt_to_orig_bal",
    "is_merchant_dest",
    "hour",
    "high_amount",
)


def high_amount_cutoff(df: DataFrame) -> float | None:
    """Return the 99th percentile of the transaction amount."""
    return compute_interpolated_quantile(df, "amount", HIGH_AMOUNT_QUANTILE)


def money_features() -> dict[str, Column]:
    """Return the monetary features as exact decimals.

    The two balance errors have the opposite sign to those in the clean table: they are positive
    when a balance changed by less than the amount.
    """
    return {
        **{name: F.col(name) for name in MONEY_COLUMNS},
        "error_balance_orig": -transactions.sender_balance_error(),
        "error_balance_dest": -transactions.receiver_balance_error(),
    }


def numeric_features(cutoff: float | None) -> list[Column]:
    """Return an aliased column for each of the ``NUMERIC_FEATURES``.

    Flags are never null; the other features propagate null inputs.
    """
    amount = F.col("amount")
    features = {
        **{name: value.cast("double") for name, value in money_features().items()},
        "orig_zeroed_out": flag(transactions.sender_was_emptied()),
        "dest_was_empty": flag(transactions.receiver_was_empty()),
        "amt_to_orig_bal": ratio(amount, F.col("old_balance_orig") + 1),
        "is_merchant_dest": flag(transactions.is_merchant(F.col("name_dest"))),
        "hour": clock.hour(),
        "high_amount": flag(amount.cast("double") > F.lit(cutoff)),
    }
    return [features[name].alias(name) for name in NUMERIC_FEATURES]


def build_feature_table(df: DataFrame) -> DataFrame:
    """Return the ID, features, day and label of each transaction.

    Computing the high-amount cutoff scans ``amount`` a few times.
    """
    features = numeric_features(high_amount_cutoff(df))
    return df.select("txn_id", *features, clock.day().alias("day"), "is_fraud")
