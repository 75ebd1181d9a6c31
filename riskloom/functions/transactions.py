"""Row-level transaction expressions that use the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import policy

BALANCE_ERROR_TYPE = "decimal(17,2)"


def standardised_type() -> Column:
    """Return the transaction type, trimmed and uppercased."""
    return F.upper(F.trim("txn_type"))


def has_valid_amount() -> Column:
    """Check that the amount is positive or null. Null amounts are reported, not dropped."""
    return (F.col("amount") > 0) | F.col("amount").isNull()


def is_high_risk_type() -> Column:
    """Check whether ``txn_type`` is a high-risk type, without standardising it first."""
    return F.col("txn_type").isin(*policy.HIGH_RISK_TYPES)


def is_merchant(account: Column) -> Column:
    """Check whether an account name starts with the merchant prefix."""
    return account.startswith(policy.MERCHANT_PREFIX)


def is_labelled() -> Column:
    """Check whether the row is labelled as either fraud or legitimate."""
    return F.col("is_fraud").isin(0, 1)


def is_fraud() -> Column:
    """Check whether the row is labelled as fraud."""
    return F.col("is_fraud") == 1


def is_legitimate() -> Column:
    """Check whether the row is labelled as legitimate."""
    return F.col("is_fraud") == 0


def sender_balance_error() -> Column:
    """Return the decrease in the sender's balance minus the transaction amount."""
    error = F.col("old_balance_orig") - F.col("amount") - F.col("new_balance_orig")
    return error.cast(BALANCE_ERROR_TYPE)


def receiver_balance_error() -> Column:
    """Return the increase in the receiver's balance minus the transaction amount."""
    error = F.col("new_balance_dest") - F.col("old_balance_dest") - F.col("amount")
    return error.cast(BALANCE_ERROR_TYPE)


def is_mismatch(
    balance_error: Column, tolerance: float = policy.BALANCE_TOLERANCE
) -> Column:
    """Check whether the absolute balance error exceeds the tolerance."""
    return F.abs(balance_error) > tolerance


def sender_was_emptied() -> Column:
    """Check whether the sender's balance went from positive to zero."""
    return (F.col("old_balance_orig") > 0) & (F.col("new_balance_orig") == 0)


def receiver_was_empty() -> Column:
    """Check whether the receiver's balance was zero before the transaction."""
    return F.col("old_balance_dest") == 0
