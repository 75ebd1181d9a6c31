"""Derive case state from analyst edits, which may arrive late, duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import txn_count
from riskloom.functions.clock import whole_seconds_between
from riskloom.functions.numeric import ratio
from riskloom.functions.transactions import is_fraud, is_legitimate
from riskloom.operators import risk
from riskloom.operators.skew import salted_join

CONFIRMED = "confirmed_fraud"
DISMISSED = "false_positive"
EDITABLE_FIELDS = ("case_status", "assignee", "note")


def _latest_field_value(field: str) -> Column:
    """Return the field's latest non-null value. Edits with a null timestamp sort as oldest."""
    value = (
        F.nullif(F.lower(F.trim(field)), F.lit(""))
        if field == "case_status"
        else F.col(field)
    )
    return F.max_by(
        value, F.when(value.isNotNull(), F.struct("edited_at", "edit_id"))
    ).alias(field)


def case_states(
    deduplicated_edits_df: DataFrame, fields: Sequence[str] = EDITABLE_FIELDS
) -> DataFrame:
    """Return each case's current field values, edit count and last edit time; supports streaming.

    The aggregation state holds one value per field and case, regardless of the number of edits.
    """
    return (
        deduplicated_edits_df.dropna(subset="txn_id")
        .groupBy("txn_id")
        .agg(
            *map(_latest_field_value, fields),
            txn_count("edit_count"),
            F.max("edited_at").alias("last_edited_at"),
        )
    )


def _with_status(df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Add ``case_status`` and ``reviewed``. Duplicate edits affect neither, so need no removal."""
    states_df = case_states(edits_df, ["case_status"])
    return df.join(
        states_df.select("txn_id", "case_status", F.lit(True).alias("reviewed")),
        "txn_id",
        "left",
    )


def relabel(df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Override ``is_fraud`` with the analyst verdict, if any, and flag changes in ``relabelled``."""
    status = F.col("case_status")
    label = (
        F.when(status == CONFIRMED, 1)
        .when(status == DISMISSED, 0)
        .otherwise(F.col("is_fraud"))
    )
    updates = {"is_fraud": label, "relabelled": ~label.eqNullSafe(F.col("is_fraud"))}
    return (
        _with_status(df, edits_df)
        .withColumns(updates)
        .select(*df.columns, "relabelled")
    )


def feedback_summary(scored_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Summarise reviewed cases, verdicts and verdicts that contradict the label per risk level."""
    is_confirmed = F.col("case_status") == CONFIRMED
    is_dismissed = F.col("case_status") == DISMISSED
    contradicts_label = (is_confirmed & is_legitimate()) | (is_dismissed & is_fraud())
    totals_df = (
        _with_status(scored_df, edits_df)
        .groupBy("risk_level")
        .agg(
            txn_count(),
            F.count("reviewed").alias("reviewed"),
            F.count_if(is_confirmed).alias("confirmed"),
            F.count_if(is_dismissed).alias("dismissed"),
            F.count_if(contradicts_label).alias("contradicted"),
        )
    )
    rate = ratio(F.col("confirmed"), F.col("confirmed") + F.col("dismissed"))
    return risk.fill_missing_risk_levels(totals_df).select(
        *totals_df.columns, rate.alias("confirmation_rate")
    )


def sla_status(scored_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Report whether the first edit at or after each alert met its SLA deadline."""
    alerts_df = risk.select_alerts(scored_df).select(
        "txn_id", "risk_level", "scored_at", "due_at"
    )
    timestamped_edits_df = edits_df.select("edit_id", "txn_id", "edited_at").dropna()
    responses_df = (
        salted_join(
            timestamped_edits_df, alerts_df, ["txn_id"], "edit_id", like=edits_df
        )
        .where(F.col("edited_at") >= F.col("scored_at"))
        .groupBy("txn_id")
        .agg(F.min("edited_at").alias("first_response_at"))
    )
    responded_at = F.col("first_response_at")
    status = F.when(responded_at.isNull(), "unanswered").when(
        responded_at <= F.col("due_at"), "met"
    )
    return alerts_df.join(responses_df, "txn_id", "left").select(
        "txn_id",
        "risk_level",
        "due_at",
        responded_at,
        whole_seconds_between(F.col("scored_at"), responded_at).alias(
            "response_seconds"
        ),
        status.otherwise("late").alias("sla_status"),
    )
