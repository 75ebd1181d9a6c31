"""Risk scores derived from the two model outputs, and the reports built on them.

Functions that take ``scored`` expect the columns added by ``add_risk_columns``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import risk
from riskloom.functions.aggregates import fraud_count, total_amount, txn_count
from riskloom.functions.clock import add_hours
from riskloom.functions.draws import uniform_draw
from riskloom.functions.numeric import or_zero
from riskloom.operators.ranking import top_k
from riskloom.operators.skew import SlicedWindow
from riskloom.operators.spreading import coalesce_for_aggregation
from riskloom.policy import LOW, RISK_LEVELS, SEED
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.schemas import BALANCE_COLUMNS

_TRANSACTION_DETAIL_COLUMNS = ("step", "txn_type", "amount", "name_orig", "name_dest")


class AnomalyRange(NamedTuple):
    """The raw anomaly scores that normalise to 0 and 100."""

    lowest: float | None
    highest: float | None

    @classmethod
    def of(cls, scores_df: DataFrame) -> "AnomalyRange":
        """Scan the ``anomaly_score`` column and return its min and max."""
        return cls(
            *scores_df.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
        )


def add_risk_columns(
    scores_df: DataFrame, anomaly_range: AnomalyRange | None = None
) -> DataFrame:
    """Add anomaly_score_norm, risk_score, risk_level and predicted_fraud.

    ``anomaly_range`` defaults to the range of ``scores_df``. Its bounds are embedded in the query
    plan as literals, so scoring is a plain projection.
    """
    bounds = anomaly_range or AnomalyRange.of(scores_df)
    return (
        scores_df.withColumn(
            "anomaly_score_norm",
            risk.normalised_anomaly(F.col("anomaly_score"), *bounds),
        )
        .withColumn(
            "risk_score",
            risk.risk_score(F.col("fraud_probability"), F.col("anomaly_score_norm")),
        )
        .withColumn("risk_level", risk.risk_level(F.col("risk_score")))
        .withColumn("predicted_fraud", risk.predicted_fraud())
    )


def build_risk_level_definitions(spark: SparkSession) -> DataFrame:
    """Return the four risk levels with their sort order, score range, SLA and action."""
    return create_local_dataframe(
        spark,
        [
            (
                level.name,
                order,
                level.score_min,
                level.score_max,
                level.sla_hours,
                level.action,
            )
            for order, level in enumerate(RISK_LEVELS, start=1)
        ],
        "risk_level string, risk_order int, score_min int, score_max int, "
        "sla_hours int, action string",
    )


def fill_missing_risk_levels(totals: DataFrame) -> DataFrame:
    """Left join ``totals`` onto all four risk level definitions, filling missing totals with 0."""
    levels = build_risk_level_definitions(totals.sparkSession)
    measures = [
        or_zero(F.col(name)).alias(name)
        for name in totals.columns
        if name != "risk_level"
    ]
    return levels.join(F.broadcast(totals), "risk_level", "left").select(
        *levels.columns, *measures
    )


def level_summary(scored: DataFrame) -> DataFrame:
    """Return the transaction count, fraud count and total amount per risk level."""
    return fill_missing_risk_levels(
        scored.groupBy("risk_level").agg(txn_count(), fraud_count(), total_amount())
    )


def get_top_risk_transactions(scored: DataFrame, k: int = 500) -> DataFrame:
    """Return the ``k`` transactions with the highest risk score, regardless of risk level."""
    score_cols = (
        "fraud_probability",
        "anomaly_score_norm",
        "risk_score",
        "risk_level",
        "predicted_fraud",
    )
    txns = scored.select(
        "txn_id",
        *_TRANSACTION_DETAIL_COLUMNS,
        *BALANCE_COLUMNS,
        *score_cols,
        "is_fraud"
    )
    return top_k(
        coalesce_for_aggregation(txns), k, F.desc("risk_score"), F.asc("txn_id")
    )


def sample_auto_approved(
    scored: DataFrame, fraction: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Sample the auto-approved transactions, deterministically by ``txn_id`` and ``seed``."""
    is_sampled = uniform_draw("quality sample", seed, "txn_id") < fraction
    sampled = scored.where((F.col("risk_score") < LOW.score_max) & is_sampled)
    return sampled.select("txn_id", "step", "amount", "risk_score")


def select_alerts(scored: DataFrame) -> DataFrame:
    """Return the High and Critical transactions with ``sla_hours`` and a ``due_at`` deadline."""
    sla_hours = risk.sla_hours(F.col("risk_score"))
    sla_cols = {
        "sla_hours": sla_hours,
        "due_at": add_hours(F.col("scored_at"), sla_hours),
    }
    return scored.where(risk.is_alert()).withColumns(sla_cols)


def alert_queue(scored: DataFrame) -> DataFrame:
    """Rank the alerts by descending risk score, breaking ties by ascending ``txn_id``."""
    output_cols = [
        *_TRANSACTION_DETAIL_COLUMNS,
        "risk_score",
        "risk_level",
        "sla_hours",
        "due_at",
    ]
    alerts = select_alerts(scored).select("txn_id", *output_cols)
    priority_window = SlicedWindow(alerts, [], [-F.col("risk_score"), F.col("txn_id")])
    return priority_window.rank("queue_position").select(
        "txn_id", "queue_position", *output_cols
    )
