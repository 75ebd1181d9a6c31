"""Column expressions for the 0-100 risk score and its risk bands."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.numeric import flag, round_two_decimals
from riskloom.policy import RISK_LEVELS, RiskLevel


def normalised_anomaly(
    score: Column, min_score: float | None, max_score: float | None
) -> Column:
    """Min-max scale the anomaly score so that ``min_score`` maps to 0 and ``max_score`` to 100.

    New transactions can score outside that range, so the result is clipped to [0, 100].
    """
    if min_score == max_score:
        return F.lit(0.0)
    scaled = (score - min_score) / (max_score - min_score) * 100
    return round_two_decimals(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(100.0)))


def risk_score(probability: Column, anomaly_norm: Column) -> Column:
    """Return the weighted sum of the fraud probability and the normalised anomaly score."""
    return round_two_decimals(
        policy.PROBABILITY_WEIGHT * probability * 100
        + policy.ANOMALY_WEIGHT * anomaly_norm
    )


def predicted_fraud(threshold: float = policy.DEFAULT_THRESHOLD) -> Column:
    """Return 1 if ``fraud_probability`` is at or above the threshold, otherwise 0."""
    return flag(F.col("fraud_probability") >= threshold)


def is_alert() -> Column:
    """Check whether ``risk_score`` is in the High or Critical level."""
    return F.col("risk_score") > policy.HIGH.score_min


def is_critical() -> Column:
    """Check whether ``risk_score`` is in the Critical level."""
    return F.col("risk_score") > policy.CRITICAL.score_min


def risk_level(score: Column) -> Column:
    """Return the reporting level. Upper bounds are inclusive, so 75 is High."""
    return _match_risk_band(
        lambda level: score <= level.score_max, lambda level: level.name
    )


def sla_hours(score: Column) -> Column:
    """Return the analyst response SLA, in hours, for the score's risk level."""
    return _match_risk_band(
        lambda level: score <= level.score_max, lambda level: level.sla_hours
    )


def alert_tier(score: Column) -> Column:
    """Return the published alert rule tier. Upper bounds are exclusive, so 75 is CRITICAL."""
    return _match_risk_band(
        lambda level: score < level.score_max, lambda level: level.name.upper()
    )


def route(score: Column) -> Column:
    """Return the route for a live transaction, using the same boundaries as ``alert_tier``."""
    return _match_risk_band(
        lambda level: score < level.score_max, lambda level: level.route
    )


def _match_risk_band(
    predicate: Callable[[RiskLevel], Column], get_value: Callable[[RiskLevel], Any]
) -> Column:
    lowest, *middle, highest = RISK_LEVELS
    case_expr = F.when(predicate(lowest), get_value(lowest))
    for level in middle:
        case_expr = case_expr.when(predicate(level), get_value(level))
    return case_expr.otherwise(get_value(highest))
