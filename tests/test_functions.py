"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from riskloom.functions import clock, risk
from riskloom.functions.numeric import rounded_ratio, round_two_decimals
from riskloom.sources.records import create_local_dataframe


def evaluate(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in create_local_dataframe(spark, rows, schema)
        .select(*columns)
        .collect()
    ]


def test_rounded_ratio_is_exact_for_ties_negatives_and_large_counts(spark):
    pairs = [(n, d) for n in range(-40, 41) for d in (1, 3, 32, 160, 20_000, 40_000)]
    pairs += [(10**18 + 10**14 + offset, 2 * 10**18) for offset in (-1, 0, 1)]
    actual = evaluate(
        spark, "n long, d long", pairs, rounded_ratio(F.col("n"), F.col("d"))
    )
    assert actual == [(float(round(Fraction(n, d), 4)),) for n, d in pairs]


def test_rounded_ratio_is_null_when_undefined(spark):
    pairs = [(1, 0), (None, 1), (1, None)]
    actual = evaluate(
        spark, "n long, d long", pairs, rounded_ratio(F.col("n"), F.col("d"))
    )
    assert actual == [(None,)] * 3


def test_round_two_decimals_matches_numpy(spark):
    values = [0.125, 0.375, 2.675, 49.995, 50.005, 75.0]
    actual = evaluate(spark, "x double", zip(values), round_two_decimals(F.col("x")))
    assert actual == list(zip(np.round(values, 2)))


def test_risk_levels_include_upper_bound_and_alert_tiers_include_lower_bound(spark):
    score = F.col("score")
    columns = (
        risk.risk_level(score),
        risk.sla_hours(score),
        risk.alert_tier(score),
        risk.route(score),
    )
    assert evaluate(
        spark, "score double", zip([0.0, 25.0, 25.01, 50.0, 75.0, 75.01]), *columns
    ) == [
        ("Low", None, "LOW", "auto_approve"),
        ("Low", None, "MEDIUM", "daily_review"),
        ("Medium", 24, "MEDIUM", "daily_review"),
        ("Medium", 24, "HIGH", "priority_queue"),
        ("High", 1, "CRITICAL", "page"),
        ("Critical", 0, "CRITICAL", "page"),
    ]


def test_normalised_anomaly_clips_out_of_range_scores_and_handles_zero_range(spark):
    scaled = risk.normalised_anomaly(F.col("x"), 0.4, 0.8)
    zero_range = risk.normalised_anomaly(F.col("x"), 0.5, 0.5)
    actual = evaluate(spark, "x double", zip([0.1, 0.5, 0.9]), scaled, zero_range)
    assert actual == [(0.0, 0.0), (25.0, 0.0), (100.0, 0.0)]


def test_day_and_truncated_day_differ_only_for_negative_steps(spark):
    columns = (clock.day(), clock.truncated_day(), clock.hour(), clock.week())
    assert evaluate(spark, "step int", zip([-1, 47, 168, None]), *columns) == [
        (-1, 0, 23, 0),
        (1, 1, 23, 1),
        (7, 7, 0, 2),
        (None, None, None, None),
    ]


def test_utc_dates_ignore_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    end_of_day = datetime(2026, 4, 4, 23, 59, 59, 999_999, UTC)
    day = date(2026, 4, 4)
    columns = (clock.utc_date(F.col("at")), clock.is_on_utc_date(F.col("at"), day))
    assert evaluate(auckland_session, "at timestamp", [(end_of_day,)], *columns) == [
        (day, True)
    ]
