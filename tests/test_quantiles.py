"""Tests that compare exact quantiles with a sort-based reference."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.quantiles import (
    compute_interpolated_quantile,
    compute_order_statistics,
)
from riskloom.sources.records import create_local_dataframe

DISTRIBUTIONS = {
    "heavy tails": (
        "double",
        lambda rng: rng.choice([-1, 1]) * rng.lognormvariate(0, 12),
    ),
    "one common value": (
        "double",
        lambda rng: rng.choice([0.5, 0.5 + rng.random() * 1e-9]),
    ),
    "nested clusters": (
        "double",
        lambda rng: 1 + rng.random() * 10 ** -rng.choice([3, 8, 13]),
    ),
    "cents": (
        "decimal(15,2)",
        lambda rng: Decimal(10**14 + rng.randrange(9_000)) / 100,
    ),
    "longs that doubles confuse": ("long", lambda rng: 2**62 + rng.randrange(3_000)),
}


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_order_statistics_match_sorted_values(spark, name):
    data_type, sample_value = DISTRIBUTIONS[name]
    rng = random.Random(name)
    values = [sample_value(rng) for _ in range(60_000)]
    ranks = [0, 1, 199, 7_777, 30_000, 45_001, 59_998, 59_999]
    df = create_local_dataframe(
        spark, zip([*values, None]), f"x {data_type}"
    ).repartition(3)
    [(count, actual)] = compute_order_statistics(df, [F.col("x")], lambda _: ranks)
    sorted_values = sorted(values)
    assert (count, actual) == (len(values), [sorted_values[rank] for rank in ranks])


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 3), Fraction(99, 100), Fraction(1)]
)
def test_interpolated_quantile_matches_numpy(spark, share):
    values = [-3.0, 0.0, 0.0, 1.5, 2.0, 1e9]
    actual = compute_interpolated_quantile(
        create_local_dataframe(spark, zip(values), "x double"), "x", share
    )
    assert actual == pytest.approx(np.quantile(values, float(share)))


def test_quantile_of_all_null_column_is_none(spark):
    null_df = create_local_dataframe(spark, [(None,)], "x double")
    assert compute_interpolated_quantile(null_df, "x", Fraction(1, 2)) is None
