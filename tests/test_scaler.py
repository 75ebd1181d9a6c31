"""Tests for batch-wise feature standardisation."""

import numpy as np
import pytest

from riskloom.models.encoding import Scaler


@pytest.fixture(scope="module")
def vectors(spark):
    """Return several batches of vectors with an increasing, a large-offset and a constant feature."""
    return spark.range(0, 45_000, 1, 2).selectExpr(
        "array(id / 7, 1e9 + id % 2, 0.1D) AS features"
    )


def test_merged_batch_statistics_match_global_mean_and_std(vectors, capsys):
    matrix = np.array([row.features for row in vectors.collect()])
    scaler = Scaler.fit(vectors)
    assert scaler.means == pytest.approx([*matrix.mean(0)[:2], 0.1], rel=1e-12)
    assert scaler.scales == pytest.approx([*matrix.std(0)[:2], 1], rel=1e-12)
    scaled_df = scaler.transform(vectors)
    expected = (matrix - scaler.means) / scaler.scales
    assert [row.features for row in scaled_df.collect()] == expected.tolist()
    scaled_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_scaler_fitted_on_empty_input_returns_null_features(vectors):
    scaler = Scaler.fit(vectors.where("features[0] < 0"))
    assert scaler == Scaler((), ())
    assert scaler.transform(vectors).first().features == [None] * 3
