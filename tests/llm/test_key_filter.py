"""Tests that the Bloom filter has no false negatives, even when saturated."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import key_filter
from riskloom.llm.key_filter import KeyFilter


@pytest.mark.parametrize(
    "count, max_blocks, most_mistakes",
    [(0, 10, 0), (20_000, 10_000, 0.02), (20_000, 10, 1)],
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, count, max_blocks, most_mistakes
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    keys_df = spark.range(count).select(F.xxhash64("id").alias("key"))
    bloom_filter = KeyFilter.build(keys_df, count)
    assert len(bloom_filter.blocks) <= max_blocks + 1
    assert bloom_filter.accepts(keys_df.toArrow()["key"].to_numpy()).all()
    absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    assert bloom_filter.accepts(absent_keys).mean() <= most_mistakes
