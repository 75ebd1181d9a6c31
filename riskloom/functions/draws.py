"""Deterministic hash-based sampling.

Each pseudorandom value is a hash of the row's id, so it is stable across runs and task retries,
regardless of table growth or storage layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 1 << 53


def uniform_draw(salt: str, seed: int, *id_cols: str) -> Column:
    """Hash the id columns to a uniform value in [0, 1). Different salts give independent values."""
    return (
        F.pmod(F.xxhash64(F.lit(f"{salt} {seed}"), *id_cols), F.lit(_NUM_HASH_BUCKETS))
        / _NUM_HASH_BUCKETS
    )
