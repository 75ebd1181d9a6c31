"""A blocked Bloom filter over hashed keys, built with Spark and queried with NumPy."""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 16 MB. Keys beyond its capacity only raise the false positive rate.
MAX_BLOCKS = 1 << 21
KEYS_PER_BLOCK = 4
# The key modulo each prime gives a bit position to set in the key's 64-bit block.
_PRIMES = (53, 59, 61)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with no false negatives and a low false positive rate."""

    blocks: np.ndarray

    @classmethod
    def build(cls, keys: DataFrame, key_count: int) -> "KeyFilter":
        """Build a filter from the ``key`` column, which must have ``key_count`` rows and no nulls."""
        blocks = np.zeros(min(key_count // KEYS_PER_BLOCK, MAX_BLOCKS) | 1, np.int64)
        if key_count:
            bitmask_sql = " | ".join(
                f"shiftleft(1L, int(pmod(key, {prime})))" for prime in _PRIMES
            )
            keys_by_block = keys.groupBy(
                F.pmod("key", F.lit(len(blocks))).alias("block")
            )
            block_bits = keys_by_block.agg(
                F.bit_or(F.expr(bitmask_sql)).alias("bits")
            ).toArrow()
            blocks[block_bits["block"].to_numpy()] = block_bits["bits"].to_numpy()
        return cls(blocks)

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        bitmasks = reduce(operator.or_, [1 << keys % prime for prime in _PRIMES])
        return self.blocks[keys % len(self.blocks)] & bitmasks == bitmasks
