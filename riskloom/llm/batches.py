"""Helpers for applying NumPy kernels to text columns in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernels allocate several 8-byte values per character; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 16


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def bounded_slices(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``max_cost``. Oversized items are yielded alone."""
    cumulative_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        upper_bound = cumulative_costs[start] - costs[start] + max_cost
        stop = max(
            start + 1, int(np.searchsorted(cumulative_costs, upper_bound, side="right"))
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes``. A longer text gets its own slice and is never split."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, max_bytes
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. Nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def kernel_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in text_slices(texts, slice_bytes)]
        )

    return kernel_udf(text_or_empty(text))


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
