"""Exact quantiles without sorting the data or collecting it into a single task.

Spark's exact ``percentile`` holds every distinct value in one task's memory. This module instead
uses a histogram with a bounded number of bins to locate each target rank, then repeatedly refines
the bin that contains it. Each scan narrows the range by a factor of thousands and shuffles only
bin counts, so a small table takes two scans and a trillion rows take four.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from numbers import Real
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from riskloom.sources.records import create_local_dataframe

# The first histogram is log-scaled, so it needs no min or max and suits heavy-tailed amounts.
# The full range of monetary amounts fits in about a thousand of its bins.
BINS_PER_LOG_UNIT = 16
BINS_PER_RANGE = 16_384


class _RankSearch(NamedTuple):
    """Search state for a column's value at ``rank``.

    The target is at index ``offset`` among the ``size`` sorted values from ``low`` to ``high``.
    """

    column: int
    rank: int
    low: Real
    high: Real
    size: int
    offset: int

    @property
    def value(self) -> Real | None:
        """The target value if the range bounds determine it, otherwise None."""
        if self.low == self.high or self.offset == 0:
            return self.low
        return self.high if self.offset == self.size - 1 else None


def compute_order_statistics(
    df: DataFrame, columns: Sequence[Column], get_ranks: Callable[[int], Iterable[int]]
) -> list[tuple[int, list[Real]]]:
    """Return each column's non-null count and its values at the requested ranks.

    ``get_ranks`` maps that count to zero-based positions in ascending sort order, and is not called
    for empty columns. The columns must be finite and of one numeric type; they share each scan.
    """
    values = df.select(
        F.posexplode(F.array(*columns)).alias("column", "value")
    ).dropna()
    histograms = _build_log_histograms(values)
    counts = [
        sum(bin_row.size for bin_row in histograms[column])
        for column in range(len(columns))
    ]
    target_ranks = [list(get_ranks(count)) if count else [] for count in counts]
    searches = [
        _start_search(histograms[column], rank)
        for column, column_ranks in enumerate(target_ranks)
        for rank in set(column_ranks)
    ]
    results = {}
    while searches:
        results |= {(search.column, search.rank): search.value for search in searches}
        unresolved = [search for search in searches if search.value is None]
        searches = _narrow_searches(values, unresolved) if unresolved else []
    return [
        (count, [results[column, rank] for rank in target_ranks[column]])
        for column, count in enumerate(counts)
    ]


def compute_interpolated_quantile(
    df: DataFrame, column: str, quantile: Fraction
) -> float | None:
    """Interpolate the sorted non-null values at index ``(n - 1) * quantile``; None if empty."""

    def get_adjacent_ranks(count: int) -> list[int]:
        return [math.floor((count - 1) * quantile), math.ceil((count - 1) * quantile)]

    [(count, values)] = compute_order_statistics(
        df, [F.col(column)], get_adjacent_ranks
    )
    if not count:
        return None
    lower, upper = map(Fraction, values)
    return float(lower + (upper - lower) * ((count - 1) * quantile % 1))


def _aggregate_bin_stats(bins: GroupedData) -> DataFrame:
    return bins.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )


def _build_log_histograms(values: DataFrame) -> dict[int, list[Row]]:
    """Return each column's non-empty log-scale bins in ascending order."""
    bin_index = F.floor(
        F.signum("value") * F.log1p(F.abs(_as_double("value"))) * BINS_PER_LOG_UNIT
    )
    histograms = defaultdict(list)
    for bin_row in sorted(
        _aggregate_bin_stats(values.groupBy("column", bin_index)).collect()
    ):
        histograms[bin_row.column].append(bin_row)
    return histograms


def _start_search(histogram: Sequence[Row], rank: int) -> _RankSearch:
    offset = rank
    for bin_row in histogram:
        if offset < bin_row.size:
            return _RankSearch(
                bin_row.column, rank, bin_row.low, bin_row.high, bin_row.size, offset
            )
        offset -= bin_row.size
    raise IndexError(f"there is no value at rank {rank}")


def _narrow_searches(
    values: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Split each range into equal-width bins, or one per value if small, and keep the target's."""
    sql_type = values.schema["value"].dataType.simpleString()
    schema = f"column int, rank long, low {sql_type}, high {sql_type}, size long, offset long"
    ranges = F.broadcast(create_local_dataframe(values.sparkSession, searches, schema))
    candidates = values.join(ranges, "column").where("value BETWEEN low AND high")

    width = _as_double("high") - _as_double("low")
    is_large = (F.col("size") > BINS_PER_RANGE) & (width > 0)
    bin_index = F.floor(
        (_as_double("value") - _as_double("low")) / width * BINS_PER_RANGE
    )
    bin_key = [F.when(is_large, bin_index), F.when(~is_large, F.col("value"))]
    bins = _aggregate_bin_stats(
        candidates.groupBy("column", "rank", "offset", *bin_key)
    )

    bin_window = Window.partitionBy("column", "rank").orderBy("low")
    offset = F.col("offset") - (F.sum("size").over(bin_window) - F.col("size"))
    target_bins = bins.withColumn("offset", offset).where(
        "`offset` BETWEEN 0 AND size - 1"
    )
    return [
        _RankSearch(*row) for row in target_bins.select(*_RankSearch._fields).collect()
    ]


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")
