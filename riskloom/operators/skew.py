"""Joins and ordered windows that stay distributed under heavy key skew.

``salted_join`` and ``SlicedWindow`` first take a small sample. It affects only the partitioning,
never the result, so a join can sample any table with a similar key distribution, passed as
``like``. For example, sampling the raw log is far cheaper than sampling its cleaned output.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskloom.functions.numeric import flag, or_zero
from riskloom.policy import SEED
from riskloom.sources.workspace import materialize

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLED_ROWS_PER_SLICE = 20
MAX_BROADCAST_ROWS = 500_000
# Below this row count a single task can handle the whole table, regardless of skew.
MIN_SKEWED_ROWS = 10_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; else return it as is."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored_df``, keeping at least every row whose key occurs in ``batch_df``.

    If the batch has few enough keys to broadcast their hashes, a large stored table is filtered
    during the scan, so later stages shuffle only the relevant rows. Otherwise it is unchanged.
    """
    key_hash = F.xxhash64(*keys)
    batch_hashes = batch_df.select(key_hash.alias("_wanted")).distinct()
    if batch_hashes.count() > MAX_BROADCAST_ROWS:
        return stored_df
    return stored_df.join(
        F.broadcast(batch_hashes), key_hash == F.col("_wanted"), "left_semi"
    )


def has_heavy_key(rows: DataFrame, key: str, row_count: int) -> Column | None:
    """Return a predicate matching ``key`` values too frequent for one task, or None if none are.

    The predicate never evaluates to null and is simple enough to push down for file skipping.
    """
    skewed_values = _find_frequent_values(rows, F.col(key), row_count)
    if not skewed_values:
        return None
    is_skewed = F.col(key).isin([value for value in skewed_values if value is not None])
    return (
        F.isnull(key) | is_skewed
        if None in skewed_values
        else F.isnotnull(key) & is_skewed
    )


class SkewedKeys:
    """Keys that are too frequent for a single task, detected by sampling ``rows``."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ):
        self._pieces = _get_slice_count(rows.sparkSession)
        row_count = rows.count() if row_count is None else row_count
        self._hashes = _find_frequent_values(rows, F.xxhash64(*keys), row_count)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        keep_unmatched: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, which has few rows per key, using null-safe equality.

        Rows with a skewed key are salted by a hash of ``spread_by``. Only the lookup rows for
        those keys are replicated across the salt values.
        """
        if not self._hashes:
            return _join_on_keys(rows, lookup, keys, keep_unmatched)
        num_salts = F.when(
            F.xxhash64(*keys).isin(self._hashes), self._pieces
        ).otherwise(1)
        left = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        right = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return _join_on_keys(left, right, [*keys, "_salt"], keep_unmatched).drop(
            "_salt"
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    keep_unmatched: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Detect skewed keys in ``rows`` (or ``like``, if given) and join with ``SkewedKeys.join``."""
    skewed_keys = SkewedKeys(rows if like is None else like, keys)
    return skewed_keys.join(rows, lookup, keys, spread_by, keep_unmatched)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    spread_by: str,
    keep_unmatched: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a narrow ``lookup`` if it is small enough; otherwise use ``salted_join``."""
    if lookup_count <= MAX_BROADCAST_ROWS:
        return _join_on_keys(rows, F.broadcast(lookup), keys, keep_unmatched)
    return salted_join(rows, lookup, keys, spread_by, keep_unmatched, like)


class SlicedWindow:
    """Window functions over ``PARTITION BY partition_by ORDER BY order``, for any partition size.

    A regular window sorts all rows of a key in one task. This class splits each partition into
    range slices at sampled boundaries, evaluates each slice as its own window, and adds the
    contribution of earlier slices from a summary table with one row per slice. ``MAX_SLICES``
    bounds the sample and hence that table, which is broadcast, so the rows are shuffled only once.

    Rows equal to a boundary form their own slice. They all tie, so their order is irrelevant and
    they are salted by a hash of ``spread_by``. Even a value shared by a third of the rows
    therefore does not cause a straggler task.

    ``order`` sorts ascending with nulls first; negate a numeric column to reverse it.
    ``partition_by`` may be empty. The sample, the summary table and the windows all read the
    input, so it is materialized first unless ``is_stored`` indicates that it comes directly from a
    table. Set ``is_even`` if no key is skewed, to skip sampling and use one slice per key.
    """

    def __init__(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        order: Sequence[Column],
        spread_by: str | None = None,
        is_stored: bool = False,
        is_even: bool = False,
    ):
        rows = rows if is_stored else materialize(rows, "window")
        self._columns = rows.columns
        self._by = list(partition_by)
        self._order = list(order)
        group_hash = F.xxhash64(*partition_by) if partition_by else F.lit(0)
        sort_key = F.struct(
            group_hash.alias("group"),
            *[key.alias(f"key{i}") for i, key in enumerate(order)],
        )
        boundaries, sliced_groups = (
            ([], []) if is_even else _choose_cuts(rows, sort_key)
        )
        self._is_cut = group_hash.isin(sliced_groups)
        self._rows = _add_slice_id(rows, F.when(self._is_cut, sort_key), boundaries)
        self._is_tie = F.col("_slice") % 2 == 1
        partition_cols = [*partition_by, "_slice"]
        if spread_by:
            salt = F.pmod(F.hash(spread_by), F.lit(_get_slice_count(rows.sparkSession)))
            self._rows = self._rows.withColumn("_salt", F.when(self._is_tie, salt))
            partition_cols.append("_salt")
        self._window = Window.partitionBy(*partition_cols).orderBy(*order)

    def rank(self, name: str) -> DataFrame:
        """Add the 1-based rank as ``name``; it equals the row number if there are no ties."""
        df = self._with_carried(
            {"_size": F.count("*")},
            lambda window: {"_before": F.sum("_size").over(window) - F.col("_size")},
        )
        rank = or_zero(F.col("_before")) + F.rank().over(self._window)
        return df.select(*self._columns, rank.alias(name))

    def running_sums(self, **sources: str) -> DataFrame:
        """Add a cumulative sum for each ``name=source`` pair, including ties and skipping nulls."""

        def build_carry_cols(window: WindowSpec) -> dict[str, Column]:
            # Tied rows are salted across partitions, so also carry over their own slice's sum.
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            carry_cols = {}
            for name in sources:
                inclusive = F.sum(name).over(window)
                exclusive = F.sum(name).over(preceding)
                carry_cols[f"_carried_{name}"] = F.when(
                    self._is_tie, inclusive
                ).otherwise(exclusive)
            return carry_cols

        def build_running_sum(name: str, source: str) -> Column:
            carried_sum = F.col(f"_carried_{name}")
            local_sum = F.when(~self._is_tie, F.sum(source).over(self._window))
            return F.coalesce(carried_sum + local_sum, carried_sum, local_sum).alias(
                name
            )

        df = self._with_carried(
            {name: F.sum(source) for name, source in sources.items()}, build_carry_cols
        )
        return df.select(
            *self._columns, *[build_running_sum(*pair) for pair in sources.items()]
        )

    def lag(self, source: str, name: str) -> DataFrame:
        """Add the previous row's ``source`` value as ``name``. The ordering must have no ties."""
        df = self._with_carried(
            {"_last": F.max_by(source, F.struct(*self._order))},
            lambda window: {"_before": F.lag("_last").over(window)},
        )
        is_slice_start = F.row_number().over(self._window) == 1
        previous = F.when(is_slice_start, F.col("_before")).otherwise(
            F.lag(source).over(self._window)
        )
        return df.select(*self._columns, previous.alias(name))

    def _with_carried(
        self,
        slice_aggs: Mapping[str, Column],
        carry_fn: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Aggregate the sliced keys per slice and join the ``carry_fn`` columns to the rows."""
        keys = [*self._by, "_slice"]
        summaries = (
            self._rows.where(self._is_cut)
            .groupBy(*keys)
            .agg(*_alias_columns(slice_aggs))
        )
        carry_df = summaries.repartition(1).select(
            *[F.col(key).alias(f"_of_{key}") for key in keys],
            *_alias_columns(carry_fn(Window.partitionBy(*self._by).orderBy("_slice"))),
        )
        join_condition = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys]
        return self._rows.join(F.broadcast(carry_df), join_condition, "left")


def _join_on_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], keep_unmatched: bool
) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in keys}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    join_type = "left" if keep_unmatched else "inner"
    return rows.join(
        lookup.withColumnsRenamed(aliases), join_condition, join_type
    ).drop(*aliases.values())


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _get_slice_count(spark: SparkSession) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(partitions * SLICES_PER_PARTITION, MAX_SLICES)


def _sample_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Sample about ``SAMPLED_ROWS_PER_SLICE`` rows per slice, regardless of table size."""
    sample_size = _get_slice_count(rows.sparkSession) * SAMPLED_ROWS_PER_SLICE
    return rows.sample(sample_size / max(row_count, sample_size), SEED)


def _find_frequent_values(rows: DataFrame, key: Column, row_count: int) -> list:
    if row_count < MIN_SKEWED_ROWS:
        return []
    sampled = _sample_rows(rows.select(key.alias("key")), row_count)
    frequent_keys = (
        sampled.groupBy("key").count().where(f"count >= {SAMPLED_ROWS_PER_SLICE}")
    )
    return [row.key for row in frequent_keys.collect()]


def _choose_cuts(rows: DataFrame, place: Column) -> tuple[list[str], list[int]]:
    """Return ascending slice boundaries as JSON, and the hashes of the groups they split.

    Boundaries are evenly spaced in a sample of the sort key ``place``. A group with only one
    candidate boundary is small enough to stay unsplit. The boundaries are embedded in the query
    plan as literals, so they are identical across stages and task retries.
    """
    sampled = _sample_rows(rows.select(place.alias("place")), rows.count())
    sorted_sample = sampled.agg(F.sort_array(F.collect_list("place")).alias("places"))
    candidates = (
        sorted_sample.select(F.posexplode("places").alias("position", "place"))
        .where(F.col("position") % SAMPLED_ROWS_PER_SLICE == 0)
        .select("place.group", F.to_json("place"))
        .collect()
    )
    group_counts = Counter(group for group, _ in candidates)
    boundary_groups = {
        boundary: group for group, boundary in candidates if group_counts[group] > 1
    }
    return list(boundary_groups), sorted(set(boundary_groups.values()))


def _add_slice_id(
    rows: DataFrame, place: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add ``_slice``: 2i between boundaries i-1 and i, 2i+1 on boundary i, 0 if ``place`` is null.

    The binary search is unrolled into one projection per level, so it runs as generated code.
    Each level embeds only the boundaries it can compare against, which keeps the plan small.
    """
    rows = rows.withColumns({"_place": place, "_below": F.lit(0)})
    boundaries_type = ArrayType(rows.schema["_place"].dataType)
    place = F.col("_place")
    search_index = F.col("_below")

    def get_boundary(candidates: Sequence[str]) -> Column:
        return F.get(
            F.from_json(F.lit(f"[{','.join(candidates)}]"), boundaries_type),
            search_index,
        )

    for level in reversed(range(len(boundaries).bit_length())):
        stride = 1 << level
        midpoint = get_boundary(boundaries[stride - 1 :: 2 * stride])
        rows = rows.withColumn("_below", search_index * 2 + flag(midpoint < place))
    sliced = rows.withColumn(
        "_slice", search_index * 2 + flag(get_boundary(boundaries) == place)
    )
    return sliced.drop("_place", "_below")
