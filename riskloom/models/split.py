"""Random train/test splits of exact size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.transactions import is_fraud, is_legitimate
from riskloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from riskloom.operators.quantiles import compute_order_statistics

TRAIN = "train"
TEST = "test"


def stratified_split(
    rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``split``, holding out the same fraction of each class; unlabelled rows get null."""
    return _stratified_split(rows, [is_legitimate(), is_fraud()], settings)


def random_split(
    rows: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``split`` to all rows without stratifying by label."""
    return _stratified_split(rows, [F.lit(True)], settings)


def training_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return rows.where(F.col("split") == TRAIN)


def filter_test_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return rows.where(F.col("split") == TEST)


def _stratified_split(
    rows: DataFrame, strata: Sequence[Column], settings: ModelSettings
) -> DataFrame:
    """Assign the rows with the lowest ``txn_id`` hashes in each stratum to the test split.

    Distinct ids have distinct hashes. Once the cutoff hash is known, the split is a comparison
    with a constant, so it needs no shuffle and does not depend on partitioning or row order.
    """
    id_hash = F.xxhash64(F.lit(settings.seed), "txn_id")

    def get_cutoff_ranks(count: int) -> list[int]:
        test_count = round(count * settings.test_share)
        return [test_count - 1] if test_count else []

    order_stats = compute_order_statistics(
        rows, [F.when(stratum, id_hash) for stratum in strata], get_cutoff_ranks
    )
    split_exprs = [
        F.when(
            stratum,
            F.when(id_hash <= cutoffs[0], TEST).otherwise(TRAIN) if cutoffs else TRAIN,
        )
        for stratum, (_, cutoffs) in zip(strata, order_stats)
    ]
    return rows.withColumn("split", F.coalesce(*split_exprs))
