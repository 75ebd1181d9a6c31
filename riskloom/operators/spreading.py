"""Partition sizing for cases where one task per file split would be too few or too many."""

import math

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 250_000
PARTIAL_AGGREGATES_PER_CORE = 4


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows, preferring a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (MAX_ROWS_PER_TASK * cores))
    return max(1, min(waves * cores, row_count // MIN_ROWS_PER_TASK))


def repartition_if_small(
    df: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by ``key`` if the table is too small for its file splits to use all cores.

    A larger table has enough splits and is returned unchanged. ``row_count`` may be approximate;
    if it is omitted, the rows are counted.
    """
    spark = df.sparkSession
    num_tasks = compute_task_count(
        spark, df.count() if row_count is None else row_count
    )
    return (
        df.repartition(num_tasks, key)
        if num_tasks <= spark.sparkContext.defaultParallelism
        else df
    )


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce partitions so that each task reads many file splits, without a shuffle.

    Sketches and top-k lists are built per task and merged in one place. Coalescing makes the
    number of partial results scale with the cluster size rather than the table size.
    """
    return df.coalesce(
        df.sparkSession.sparkContext.defaultParallelism * PARTIAL_AGGREGATES_PER_CORE
    )
