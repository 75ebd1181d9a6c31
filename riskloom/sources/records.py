"""Helpers for single-row records (metrics, rules, model settings) and small static tables."""

import time
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.files import SUCCESS_MARKER_OPTIONS


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, in one partition so it is written as one file.

    Converting through Arrow yields a local relation: the planner knows its size, and reading it
    does not start a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_records(*records: DataFrame) -> DataFrame:
    """Lazily combine single-row DataFrames with disjoint columns into one row."""
    unioned_df = union_by_name(records)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def as_metric_rows(record: DataFrame) -> DataFrame:
    """Unpivot a numeric record into (metric, value) rows."""
    values_df = record.select(
        *[record[name].cast("double").alias(name) for name in record.columns]
    )
    return values_df.unpivot([], record.columns, "metric", "value")


def count_rows_by_table(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's name in ``label_col`` and its number of rows in ``row_count``."""
    return union_by_name(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def materialize_record(record: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row record and return it as a local DataFrame."""
    return create_local_dataframe(record.sparkSession, record.collect(), record.schema)


def with_runtime(record: DataFrame, start_time: float) -> DataFrame:
    """Set ``runtime_sec`` to the time elapsed since ``start_time``, a ``time.monotonic`` value."""
    return record.withColumn(
        "runtime_sec", F.lit(round(time.monotonic() - start_time, 1))
    )


def write_record(record: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the record as a single JSON object and read it back."""
    writer = record.repartition(1).write.options(**SUCCESS_MARKER_OPTIONS)
    writer.json(path, mode="overwrite", ignoreNullFields=False)
    return read_record(record.sparkSession, path, record.schema)


def read_record(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a compact or pretty-printed JSON record with the given schema."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
