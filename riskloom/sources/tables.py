"""Readers and writers for Parquet and CSV tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources import files, schemas
from riskloom.sources.records import create_local_dataframe

# RFC 4180 quoting, preserving whitespace and microseconds so that exports round-trip losslessly.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Validate that ``rows`` has the column names and types in ``schema`` and select them."""
    actual_types = dict(rows.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return rows.select(*schema.names)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard input table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if it does not exist."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return create_local_dataframe(spark, [], schema)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bucketed(rows: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write like ``write_table``, bucketed so that grouping or joining on ``key`` needs no shuffle.

    Spark only reads bucketing metadata from a catalog, so the files are temporarily registered as
    an external table. Other readers see a plain Parquet table.
    """
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    # The catalog would resolve a relative path against the warehouse directory.
    qualified_path = files.qualify_path(spark, path)
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", "overwrite", path=qualified_path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def append(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to the Parquet table at ``path`` as a new ``load`` partition.

    Spark's append mode shares one staging directory between writes, so it would also commit task
    output left behind by a killed job. A separate directory per load prevents this.
    """
    rows.write.parquet(f"{path}/load={uuid.uuid4()}", partitionBy=partition_by)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Every part file includes the header."""
    rows.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool | None = None
) -> DataFrame:
    """Read a CSV export, failing if a header or value does not match the schema.

    A file is splittable across tasks only if no value contains a line break. If ``multi_line`` is
    None, an initial scan detects this by looking for lines with an unclosed quote.
    """
    if multi_line is None:
        has_unclosed_quote = F.regexp_count("value", F.lit('"')) % 2 == 1
        multi_line = not spark.read.text(path).where(has_unclosed_quote).isEmpty()
    # A null sentinel that never occurs in the data lets Spark distinguish "" from null.
    reader = spark.read.schema(schema).options(**CSV_DIALECT, nullValue="\uffff")
    return reader.csv(path, multiLine=multi_line, enforceSchema=False, mode="FAILFAST")


def publish_table(
    rows: DataFrame, folder: str, name: str, order: Sequence[str | Column] = ()
) -> DataFrame:
    """Write ``<folder>/<name>`` for downstream jobs and ``<folder>/csv/<name>`` for users and BI.

    If ``order`` is given, the CSV rows are globally sorted across part files in file name order.
    """
    stored_df = write_table(rows, f"{folder}/{name}")
    write_csv(stored_df.orderBy(*order) if order else stored_df, f"{folder}/csv/{name}")
    return stored_df


def filter_new_rows(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using a null-safe anti join.

    Appending only these rows makes a load idempotent: after a partial append, a retry adds
    exactly the missing rows.
    """
    existing_keys_df = existing_df.select(
        *[F.col(key).alias(f"_stored_{key}") for key in keys]
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys]
    return rows.join(existing_keys_df, join_condition, "left_anti")
