"""Read job inputs from Parquet, CSV or a catalog table and enforce their declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources import schemas
from riskloom.sources.landed_csv import parse_by_header, read_headers, read_lines
from riskloom.sources.tables import enforce_schema, read_csv

SUPPORTED_FORMATS = ("parquet", "csv", "table")


def read_with_schema(
    spark: SparkSession,
    location: str,
    schema: StructType,
    source_format: str = "parquet",
) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet directory, CSV export or catalog table."""
    if source_format == "parquet":
        return enforce_schema(spark.read.parquet(location), schema)
    if source_format == "table":
        column_mapping = {
            source: internal for internal, source in schemas.SOURCE_COLUMN_NAMES.items()
        }
        return enforce_schema(
            spark.table(location).withColumnsRenamed(column_mapping), schema
        )
    if source_format == "csv":
        return read_csv(spark, location, schema)
    raise ValueError(
        f"unknown format {source_format!r}; choose one of {SUPPORTED_FORMATS}"
    )


def read_transactions(
    spark: SparkSession, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Read the raw transaction log.

    CSV files have no ``txn_id``, so IDs are assigned in file order. Columns are matched by header
    name. A malformed line or invalid header fails the job rather than being silently dropped, so
    run files that may contain either through the ingest job first.
    """
    if source_format != "csv":
        return read_with_schema(spark, location, schemas.TXN_LOG, source_format)
    lines = read_lines(spark, location)
    error_message = F.format_string(
        "%s, line %d: bad %s", "file_name", "line_no", "reject_reason"
    )
    record = F.array(
        F.struct(F.col("line_id").alias("txn_id"), *schemas.TRANSACTION_COLUMNS)
    )
    validated = F.when(F.col("reject_reason").isNull(), record).otherwise(
        F.raise_error(error_message)
    )
    # Validate inside a generator so column pruning cannot remove the check. This also blocks
    # predicate pushdown, which would re-parse the line for each downstream filter.
    return parse_by_header(lines, read_headers(lines)).select(F.inline(validated))


def read_scores(
    spark: SparkSession, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Read transactions with both model scores from a score log or the training job's output."""
    schema = schemas.SCORE_LOG
    if (
        source_format == "csv"
        and "risk_score" in spark.read.csv(location, header=True).columns
    ):
        schema = schemas.SCORED_TRANSACTIONS
    return read_with_schema(spark, location, schema, source_format).select(
        *schemas.SCORE_LOG.names
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, unmodified. The scan stops once it has enough."""
    return df.limit(num_rows)
