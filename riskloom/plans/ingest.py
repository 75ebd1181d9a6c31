"""Ingestion of landed CSV files into the typed raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.concurrency import run_concurrently
from riskloom.functions.aggregates import sums, total_amount, txn_count
from riskloom.functions.numeric import MONEY_TOTAL_TYPE, or_zero
from riskloom.operators.skew import prefilter_by_keys
from riskloom.sources import files, schemas
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.landed_csv import (
    parse_by_header,
    parse_lines,
    read_headers,
    read_lines,
)
from riskloom.sources.records import union_by_name
from riskloom.sources.tables import append, filter_new_rows, read_or_empty
from riskloom.sources.workspace import Scratch

LINE_KEY_COLUMNS = ("file_name", "line_no")
RAW_TABLE_SCHEMA = StructType(
    [*schemas.TXN_LOG, *(schemas.TXN_CSV[name] for name in LINE_KEY_COLUMNS)]
)
QUARANTINE_SCHEMA = StructType(list(schemas.TXN_CSV)).add("reject_reason", "string")
LOAD_RECORD_SCHEMA = (
    "file_name string, status string, accepted_rows bigint, rejected_rows bigint, "
    f"total_amount {MONEY_TOTAL_TYPE}, senders bigint, refusal string"
)


class LandingZone:
    """The raw transaction table, quarantine table and per-file audit table in one directory.

    Lines are keyed by file name and line number, so loads are idempotent: reloading a file or
    retrying an interrupted load appends only the lines missing from each table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._raw_path = f"{folder}/transactions"
        self._quarantine_path = f"{folder}/quarantine"
        self._record = KeyedTable(
            spark, f"{folder}/files", LOAD_RECORD_SCHEMA, ["file_name"]
        )

    def transactions(self) -> DataFrame:
        """Return the accepted rows, whose ``txn_id`` is the source ``line_id``."""
        return read_or_empty(self._spark, self._raw_path, RAW_TABLE_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source, raw text and reject reason."""
        return read_or_empty(self._spark, self._quarantine_path, QUARANTINE_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return every ingested line with its parsed values or its reject reason."""
        lines_df = union_by_name(
            [
                self.transactions().withColumnRenamed("txn_id", "line_id"),
                self.quarantine(),
            ]
        )
        return lines_df.select(
            "line_id", *LINE_KEY_COLUMNS, "reject_reason", *schemas.TRANSACTION_COLUMNS
        )

    def load_record(self) -> DataFrame:
        """Return the status, refusal reason and totals for each file ingested by ``load``."""
        return self._record.read()

    def load(self, source: str | DataFrame) -> None:
        """Load CSV files, or a DataFrame of their numbered lines, matching columns by header name.

        A file with an invalid header is quarantined in full without blocking the other files.
        Lines read from files are assigned higher IDs than all previously loaded lines.
        """
        if isinstance(source, str):
            [max_line_id] = self.outcomes().agg(F.max("line_id")).first()
            source = read_lines(
                self._spark, source, first_line_id=(max_line_id or 0) + 1
            )
        headers_df = read_headers(source)
        self._store(parse_by_header(source, headers_df))
        self._record.upsert(self._reconcile(headers_df))

    def load_by_position(self, lines_df: DataFrame) -> None:
        """Load numbered lines whose columns are already in schema order, ignoring their headers."""
        self._store(parse_lines(lines_df))

    def _store(self, parsed_df: DataFrame) -> None:
        """Route lines to the raw or quarantine table, staging them first so they are parsed once."""
        with Scratch(self._spark, "ingest") as scratch:
            staged_df = scratch.save(parsed_df)
            is_accepted = F.col("reject_reason").isNull()
            accepted_df = staged_df.where(is_accepted).withColumnRenamed(
                "line_id", "txn_id"
            )
            run_concurrently(
                self._spark,
                lambda: self._add(accepted_df, self._raw_path, RAW_TABLE_SCHEMA),
                lambda: self._add(
                    staged_df.where(~is_accepted),
                    self._quarantine_path,
                    QUARANTINE_SCHEMA,
                ),
            )

    def _add(self, lines_df: DataFrame, path: str, schema: StructType) -> None:
        if files.exists(self._spark, path):
            existing_df = prefilter_by_keys(
                read_or_empty(self._spark, path, schema), lines_df, ["file_name"]
            )
            lines_df = filter_new_rows(lines_df, existing_df, LINE_KEY_COLUMNS)
        append(lines_df.select(*schema.names), path)

    def _reconcile(self, headers_df: DataFrame) -> DataFrame:
        """Compute ``LOAD_RECORD_SCHEMA`` rows for these files from the raw and quarantine tables."""
        accepted_df, rejected_df = (
            prefilter_by_keys(df, headers_df, ["file_name"])
            for df in (self.transactions(), self.quarantine())
        )
        sender_totals_df = accepted_df.groupBy("file_name", "name_orig").agg(
            txn_count(), total_amount()
        )
        reject_counts_df = rejected_df.groupBy("file_name").agg(
            txn_count("quarantined"),
            F.count_if(F.col("reject_reason") != "header").alias("broken"),
        )
        batch_files_df = headers_df.select(
            "file_name", "refusal", F.lit(1).alias("listed")
        )
        totals_df = (
            union_by_name([batch_files_df, sender_totals_df, reject_counts_df])
            .groupBy("file_name")
            .agg(
                F.max("refusal").alias("refusal"),
                F.count("name_orig").alias("senders"),
                *sums("listed", "txn_count", "total_amount", "quarantined", "broken"),
            )
        )
        # Once a file's header is fixed, earlier header rejections no longer count as rejected rows.
        is_loaded = F.isnull("refusal")
        rejected_count = F.when(is_loaded, F.col("broken")).otherwise(
            F.col("quarantined")
        )
        return totals_df.where(F.isnotnull("listed")).select(
            "file_name",
            F.when(is_loaded, "loaded").otherwise("refused").alias("status"),
            or_zero(F.col("txn_count")).alias("accepted_rows"),
            or_zero(rejected_count).alias("rejected_rows"),
            or_zero(F.col("total_amount")).cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            "senders",
            "refusal",
        )
