"""Queries for ingesting, validating and cleaning the transaction log."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cleaning, validation
from riskloom.operators.spreading import repartition_if_small
from riskloom.plans import clean_table, sql_tables
from riskloom.plans.incremental_clean import IncrementalCleanTable
from riskloom.plans.ingest import LandingZone
from riskloom.queries.inputs import (
    CLEAN_COLUMNS_SQL,
    CLEAN_CTE,
    DISTINCT_CTE,
    FRAUD_COUNT_SQL,
    round_half_even_sql,
)
from riskloom.sources.inputs import preview
from riskloom.sources.schemas import SOURCE_COLUMN_NAMES
from riskloom.sources.tables import load
from riskloom.sources.workspace import new_scratch_path


def ingest_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed CSV lines and return each line's parsed values or quarantine reason."""
    landing_zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    landing_zone.load_by_position(
        repartition_if_small(load(spark, data_dir, "txn_csv"), "line_id")
    )
    return landing_zone.outcomes()


LINE_FIELDS_SQL = r"""
    [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
     FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
"""
VALIDATED_FIELDS_CTE = r"""judged AS (
    SELECT *, CASE
        WHEN NOT has_shape THEN 'shape'
        WHEN len([x FOR x IN [f[1], f[10], f[11]] IF x IS NOT NULL AND NOT (
                regexp_full_match(x, ' *[+-]?[0-9]+ *') AND try_cast(x AS INT) IS NOT NULL)])
           + len([x FOR x IN [f[3], f[5], f[6], f[8], f[9]] IF x IS NOT NULL AND NOT (
                regexp_full_match(x, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                AND try_cast(x AS DECIMAL(15,2)) IS NOT NULL)]) > 0 THEN 'number'
        WHEN length(f[2]) > 20 OR length(f[4]) > 50 OR length(f[7]) > 50 THEN 'length'
    END AS reject_reason, if(reject_reason IS NULL, f, NULL) AS v
    FROM fields
)"""
INGEST_LANDED_LINES_SQL = f"""
WITH fields AS (
    SELECT line_id, file_name, line_no, {LINE_FIELDS_SQL} AS f,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){{11}}') AS has_shape
    FROM txn_csv WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), {VALIDATED_FIELDS_CTE}
SELECT line_id, file_name, line_no, reject_reason,
    v[1]::INT AS step, v[2] AS txn_type, v[3]::DECIMAL(15,2) AS amount, v[4] AS name_orig,
    v[5]::DECIMAL(15,2) AS old_balance_orig, v[6]::DECIMAL(15,2) AS new_balance_orig,
    v[7] AS name_dest,
    v[8]::DECIMAL(15,2) AS old_balance_dest, v[9]::DECIMAL(15,2) AS new_balance_dest,
    v[10]::INT AS is_fraud, v[11]::INT AS is_flagged_fraud
FROM judged
"""


def load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed CSV lines, mapping columns by header, and return per-file load stats."""
    landing_zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    landing_zone.load(repartition_if_small(load(spark, data_dir, "txn_csv"), "line_id"))
    return landing_zone.load_record().drop("refusal")


LOAD_RECORD_SQL = f"""
WITH split AS (
    SELECT *, {LINE_FIELDS_SQL} AS cells,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted
    FROM (
        SELECT * REPLACE (if(line_no = 1 AND starts_with(line_text, chr(65279)),
            line_text[2:], line_text) AS line_text) FROM txn_csv
    )
), headers AS (
    SELECT file_name, cells AS names, {list(SOURCE_COLUMN_NAMES.values())} AS wanted
    FROM split WHERE line_no = 1 AND is_well_quoted
), fit AS (
    FROM headers WHERE list_sort([x FOR x IN names IF list_contains(wanted, x)]) = list_sort(wanted)
), fields AS (
    SELECT file_name, is_well_quoted AND len(cells) IS NOT DISTINCT FROM len(names) AS has_shape,
        [cells[list_position(names, x)] FOR x IN wanted] AS f
    FROM split LEFT JOIN fit USING (file_name) WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), {VALIDATED_FIELDS_CTE}
SELECT file_name, if(file_name IN (SELECT file_name FROM fit), 'loaded', 'refused') AS status,
    count(v) AS accepted_rows, count(reject_reason) AS rejected_rows,
    coalesce(sum(v[3]::DECIMAL(15,2)), 0)::DECIMAL(25,2) AS total_amount,
    count(DISTINCT v[4]) AS senders
FROM (SELECT DISTINCT file_name FROM txn_csv) LEFT JOIN judged USING (file_name) GROUP BY file_name
"""


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten unmodified rows of the raw log."""
    return preview(load(spark, data_dir, "txn_log"))


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw and clean tables in a new namespace and return their column profile."""
    raw_df = load(spark, data_dir, "txn_log")
    namespace = f"payments_{uuid.uuid4().hex}"
    return sql_tables.publish(raw_df, namespace, new_scratch_path(spark, "sql-tables"))


def _column_profile_sql(table: str, source: str, extra_columns: list[str]) -> list[str]:
    return [
        f"""SELECT '{table}' AS table_name, '{SOURCE_COLUMN_NAMES.get(name, name)}' AS column_name,
            {position} AS position, count(*) AS row_count, count(*) - count(x) AS null_count,
            count(DISTINCT x) AS distinct_count, min(n) AS min_value, max(n) AS max_value
        FROM (
            SELECT {name} AS x, if(typeof(x) = 'VARCHAR', NULL, x)::DECIMAL(25,2) AS n FROM {source}
        )"""
        for position, name in enumerate(
            ["txn_id", *SOURCE_COLUMN_NAMES, *extra_columns], start=1
        )
    ]


COLUMN_PROFILE_SQL = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    _column_profile_sql("transactions", "txn_log", [])
    + _column_profile_sql(
        "transactions_clean",
        "clean",
        [
            "balance_error",
            "dest_balance_error",
            "high_amount_flag",
            "suspicious_type_flag",
            "day",
        ],
    )
)


def build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and its data quality results, and return the table."""
    return clean_table.build(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "clean")
    )


CLEAN_TABLE_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def merge_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean table from the log, merge the feed day by day, and return the table."""
    table = IncrementalCleanTable(spark, new_scratch_path(spark, "incremental-clean"))
    table.load_history(load(spark, data_dir, "txn_log"))
    table.merge_feed(load(spark, data_dir, "txn_feed"))
    return table.read()


MERGED_DELIVERIES_SQL = f"""
SELECT {CLEAN_COLUMNS_SQL}, delivered_on
FROM (
    SELECT * FROM txn_log
    UNION ALL BY NAME
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS delivered_on FROM txn_feed
)
WHERE amount > 0 OR amount IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY step, name_orig, name_dest, amount ORDER BY delivered_on NULLS FIRST, txn_id)
"""


def remove_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the log and return each row with its occurrence count."""
    return cleaning.deduplicate_with_counts(load(spark, data_dir, "txn_log"))


EXACT_DUPLICATES_SQL = """
SELECT min(txn_id) AS txn_id, * EXCLUDE (txn_id), count(*) AS copies FROM txn_log GROUP BY ALL
"""


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each row's key (step, accounts, amount) occurs before deduplication."""
    return cleaning.mark_duplicates(load(spark, data_dir, "txn_log"))


DUPLICATE_KEY_COUNTS_SQL = """
SELECT txn_id, step, name_orig, name_dest, amount, count(*) OVER copies AS dup_count,
    (txn_id = min(txn_id) OVER copies)::INT AS kept
FROM txn_log WHERE amount > 0 OR amount IS NULL
WINDOW copies AS (PARTITION BY step, name_orig, name_dest, amount)
"""


def validation_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction and failed data quality check."""
    return clean_table.validate(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "validation")
    )


VALIDATION_VIOLATIONS_SQL = """
WITH valid AS (
    SELECT *, upper(trim(txn_type, ' ')) AS kind FROM txn_log WHERE amount > 0 OR amount IS NULL
)
SELECT txn_id, 'invalid_amount' AS check_name FROM txn_log WHERE amount <= 0
UNION ALL SELECT txn_id, 'missing_value' FROM valid
    WHERE step IS NULL OR kind IS NULL OR amount IS NULL
UNION ALL SELECT txn_id, 'unknown_type' FROM valid
    WHERE kind NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
UNION ALL SELECT txn_id, 'negative_balance' FROM valid
    WHERE old_balance_orig < 0 OR new_balance_orig < 0
        OR old_balance_dest < 0 OR new_balance_dest < 0
UNION ALL SELECT txn_id, 'sender_balance' FROM valid
    WHERE kind IN ('TRANSFER', 'CASH_OUT') AND old_balance_orig - amount <> new_balance_orig
UNION ALL SELECT txn_id, 'receiver_balance' FROM valid
    WHERE kind IN ('TRANSFER', 'CASH_OUT') AND new_balance_dest - old_balance_dest <> amount
"""


def data_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and retained by each cleaning method."""
    return validation.compute_load_counters(load(spark, data_dir, "txn_log"))


DATA_QUALITY_COUNTERS_SQL = f"""
WITH {CLEAN_CTE}, {DISTINCT_CTE}
SELECT (SELECT count(*) FROM txn_log) AS raw_rows,
    count(*) AS clean_rows,
    (SELECT count(*) FROM txn_log) - count(*) AS dup_removed,
    {FRAUD_COUNT_SQL} AS fraud_count,
    {round_half_even_sql(f"100 * {FRAUD_COUNT_SQL}", "count(*) FILTER (is_fraud IN (0, 1))")} AS fraud_rate,
    count(*) - (SELECT count(*) FROM distinct_rows WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows,
    (SELECT count(*) FROM txn_log WHERE amount <= 0) AS invalid_amount_rows,
    (SELECT count(*) FROM clean) AS sql_clean_rows,
    (SELECT count(*) FROM txn_log WHERE amount > 0 OR amount IS NULL)
        - (SELECT count(*) FROM clean) AS key_dup_removed
FROM distinct_rows
"""
