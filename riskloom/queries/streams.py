"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import training
from riskloom.queries.alerts import CASE_STATES_CTE
from riskloom.queries.inputs import CLEAN_CTE, FRAUD_COUNT_SQL
from riskloom.sources import schemas
from riskloom.sources.tables import load, read_or_empty
from riskloom.sources.workspace import new_scratch_path
from riskloom.streaming import case_status, monitoring, round_trips, routing
from riskloom.streaming.runtime import read_stream

MESSAGES_CTE = (
    "messages AS (SELECT DISTINCT * FROM txn_feed WHERE amount > 0 OR amount IS NULL)"
)


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str = "txn_feed"
) -> DataFrame:
    return read_stream(
        spark, f"{data_dir}/{table_name}.parquet", schemas.TABLES[table_name]
    )


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed.

    There is no reference SQL because the arrival order of duplicates is non-deterministic.
    """
    path = f"{new_scratch_path(spark, 'stream')}/clean_feed"
    monitoring.start_cleaning(
        _read_table_stream(spark, data_dir), path
    ).awaitTermination()
    clean_df = read_or_empty(spark, path, schemas.TXN_FEED)
    return clean_df.select(
        "step", "name_orig", "name_dest", "amount", "txn_id", "sent_at", "txn_type"
    )


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's structuring alerts with their final totals."""
    path = f"{new_scratch_path(spark, 'stream')}/structuring_alerts"
    monitoring.start_structuring_alerts(
        _read_table_stream(spark, data_dir), path
    ).awaitTermination()
    return monitoring.get_structuring_table(spark, path).read()


STRUCTURING_ALERTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT name_orig, trunc(step / 24)::INT AS day, count(*) AS txn_count,
    sum(amount)::DECIMAL(25,2) AS total_amount
FROM (SELECT DISTINCT step, name_orig, name_dest, amount FROM messages)
WHERE step IS NOT NULL AND name_orig IS NOT NULL
GROUP BY ALL HAVING txn_count > 5 AND total_amount > 200000
"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's hourly total amount and transaction, fraud and late-arrival counts."""
    path = f"{new_scratch_path(spark, 'stream')}/hourly_volume"
    monitoring.start_hourly_volume(
        _read_table_stream(spark, data_dir), path
    ).awaitTermination()
    return monitoring.get_hourly_table(spark, path).read()


HOURLY_VOLUME_SQL = f"""
WITH {MESSAGES_CTE}
SELECT step, count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count,
    sum(amount)::DECIMAL(25,2) AS total_amount,
    count(*) FILTER (epoch(sent_at) >= epoch(DATE '2026-03-02') + 3600 * (step::BIGINT + 1))
        AS late_count
FROM messages WHERE step IS NOT NULL GROUP BY step
"""


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed transactions above three times the sender's historical average amount."""
    path = f"{new_scratch_path(spark, 'stream')}/amount_spikes"
    history = load(spark, data_dir, "txn_log")
    monitoring.start_spike_alerts(
        _read_table_stream(spark, data_dir), history, path
    ).awaitTermination()
    return read_or_empty(spark, path, monitoring.SPIKE_SCHEMA)


AMOUNT_SPIKES_SQL = f"""
WITH {CLEAN_CTE}, {MESSAGES_CTE}
SELECT txn_id, name_orig, step, amount, total::DOUBLE / n AS avg_amount
FROM messages
JOIN (SELECT name_orig, sum(amount) AS total, count(amount) AS n FROM clean GROUP BY ALL)
    USING (name_orig)
WHERE amount::DECIMAL(19,2) * n > 3 * total
"""


def quick_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find round trips (A -> B, then B -> A) in the feed that complete within 24 hours."""
    path = f"{new_scratch_path(spark, 'stream')}/round_trips"
    round_trips.start_round_trips(
        _read_table_stream(spark, data_dir), path
    ).awaitTermination()
    return read_or_empty(spark, path, round_trips.ROUND_TRIP_SCHEMA)


QUICK_ROUND_TRIPS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT there.txn_id AS first_txn_id, back.txn_id AS second_txn_id, there.name_orig, there.name_dest,
    back.step - there.step AS hours_apart
FROM messages there
JOIN messages back ON there.name_orig = back.name_dest AND there.name_dest = back.name_orig
WHERE there.name_orig <> there.name_dest AND back.step::BIGINT - there.step BETWEEN 0 AND 24
    AND (there.step < back.step OR there.txn_id < back.txn_id)
"""


def live_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's status and assignee after applying all streamed edits."""
    path = f"{new_scratch_path(spark, 'stream')}/case_status"
    case_status.start_case_status(
        _read_table_stream(spark, data_dir, "case_edits"), path
    ).awaitTermination()
    return case_status.get_status_table(spark, path).read()


LIVE_CASE_STATUS_SQL = f"""
WITH {CASE_STATES_CTE} SELECT txn_id, case_status, assignee, edit_count FROM states
"""


def score_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on the log, then use them to score and route the streaming feed."""
    output_dir = new_scratch_path(spark, "stream")
    model_dir = f"{output_dir}/{training.MODELS_DIR}"
    training.train_for_serving(load(spark, data_dir, "txn_log"), model_dir)
    routing.start_routing(
        _read_table_stream(spark, data_dir), model_dir, output_dir
    ).awaitTermination()
    return routing.read_routes(spark, output_dir)
