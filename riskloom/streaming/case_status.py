"""Track each case's status and assignee from the stream of analyst edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.cases import case_states
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming import runtime
from riskloom.streaming.copies import deduplicate_stream
from riskloom.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger


def get_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``start_case_status``."""
    return KeyedTable(
        spark,
        path,
        "txn_id bigint, case_status string, assignee string, edit_count bigint",
        ["txn_id"],
    )


def start_case_status(
    edits: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the current state of each case. Late-arriving edits never overwrite newer values."""
    deduped_df = deduplicate_stream(edits.drop("note"), ["edit_id"])
    states_df = case_states(deduped_df, ["case_status", "assignee"]).drop(
        "last_edited_at"
    )
    return runtime.start_upsert_query(
        states_df, get_status_table(edits.sparkSession, path), trigger
    )
