"""The investigation tracker: one case per alert, updated incrementally from analyst edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.cases import case_states
from riskloom.operators.skew import prefilter_by_keys, salted_join
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import CASE_EDITS
from riskloom.sources.tables import append, filter_new_rows, read_or_empty
from riskloom.sources.workspace import Scratch

TRACKER_SCHEMA = (
    "txn_id bigint, risk_score double, case_status string, assignee string, note string, "
    "edit_count bigint, last_edited_at timestamp"
)


class InvestigationTracker:
    """Maintain the case table, an append-only journal of edits and a table of unmatched edits.

    A merge appends its edits to the journal and then recomputes the affected cases from the
    journal. Merges are therefore idempotent and independent of arrival order, and a partially
    applied merge can be recovered by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._cases = KeyedTable(spark, f"{folder}/cases", TRACKER_SCHEMA, ["txn_id"])
        self._journal_path = f"{folder}/journal"
        self._unmatched_path = f"{folder}/unmatched_edits"

    def cases(self) -> DataFrame:
        """Return the current state of every case."""
        return self._cases.read()

    def unmatched_edits(self) -> DataFrame:
        """Return the edits that had no matching case on arrival and still have none."""
        return self._without_case(self._edits(self._unmatched_path))

    def open_cases(self, alerts_df: DataFrame) -> None:
        """Create a case for each alert that has none, applying any edits that arrived earlier."""
        with Scratch(self._spark, "tracker") as scratch:
            alerts_df = scratch.save(alerts_df.select("txn_id", "risk_score"))
            self._restate(
                filter_new_rows(alerts_df, self._cases_named_in(alerts_df), ["txn_id"])
            )

    def merge(self, batch_df: DataFrame) -> None:
        """Apply a batch of edits and record those that match no case.

        Scans of the existing tables are prefiltered by the batch's keys.
        """
        with Scratch(self._spark, "tracker") as scratch:
            edits_df = scratch.save(batch_df.select(*CASE_EDITS.names).distinct())

            def update_cases() -> None:
                self._append_new(edits_df, self._journal_path, edits_df)
                edited_ids_df = edits_df.select("txn_id").distinct()
                self._restate(
                    self._cases_named_in(edits_df).join(
                        edited_ids_df, "txn_id", "left_semi"
                    )
                )

            def append_unmatched_edits() -> None:
                self._append_new(
                    self._without_case(edits_df), self._unmatched_path, edits_df
                )

            run_concurrently(self._spark, update_cases, append_unmatched_edits)

    def _edits(self, path: str) -> DataFrame:
        return read_or_empty(self._spark, path, CASE_EDITS)

    def _cases_named_in(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the cases whose ``txn_id`` appears in ``keys_df``."""
        cases_df = self._cases.read(
            lambda df: prefilter_by_keys(df, keys_df, ["txn_id"])
        )
        return cases_df.select("txn_id", "risk_score")

    def _without_case(self, edits_df: DataFrame) -> DataFrame:
        cases_df = self._cases_named_in(edits_df)
        joined_df = salted_join(
            edits_df, cases_df, ["txn_id"], "edit_id", keep_unmatched=True
        )
        return joined_df.where(F.col("risk_score").isNull()).drop("risk_score")

    def _append_new(self, edits_df: DataFrame, path: str, batch_df: DataFrame) -> None:
        existing_df = prefilter_by_keys(self._edits(path), batch_df, ["edit_id"])
        append(filter_new_rows(edits_df, existing_df, ["edit_id"]), path)

    def _restate(self, cases_df: DataFrame) -> None:
        edits_df = prefilter_by_keys(
            self._edits(self._journal_path), cases_df, ["txn_id"]
        )
        self._cases.upsert(
            cases_df.join(case_states(edits_df), "txn_id", "left").fillna(
                0, "edit_count"
            )
        )
