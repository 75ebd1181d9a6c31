"""Incrementally refresh the dashboard's daily summary from new or extended scoring runs."""

from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import clock
from riskloom.functions.aggregates import fraud_count, sums, total_amount, txn_count
from riskloom.functions.numeric import MONEY_TOTAL_TYPE, or_zero
from riskloom.functions.risk import predicted_fraud
from riskloom.sources.keyed_table import KeyedTable

_KEYS = ("run", "day", "txn_type")
_SCHEMA = (
    "run date, day int, txn_type string, txn_count bigint, fraud_count bigint, "
    f"predicted_count bigint, total_amount {MONEY_TOTAL_TYPE}, first_micros bigint, last_micros bigint"
)


class _Extent(NamedTuple):
    """A scoring run's row count and its first and last ``scored_at`` in epoch microseconds."""

    rows: int
    first: int
    last: int

    def covers(self, other: "_Extent") -> bool:
        return (
            self.rows >= other.rows
            and self.first <= other.first
            and self.last >= other.last
        )


class DashboardSummary:
    """Totals per day and type. A scoring run is all rows with the same UTC ``scored_at`` date.

    Totals are stored per run and committed atomically with the record of applied runs. A failure
    cannot leave a run partially applied, and reprocessing a run is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS)

    def read(self) -> DataFrame:
        """Return the summary, with each row's number of contributing runs and latest run date."""
        grouped = self._table.read().groupBy("day", "txn_type")
        return grouped.agg(
            *sums("txn_count", "fraud_count", "predicted_count"),
            or_zero(F.sum("total_amount")).cast(MONEY_TOTAL_TYPE).alias("total_amount"),
            F.count("run").alias("run_count"),
            F.max("run").alias("last_run"),
        )

    def applied_runs(self) -> list[date]:
        """Return the sorted dates of the runs included in the summary."""
        return sorted(_collect_run_stats(self._table.read()))

    def refresh(self, scores: DataFrame, since: date | None = None) -> list[date]:
        """Upsert the runs in ``scores`` that are new or have gained rows, and return their dates.

        A run may be incomplete, but must always be supplied from its first row. Raises
        ``ValueError`` if a run is neither a superset nor a prefix of its already applied rows, or
        if ``scored_at`` is null. Only that column is read for unchanged runs, and runs before
        ``since`` are not read at all.
        """
        scored_at = F.col("scored_at")
        if since:
            scores = scores.where(scored_at >= datetime.combine(since, time(), UTC))
        run = clock.utc_date(scored_at).alias("run")
        micros = F.unix_micros(scored_at)
        time_bounds = [
            F.min(micros).alias("first_micros"),
            F.max(micros).alias("last_micros"),
        ]
        applied_stats = _collect_run_stats(self._table.read())
        changed_runs = []
        for run_date, incoming in _collect_run_stats(
            scores.groupBy(run).agg(txn_count(), *time_bounds)
        ).items():
            existing = applied_stats.get(run_date)
            if (
                existing
                and existing.covers(incoming)
                and existing.first == incoming.first
            ):
                continue
            if run_date is None or (
                existing
                and not (incoming.covers(existing) and incoming.rows > existing.rows)
            ):
                raise ValueError(
                    f"the rows of scoring run {run_date} do not make up the run so far"
                )
            changed_runs.append(run_date)
        if changed_runs:
            changed_scores = scores.where(
                clock.is_on_utc_date(scored_at, *changed_runs)
            )
            predicted_count = F.sum(predicted_fraud()).alias("predicted_count")
            grouped = changed_scores.groupBy(run, clock.day().alias("day"), "txn_type")
            self._table.upsert(
                grouped.agg(
                    txn_count(),
                    fraud_count(),
                    predicted_count,
                    total_amount(),
                    *time_bounds,
                )
            )
        return sorted(changed_runs)


def _collect_run_stats(totals: DataFrame) -> dict[date, _Extent]:
    aggregates = F.sum("txn_count"), F.min("first_micros"), F.max("last_micros")
    return {
        run: _Extent(*stats)
        for run, *stats in totals.groupBy("run").agg(*aggregates).collect()
    }
