"""Incremental loads give the same tables when batches are split, replayed or interrupted."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.functions.clock import is_on_utc_date
from riskloom.operators import risk
from riskloom.plans.dashboard_refresh import DashboardSummary
from riskloom.plans.governance import update_metrics_history
from riskloom.plans.incremental_clean import IncrementalCleanTable
from riskloom.plans.tracker import InvestigationTracker
from riskloom.queries.alerts import INVESTIGATION_TRACKER_SQL, UNMATCHED_EDITS_SQL
from riskloom.queries.cleaning import MERGED_DELIVERIES_SQL
from riskloom.queries.inputs import load_scored_log
from riskloom.queries.reporting import DASHBOARD_SUMMARY_SQL
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import load
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import make_dataframe, make_txn

DAYS = [date(2026, 3, day) for day in (2, 3, 4)]


def test_rerunning_merge_completes_partial_delivery(spark, awkward_dir, tmp_path):
    log = load(spark, awkward_dir, "txn_log")
    feed = load(spark, awkward_dir, "txn_feed")
    table = IncrementalCleanTable(spark, str(tmp_path / "clean"))
    table.load_history(log)
    in_partial_delivery = is_on_utc_date(F.col("sent_at"), DAYS[0]) & (
        F.col("txn_id") < 2100
    )
    table.merge(feed.where(in_partial_delivery), DAYS[0])

    table.load_history(log)
    table.merge_feed(feed)
    table.merge(feed, DAYS[1])
    assert_matches_sql(table.read(), MERGED_DELIVERIES_SQL, awkward_dir)


def test_merge_feed_scans_source_once(spark, awkward_dir, tmp_path):
    feed = load(spark, awkward_dir, "txn_feed")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    IncrementalCleanTable(spark, str(tmp_path)).merge_feed(
        feed.mapInArrow(count_rows, feed.schema)
    )
    assert rows_read.value == feed.count()


def test_merge_feed_groups_by_utc_date_and_skips_null_timestamps(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Chisinau")
    # Daylight saving time ends at this instant in the session time zone.
    midnight = datetime(2020, 10, 25, tzinfo=UTC)
    null_fields = dict.fromkeys(["step", "amount", "name_orig", "name_dest"])
    rows = [
        make_txn(1, sent_at=None),
        make_txn(2, sent_at=midnight, **null_fields),
        make_txn(3, sent_at=midnight - timedelta(microseconds=1), **null_fields),
        *[make_txn(4, sent_at=midnight)] * 2,
        make_txn(5, sent_at=midnight + timedelta(days=1), amount=0),
    ]
    table = IncrementalCleanTable(session, str(tmp_path))
    for feed in ([], rows):
        table.merge_feed(make_dataframe(session, "txn_feed", feed))
    stored = sorted(table.read().select("txn_id", "delivered_on").collect())
    assert stored == [(3, date(2020, 10, 24)), (4, date(2020, 10, 25))]


def test_dashboard_refresh_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    scores = load(spark, awkward_dir, "score_log")
    summary = DashboardSummary(spark, str(tmp_path))
    for day in (DAYS[2], DAYS[0], DAYS[2]):
        summary.refresh(scores.where(is_on_utc_date(F.col("scored_at"), day)))
    assert summary.applied_runs() == [DAYS[0], DAYS[2]]
    summary.refresh(scores)
    assert summary.applied_runs() == DAYS
    assert_matches_sql(summary.read(), DASHBOARD_SUMMARY_SQL, awkward_dir)


def test_refresh_completes_partial_run_and_rejects_remainder_only(
    spark, awkward_dir, tmp_path
):
    scores = load(spark, awkward_dir, "score_log")
    before_noon = F.col("scored_at") < datetime(2026, 3, 3, 12, tzinfo=UTC)
    summary = DashboardSummary(spark, str(tmp_path))
    assert summary.refresh(scores.where(before_noon)) == DAYS[:2]
    with pytest.raises(ValueError, match="2026-03-03"):
        summary.refresh(scores.where(~before_noon))
    assert summary.refresh(scores, since=DAYS[2]) == [DAYS[2]]
    assert summary.refresh(scores) == [DAYS[1]]
    assert summary.refresh(scores) == summary.refresh(scores.where(before_noon)) == []
    assert_matches_sql(summary.read(), DASHBOARD_SUMMARY_SQL, awkward_dir)


def test_unmatched_edit_is_matched_when_its_alert_arrives(spark, awkward_dir, tmp_path):
    alerts = risk.select_alerts(load_scored_log(spark, awkward_dir))
    tracker = InvestigationTracker(spark, str(tmp_path))
    tracker.open_cases(alerts.where("txn_id < 50"))
    tracker.merge(load(spark, awkward_dir, "case_edits"))
    initial_unmatched_count = tracker.unmatched_edits().count()
    tracker.open_cases(alerts)
    assert tracker.unmatched_edits().count() < initial_unmatched_count
    assert_matches_sql(tracker.unmatched_edits(), UNMATCHED_EDITS_SQL, awkward_dir)
    assert_matches_sql(tracker.cases(), INVESTIGATION_TRACKER_SQL, awkward_dir)


def test_tracker_handles_out_of_order_replayed_and_interrupted_merges(
    spark, awkward_dir, tmp_path, monkeypatch
):
    edits = load(spark, awkward_dir, "case_edits")
    alerts = risk.select_alerts(load_scored_log(spark, awkward_dir))
    tracker = InvestigationTracker(spark, str(tmp_path))
    tracker.open_cases(alerts)
    analyst_fields = tracker.cases().drop("txn_id", "risk_score").distinct()
    assert analyst_fields.collect() == [(None, None, None, 0, None)]

    def raise_interrupted(*_):
        raise InterruptedError

    tracker.merge(edits.where("edit_id >= 200"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        tracker.merge(edits.where("edit_id < 220"))
    tracker.merge(edits.where("edit_id < 220"))
    tracker.open_cases(alerts)

    assert_matches_sql(tracker.cases(), INVESTIGATION_TRACKER_SQL, awkward_dir)
    unmatched_df = (
        edits.distinct().join(alerts, "txn_id", "left_anti").select(*edits.columns)
    )
    assert_same_rows(tracker.unmatched_edits(), unmatched_df)


def test_recomputing_one_week_preserves_other_weeks(spark, awkward_dir, tmp_path):
    scores = load(spark, awkward_dir, "score_log")
    path = str(tmp_path / "metrics")
    before = set(update_metrics_history(scores, path).collect())
    perfect_score = F.col("is_fraud").cast("double")
    second_week = scores.where("step BETWEEN 168 AND 335").withColumn(
        "fraud_probability", perfect_score
    )
    after = update_metrics_history(second_week, path).collect()
    assert [row.value for row in after if row.week == 2] == [1.0] * 7
    assert {row for row in after if row.week != 2} == {
        row for row in before if row.week != 2
    }
