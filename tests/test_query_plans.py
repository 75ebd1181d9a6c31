"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from riskloom.operators import behaviour as sender_rules
from riskloom.operators.evaluation import compute_ranking_metrics
from riskloom.operators.risk import select_alerts as alerts_of
from riskloom.operators.risk import add_risk_columns
from riskloom.plans.dashboard_refresh import DashboardSummary
from riskloom.plans.reports import publish_alert_queue
from riskloom.plans.star_export import export_compact
from riskloom.plans.tracker import InvestigationTracker
from riskloom.queries import (
    alerts,
    audit,
    behaviour,
    evaluation,
    features,
    monitoring,
    streams,
    thresholds,
)
from riskloom.sources.tables import load


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan: str) -> set[str]:
    scans = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    return set(re.findall(r"(\w+)#", scans))


def test_partial_dedup_precedes_shuffle_and_amount_filter_is_pushed_down(
    spark, typical_dir
):
    plan = get_executed_plan(monitoring.large_transactions(spark, typical_dir))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert re.search(r"DataFilters: \[.*> 200000", before_shuffle)


def test_structuring_rule_prunes_unused_columns(spark, typical_dir):
    plan = get_executed_plan(monitoring.structuring_days(spark, typical_dir))
    assert get_scanned_columns(plan) == {
        "txn_id",
        "step",
        "amount",
        "name_orig",
        "name_dest",
    }


def test_threshold_sweep_scans_two_columns_once(spark, typical_dir):
    plan = get_executed_plan(thresholds.sweep(spark, typical_dir))
    assert plan.count("FileScan") == 1
    assert get_scanned_columns(plan) == {"is_fraud", "fraud_probability"}


def test_circular_pairs_need_no_join(spark, typical_dir):
    assert "Join" not in get_executed_plan(
        monitoring.circular_pairs(spark, typical_dir)
    )


def test_risk_scores_need_no_shuffle(spark, typical_dir):
    assert "Exchange" not in get_executed_plan(alerts.risk_scores(spark, typical_dir))


def test_histogram_reuses_exchange_across_passes(spark, typical_dir):
    histogram_df = features.amount_histogram(spark, typical_dir)
    histogram_df.collect()
    assert "ReusedExchange" in get_executed_plan(histogram_df)


@pytest.mark.parametrize(
    "query",
    [
        behaviour.running_totals,
        behaviour.amount_spikes,
        evaluation.roc_curve_points,
        thresholds.cheapest_per_cost_setting,
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, typical_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(query(spark, typical_dir))
    )


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (
            lambda df, output_dir: publish_alert_queue(
                add_risk_columns(df), output_dir
            ),
            2,
        ),
        (lambda df, output_dir: export_compact(add_risk_columns(df), output_dir), 6),
        (lambda df, _: sender_rules.running_totals(df), 1),
        (lambda df, _: sender_rules.amount_ranks(df), 1),
        (lambda df, _: sender_rules.previous_amounts(df), 1),
        (lambda df, _: compute_ranking_metrics(df), 1),
    ],
    ids=["queue", "star", "totals", "ranks", "previous", "ranking"],
)
def test_job_scans_input_expected_number_of_times(
    spark, awkward_dir, tmp_path, job, passes
):
    scores_df = load(spark, awkward_dir, "score_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(scores_df.mapInArrow(count_rows, scores_df.schema), str(tmp_path)).collect()
    assert rows_read.value == passes * scores_df.count()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet and CSV write in a test, keyed by output path."""
    plans = {}

    def with_plan_capture(write_method):
        def wrapper(writer, path, *args, **kwargs):
            plans[path] = get_executed_plan(writer._df)
            write_method(writer, path, *args, **kwargs)

        return wrapper

    for fmt in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, fmt, with_plan_capture(getattr(DataFrameWriter, fmt))
        )
    return plans


def get_last_plan(plans, path_fragment):
    return [plan for path, plan in plans.items() if path_fragment in path][-1]


def is_filtered_before_shuffle(plan, join_key):
    semi_join_pattern = (
        rf"BroadcastHashJoin \[xxhash64\({join_key}#.*?LeftSemi(.*?)FileScan"
    )
    subplans = re.findall(semi_join_pattern, plan, re.DOTALL)
    return bool(subplans) and not any("Exchange" in subplan for subplan in subplans)


def test_incremental_merge_prefilters_history(
    spark, awkward_dir, tmp_path, written_plans
):
    edits_df = load(spark, awkward_dir, "case_edits")
    tracker = InvestigationTracker(spark, str(tmp_path))
    tracker.open_cases(
        alerts_of(add_risk_columns(load(spark, awkward_dir, "score_log")))
    )
    tracker.merge(edits_df.where("edit_id >= 5"))
    tracker.merge(edits_df.where("edit_id < 5"))
    assert is_filtered_before_shuffle(
        get_last_plan(written_plans, "/journal/"), "edit_id"
    )
    assert is_filtered_before_shuffle(get_last_plan(written_plans, "/cases/"), "txn_id")


def test_dashboard_refresh_pushes_down_range_filters(
    spark, awkward_dir, tmp_path, written_plans
):
    DashboardSummary(spark, str(tmp_path)).refresh(
        load(spark, awkward_dir, "score_log")
    )
    plan = get_last_plan(written_plans, "/version=")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(scored_at", plan)


def test_micro_batches_prefilter_senders_and_prune_partitions(
    spark, awkward_dir, written_plans
):
    streams.amount_spikes(spark, awkward_dir)
    assert is_filtered_before_shuffle(
        get_last_plan(written_plans, "/spikes-"), "name_orig"
    )
    streams.quick_round_trips(spark, awkward_dir)
    plan = get_last_plan(written_plans, "/round_trips/")
    assert re.search(r"PartitionFilters: \[[^]]*period#\w+ IN", plan)


def test_audit_queries_reuse_cached_aggregates(spark, awkward_dir, written_plans):
    audit.export_all(spark, awkward_dir)
    assert sum("InMemoryTableScan" in plan for plan in written_plans.values()) == 11
