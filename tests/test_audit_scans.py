"""Tests that the audit export scans the clean table only when shared aggregates are not enough."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cleaning, monitoring, skew
from riskloom.plans import audit_export
from riskloom.plans.clean_table import CLEAN_TABLE
from riskloom.queries.audit import SQL_BY_EXPORT
from riskloom.sources.tables import load, write_csv
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import make_dataframe, make_txn

HISTORY_EXPORTS = (
    "monitor_running_totals",
    "monitor_amount_ranks",
    "monitor_previous_amounts",
)
VOLUME_EXPORTS = (
    "monitor_fraud_by_type",
    "monitor_fraud_by_amount_range",
    "monitor_flag_versus_fraud",
)


def restrict_exports(monkeypatch, *names):
    selected_exports = {name: audit_export.EXPORTS[name] for name in names}
    monkeypatch.setattr(audit_export, "EXPORTS", selected_exports)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_volume_reports_do_not_scan_clean_table(
    spark, request, tables, tmp_path, monkeypatch
):
    data_dir = request.getfixturevalue(tables)

    def spy_write_csv(df, path):
        assert CLEAN_TABLE not in df._jdf.queryExecution().executedPlan().toString()
        assert_matches_sql(df, SQL_BY_EXPORT[path.rpartition("/")[2]], data_dir)
        write_csv(df, path)

    restrict_exports(monkeypatch, *VOLUME_EXPORTS)
    monkeypatch.setattr(audit_export, "write_csv", spy_write_csv)
    assert audit_export.run(
        load(spark, data_dir, "txn_log"), str(tmp_path)
    ).count() == len(VOLUME_EXPORTS)


def test_window_exports_sample_only_skewed_senders(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sampled_senders = []
    original_choose_cuts = skew._choose_cuts

    def spy_choose_cuts(df, sort_key):
        sampled_senders.append({row.name_orig for row in df.collect()})
        return original_choose_cuts(df, sort_key)

    restrict_exports(monkeypatch, *HISTORY_EXPORTS)
    monkeypatch.setattr(
        audit_export, "has_heavy_key", lambda *_: F.expr("name_orig <=> 'C0'")
    )
    monkeypatch.setattr(skew, "_choose_cuts", spy_choose_cuts)
    audit_export.run(load(spark, awkward_dir, "txn_log"), str(tmp_path))
    assert sampled_senders == [{"C0"}] * len(HISTORY_EXPORTS)


@pytest.mark.parametrize("k", [1, 3, 4, 10])
def test_pruning_by_segment_maxima_preserves_top_amounts(spark, k):
    step_amounts = [
        (1, 90),
        (1, 80),
        (1, 5),
        (2, 80),
        (None, 80),
        (3, 7),
        (3, 1),
        (4, None),
    ]
    rows = [
        make_txn(-n, step=step, amount=amount)
        for n, (step, amount) in enumerate(step_amounts)
    ]
    clean_df = cleaning.clean(make_dataframe(spark, "txn_log", rows * 2))
    pruned_df = monitoring.top_amounts(
        clean_df, k, monitoring.aggregate_by_segment(clean_df)
    )
    assert_same_rows(pruned_df, monitoring.top_amounts(clean_df, k))
