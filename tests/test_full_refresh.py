"""Tests for resuming an interrupted full refresh."""

from functools import partial

import pytest

from riskloom.plans import clean_table, full_refresh, star_export, training
from riskloom.plans.progress import StageTracker, compute_fingerprint
from riskloom.queries.models import REFRESHED_TABLE_SIZES_SQL
from riskloom.sources.tables import load
from tests.comparison import assert_matches_sql
from tests.outputs import read_csv_rows, read_json_record
from tests.samples import SMALL_MODEL_SETTINGS, make_txn, write_tables


def stop(*_):
    raise InterruptedError


def test_resumed_refresh_skips_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source_path = f"{awkward_dir}/txn_log.parquet"
    run_refresh = partial(
        full_refresh.run,
        spark,
        source_path,
        str(tmp_path),
        settings=SMALL_MODEL_SETTINGS,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star_export, "check_keys", stop)
        run_refresh()
    for part_file in (tmp_path / "fact_transactions").glob("*.parquet"):
        part_file.write_bytes(b"half-written")

    monkeypatch.setattr(training, "run", stop)
    monkeypatch.setattr(clean_table, "build", stop)
    assert_matches_sql(run_refresh(), REFRESHED_TABLE_SIZES_SQL, awkward_dir)

    metrics = read_json_record(tmp_path / "metrics")
    kpi_values = {
        row["metric"]: row["value"]
        for row in read_csv_rows(tmp_path / "csv" / "kpi_measures")
    }
    assert float(kpi_values["Model ROC AUC"]) == metrics["rf_auc"]
    assert (
        len(read_csv_rows(tmp_path / "csv" / "alert_queue"))
        == metrics["high_risk_flagged"]
    )


def test_stage_progress_applies_only_to_latest_fingerprint(spark, tmp_path):
    executed = []
    for fingerprint in ("monday", "monday", "tuesday", "monday"):
        StageTracker(spark, str(tmp_path), fingerprint).run(
            only_stage=partial(executed.append, fingerprint)
        )
    assert executed == ["monday", "tuesday", "monday"]


def test_new_data_at_same_path_changes_fingerprint(spark, tmp_path):
    data_dir = write_tables(tmp_path, txn_log=[make_txn(1)])
    original_fingerprint = compute_fingerprint(load(spark, data_dir, "txn_log"))
    assert compute_fingerprint(load(spark, data_dir, "txn_log")) == original_fingerprint
    write_tables(tmp_path, txn_log=[make_txn(1), make_txn(2)])
    assert compute_fingerprint(load(spark, data_dir, "txn_log")) != original_fingerprint
