"""Tests for the outputs of the cleaning, tuning and reporting jobs."""

import pytest
from pyspark.sql import functions as F

from riskloom.models.encoding import FeatureEncoder, Scaler
from riskloom.operators import cleaning, kpis, monitoring, risk, star, thresholds
from riskloom.plans import (
    audit_export,
    clean_table,
    feature_tables,
    reports,
    star_export,
    tuning,
)
from riskloom.policy import Costs
from riskloom.queries import reporting
from riskloom.queries.inputs import load_scored_log
from riskloom.sources.records import write_record
from riskloom.sources.tables import load
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.outputs import read_csv_rows, read_json_record
from tests.samples import make_dataframe, make_txn, write_tables


def test_cleaning_writes_clean_table_and_validation_findings(spark, tmp_path):
    rows = [
        make_txn(1, txn_type=" transfer "),
        make_txn(2, new_balance_orig="400.01"),
        make_txn(3, amount=None),
        make_txn(4, amount=0),
        make_txn(5, step=2, new_balance_dest=0),
    ]
    raw_df = make_dataframe(spark, "txn_log", rows)
    clean_table.build(raw_df.limit(1), str(tmp_path))
    clean_df = clean_table.build(raw_df, str(tmp_path))
    clean_table.validate(raw_df, str(tmp_path))

    assert sorted(row.txn_id for row in clean_df.collect()) == [1, 3, 5]
    failing_df = spark.read.parquet(f"{tmp_path}/findings/failing_rows").select(
        "txn_id", "check_name"
    )
    assert sorted(failing_df.collect()) == [
        (2, "sender_balance"),
        (3, "missing_value"),
        (5, "receiver_balance"),
    ]
    [duplicate_key] = spark.read.parquet(f"{tmp_path}/findings/repeated_keys").collect()
    assert (duplicate_key.dup_count, duplicate_key.first_txn_id) == (2, 1)
    failures = {
        row["check_name"]: row["failures"]
        for row in read_csv_rows(tmp_path / "failures_per_check")
    }
    assert (len(failures), failures["invalid_amount"], failures["unknown_type"]) == (
        6,
        "1",
        "0",
    )


def test_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = cleaning.clean(load(spark, awkward_dir, "txn_log"))
    assert_same_rows(cleaning.clean(clean_df), clean_df)


@pytest.mark.parametrize("probe_rows", [5, 22])
def test_duplicates_do_not_displace_top_amounts(spark, probe_rows):
    raw_df = make_dataframe(
        spark, "txn_log", [make_txn(n, amount=min(n, 10)) for n in range(30)]
    )
    top_df = monitoring.top_amounts(cleaning.clean_largest(raw_df, 3, probe_rows), 3)
    assert [row.txn_id for row in top_df.collect()] == [10, 9, 8]


def test_audit_rerun_overwrites_exports_including_empty_results(
    spark, awkward_dir, tmp_path
):
    audit_export.run(load(spark, awkward_dir, "txn_log"), str(tmp_path))
    row_counts = dict(
        audit_export.run(
            make_dataframe(spark, "txn_log", [make_txn(1)]), str(tmp_path)
        ).collect()
    )
    assert row_counts == {
        name: len(read_csv_rows(tmp_path / "exports" / name))
        for name in audit_export.EXPORTS
    }
    assert set(row_counts.values()) == {0, 1}
    [empty_csv] = (tmp_path / "exports" / "monitor_repeated_pairs").glob("*.csv")
    assert empty_csv.read_text() == "name_orig,name_dest,transfer_count\n"


def test_feature_names_list_types_in_code_point_order(spark, tmp_path):
    rows = [
        make_txn(n, txn_type=txn_type)
        for n, txn_type in enumerate(["b", "\U0001f600", "\uff21", "B", None])
    ]
    vectors_df = feature_tables.write_vectors(
        make_dataframe(spark, "txn_log", rows), str(tmp_path)
    )
    names = read_json_record(tmp_path / "feature_names")["features"]
    assert names[12:] == [
        "high_amount",
        "type_B",
        "type_b",
        "type_\uff21",
        "type_\U0001f600",
    ]
    assert {len(row.features) for row in vectors_df.collect()} == {len(names)}


def test_one_hot_encoding_handles_high_cardinality_types(spark):
    df = make_dataframe(
        spark, "txn_log", [make_txn(n, txn_type=f"T{n:05}") for n in range(10_050)]
    )
    vectors_df = FeatureEncoder.fit(df).transform(df.where("txn_id IN (0, 10049)"))
    scaled_df = Scaler.fit(vectors_df).transform(vectors_df)
    for row in [*vectors_df.collect(), *scaled_df.collect()]:
        indicators = row.features[13:]
        assert indicators.index(1) == row.txn_id
        assert (len(indicators), indicators.count(1)) == (10_050, 1)


def test_probability_of_exactly_six_percent_is_not_flagged_at_sixth_threshold(spark):
    scores_df = make_dataframe(
        spark, "score_log", [make_txn(1, is_fraud=1, fraud_probability=0.06)]
    )
    true_positives = {
        row.threshold: row.tp
        for row in thresholds.sweep_thresholds(scores_df).collect()
    }
    assert (len(true_positives), true_positives[0.05], true_positives[0.06]) == (
        99,
        1,
        0,
    )


def test_tuning_minimises_cost_and_writes_nested_alert_rules(spark, tmp_path):
    outcomes = [(1, 0.905), (1, 0.205), (0, 0.305), (0, 0.305), (0, 0.0)]
    rows = [
        make_txn(n, is_fraud=label, fraud_probability=p)
        for n, (label, p) in enumerate(outcomes)
    ]
    scores_df = make_dataframe(spark, "score_log", rows)
    assert tuning.run(scores_df, str(tmp_path)).first().recommended_threshold == 0.01
    tuning.run(scores_df, str(tmp_path), Costs(missed_fraud=10, false_alarm=7.5))

    rules = read_json_record(tmp_path / "alert_rules")
    assert rules["cost_assumptions"] == {
        "missed_fraud_FN_usd": 10.0,
        "false_alarm_FP_usd": 7.5,
    }
    assert (rules["recommended_threshold"], rules["cost_saving_vs_ignore_pct"]) == (
        0.31,
        50.0,
    )
    assert rules["at_recommended"]["frauds_missed"] == 1
    assert rules["baseline_cost_review_everything"] == 37.5
    assert list(rules["kpi_alert_tiers"]) == ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
    assert len(read_csv_rows(tmp_path / "csv" / "threshold_sweep")) == 99


def test_report_includes_alerting_section_only_when_rules_exist(
    spark, awkward_dir, tmp_path
):
    scored_df = load_scored_log(spark, awkward_dir)
    write_record(kpis.compute_score_log_metrics(scored_df), f"{tmp_path}/metrics")
    (tmp_path / "alert_rules" / "_temporary").mkdir(parents=True)
    assert set(reports.write_executive_report(spark, str(tmp_path))) == {
        "summary",
        "headline",
        "run",
    }
    recommendation = tuning.run(scored_df, str(tmp_path)).first()
    reports.write_executive_report(spark, str(tmp_path))
    display_values = {
        row["label"]: row["display"]
        for row in read_csv_rows(tmp_path / "report" / "alerting")
    }
    assert (
        display_values["Expected cost"] == f"${recommendation.expected_cost_usd:,.0f}"
    )
    assert display_values["Frauds caught"] == str(recommendation.frauds_caught)
    tiers = [
        tuple(row.values())
        for row in read_csv_rows(tmp_path / "report" / "alert_tiers")
    ]
    assert (len(tiers), tiers[1]) == (
        4,
        ("HIGH", "risk_score from 50", "Priority queue (SLA 1h)"),
    )


def test_report_metrics_match_hand_calculated_values(spark, tmp_path):
    outcomes = [(1, 0.9)] * 29 + [(1, 0.305)] * 61 + [(1, 0.0)] * 10
    outcomes += [(0, 0.305)] * 1_000 + [(0, 0.055)] * 900
    rows = [
        make_txn(n, is_fraud=label, fraud_probability=p)
        for n, (label, p) in enumerate(outcomes)
    ]
    data_dir = write_tables(tmp_path, score_log=rows)

    display_values = [
        row.display
        for row in sorted(reporting.alerting_figures(spark, data_dir).collect())
    ]
    assert (
        display_values == "$500 $8 0.06 90 100 0.9 1090 $13,000 $50,000 74.0%".split()
    )
    [(*summary, runtime)] = reporting.summary_metrics(spark, data_dir).collect()
    auc = round((29 * 1_900 + 61 * (900 + 1_000 / 2)) / (100 * 1_900), 4)
    assert summary == [2_000, 100, 5.0, auc, 28, 0.5, 29, 0]
    assert runtime > 0


def test_summary_metrics_match_reference_sql(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        metrics_df = reporting.summary_metrics(spark, data_dir).drop("runtime_sec")
        assert_matches_sql(metrics_df, reporting.SUMMARY_METRICS_SQL, data_dir)


def test_alert_queue_export_is_sorted_by_queue_position(spark, awkward_dir, tmp_path):
    queue_df = reports.publish_alert_queue(
        load_scored_log(spark, awkward_dir), str(tmp_path)
    )
    positions = [
        int(row["queue_position"])
        for row in read_csv_rows(tmp_path / "csv" / "alert_queue")
    ]
    assert positions == list(range(1, queue_df.count() + 1))


def test_compact_star_schema_is_exported_as_csv(spark, awkward_dir, tmp_path):
    fact_df = star_export.export_compact(
        load_scored_log(spark, awkward_dir), str(tmp_path)
    )
    row_counts = {
        folder.name: len(read_csv_rows(folder))
        for folder in (tmp_path / "csv").iterdir()
    }
    assert row_counts == {
        "fact_transactions": fact_df.count(),
        "dim_transaction_type": fact_df.select("type_key").dropna().distinct().count(),
        "dim_date": fact_df.select("step").dropna().distinct().count(),
        "dim_risk_level": 4,
        "kpi_measures": 10,
        "relationships": 3,
    }


@pytest.mark.parametrize(
    "damage",
    [lambda dim_df: dim_df.where("step > 0"), lambda dim_df: dim_df.union(dim_df)],
)
def test_key_check_detects_missing_and_duplicate_dimension_rows(
    spark, awkward_dir, damage
):
    scores_df = load(spark, awkward_dir, "score_log")
    with pytest.raises(star_export.ReferentialIntegrityError, match="dim_date"):
        star_export.check_keys(
            scores_df, {"dim_date": damage(star.build_time_dimension(scores_df))}
        )


def test_grouped_measures_match_cube_slice(spark, awkward_dir):
    scored_df = load_scored_log(spark, awkward_dir)
    daily_df = star.compute_measures(scored_df, ["day"])
    assert_same_rows(
        daily_df,
        star.build_measure_cube(scored_df)
        .where("rolled_up = 6")
        .select(*daily_df.columns),
    )


def test_auto_approved_sample_is_one_percent_and_deterministic(spark):
    scored_df = spark.range(200_000).selectExpr(
        "id AS txn_id",
        "1 AS step",
        "1 AS amount",
        "IF(id % 2 = 0, 24.99D, 25D) AS risk_score",
    )
    sample_df = risk.sample_auto_approved(scored_df)
    assert sample_df.count() == pytest.approx(1000, abs=130)
    assert sample_df.agg(F.max("risk_score")).first() == (24.99,)
    subset_sample_df = risk.sample_auto_approved(
        scored_df.where("txn_id < 50000").repartition(3)
    )
    assert_same_rows(subset_sample_df, sample_df.where("txn_id < 50000"))
