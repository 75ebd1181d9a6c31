"""Model tests: holdout performance on the full dataset and edge cases on small datasets."""

import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from riskloom.models import isolation_tree, split
from riskloom.models.bundle import ModelBundle
from riskloom.models.isolation_forest import IsolationForest
from riskloom.models.settings import DEFAULT_SETTINGS
from riskloom.operators.features import NUMERIC_FEATURES
from riskloom.plans import governance, scoring, training
from riskloom.queries import models, streams
from riskloom.queries.cleaning import DATA_QUALITY_COUNTERS_SQL
from riskloom.sources.inputs import read_scores
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.tables import SchemaMismatch, load
from tests.comparison import assert_same_rows, run_sql
from tests.outputs import read_csv_rows, read_json_record
from tests.samples import SMALL_MODEL_SETTINGS, START_TIME, make_dataframe, make_txn


def pairwise_auc(pdf, score_col):
    """Compute ROC AUC by brute force over all (fraud, legitimate) pairs, counting ties as half."""
    positives, negatives = (
        pdf[pdf.is_fraud == label][score_col].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def run_measure_only_training(raw_df, folder):
    return training.run(raw_df, str(folder), SMALL_MODEL_SETTINGS, measure_only=True)


@pytest.fixture(scope="module")
def trained(spark, typical_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    log = load(spark, typical_dir, "txn_log")
    start_time = time.monotonic()
    return training.run(log, str(output_dir)), output_dir, time.monotonic() - start_time


def test_metrics_record_matches_holdout_scores(trained, typical_dir):
    run, output_dir, wall_time = trained
    metrics = read_json_record(output_dir / "metrics")
    scored = run.scored.toPandas()
    test = scored[scored.split == "test"]
    [counters] = run_sql(DATA_QUALITY_COUNTERS_SQL, typical_dir).to_pylist()
    for name in ("raw_rows", "clean_rows", "dup_removed", "fraud_count", "fraud_rate"):
        assert metrics[name] == counters[name]

    assert metrics["rf_auc"] == round(pairwise_auc(test, "fraud_probability"), 4) >= 0.9
    assert metrics["iso_auc"] == round(pairwise_auc(test, "anomaly_score"), 4) >= 0.7
    assert metrics["rf_ap"] >= 0.5
    confusion_counts = Counter(zip(test.is_fraud, test.fraud_probability > 0.5))
    cell_names = {(0, False): "tn", (0, True): "fp", (1, False): "fn", (1, True): "tp"}
    assert all(
        metrics[name] == confusion_counts[cell] for cell, name in cell_names.items()
    )
    cutoff = scored[scored.split == "train"].anomaly_score.quantile(
        1 - scored.is_fraud.mean()
    )
    is_detected = test[test.is_fraud == 1].anomaly_score > cutoff
    assert metrics["iso_recall"] == round(is_detected.mean(), 4)
    assert metrics["high_risk_flagged"] == (scored.risk_score > 50).sum()
    assert metrics["runtime_sec"] == pytest.approx(wall_time, rel=0.1)


def test_risk_columns_are_derived_from_model_outputs(trained):
    scored = trained[0].scored.toPandas()
    anomaly = scored.anomaly_score
    norm = ((anomaly - anomaly.min()) / (anomaly.max() - anomaly.min()) * 100).round(2)
    assert scored.fraud_probability.between(0, 1).all()
    assert anomaly.between(0, 1, inclusive="right").all()
    assert (scored.anomaly_score_norm == norm).all()
    assert np.allclose(
        scored.risk_score, 70 * scored.fraud_probability + 0.3 * norm, atol=0.00501
    )


def test_training_run_publishes_reports(spark, trained):
    _, output_dir, _ = trained
    row_counts = {
        "csv/top_high_risk": 500,
        "summary/top_high_risk": 200,
        "summary/risk_levels": 4,
        "summary/kpis": 19,
        "exploration/correlations": 196,
        "exploration/amount_histogram": 90,
        "evaluation/confusion_matrix": 4,
    }
    assert {
        name: len(read_csv_rows(output_dir / name)) for name in row_counts
    } == row_counts
    exported = read_scores(spark, f"{output_dir}/csv/scored_transactions", "csv")
    assert_same_rows(exported, read_scores(spark, f"{output_dir}/scored_transactions"))


def test_importances_sum_to_one_and_favour_numeric_features(
    spark, trained, typical_dir
):
    ranked = models.feature_importances(spark, typical_dir).orderBy("rank").collect()
    assert (
        ranked == trained[0].models.feature_importances(spark).orderBy("rank").collect()
    )
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert (
        sum(row.importance for row in ranked if row.feature in NUMERIC_FEATURES) > 0.5
    )


def test_batch_scoring_meets_min_auc_on_unseen_data(
    spark, trained, typical_dir, tmp_path
):
    feed = load(spark, typical_dir, "txn_feed")
    scored = scoring.score_batch(feed, f"{trained[1]}/models", str(tmp_path)).toPandas()
    assert sorted(scored.txn_id) == sorted({row.txn_id for row in feed.collect()})
    assert pairwise_auc(scored, "fraud_probability") >= 0.9
    assert pairwise_auc(scored, "anomaly_score") >= 0.7


def test_stream_scoring_meets_min_auc_on_unseen_data(spark, typical_dir):
    scores = streams.score_and_route(spark, typical_dir).select(
        "txn_id", "fraud_probability"
    )
    labels = (
        load(spark, typical_dir, "txn_feed").select("txn_id", "is_fraud").distinct()
    )
    assert (
        pairwise_auc(scores.join(labels, "txn_id").toPandas(), "fraud_probability")
        >= 0.9
    )


def test_interrupted_save_preserves_previous_models(
    spark, trained, tmp_path, monkeypatch
):
    old_bundle = replace(trained[0].models, forest=None)
    new_bundle = replace(
        old_bundle, scaler=replace(old_bundle.scaler, means=old_bundle.scaler.scales)
    )
    old_bundle.save(spark, str(tmp_path))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IsolationForest, "save", raise_interrupted)
        new_bundle.save(spark, str(tmp_path))
    assert ModelBundle.load(spark, str(tmp_path)).scaler == old_bundle.scaler
    new_bundle.save(spark, str(tmp_path))
    assert ModelBundle.load(spark, str(tmp_path)).scaler == new_bundle.scaler


def test_scores_match_after_reload_and_ignore_labels_and_other_rows(
    spark, trained, awkward_dir
):
    run, output_dir, _ = trained
    df = load(spark, awkward_dir, "txn_log")
    columns = ["txn_id", "fraud_probability", "anomaly_score"]
    before = run.models.score(df).select(*columns).dropna().collect()
    subset_df = df.where("txn_id < 1100").drop("is_fraud", "is_flagged_fraud")
    after = (
        ModelBundle.load(spark, f"{output_dir}/models")
        .score(subset_df)
        .select(*columns)
        .collect()
    )
    assert len(before) == df.count()
    assert sorted(after) == sorted(row for row in before if row.txn_id < 1100)
    with pytest.raises(SchemaMismatch, match="old_balance_dest is missing"):
        run.models.score(df.drop("old_balance_dest"))


def test_training_is_independent_of_partitioning_and_cores(
    spark, awkward_dir, tmp_path, monkeypatch
):
    replicated = load(spark, awkward_dir, "txn_log").withColumn(
        "n", F.expr("explode(sequence(1, 12))")
    )
    log = replicated.withColumns(
        {"txn_id": F.expr("txn_id * 20 + n"), "step": F.col("n")}
    ).drop("n")
    results = []
    for cores, df in [
        (2, log),
        (5, log.repartition(5).sortWithinPartitions(F.desc("txn_id"))),
    ]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        results.append(
            set(
                run_measure_only_training(df, tmp_path)
                .scored.drop("scored_at")
                .collect()
            )
        )
    assert results[0] == results[1]


@pytest.mark.parametrize("label", [0, 1])
def test_training_handles_single_class_and_constant_features(spark, tmp_path, label):
    rows = [make_txn(n, name_orig=f"C{n}", is_fraud=label) for n in range(6)]
    run = run_measure_only_training(make_dataframe(spark, "txn_log", rows), tmp_path)
    outputs = run.scored.select("fraud_probability", "anomaly_score_norm").distinct()
    assert outputs.collect() == [(float(label), 0.0)]
    assert run.metrics.first().rf_auc is None


def test_classifier_meets_min_auc_with_downsampled_legitimate_rows(spark, typical_dir):
    settings = replace(SMALL_MODEL_SETTINGS, classifier_trees=30, legitimate_share=0.1)
    log = load(spark, typical_dir, "txn_log")
    bundle, split_df = training.fit_on_train_split(log, settings, with_detector=False)
    holdout = bundle.score(split.filter_test_rows(split_df)).toPandas()
    assert pairwise_auc(holdout, "fraud_probability") >= 0.9


def test_stratified_split_is_exact_per_class_and_depends_on_seed(spark, awkward_dir):
    split_df = models.holdout_split(spark, awkward_dir)
    sizes = Counter((row.is_fraud, row.split) for row in split_df.collect())
    assert set(sizes) == {
        (label, subset) for label in (0, 1) for subset in ("train", "test")
    }
    for label in (0, 1):
        assert (
            abs(
                sizes[label, "test"]
                - (sizes[label, "test"] + sizes[label, "train"]) / 4
            )
            < 1
        )
    reseeded = split.stratified_split(
        split_df.drop("split"), replace(DEFAULT_SETTINGS, seed=1)
    )
    assert set(reseeded.collect()) != set(split_df.collect())


def test_random_split_is_uniform_across_id_ranges(spark):
    split_df = split.random_split(spark.range(40_000).toDF("txn_id"))
    per_range = (
        split.filter_test_rows(split_df)
        .groupBy(F.floor(F.col("txn_id") / 4000))
        .count()
    )
    counts = [row["count"] for row in per_range.collect()]
    assert sum(counts) == 10_000
    assert counts == pytest.approx([1000] * 10, abs=120)


def test_path_length_is_depth_plus_expected_leaf_depth():
    points = np.array([[0.0, 7.0]] * 5 + [[1.0, 7.0]])
    tree = isolation_tree.grow_tree(points, 3, np.random.default_rng(0))
    lengths = isolation_tree.path_lengths(points.T, *tree)
    assert lengths == pytest.approx([1 + isolation_tree.expected_depth(5)] * 5 + [1])
    assert isolation_tree.expected_depth(256) == pytest.approx(10.2448, abs=1e-4)


def test_injected_outliers_have_highest_anomaly_scores(spark):
    points = np.random.default_rng(0).normal(size=(2000, 3))
    points[:5] += 15
    vectors = create_local_dataframe(
        spark, enumerate(points), "txn_id long, features array<double>"
    )
    scored = IsolationForest.fit(vectors, DEFAULT_SETTINGS).with_score(vectors)
    assert {
        row.txn_id for row in scored.orderBy(F.desc("anomaly_score")).take(5)
    } == set(range(5))


def test_outlier_cutoff_uses_fraud_rate_as_contamination(spark, typical_dir):
    scores = models.anomaly_scores(spark, typical_dir).toPandas()
    cutoff = scores[scores.split == "train"].anomaly_score.quantile(
        1 - scores.is_fraud.mean()
    )
    assert abs((scores.split == "test").sum() - len(scores) / 4) < 1
    assert (scores.is_outlier == (scores.anomaly_score > cutoff)).all()
    assert pairwise_auc(scores, "anomaly_score") >= 0.7


@pytest.mark.parametrize(
    "query", [models.out_of_time_validation, models.feedback_retraining]
)
def test_classifier_generalizes_to_later_transactions(spark, typical_dir, query):
    assert (
        pairwise_auc(query(spark, typical_dir).toPandas(), "fraud_probability") >= 0.9
    )


def test_future_rows_do_not_leak_into_out_of_time_scores(spark, awkward_dir, tmp_path):
    def get_probabilities(raw_df):
        scores = governance.validate_out_of_time(
            raw_df, str(tmp_path), settings=SMALL_MODEL_SETTINGS
        )
        return {
            row.txn_id: row.fraud_probability
            for row in scores.where("txn_id < 9000").collect()
        }

    log = load(spark, awkward_dir, "txn_log")
    future_rows = [
        make_txn(9000 + n, step=700, txn_type="NEW", amount=10**9 + n, is_fraud=1)
        for n in range(50)
    ]
    assert get_probabilities(log) == get_probabilities(
        log.union(make_dataframe(spark, "txn_log", future_rows))
    )
    assert {"rf_auc", "rf_ap", "rf_precision", "rf_recall", "rf_f1"} <= set(
        read_json_record(tmp_path / "later_metrics")
    )


def test_retraining_overrides_labels_with_latest_verdicts(spark, tmp_path):
    history = [
        make_txn(n, amount=n + 1, is_fraud=label)
        for n, label in enumerate([0, 1, None, None, 1, 0])
    ]
    statuses = [
        (0, " Confirmed_Fraud"),
        (1, "false_positive"),
        (1, "open"),
        (2, "false_positive"),
        (4, "confirmed_fraud"),
    ]
    edits = [
        {
            "edit_id": edit_id,
            "txn_id": txn_id,
            "edited_at": START_TIME,
            "case_status": status,
        }
        for edit_id, (txn_id, status) in enumerate(statuses)
    ]
    rescored = governance.retrain_with_feedback(
        make_dataframe(spark, "score_log", history),
        make_dataframe(spark, "case_edits", edits),
        make_dataframe(spark, "txn_feed", [make_txn(99), make_txn(99)]),
        str(tmp_path),
        SMALL_MODEL_SETTINGS,
    )
    [row] = rescored.collect()
    assert (row.training_rows, row.training_frauds, row.relabelled_rows) == (5, 3, 2)
    batch_scores = scoring.score_batch(
        make_dataframe(spark, "txn_log", [make_txn(99)]),
        f"{tmp_path}/models",
        str(tmp_path),
    )
    assert batch_scores.first().fraud_probability == row.fraud_probability
