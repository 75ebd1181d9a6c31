"""Tests for the audit export on a clean table bucketed by sender."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cleaning, skew
from riskloom.plans import audit_export
from riskloom.sources.tables import load, read_csv, write_csv
from tests.comparison import assert_same_rows

HISTORY_EXPORTS = (
    "monitor_running_totals",
    "monitor_amount_ranks",
    "monitor_previous_amounts",
)
TOTALS_EXPORTS = ("monitor_structuring_days", "monitor_sender_error_counts")


@pytest.fixture
def questions(monkeypatch):
    names = (*HISTORY_EXPORTS, *TOTALS_EXPORTS, "monitor_amount_spikes")
    selected_exports = {name: audit_export.EXPORTS[name] for name in names}
    monkeypatch.setattr(audit_export, "EXPORTS", selected_exports)
    return selected_exports


def test_non_skewed_senders_use_bucketed_scan(
    spark, awkward_dir, tmp_path, monkeypatch, questions
):
    plans = []
    tables_before = spark.catalog.listTables()

    def spy_write_csv(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_csv(df, path)

    monkeypatch.setattr(audit_export, "write_csv", spy_write_csv)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        audit_export.run(load(spark, awkward_dir, "txn_log"), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Spark only uses a bucketed scan when it avoids a shuffle.
    assert sum("Bucketed: true" in plan for plan in plans) == len(questions)
    assert spark.catalog.listTables() == tables_before


def test_preserves_rows_for_skewed_and_null_senders(
    spark, typical_dir, tmp_path, questions
):
    sender = F.expr("array('C0', NULL, name_orig, name_orig)[pmod(hash(name_orig), 4)]")
    log_df = load(spark, typical_dir, "txn_log").withColumn("name_orig", sender)
    skewed_df = log_df.where(skew.has_heavy_key(log_df, "name_orig", log_df.count()))
    assert {"C0", None} <= {
        row.name_orig for row in skewed_df.select("name_orig").distinct().collect()
    }

    audit_export.run(log_df, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean_transactions")
    assert_same_rows(clean_df, cleaning.clean(log_df))
    for name, query in questions.items():
        expected_df = query(clean_df)
        assert_same_rows(
            read_csv(spark, f"{tmp_path}/exports/{name}", expected_df.schema),
            expected_df,
        )
