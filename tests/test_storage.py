"""Tests for table I/O, schema enforcement, upserts and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.plans import sql_tables
from riskloom.sources import schemas
from riskloom.sources.inputs import read_scores, read_transactions
from riskloom.sources.keyed_table import SNAPSHOT_INTERVAL, KeyedTable
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.tables import SchemaMismatch, enforce_schema, load, write_csv
from riskloom.sources.workspace import Scratch, get_scratch_dir
from tests.comparison import assert_same_rows


def test_csv_export_round_trips(spark, awkward_dir, tmp_path):
    scores_df = load(spark, awkward_dir, "score_log")
    write_csv(scores_df, str(tmp_path))
    assert_same_rows(read_scores(spark, str(tmp_path), "csv"), scores_df)


def test_enforce_schema_reports_all_mismatches(spark, awkward_dir):
    txn_df = load(spark, awkward_dir, "txn_log")
    invalid_df = txn_df.drop("step").withColumn("amount", F.lit(1.0))
    with pytest.raises(SchemaMismatch, match="step is missing.*amount is double"):
        enforce_schema(invalid_df, schemas.TXN_LOG)


def test_large_csv_export_is_read_as_multiple_partitions(spark, typical_dir, tmp_path):
    scores_df = load(spark, typical_dir, "score_log")
    small_split_session = spark.newSession()
    write_csv(scores_df.coalesce(1), str(tmp_path))
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    exported_df = read_scores(small_split_session, str(tmp_path), "csv")
    assert exported_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(exported_df, scores_df)


def test_published_tables_are_queryable_and_can_be_overwritten(
    spark, awkward_dir, tmp_path
):
    txn_df = load(spark, awkward_dir, "txn_log")
    location = str(tmp_path / "sql tables")
    for df in (txn_df.limit(3), txn_df):
        assert sql_tables.publish(df, "payments", location).count() == 29
        assert (
            spark.sql("SELECT nameOrig FROM payments.transactions").count()
            == df.count()
        )
    clean_df = cleaning.clean(txn_df).withColumnsRenamed(schemas.SOURCE_COLUMN_NAMES)
    assert_same_rows(spark.sql("SELECT * FROM payments.transactions_clean"), clean_df)
    assert_same_rows(read_transactions(spark, "payments.transactions", "table"), txn_df)


def test_upsert_keeps_latest_row_per_key_across_snapshot(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    assert table.read().collect() == []
    for value in range(SNAPSHOT_INTERVAL + 2):
        updates = {None: value, value // 2: value}
        table.upsert(create_local_dataframe(spark, updates.items(), schema))
        expected |= updates
    assert Counter(table.read().collect()) == Counter(expected.items())
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(create_local_dataframe(spark, [(1, 1)], schema))
    table.upsert(create_local_dataframe(spark, [(1, 2), (9, 9)], schema))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert table.read().collect() == [(1, 1)]
    table.upsert(create_local_dataframe(spark, [(2, 3)], schema))
    assert sorted(table.read().collect()) == [(1, 1), (2, 3)]


def test_scratch_uses_shared_dir_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark, "test").save(spark.range(3))
    with Scratch(spark, "test") as scratch:
        [file_uri] = scratch.save(spark.range(1).coalesce(1)).inputFiles()
        assert get_scratch_dir(spark).removeprefix("file:") in file_uri
    assert not Path(file_uri.removeprefix("file://")).exists()
    assert retained_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
