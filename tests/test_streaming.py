"""Tests that streaming results match batch results across micro-batches, a restart and a replay."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.operators import cleaning
from riskloom.plans import training
from riskloom.queries import streams
from riskloom.sources import schemas
from riskloom.sources.tables import load
from riskloom.streaming import case_status, monitoring, round_trips, routing
from riskloom.streaming.runtime import read_stream
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import SMALL_MODEL_SETTINGS

NUM_FILES = 3


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Return a function that streams a table through a job, one file per micro-batch.

    Each file's modification time is a month earlier than the previous file's. Before the last
    file, the latest checkpoint commit is deleted to simulate a crash between writing a batch and
    committing it, so the restarted job reprocesses that batch.
    """

    def run(start_query, table_name="txn_feed"):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        output_path = str(tmp_path / "result")

        def write_and_process_files(*file_indices):
            for index in file_indices:
                chunk = table.take(list(range(index, len(table), NUM_FILES)))
                pq.write_table(chunk, input_dir / f"{index}.parquet")
                mtime = time.time() - index * timedelta(days=30).total_seconds()
                os.utime(input_dir / f"{index}.parquet", (mtime, mtime))
            stream_df = read_stream(
                spark, str(input_dir), schemas.TABLES[table_name], files_per_batch=1
            )
            start_query(stream_df, output_path).awaitTermination()

        write_and_process_files(0, 1)
        for commit_file in [
            *tmp_path.glob("**/commits/1"),
            *tmp_path.glob("**/commits/.1.crc"),
        ]:
            commit_file.unlink()
        write_and_process_files(2)
        return output_path

    return run


def test_cleaning_emits_each_transaction_exactly_once(spark, awkward_dir, replay):
    output_df = spark.read.parquet(replay(monitoring.start_cleaning))
    feed_df = cleaning.standardise(load(spark, awkward_dir, "txn_feed"))
    assert_same_rows(
        output_df.select(*cleaning.DEDUP_KEY),
        feed_df.select(*cleaning.DEDUP_KEY).distinct(),
    )
    assert output_df.select(*feed_df.columns).subtract(feed_df).isEmpty()
    assert streams.clean_feed(spark, awkward_dir).count() == output_df.count()


def test_structuring_alerts(spark, awkward_dir, replay):
    table = monitoring.get_structuring_table(
        spark, replay(monitoring.start_structuring_alerts)
    )
    assert_matches_sql(table.read(), streams.STRUCTURING_ALERTS_SQL, awkward_dir)


def test_hourly_volume(spark, awkward_dir, replay):
    table = monitoring.get_hourly_table(spark, replay(monitoring.start_hourly_volume))
    assert_matches_sql(table.read(), streams.HOURLY_VOLUME_SQL, awkward_dir)


def test_amount_spikes(spark, awkward_dir, replay):
    history_df = load(spark, awkward_dir, "txn_log")
    output_path = replay(
        lambda df, path: monitoring.start_spike_alerts(df, history_df, path)
    )
    output_df = spark.read.parquet(output_path).drop("batch")
    assert_matches_sql(output_df, streams.AMOUNT_SPIKES_SQL, awkward_dir)


def test_round_trips(spark, awkward_dir, replay):
    output_df = spark.read.parquet(replay(round_trips.start_round_trips))
    assert output_df.select("batch").distinct().count() > 1
    assert_matches_sql(
        output_df.drop("batch"), streams.QUICK_ROUND_TRIPS_SQL, awkward_dir
    )


def test_case_status(spark, awkward_dir, replay):
    table = case_status.get_status_table(
        spark, replay(case_status.start_case_status, "case_edits")
    )
    assert_matches_sql(table.read(), streams.LIVE_CASE_STATUS_SQL, awkward_dir)


def test_routing_matches_batch_scoring(spark, awkward_dir, replay, tmp_path):
    model_dir = str(tmp_path / "models")
    models = training.train_for_serving(
        load(spark, awkward_dir, "txn_log"), model_dir, SMALL_MODEL_SETTINGS
    )
    output_path = replay(lambda df, path: routing.start_routing(df, model_dir, path))

    routes_df = routing.read_routes(spark, output_path)
    expected_df = routing.score_and_route(
        models, load(spark, awkward_dir, "txn_feed").distinct()
    )
    assert_same_rows(routes_df, expected_df.select(*routes_df.columns))
    alerts_df = spark.read.parquet(str(Path(output_path, routing.LIVE_ALERTS))).select(
        *routes_df.columns
    )
    assert not alerts_df.isEmpty()
    assert_same_rows(alerts_df, routes_df.where("risk_score >= 50"))
