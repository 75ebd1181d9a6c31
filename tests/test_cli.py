"""End-to-end CLI tests, from raw file ingestion to reports. The CSV data is synthetic."""

import pytest

from riskloom.cli import main
from tests.outputs import read_json_record
from tests.samples import HEADER


def test_ingested_files_can_be_cleaned(spark, tmp_path, capsys):
    line = "1,payment,10.00,C1,20,10,M1,0,0,0,0"
    (tmp_path / "day.csv").write_text("\n".join([HEADER, line, line, "broken"]))
    main(["ingest", f"{tmp_path}/day.csv", f"{tmp_path}/raw"])
    assert "|loaded|2|1|" in capsys.readouterr().out.replace(" ", "")
    main(["clean", f"{tmp_path}/raw/transactions", str(tmp_path)])
    [row] = spark.read.parquet(f"{tmp_path}/clean_transactions").collect()
    assert row.txn_type == "PAYMENT"


@pytest.mark.usefixtures("spark")
def test_options_are_passed_to_job(awkward_dir, tmp_path):
    main(
        [
            "tune",
            f"{awkward_dir}/score_log.parquet",
            str(tmp_path),
            "--false-alarm-cost",
            "2.5",
        ]
    )
    assert (
        read_json_record(tmp_path / "alert_rules")["cost_assumptions"][
            "false_alarm_FP_usd"
        ]
        == 2.5
    )


def test_watch_stops_after_processing_available_data(spark, awkward_dir, tmp_path):
    main(
        [
            "watch",
            f"{awkward_dir}/txn_log.parquet",
            f"{awkward_dir}/txn_feed.parquet",
            str(tmp_path),
        ]
    )
    assert not spark.streams.active
    assert not spark.read.parquet(f"{tmp_path}/round_trips").isEmpty()


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "refresh" in capsys.readouterr().out
