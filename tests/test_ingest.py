"""Tests for parsing and loading landed files. All lines, valid or malformed, are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from riskloom.operators import cleaning, validation
from riskloom.plans.ingest import LandingZone
from riskloom.queries.cleaning import (
    LOAD_RECORD_SQL,
    preview_transactions,
    load_by_header,
)
from riskloom.sources.inputs import read_transactions
from riskloom.sources.landed_csv import parse_lines, read_lines
from tests.comparison import assert_matches_sql
from tests.samples import HEADER, make_dataframe, make_txn, write_tables


def make_csv_line(step="1", kind="PAYMENT", amount="10.00", sender="C1"):
    return f"{step},{kind},{amount},{sender},1,2,M1,3,4,0,0"


def parse(spark, lines, column):
    rows = [
        {
            "line_id": line_no,
            "file_name": "a.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=2)
    ]
    parsed = parse_lines(
        make_dataframe(spark, "txn_csv", rows).repartition(2)
    ).collect()
    return {row.line_text: row.reject_reason or row[column] for row in parsed}


def test_parses_decimal_amounts(spark):
    expected = {
        "1.25E7": Decimal("12500000"),
        " +15.5 ": Decimal("15.5"),
        '"2.345"': Decimal("2.35"),
        "-0.005": Decimal("-0.01"),
        "0.00499999999999999999999999999999999999999999": Decimal(0),
        "0" * 60 + "7": Decimal(7),
        "1" + "0" * 50 + "e-48": Decimal(100),
        "9999999999999.994": Decimal("9999999999999.99"),
        "0e999": Decimal(0),
        "1e-99999999999": Decimal(0),
        "": None,
        '""': None,
        **dict.fromkeys(
            ["9999999999999.995", "1e13", "1e999999999", "1.", ".5", "1e"], "number"
        ),
        **dict.fromkeys(
            [" ", "NaN", "$3", '"1,000"', "1d", "\t1", "- 1", "١٢"], "number"
        ),
    }
    actual = parse(spark, [make_csv_line(amount=text) for text in expected], "amount")
    assert actual == {
        make_csv_line(amount=text): value for text, value in expected.items()
    }


def test_parses_integers(spark):
    expected = {" -007 ": -7, "+2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "7.0", "1e2", "+", "7\u2028"], "number")
    actual = parse(spark, [make_csv_line(step=text) for text in expected], "step")
    assert actual == {
        make_csv_line(step=text): value for text, value in expected.items()
    }


def test_string_quoting_and_reject_reason_precedence(spark):
    expected = {
        make_csv_line(sender='"a, ""b"""'): 'a, "b"',
        make_csv_line(sender='""""'): '"',
        make_csv_line(sender=" c "): " c ",
        make_csv_line(sender="\U0001f600" * 50): "\U0001f600" * 50,
        make_csv_line(sender="x" * 51): "length",
        make_csv_line(kind="x" * 21): "length",
        make_csv_line(sender='"' + '""x' * 30_000 + '"'): "length",
        make_csv_line(sender="x" * 51, amount="ten"): "number",
        HEADER: "number",
        make_csv_line(sender='a"b', amount="ten"): "shape",
        make_csv_line(sender=' "a"'): "shape",
        make_csv_line(sender='"a'): "shape",
        make_csv_line() + ",": "shape",
        make_csv_line().replace(",", ";"): "shape",
        "\t": "shape",
    }
    assert parse(spark, [*expected, "", "   "], "name_orig") == expected


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    contents = {
        "a.csv": [f"a{n}" if n % 9 else "" for n in range(900)],
        "b.csv": ["b0", "b1"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    actual = [
        (row.line_id, row.file_name.rpartition("/")[2], row.line_no, row.line_text)
        for row in read_lines(session, str(tmp_path), first_line_id=10).collect()
    ]
    expected = [
        (name, *pair)
        for name, lines in contents.items()
        for pair in enumerate(lines, 1)
    ]
    assert sorted(actual) == [
        (line_id, *rest) for line_id, rest in enumerate(expected, start=10)
    ]


def test_reload_ingests_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "2.csv").write_text(
        "\n".join(["\ufeff" + HEADER, make_csv_line(), make_csv_line(), "oops"]),
        "utf-8",
    )
    zone = LandingZone(spark, str(tmp_path / "zone"))
    zone.load(str(landing_dir))
    (landing_dir / "1.csv").write_text("\n".join([HEADER, make_csv_line(step="2")]))
    zone.load(str(landing_dir))
    zone.load(str(landing_dir))

    loaded = zone.transactions().orderBy("txn_id").collect()
    assert [(row.step, row.line_no) for row in loaded] == [(1, 2), (1, 3), (2, 2)]
    [rejected] = zone.quarantine().collect()
    assert rejected.file_name.endswith("2.csv")
    assert (rejected.line_no, rejected.line_text, rejected.reject_reason) == (
        4,
        "oops",
        "shape",
    )


def test_uncommitted_output_from_killed_load_does_not_duplicate_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, make_csv_line()]))
    zone = LandingZone(spark, str(tmp_path / "zone"))
    zone.load(str(tmp_path / "a.csv"))
    for part_file in list(tmp_path.glob("zone/transactions/**/*.parquet")):
        staging_dir = (
            part_file.parent / "_temporary" / "0" / "task_202603020000_0001_m_000000"
        )
        staging_dir.mkdir(parents=True, exist_ok=True)
        part_file.rename(staging_dir / part_file.name)
    assert zone.transactions().isEmpty()
    zone.load(str(tmp_path / "a.csv"))
    assert zone.transactions().count() == 1


def test_well_formed_csv_files_can_be_read_directly(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line(), "", make_csv_line(), make_csv_line(amount="-1")]
        )
    )
    (tmp_path / "b.csv").write_text(
        "\n".join([HEADER, make_csv_line(kind="refund", amount="7")])
    )
    raw_df = read_transactions(spark, str(tmp_path), "csv")
    assert sorted(cleaning.clean(raw_df).select("txn_id", "amount").collect()) == [
        (2, 10),
        (7, 7),
    ]
    violations = validation.find_violations(raw_df).collect()
    assert sorted(violations) == [(5, "invalid_amount"), (7, "unknown_type")]


def test_direct_csv_read_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, make_csv_line(), make_csv_line(amount="ten")])
    )
    with pytest.raises(SparkRuntimeException, match="line 3: bad number"):
        read_transactions(spark, str(tmp_path), "csv").select("amount").collect()


def reverse_fields(line):
    return ",".join(line.split(",")[::-1])


FILES = {
    "usual": [
        HEADER,
        make_csv_line(),
        "",
        make_csv_line(amount="-1", sender="c1"),
        make_csv_line() + ",7",
    ],
    "reversed": [
        "\ufeff" + reverse_fields(HEADER),
        reverse_fields(make_csv_line()),
        make_csv_line(),
        '"',
    ],
    "wider": [
        f'note,"step"{HEADER[4:]},note',
        f'"a, ""b""",{make_csv_line(sender="")},',
        make_csv_line(),
    ],
    "bare": [HEADER],
    "misspelled": [HEADER.replace("nameDest", "namedest"), make_csv_line(), "  "],
    "doubled": [HEADER + ",amount", make_csv_line() + ",1"],
    "unreadable": ['"' + HEADER, make_csv_line()],
}


def test_matches_columns_by_name_and_rejects_files_with_invalid_headers(
    spark, tmp_path
):
    (tmp_path / "landed").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "landed" / name).write_text("\n".join(lines), "utf-8")
    zone = LandingZone(spark, str(tmp_path / "zone"))
    zone.load(str(tmp_path / "landed"))
    zone.load(str(tmp_path / "landed" / "usual"))

    assert {
        row[0].rpartition("/")[2]: row[1:] for row in zone.load_record().collect()
    } == {
        "usual": ("loaded", 2, 1, 9, 2, None),
        "reversed": ("loaded", 1, 2, 10, 1, None),
        "wider": ("loaded", 1, 1, 10, 0, None),
        "bare": ("loaded", 0, 0, 0, 0, None),
        "misspelled": ("refused", 0, 1, 0, 0, "missing: nameDest"),
        "doubled": ("refused", 0, 1, 0, 0, "repeated: amount"),
        "unreadable": ("refused", 0, 1, 0, 0, "misplaced quote in the header"),
    }
    assert {row.name_dest for row in zone.transactions().collect()} == {"M1"}
    assert zone.quarantine().where("reject_reason = 'header'").count() == 3
    with pytest.raises(SparkRuntimeException, match="line 2: bad header"):
        read_transactions(
            spark, str(tmp_path / "landed" / "misspelled"), "csv"
        ).collect()


def test_load_from_lines_table_matches_sql_including_missing_header(spark, tmp_path):
    lines = [
        (name, *pair)
        for name, texts in FILES.items()
        for pair in enumerate(texts, start=1)
    ]
    rows = [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(
            [*lines, ("headless", 2, make_csv_line())]
        )
    ]
    data_dir = write_tables(tmp_path, txn_csv=rows)
    assert_matches_sql(load_by_header(spark, data_dir), LOAD_RECORD_SQL, data_dir)


def test_read_lines_scans_source_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("first\nsecond")
    lines = read_lines(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("changed")
    assert sorted(lines.select("line_no", "line_text").collect()) == [
        (1, "first"),
        (2, "second"),
    ]


@pytest.mark.parametrize("count", [0, 3, 25])
def test_preview_returns_up_to_ten_raw_rows(spark, tmp_path, count):
    rows = [make_txn(n, txn_type=" odd ", amount=-n) for n in range(count)]
    preview = set(
        preview_transactions(spark, write_tables(tmp_path, txn_log=rows)).collect()
    )
    assert len(preview) == min(count, 10)
    assert preview <= set(make_dataframe(spark, "txn_log", rows).collect())
