"""Test data builders. All accounts, payments and notes are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.models.settings import ModelSettings
from riskloom.sources.schemas import (
    MONEY_COLUMNS,
    SOURCE_COLUMN_NAMES,
    TABLES,
    TRANSACTION_COLUMNS,
)

START_TIME = datetime(2026, 3, 2, tzinfo=UTC)
HEADER = ",".join(SOURCE_COLUMN_NAMES.values())

# For testing job outputs and behaviour; accuracy is tested with the full-size models.
SMALL_MODEL_SETTINGS = ModelSettings(
    classifier_trees=8, classifier_depth=4, isolation_trees=8
)


def make_txn(txn_id: int, **overrides) -> dict:
    """Build a default transfer with field overrides, usable in txn_log, txn_feed and score_log."""
    row = {
        "txn_id": txn_id,
        "sent_at": START_TIME,
        "scored_at": START_TIME,
        "step": 1,
        "txn_type": "TRANSFER",
        "amount": 100,
        "name_orig": "C1",
        "old_balance_orig": 500,
        "new_balance_orig": 400,
        "name_dest": "C2",
        "old_balance_dest": 0,
        "new_balance_dest": 100,
        "is_fraud": 0,
        "is_flagged_fraud": 0,
        "fraud_probability": 0.0,
        "anomaly_score": 0.5,
        **overrides,
    }
    return row | {
        name: Decimal(row[name]) for name in MONEY_COLUMNS if row[name] is not None
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema, ignoring extra fields."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables with low cardinality so ties, duplicates and edge cases are common."""
    rng = random.Random(seed)
    log = _random_transactions(rng, range(1000, 1600))
    feed = _random_transactions(rng, range(2000, 2300))
    feed += [row | {"txn_id": row["txn_id"] - 1000} for row in rng.sample(log, 20)]
    feed += rng.sample(log, 20) + rng.sample(feed, 40)
    scores = _random_transactions(rng, range(-50, 350))
    edits = [_random_case_edit(rng, edit_id) for edit_id in range(300)]
    edits += rng.sample(edits, 40)
    for rows in (log, feed, scores, edits):
        rng.shuffle(rows)
    costs = [
        (500, 8),
        (0, 8),
        (500, 0),
        (0, 0),
        (-5, 3),
        (None, 8),
        ("9999999999999.99", "0.01"),
    ]
    return {
        "txn_log": log,
        "txn_feed": feed,
        "score_log": scores,
        "case_edits": edits,
        "txn_csv": _random_csv_lines(rng, log[:120]),
        "cost_settings": [
            {
                "setting_id": setting_id,
                "missed_fraud_usd": missed_fraud_cost and Decimal(missed_fraud_cost),
                "false_alarm_usd": Decimal(false_alarm_cost),
            }
            for setting_id, (missed_fraud_cost, false_alarm_cost) in enumerate(costs)
        ],
    }


def _random_transactions(rng: random.Random, txn_ids: range) -> list[dict]:
    rows = []
    for txn_id in txn_ids:
        row = _random_transaction(rng, txn_id)
        if rows and rng.random() < 0.2:
            original = rng.choice(rows)
            duplicated_columns = rng.choice(
                [TRANSACTION_COLUMNS, ("step", "name_orig", "name_dest", "amount")]
            )
            row |= {name: original[name] for name in duplicated_columns}
        elif rows and rng.random() < 0.2:
            outbound_txn = rng.choice(rows)
            row |= {
                "name_orig": outbound_txn["name_dest"],
                "name_dest": outbound_txn["name_orig"],
            }
        rows.append(row)
    return rows


def _random_transaction(rng: random.Random, txn_id: int) -> dict:
    def random_amount():
        edge_cases = [
            None,
            0,
            -1,
            "-0.50",
            "0.01",
            1,
            "1.01",
            10000,
            100000,
            200000,
            "200000.01",
        ]
        if rng.random() < 0.01:
            return rng.choice(["9999999999999.99", "-9999999999999.99"])
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.5
            else Decimal(rng.randrange(10**8)) / 100
        )

    def random_account():
        edge_cases = [
            None,
            "",
            "C1 ",
            "c1",
            "M1",
            "m1",
            "Ø",
            "\U0001f600",
            "\uff21",
            'a,"b"\nc',
        ]
        return rng.choice(edge_cases) if rng.random() < 0.3 else f"C{rng.randrange(60)}"

    timestamp = START_TIME + timedelta(
        hours=rng.randrange(72), microseconds=rng.choice([0, 0, 999_999])
    )
    edge_case_types = [
        None,
        "",
        " transfer ",
        "Cash_Out",
        "TRANSFER\t",
        "débit",
        "a.b`c",
    ]
    return make_txn(
        txn_id,
        sent_at=timestamp,
        scored_at=timestamp,
        step=rng.choice(
            [None, -25, -1, 0, 23, 24, 25, 48, 167, 168, 360, 504, 575, 576, 912]
        ),
        txn_type=rng.choice(
            ["TRANSFER", "CASH_OUT", "PAYMENT", rng.choice(edge_case_types)]
        ),
        name_orig="C0" if rng.random() < 0.35 else random_account(),
        name_dest=random_account(),
        is_fraud=rng.choice([0, 0, 0, 0, 0, 0, 1, None, 2]),
        is_flagged_fraud=rng.choice([0, 0, 1, None]),
        fraud_probability=rng.choice(
            [0.0, 0.06, 0.5, 1.0, rng.randrange(201) / 200, rng.random()]
        ),
        anomaly_score=rng.choice([0.25, 0.5, 0.75, rng.uniform(0.25, 0.75)]),
        **{name: random_amount() for name in MONEY_COLUMNS},
    )


def _random_case_edit(rng: random.Random, edit_id: int) -> dict:
    statuses = [
        "open",
        "confirmed_fraud",
        " False_Positive ",
        "CONFIRMED_FRAUD",
        "",
        "  ",
        "odd",
        None,
    ]
    return {
        "edit_id": edit_id,
        "txn_id": rng.choice([None, 7, 7, 9999, *[rng.randrange(100)] * 4]),
        "edited_at": rng.choice(
            [None, *[START_TIME + timedelta(hours=rng.randrange(72))] * 4]
        ),
        "case_status": rng.choice(statuses),
        "assignee": rng.choice([None, None, "", "analyst_01", " Analyst_02"]),
        "note": rng.choice([None, None, "", 'line one\nline "two"', "ü" * 3000]),
    }


def _random_csv_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Generate lines for two transaction CSV files, corrupting one field in about half of them."""
    corrupt_values = [
        '"',
        '""',
        '"1,5"',
        "1,5",
        " 7 ",
        "+3",
        "1e3",
        "1.",
        ".5",
        "NaN",
        "2147483648",
        "x" * 51,
    ]
    lines = []
    for line_id, row in enumerate(rows):
        fields = [
            "" if row[name] is None else str(row[name]).replace("\n", " ")
            for name in TRANSACTION_COLUMNS
        ]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(corrupt_values)
        text = (
            HEADER
            if line_id % 30 == 0
            else rng.choice(["", "  ", *[",".join(fields)] * 20])
        )
        lines.append(
            {
                "line_id": line_id,
                "file_name": f"{line_id // 60}.csv",
                "line_no": line_id % 60 + 1,
                "line_text": text,
            }
        )
    return lines
