"""Helpers that read job outputs without Spark, as downstream consumers would."""

import csv
import json
from pathlib import Path


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read all rows of a CSV export in part-file order."""
    rows = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_record(folder: Path) -> dict:
    """Read the single JSON record in an output directory."""
    [part_file] = folder.glob("*.json")
    return json.loads(part_file.read_text("utf-8"))
