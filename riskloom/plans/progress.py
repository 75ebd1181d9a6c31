"""Stage checkpointing for long-running jobs, so that a restart skips completed stages."""

import uuid
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.sources import files
from riskloom.sources.records import create_local_dataframe, read_record, write_record

_CURRENT_ATTEMPT_SCHEMA = "request string, attempt string"


def compute_fingerprint(df: DataFrame) -> int | None:
    """Hash the path, size and modification time of the input files without opening them."""
    paths = [unquote(uri) for uri in df.inputFiles()]
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


class StageTracker:
    """Track completed stages for the latest request key, which identifies a job's input and settings.

    A different key resets all progress, because the new run overwrites the same outputs.
    """

    def __init__(self, spark: SparkSession, folder: str, request_key: str):
        self._spark = spark
        self._markers = (
            f"{folder}/{self._attempt_for(request_key, f'{folder}/current')}"
        )

    def run(self, **stages: Callable[[], object]) -> None:
        """Run independent stages concurrently, skipping those that have already completed."""
        run_concurrently(
            self._spark, *[partial(self._run_stage, *stage) for stage in stages.items()]
        )

    def _run_stage(self, name: str, stage: Callable[[], object]) -> None:
        marker_path = f"{self._markers}/{name}"
        if not files.is_complete(self._spark, marker_path):
            stage()
            write_record(
                self._spark.sql("SELECT current_timestamp() AS finished_at"),
                marker_path,
            )

    def _attempt_for(self, request_key: str, path: str) -> str:
        if files.is_complete(self._spark, path):
            current = read_record(self._spark, path, _CURRENT_ATTEMPT_SCHEMA).first()
            if current.request == request_key:
                return current.attempt
        attempt_id = uuid.uuid4().hex
        write_record(
            create_local_dataframe(
                self._spark, [(request_key, attempt_id)], _CURRENT_ATTEMPT_SCHEMA
            ),
            path,
        )
        return attempt_id
