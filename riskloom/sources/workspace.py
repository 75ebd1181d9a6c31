"""Intermediate tables materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory for intermediate data.

    Only local sessions fall back to a temporary directory, since remote executors could not
    read it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/riskloom/{label}-{uuid.uuid4().hex}"


class Scratch:
    """A dedicated scratch directory for the intermediate tables of one computation.

    Writing a table truncates its lineage and gives the planner accurate size statistics. When
    used as a context manager, the directory is deleted on exit; otherwise it is retained so that
    lazy results can still read from it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._paths: dict[DataFrame, str] = {}
        self._counts: dict[DataFrame, int] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        """Return a unique path under this scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        path = self.new_path()
        df.write.parquet(path)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._paths[stored_df] = path
        return stored_df

    def count(self, stored_df: DataFrame) -> int:
        """Return the memoized row count of a table returned by ``save``."""
        if stored_df not in self._counts:
            self._counts[stored_df] = stored_df.count()
        return self._counts[stored_df]

    def drop(self, stored_df: DataFrame) -> None:
        """Delete the files of a table returned by ``save``. The table must no longer be in use."""
        self._remove(self._paths.pop(stored_df))

    def _remove(self, path: str) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that reuse does not recompute it."""
    return Scratch(df.sparkSession, label).save(df)
