"""Upsert support for plain Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources import files
from riskloom.sources.files import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS
from riskloom.sources.records import create_local_dataframe

SNAPSHOT_INTERVAL = 16


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as versioned deltas.

    An upsert writes only the changed rows, and a read returns the latest row for each key.
    Every ``SNAPSHOT_INTERVAL``-th version is a full snapshot, so readers never scan older
    versions. A version becomes visible only once Spark writes its success marker, which makes
    upserts atomic. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self.path = path
        self._schema = schema
        self._keys = list(keys)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame if nothing has been written.

        ``key_filter`` runs before the shuffle and must keep or drop all versions of a key.
        """
        versions = self._live_versions()
        if not versions:
            return create_local_dataframe(self._spark, [], self._schema)
        stored_df = key_filter(self._stored(versions))
        return (
            stored_df.drop("version") if len(versions) == 1 else self._newest(stored_df)
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows idempotently. The input must have at most one row per key."""
        versions = self._live_versions()
        version = versions.stop
        if len(versions) == SNAPSHOT_INTERVAL:
            versioned_df = updates_df.withColumn("version", F.lit(version))
            updates_df = self._newest(versioned_df.unionByName(self._stored(versions)))
        writer = updates_df.write.options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self.path}/version={version}", mode="overwrite")

    def _live_versions(self) -> range:
        """Return the committed versions, starting at the latest snapshot."""
        committed = files.list_versions(self._spark, self.path, having=SUCCESS_MARKER)
        if not committed:
            return range(0)
        latest = max(committed)
        return range(latest - latest % SNAPSHOT_INTERVAL, latest + 1)

    def _stored(self, versions: range) -> DataFrame:
        schema = f"{self._schema}, version int"
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/version={version}" for version in versions]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("version", row_num)
            .where(F.col("version") == 1)
            .drop("version")
        )
