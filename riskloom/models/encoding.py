"""Encoding and scaling of transactions into fixed-length feature vectors for the models."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import constant_array, or_zero
from riskloom.operators.features import (
    NUMERIC_FEATURES,
    high_amount_cutoff,
    numeric_features,
)
from riskloom.sources.records import create_local_dataframe, read_record, write_record
from riskloom.sources.schemas import MONEY_COLUMNS, TRANSACTION
from riskloom.sources.tables import SchemaMismatch, enforce_schema

_INPUT_SCHEMA = StructType(
    [TRANSACTION[name] for name in ("step", "txn_type", "name_dest", *MONEY_COLUMNS)]
)
_ENCODER_SCHEMA = (
    "features array<string>, types array<string>, high_amount_cutoff double"
)
_SCALER_SCHEMA = "means array<double>, scales array<double>"


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds feature vectors using the amount cutoff and transaction types seen in training."""

    high_amount_cutoff: float | None
    types: tuple[str, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame) -> "FeatureEncoder":
        """Learn the high-amount cutoff and the distinct transaction types, without normalising."""
        types_df = df.select("txn_type").dropna().distinct()
        cutoff, type_rows = run_concurrently(
            df.sparkSession, lambda: high_amount_cutoff(df), types_df.collect
        )
        return cls(cutoff, tuple(sorted(row.txn_type for row in type_rows)))

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [*NUMERIC_FEATURES, *(f"type_{name}" for name in self.types)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``. Missing values become 0, and an unseen type encodes as all zeros."""
        enforce_schema(df, _INPUT_SCHEMA)
        return df.withColumn("features", self._vector)

    @cached_property
    def _vector(self) -> Column:
        """The numeric features followed by the one-hot encoded transaction type.

        The encoding is a slice of a constant array of zeros with a single 1, offset by the type.
        """
        numeric_cols = map(or_zero, numeric_features(self.high_amount_cutoff))
        num_types = len(self.types)
        type_position = F.array_position(
            constant_array(self.types, "string"), F.col("txn_type")
        )
        one_hot_template = constant_array(
            [0] * num_types + [1] + [0] * num_types, "double"
        )
        start = (num_types + 2 - or_zero(type_position)).cast("int")
        return F.concat(
            F.array(*numeric_cols), F.slice(one_hot_template, start, num_types)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ordered feature names and the fitted values as JSON."""
        record = (self.names, self.types, self.high_amount_cutoff)
        write_record(create_local_dataframe(spark, [record], _ENCODER_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load a saved encoder; raise ``SchemaMismatch`` if its features are incompatible."""
        record = read_record(spark, path, _ENCODER_SCHEMA).first()
        encoder = cls(record.high_amount_cutoff, tuple(record.types))
        if encoder.names != record.features:
            raise SchemaMismatch(
                f"the models expect the features {record.features}, not {encoder.names}"
            )
        return encoder


@dataclass(frozen=True)
class Scaler:
    """Standardises each element of ``features`` by its mean and population standard deviation.

    Spark ML's scaler uses the sample standard deviation and always outputs 0 for a feature that
    was constant in training; this one gives such a feature a scale of 1.
    """

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Compute each feature's mean and scale in one pass. Empty input gives an empty scaler."""
        size = F.col("size")
        mean = F.col("mean")
        feature_window = Window.partitionBy("position")
        global_mean = F.sum(size * mean).over(feature_window) / F.sum(size).over(
            feature_window
        )
        moments_df = _batch_moments(df).withColumn("overall", global_mean)
        variance = F.sum(
            F.col("squares") + size * (mean - F.col("overall")) ** 2
        ) / F.sum(size)
        is_constant = F.min("low") == F.max("high")
        stats_df = moments_df.groupBy("position").agg(
            F.when(is_constant, F.min("low")).otherwise(F.min("overall")).alias("mean"),
            F.when(is_constant, 1.0).otherwise(F.sqrt(variance)).alias("scale"),
        )
        stats = sorted(stats_df.collect())
        return cls(tuple(row.mean for row in stats), tuple(row.scale for row in stats))

    def rounded(self, digits: int = 8) -> "Scaler":
        """Round to ``digits`` significant digits, as the last digits depend on summation order."""

        def round_values(values: tuple[float, ...]) -> tuple[float, ...]:
            return tuple(float(f"{value:.{digits}g}") for value in values)

        return Scaler(round_values(self.means), round_values(self.scales))

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise ``features``. An empty scaler sets every element to null."""
        means = np.array(self.means)
        scales = np.array(self.scales)

        @F.arrow_udf("array<double>")
        def standardise(features: pa.Array) -> pa.Array:
            matrix = features.flatten().to_numpy().reshape(len(features), -1)
            offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
            if not len(means):
                return pa.ListArray.from_arrays(
                    offsets, pa.nulls(matrix.size, pa.float64())
                )
            return pa.ListArray.from_arrays(
                offsets, ((matrix - means) / scales).ravel()
            )

        return df.withColumn("features", standardise("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the means and scales as JSON."""
        write_record(
            create_local_dataframe(spark, [(self.means, self.scales)], _SCALER_SCHEMA),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a saved scaler."""
        return cls(*map(tuple, read_record(spark, path, _SCALER_SCHEMA).first()))


def _batch_moments(df: DataFrame) -> DataFrame:
    """Compute count, mean, sum of squared deviations, min and max per Arrow batch and feature."""
    fields = ["size", "mean", "squares", "low", "high"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                batch["features"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
            )
            counts = np.full(len(columns), float(len(batch)))
            moments = [counts, columns.mean(1), columns.var(1) * counts]
            arrays = [np.arange(len(columns)), *moments, columns.min(1), columns.max(1)]
            yield pa.record_batch(arrays, ["position", *fields])

    schema = ", ".join(["position long", *(f"{field} double" for field in fields)])
    return df.select("features").mapInArrow(summarise, schema)
