"""Saving fitted models and vector indexes, so that one fit serves many later jobs.

A model is a dataclass of numbers, strings, arrays, tuples and other such dataclasses. It is stored
as a Parquet table with one row per array, in numpy's own format, so loading runs no stored code.
A DataFrame within a model, such as an index's vectors, is written by Spark as a table of its own.
"""

import io
from collections.abc import Iterator
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_args, get_origin

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.records import create_local_dataframe

Model = TypeVar("Model")
_ARRAYS_DIR = "arrays"
_SCHEMA = "name string, data binary"


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Write the model as a new version in ``folder``; a save that stops leaves the last in use."""
    version = files.get_next_version_path(spark, folder)

    def rows(name: str, value: Any) -> Iterator[tuple[str, bytes]]:
        if isinstance(value, DataFrame):
            value.write.parquet(f"{version}/{name}")
        elif is_dataclass(value):
            for field in fields(value):
                yield from rows(f"{name}.{field.name}", getattr(value, field.name))
        elif isinstance(value, tuple):
            yield from rows(name, len(value))
            for number, member in enumerate(value):
                yield from rows(f"{name}.{number}", member)
        else:
            np.save(data := io.BytesIO(), value, allow_pickle=False)
            yield name, data.getvalue()

    arrays = create_local_dataframe(spark, rows(type(model).__name__, model), _SCHEMA)
    arrays.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
        f"{version}/{_ARRAYS_DIR}"
    )


def load_model(spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """The latest complete version in ``folder``, which gives exactly the results it gave before."""
    version = files.get_latest_version_path(
        spark, folder, f"{_ARRAYS_DIR}/{files.SUCCESS_MARKER}"
    )
    if version is None:
        raise FileNotFoundError(f"there is no saved model in {folder}")
    arrays = dict(
        spark.read.schema(_SCHEMA).parquet(f"{version}/{_ARRAYS_DIR}").collect()
    )

    def build(name: str, wanted: Any) -> Any:
        if wanted is DataFrame:
            return spark.read.parquet(f"{version}/{name}")
        if is_dataclass(wanted):
            return wanted(
                *[build(f"{name}.{field.name}", field.type) for field in fields(wanted)]
            )
        if get_origin(wanted) is tuple:
            numbers = range(build(name, int))
            return tuple(
                build(f"{name}.{number}", get_args(wanted)[0]) for number in numbers
            )
        if name not in arrays:
            raise ValueError(f"{version} holds no {name}")
        array = np.load(io.BytesIO(arrays[name]), allow_pickle=False)
        return array if wanted is np.ndarray else array.item()

    return build(kind.__name__, kind)
