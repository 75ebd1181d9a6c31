"""Skew-resistant stream deduplication, even for a message delivered millions of times."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late its duplicates arrive. Null keys compare equal."""
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or any state.

    Streaming ``dropDuplicates`` does no map-side deduplication, so every duplicate of a key would
    be shuffled to one task. This function adds that map-side step. It blocks column pruning, so
    select the required columns first.
    """
    key_cols = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
