"""Write a corpus as shards of bit-packed token ids, and read it back.

Documents are range-partitioned by id, and each task streams its shard into size-bounded part files
in the ``packed_file`` format. Every task attempt writes to unique file names, and Spark then commits
a manifest of the successful attempts. Readers only use files in the manifest, so a lost executor or
speculative execution can leave orphaned files but cannot corrupt the corpus.

Executors access the folder through ``pyarrow.fs``: a shared mount, S3, GCS or HDFS.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import bounded_slices, list_array, text_or_empty, text_slices
from riskloom.llm.packed_file import PackedReader, PackedWriter, bits_for
from riskloom.llm.tokenizing import CachingEncoder, build_split_table
from riskloom.operators.skew import SlicedWindow
from riskloom.sources import files

FILE_BYTES = 256 << 20
_MANIFEST_SCHEMA = "shard int, part int, file string, documents long, tokens long"
_ENCODED_BYTES_AT_ONCE = 3 << 20
_READ_BATCH_IDS = 1 << 20


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` JSON file from ``folder``, which defaults to $TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the shards, and return the manifest.

    Documents are sorted by ``doc_id`` ascending, nulls last, with ties broken by a hash of the
    text. Duplicate rows are preserved. A null or empty text is encoded as just ``end_id``. Empty
    input produces an empty manifest. Raises ``FileExistsError`` if ``folder`` has a manifest.

    Files roll over at a document boundary soon after reaching ``file_bytes``. This bounds the
    tables that writers and readers hold in memory, regardless of partition size.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    uri = _arrow_uri(spark, folder)
    split_table = build_split_table(tokenizer)
    bit_width = bits_for(max(end_id, *tokenizer.get_vocab().values()) + 1)
    # Workers reuse broadcast values across tasks, so the encoder's cache is reused as well.
    worker_state_bc = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            state = worker_state_bc.value
            encoder = state.setdefault(
                "encoder", CachingEncoder(state["tokenizer"], split_table)
            )
            for row_slice in text_slices(batch["text"], _ENCODED_BYTES_AT_ONCE):
                ids, lengths = encoder.encode(batch["text"][row_slice])
                doc_ids = batch["doc_id"][row_slice]
                yield (
                    doc_ids.fill_null(0).to_numpy(),
                    doc_ids.is_null().to_numpy(zero_copy_only=False),
                    lengths + 1,
                    np.insert(ids, np.cumsum(lengths), end_id),
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        chunks = encode_batches(batches)
        file_system, path = FileSystem.from_uri(uri)
        for part, first_chunk in enumerate(chunks):
            name = f"shard-{shard:06}-{part:04}-{uuid.uuid4().hex}.ids"
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{name}") as file:
                writer = PackedWriter(file, bit_width)
                writer.add(*first_chunk)
                while writer.size < file_bytes and (next_chunk := next(chunks, None)):
                    writer.add(*next_chunk)
                doc_count, token_count = writer.finish()
            columns = [
                [np.int32(shard)],
                [np.int32(part)],
                [name],
                [doc_count],
                [token_count],
            ]
            yield pa.record_batch(
                columns, ["shard", "part", "file", "documents", "tokens"]
            )

    # The input partition id is the last sort key, so duplicate rows can be spread across tasks.
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
        F.xxhash64("text").alias("digest"),
        F.spark_partition_id().alias("split"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "split"]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    offsets_df = SlicedWindow(
        shards_df, [], [F.col("shard"), F.col("part")]
    ).running_sums(stop="tokens")
    manifest_df = offsets_df.withColumn("start", F.col("stop") - F.col("tokens")).drop(
        "stop"
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read (shard, part, file, documents, tokens, start); ``start`` is the global token offset."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_shards(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read the shards as (doc_id, start, n_tokens, ids); ``start`` is the global token offset.

    ``ids`` is an array, or binary little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    uri = _arrow_uri(spark, folder)

    def read_documents(
        reader: PackedReader, token_offset: int
    ) -> Iterator[pa.RecordBatch]:
        lengths = np.diff(reader.bounds)
        for row_slice in bounded_slices(lengths, _READ_BATCH_IDS):
            ids = reader.ids(
                reader.bounds[row_slice.start], reader.bounds[row_slice.stop]
            )
            values = (_to_binary_array if as_bytes else list_array)(
                ids.view("<i4"), lengths[row_slice]
            )
            doc_ids = pa.array(
                reader.doc_ids[row_slice], mask=reader.is_null[row_slice]
            )
            columns = [
                doc_ids,
                token_offset + reader.bounds[row_slice],
                lengths[row_slice],
                values,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from read_documents(PackedReader(file), entry["start"])

    manifest_df = read_manifest(spark, folder)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    ).mapInArrow(read_partition, schema)


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    _, offsets, _, data = list_array(
        ids.view(np.uint8), ids.itemsize * lengths
    ).buffers()
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` as Spark does and return it as a PyArrow-compatible URI."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"
