"""Near-duplicate detection using 64-bit SimHash fingerprints.

Similar fingerprints are found by count filtering on an inverted index of their positional bytes
(see ``byte_index``). A single index has only 2,048 posting lists, so the number of comparisons
would grow quadratically with corpus size. The index is therefore partitioned into shards of
bounded size without missing any pair. By the pigeonhole principle, if the bits are split into
d + 1 bands, two fingerprints within Hamming distance d match exactly on at least one band, so each
fingerprint is assigned to one shard per band. A shard that is still oversized, whether from corpus
size or a large cluster of near duplicates, is split again on its remaining bits.

Fingerprints are deduplicated before indexing, and each shard emits at most one edge per member
instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import apply_text_kernel, bounded_slices
from riskloom.llm.byte_index import (
    FINGERPRINT_BYTES,
    label_connected_components,
    find_near_pairs,
)
from riskloom.llm.documents import distinct_rows_by_key, row_key
from riskloom.operators.graph import connected_components
from riskloom.operators.skew import lookup_join, salted_join
from riskloom.sources.records import union_by_name
from riskloom.sources.workspace import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Must be at least 2**7 so an oversized shard always has enough unmasked bits to split into bands.
MAX_SHARD_SIZE = 512


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text that is null or has no words returns 0.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicate rows.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, or
    null if all ids in it are null. Texts with no words are grouped like any others. Rows that
    share an id are treated as separate documents.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.save(
            docs.select(
                "doc_id",
                fingerprint("text", shingle_words).alias("fingerprint"),
                F.spark_partition_id().alias("split"),
            )
        )
        members = _group_fingerprints(fingerprints, "doc_id", max_distance, scratch)
        component_ids = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        labelled = salted_join(
            members.drop("doc_id"), component_ids, ["group"], "fingerprint"
        )
        grouped = salted_join(
            fingerprints, labelled.drop("group"), ["fingerprint"], "split"
        )
        return materialize(grouped.drop("split"), "simhash-groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties between rows with the same id are broken by row hash.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        fingerprints = docs.select(
            row_key(docs).alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
        members = _group_fingerprints(fingerprints, "key", max_distance, scratch)
        representatives = members.groupBy("group").agg(F.min("key").alias("key"))
        retained_keys = materialize(representatives.select("key"), "simhash-keepers")
    return distinct_rows_by_key(docs).join(retained_keys, "key").select("row.*")


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Build (src, dst) edges between the distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BYTES - 1}")
    max_comparisons = MAX_SHARD_SIZE**2

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_sizes = batch["prints"].value_lengths().to_numpy()
            for chunk in bounded_slices(shard_sizes**2, max_comparisons):
                members = batch["prints"][chunk].flatten().to_numpy()
                shard_ids = np.repeat(
                    np.arange(len(shard_sizes[chunk])), shard_sizes[chunk]
                )
                pairs = find_near_pairs(members, shard_ids, max_distance)
                roots = members[label_connected_components(len(members), *pairs)]
                yield pa.record_batch([members, roots], ["src", "dst"]).filter(
                    members != roots
                )

    shards = _build_bounded_shards(fingerprints, max_distance + 1, scratch).groupBy(
        "mask", "bits"
    )
    shard_members = shards.agg(
        F.sort_array(F.collect_list("fingerprint")).alias("prints")
    )
    candidate_shards = shard_members.select("prints").where(F.size("prints") > 1)
    return candidate_shards.mapInArrow(emit_edges, "src long, dst long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_matrix = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(bit_matrix, texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        row_bits[:] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bit_matrix).view("<i8"))


def _group_fingerprints(
    fingerprints: DataFrame, name: str, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``group`` and minimum of column ``name``."""
    distinct = scratch.save(
        fingerprints.groupBy("fingerprint").agg(F.min(name).alias(name))
    )
    edges = scratch.save(build_spanning_edges(distinct, max_distance, scratch))
    components = connected_components(edges, scratch).toDF("fingerprint", "component")
    group = F.struct(
        F.isnull("component").alias("alone"), F.coalesce("component", "fingerprint")
    )
    members = distinct.join(components, "fingerprint", "left")
    return scratch.save(members.select("fingerprint", name, group.alias("group")))


def _build_bounded_shards(
    fingerprints: DataFrame, num_bands: int, scratch: Scratch
) -> DataFrame:
    """Partition fingerprints into shards of at most ``MAX_SHARD_SIZE`` members.

    Returns (fingerprint, mask, bits), where ``fingerprint & mask == bits`` within each shard.
    """
    members = _split_shards(
        fingerprints.withColumn("mask", F.lit(0).cast("long")), num_bands
    )
    bounded_shards = []
    while True:
        members = scratch.save(members)
        shard_sizes = members.groupBy("mask", "bits").agg(F.count("*").alias("crowd"))
        oversized = scratch.save(shard_sizes.where(F.col("crowd") > MAX_SHARD_SIZE))
        oversized_count = oversized.count()
        if not oversized_count:
            return union_by_name([*bounded_shards, members])
        flagged = lookup_join(
            members,
            oversized,
            oversized_count,
            ["mask", "bits"],
            "fingerprint",
            keep_unmatched=True,
        )
        bounded_shards.append(flagged.where(F.isnull("crowd")).drop("crowd"))
        members = _split_shards(flagged.where(F.isnotnull("crowd")), num_bands)


def _split_shards(members: DataFrame, num_bands: int) -> DataFrame:
    """Split the bits outside ``mask`` into bands and assign each member to one shard per band.

    Assigning bits round-robin leaves part of every byte unmasked, so all eight posting lists
    remain selective.
    """
    masks_expr = f"""
        aggregate(
            filter(sequence(0, 63), position -> getbit(mask, position) = 0),
            array_repeat(mask, {num_bands}),
            (held, position) ->
                array_append(slice(held, 2, {num_bands}), held[0] | shiftleft(1L, position))
        )
    """
    banded = members.select("fingerprint", F.explode(F.expr(masks_expr)).alias("mask"))
    return banded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
