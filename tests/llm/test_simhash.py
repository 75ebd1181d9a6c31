"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from riskloom.llm import byte_index, queries, simhash
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.workspace import Scratch
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(map(frozenset, components.values()))


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def assert_groups_match_reference(spark, data_dir):
    docs = [
        (row[0], reference_fingerprint(row[1]))
        for row in read_rows(data_dir, "documents")
    ]
    fingerprints = {fingerprint for _, fingerprint in docs}
    expected = Counter()
    for component in find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in docs
            if fingerprint in component
        ]
        canonical_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", canonical_id)
            for doc_id, fingerprint in members
        )
    assert Counter(queries.near_duplicate_groups(spark, data_dir).collect()) == expected


def test_groups_match_brute_force(spark, any_corpus):
    assert_groups_match_reference(spark, any_corpus)


def test_groups_sliding_window_texts_and_exact_duplicates(spark, tmp_path):
    words = generate_text(0, 1_000).split()
    texts = [" ".join(words[start : start + 700]) for start in range(200)] + [
        generate_text(1)
    ] * 100
    assert_groups_match_reference(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )


def make_clustered_fingerprints(count, bits, seed=0):
    """Return distinct fingerprints that differ from a base value in two to four of `bits`."""
    rng = random.Random(seed)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(2, 4)))
        for _ in range(count)
    )
    return sorted({(0x9E3779B97F4A7C15 ^ mask) - 2**63 for mask in flip_masks})


@pytest.mark.parametrize("distance", [1, 2])
def test_splitting_oversized_shards_preserves_connected_components(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "MAX_SHARD_SIZE", 16)
    fingerprints = sorted(
        {
            *make_clustered_fingerprints(500, range(64)),
            *make_clustered_fingerprints(100, range(56, 64)),
        }
    )
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    with Scratch(spark, "test") as scratch:
        edges = simhash.build_spanning_edges(
            fingerprints_df, distance, scratch
        ).collect()
        shards = simhash._build_bounded_shards(
            fingerprints_df, distance + 1, scratch
        ).groupBy("mask", "bits")
        assert shards.count().where("count > 16").isEmpty()
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert 1 < len(expected) < len(fingerprints)
    assert find_connected_components(fingerprints, edges) == expected


@pytest.mark.parametrize("distance", [0, 2, 3, 7])
def test_count_filtering_matches_brute_force_within_each_shard(distance):
    fingerprints = make_clustered_fingerprints(150, range(0, 64, 3))
    shard_ids = {fingerprint: fingerprint % 3 for fingerprint in fingerprints}
    pairs = byte_index.find_near_pairs(
        np.array(fingerprints), np.array(list(shard_ids.values())), distance
    )
    expected = [
        (a, b)
        for a, b in find_pairs_within_distance(fingerprints, distance)
        if a < b and shard_ids[a] == shard_ids[b]
    ]
    assert [(fingerprints[a], fingerprints[b]) for a, b in zip(*pairs)] == expected


def test_deduplication_keeps_one_complete_row_per_group(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        (9100, generate_text(4).upper()),
        (9101, generate_text(4)),
    ]
    docs_df = queries.load(spark, write_corpus(tmp_path, documents=rows), "documents")
    deduplicated = simhash.drop_near_duplicates(docs_df).collect()
    assert set(deduplicated) <= set(docs_df.collect())
    expected_ids = [-(2**63), 9001, 9004, 9005, 9006, 9007, 9008, 9008, 9100, 2**63 - 1]
    assert sorted(row.doc_id for row in deduplicated) == expected_ids
