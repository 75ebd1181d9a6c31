"""Count filtering on an inverted index of positional bytes, vectorised over many small shards."""

import numpy as np

FINGERPRINT_BYTES = 8


def find_near_pairs(
    fingerprints: np.ndarray, shard_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of same-shard fingerprints within Hamming distance ``max_distance``.

    Each differing bit affects at most one byte, so a matching pair co-occurs in at least
    8 - ``max_distance`` posting lists. Only candidate pairs that reach this count are verified.
    """
    slots = shard_ids[:, None] * FINGERPRINT_BYTES + np.arange(FINGERPRINT_BYTES)
    postings = (
        slots * 256 + fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    ).ravel()
    order = np.argsort(postings, kind="stable")
    postings = postings[order]
    row_ids = order // FINGERPRINT_BYTES

    list_start = np.searchsorted(postings, postings)
    ranks = np.arange(len(postings)) - list_start
    preceding_idx = np.arange(ranks.sum()) - np.repeat(
        np.cumsum(ranks) - ranks - list_start, ranks
    )
    pair_keys = row_ids[preceding_idx] * len(fingerprints) + np.repeat(row_ids, ranks)
    pairs, shared_bytes = np.unique(pair_keys, return_counts=True)

    left, right = np.divmod(
        pairs[shared_bytes >= FINGERPRINT_BYTES - max_distance], len(fingerprints)
    )
    is_near = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_near], right[is_near]


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given an edge list."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
