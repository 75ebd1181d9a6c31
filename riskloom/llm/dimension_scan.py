"""Adaptive dimension sampling (ADSampling) over one cell of a vector index (Gao and Long, 2023).

After a random rotation, the first d of D coordinates are a random sample of a difference vector,
so their squared norm times D / d estimates the full squared distance. A candidate is pruned as
soon as that estimate significantly exceeds the current k-th best distance. For unit vectors, the
smallest distance corresponds to the highest cosine similarity.
"""

import numpy as np
import pyarrow as pa

BLOCK_DIMENSIONS = 16
TILE_VECTORS = 128
TILE_SCHEMA = (
    "cell long, list long, ids array<long>, blocks array<binary>, originals binary"
)
MATCH_SCHEMA = "query_id long, vec_id long, score double"
# Rotated vectors are single precision; rounding error must not prune a tied candidate.
_ROUNDING_TOLERANCE = 1e-5
_EXACT_BATCH_VALUES = 1 << 19


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so products cannot overflow."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = combined.flatten().to_numpy().reshape(len(combined), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row and cast the result to float32."""
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def to_column_blocks(matrix: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    """Normalise and rotate the rows, returning one contiguous array per block of dimensions."""
    split_points = range(BLOCK_DIMENSIONS, len(rotation), BLOCK_DIMENSIONS)
    return list(
        map(
            np.ascontiguousarray,
            np.hsplit(normalise_rows(matrix) @ rotation, split_points),
        )
    )


def to_tiles(members: pa.Table, rotation: np.ndarray) -> pa.Table:
    """Pack a cell's rows (cell, list, vec_id, embedding) into tiles that never span two lists."""
    members = members.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    vectors = to_scaled_matrix(members["embedding"])
    list_ids = members["list"].to_numpy()
    ids = members["vec_id"].to_numpy()
    blocks = to_column_blocks(vectors, rotation)
    position_in_list = np.arange(len(list_ids)) - np.searchsorted(list_ids, list_ids)
    starts = np.flatnonzero(position_in_list % TILE_VECTORS == 0)
    tiles = list(map(slice, starts, [*starts[1:], len(list_ids)]))
    columns = {
        "cell": members["cell"].take(starts),
        "list": list_ids[starts],
        "ids": [ids[tile] for tile in tiles],
        "blocks": [[block[tile].tobytes() for block in blocks] for tile in tiles],
        "originals": [vectors[tile].tobytes() for tile in tiles],
    }
    return pa.table(columns)


def scan_top_k(
    queries: pa.Table, tiles: pa.Table, rotation: np.ndarray, k: int, caution: float
) -> pa.Table:
    """Return the top ``k`` matches of each query (query_id, embedding, lists) in its probed lists."""
    query_ids = queries["query_id"].to_numpy()
    top_scores = np.full((len(queries), k), -np.inf)
    top_ids = np.zeros((len(queries), k), np.int64)
    if len(queries):
        vectors = to_scaled_matrix(queries["embedding"])
        probes = queries["lists"].combine_chunks()
        probe_queries = probes.value_parent_indices().to_numpy()
        probe_lists = probes.flatten().to_numpy()
        query_blocks = to_column_blocks(vectors, rotation)
        thresholds = pruning_thresholds(len(rotation), caution)
        for tile in sorted(
            tiles.to_pylist(), key=lambda tile: (tile["list"], tile["ids"][0])
        ):
            ids, active_queries = (
                np.array(tile["ids"]),
                probe_queries[probe_lists == tile["list"]],
            )
            member_blocks = [
                np.frombuffer(data, "f4").reshape(len(ids), -1)
                for data in tile["blocks"]
            ]
            squared_radii = 2 - 2 * top_scores[active_queries, -1] + _ROUNDING_TOLERANCE
            query_idx, member_idx = prune_candidates(
                [block[active_queries] for block in query_blocks],
                member_blocks,
                squared_radii,
                thresholds,
            )
            is_not_self = query_ids[active_queries[query_idx]] != ids[member_idx]
            query_idx = active_queries[query_idx[is_not_self]]
            member_idx = member_idx[is_not_self]
            dtype = f"f{len(tile['originals']) // (len(ids) * len(rotation))}"
            originals = np.frombuffer(tile["originals"], dtype).reshape(len(ids), -1)
            _merge_top_k(
                top_scores,
                top_ids,
                query_idx,
                _cosine_similarities(vectors, query_idx, originals, member_idx),
                ids[member_idx],
            )
    query_idx, rank = np.nonzero(top_scores > -np.inf)
    columns = [
        query_ids[query_idx],
        top_ids[query_idx, rank],
        top_scores[query_idx, rank],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def pruning_thresholds(dimensions: int, caution: float) -> np.ndarray:
    """Return the maximum partial distance after each block, as a fraction of the squared radius.

    Above the threshold, the hypothesis that the candidate lies within the radius is rejected. The
    probability of a false rejection falls exponentially with the square of ``caution``.
    """
    scanned_dims = np.append(
        np.arange(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS), dimensions
    )
    return np.minimum(
        scanned_dims / dimensions * (1 + caution / np.sqrt(scanned_dims)) ** 2, 1
    )


def prune_candidates(
    query_blocks: list[np.ndarray],
    member_blocks: list[np.ndarray],
    squared_radii: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, member) index pairs that pass every threshold.

    Each block is read only for the pairs that have not been pruned yet.
    """
    squared_norms = [
        np.square(block).sum(axis=1) for block in (query_blocks[0], member_blocks[0])
    ]
    partial_dist = (
        np.add.outer(*squared_norms) - 2 * query_blocks[0] @ member_blocks[0].T
    )
    query_idx, member_idx = np.nonzero(
        partial_dist <= (squared_radii * thresholds[0] + _ROUNDING_TOLERANCE)[:, None]
    )
    partial_dist = partial_dist[query_idx, member_idx]
    for query_block, member_block, threshold in zip(
        query_blocks[1:], member_blocks[1:], thresholds[1:]
    ):
        differences = query_block.take(query_idx, axis=0) - member_block.take(
            member_idx, axis=0
        )
        partial_dist += np.einsum("ij,ij->i", differences, differences)
        passed = np.flatnonzero(partial_dist <= (squared_radii * threshold)[query_idx])
        query_idx = query_idx[passed]
        member_idx = member_idx[passed]
        partial_dist = partial_dist[passed]
    return query_idx, member_idx


def _cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each indexed pair of rows in double precision.

    Equal vectors give bit-identical results regardless of their position.
    """
    cosines = np.empty(len(left_idx))
    batch_size = max(1, _EXACT_BATCH_VALUES // left.shape[1])
    for start in range(0, len(cosines), batch_size):
        batch = slice(start, start + batch_size)
        a = left[left_idx[batch]].astype(float)
        b = right[right_idx[batch]].astype(float)
        norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        cosines[batch] = (a * b).sum(axis=1) / norms
    return cosines


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new matches into each query's top k in place, by descending score and then by id."""
    k = top_scores.shape[1]
    updated_queries = np.unique(query_idx)
    query_idx = np.append(np.repeat(updated_queries, k), query_idx)
    scores = np.append(top_scores[updated_queries], scores)
    ids = np.append(top_ids[updated_queries], ids)
    order = np.lexsort((ids, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    top_scores[updated_queries], top_ids[updated_queries] = (
        scores[top_idx],
        ids[top_idx],
    )
