"""Inverted lists for an IVF vector index: centroid training, probe tuning and partition layout."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import list_array
from riskloom.llm.dimension_scan import normalise_rows, to_scaled_matrix

KMEANS_STEPS = 10
TUNING_QUERIES = 500
TUNING_NEIGHBOURS = 10
_BATCH_VALUES = 1 << 21


def nearest_list(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each unit vector."""
    chunks = np.array_split(vectors, 1 + len(vectors) * len(centroids) // _BATCH_VALUES)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def fit_ivf_lists(
    sample: np.ndarray, num_lists: int, recall: float
) -> tuple[np.ndarray, int]:
    """Return spherical k-means centroids and the number of probes needed to reach ``recall``.

    ``sample`` holds unit vectors in random order. The centroids are fitted on its first half,
    and its last vectors serve as tuning queries, with exact neighbours found by brute force.
    """
    train_vectors = sample[: max(num_lists, len(sample) // 2)]
    centroids = train_vectors[:num_lists].copy()
    for _ in range(KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_list(train_vectors, centroids), train_vectors)
        is_used = np.linalg.norm(sums, axis=1) > 0
        centroids[is_used] = normalise_rows(sums[is_used])

    assignments = nearest_list(sample, centroids)
    probes_needed = []
    k = min(TUNING_NEIGHBOURS, len(sample) - 1)
    for query_idx in range(
        max(len(sample) // 2, len(sample) - TUNING_QUERIES), len(sample)
    ):
        distances = -(sample @ sample[query_idx])
        distances[query_idx] = np.inf
        neighbours = np.argpartition(distances, k)[: max(k, 1)]
        list_ranks = np.argsort(
            -(centroids @ sample[query_idx]), kind="stable"
        ).argsort()
        probes_needed.extend(list_ranks[assignments[neighbours]] + 1)
    return centroids, int(np.quantile(probes_needed, recall, method="higher"))


@dataclass(frozen=True)
class ListLayout:
    """Inverted lists concatenated and partitioned into equal-sized cells, one per task.

    Small lists share a cell, while a large, skewed list is split across many.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    cell_size: int

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each list."""
        return np.cumsum(self.sizes) - self.sizes

    def visits(
        self, queries: pa.RecordBatch, num_probes: int, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and ``cell`` to search, with the ``lists`` to probe in that cell.

        A query probes more than ``num_probes`` lists if needed to cover more than ``k`` vectors.
        """
        num_vectors = self.sizes.sum()
        segment_starts = np.union1d(
            self.starts[self.sizes > 0], np.arange(0, num_vectors, self.cell_size)
        )
        segment_list = np.searchsorted(self.starts, segment_starts, side="right") - 1
        segment_cell = segment_starts // self.cell_size
        num_cells = segment_cell[-1] + 1
        values_per_query = (
            len(self.sizes) + len(segment_starts) + num_cells * self.centroids.shape[1]
        )
        batch_size = max(1, int(_BATCH_VALUES // values_per_query))
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            similarity = (
                normalise_rows(to_scaled_matrix(batch["embedding"])) @ self.centroids.T
            )
            order = np.argsort(-similarity, axis=1, kind="stable")
            vectors_before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
            is_probed = np.empty(order.shape, bool)
            within_probe_limit = np.cumsum(self.sizes[order] > 0, axis=1) <= num_probes
            np.put_along_axis(
                is_probed, order, within_probe_limit | (vectors_before <= k), axis=1
            )

            query_idx, segment_idx = np.nonzero(is_probed[:, segment_list])
            flat_idx, counts = np.unique(
                query_idx * num_cells + segment_cell[segment_idx], return_counts=True
            )
            routed = batch.take(flat_idx // num_cells).append_column(
                "cell", pa.array(flat_idx % num_cells)
            )
            yield routed.append_column(
                "lists", list_array(segment_list[segment_idx], counts)
            )
