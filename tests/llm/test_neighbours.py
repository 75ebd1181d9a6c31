"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from riskloom.llm import dimension_scan, neighbours, queries
from riskloom.llm.neighbours import VectorIndex
from tests.llm.corpora import read_rows, table, write_corpus


def brute_force_neighbours(rows, query_ids, k=5):
    """Return {(query_id, vec_id): (rank, cosine)} for each query's exact top-k neighbours."""
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector in rows
    }
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in vectors.items()
    }
    nearest = {}
    for query_id in query_ids:
        ranked = sorted(
            (-unit_vectors[query_id] @ unit, n)
            for n, unit in unit_vectors.items()
            if n != query_id
        )
        nearest |= {
            (query_id, vec_id): (rank, -neg_cosine)
            for rank, (neg_cosine, vec_id) in enumerate(ranked[:k], 1)
        }
    return nearest


def collect_neighbours(neighbours_df):
    return {
        (row.query_id, row.vec_id): (row.rank, row.score)
        for row in neighbours_df.collect()
    }


def make_clustered_vectors(count, dimensions=40):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, dimensions))
    points = rng.normal(centres[rng.integers(12, size=count)], 0.3)
    return list(enumerate(points.tolist()))


def test_recall_and_exact_scores(spark, typical_dir):
    rows = read_rows(typical_dir, "embeddings")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    actual = collect_neighbours(queries.nearest_neighbours(spark, typical_dir))
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected)
    assert len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair][1] == pytest.approx(expected[pair][1], abs=1e-14) for pair in hits
    )


def test_clustered_vectors_need_few_probes(spark):
    rows = make_clustered_vectors(2_000)
    vectors_df = table(spark, "embeddings", rows)
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.where("vec_id < 30")
    assert index.probes <= len(index.layout.sizes) // 4
    assert (
        collect_neighbours(index.search_exactly(queries_df, 5)).keys()
        == brute_force_neighbours(rows, range(30)).keys()
    )
    assert index.measure_recall(queries_df, 5) >= 0.9


def test_heavily_duplicated_vector_is_spread_across_cells_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 4)
    rows = [
        (n, vector if n % 3 == 1 else [1.0] * 40)
        for n, vector in make_clustered_vectors(1_500)
    ]
    vectors_df = table(spark, "embeddings", rows)
    index = VectorIndex.build(vectors_df)
    cell_sizes = (
        index.tiles.selectExpr("cell", "size(ids) AS n")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    assert sum(size for _, size in cell_sizes) == 1_500
    assert max(size for _, size in cell_sizes) < 400
    actual = collect_neighbours(index.search(vectors_df.where("vec_id < 15"), 5))
    expected = brute_force_neighbours(rows, [n for n in range(15) if n % 3 != 1])
    assert all(actual[pair][0] == rank for pair, (rank, _) in expected.items())


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (0, [1, 0, 0]),
        (-50, [3e38, 3e38, 0]),
        (7, [0, 1e-40, 0]),
        (8, [-2, 0, 1]),
    ]
    invalid_vectors = [
        [0, 0, 0],
        None,
        [],
        [1, None, 0],
        [1, math.nan, 0],
        [-math.inf, 0, 0],
        [1, 1],
    ]
    rows = [*valid_rows, *valid_rows, (8, [9, 9, 9]), (None, [1, 0, 0])]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)]
    actual = collect_neighbours(
        queries.nearest_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    )
    expected = brute_force_neighbours(valid_rows, [0, -50])
    assert actual == {pair: pytest.approx(value) for pair, value in expected.items()}


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "alone"])
def test_returns_empty_result_without_candidates(spark, tmp_path, rows):
    neighbours_df = queries.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert neighbours_df.collect() == []


def test_first_block_prunes_only_distant_candidates():
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.normal(size=(128, 128)))[0].astype(np.float32)
    query = rng.normal(size=(1, 128))
    candidates = np.vstack(
        [rng.normal(query, 0.2, (50, 128)), rng.normal(size=(950, 128))]
    )
    first_blocks = [
        dimension_scan.to_column_blocks(rows, rotation)[:1]
        for rows in (query, candidates)
    ]
    thresholds = dimension_scan.pruning_thresholds(128, caution=2.1)
    _, remaining_indices = dimension_scan.prune_candidates(
        *first_blocks, np.array([0.06]), thresholds
    )
    assert list(remaining_indices) == list(range(50))
