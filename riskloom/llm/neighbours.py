"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Vectors are clustered into inverted lists (``vector_lists``), rotated, and stored as column blocks
in cells of bounded size. Queries are shuffled to the cells of the lists they probe, where
``dimension_scan`` scans a few dimensions at a time and prunes most candidates early. Neither the
full vector set nor the full query set is ever collected on one node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import uniform_draw
from riskloom.functions.numeric import constant_array
from riskloom.llm.dimension_scan import (
    MATCH_SCHEMA,
    TILE_SCHEMA,
    normalise_rows,
    to_scaled_matrix,
    scan_top_k,
    to_tiles,
)
from riskloom.llm.vector_lists import ListLayout, fit_ivf_lists, nearest_list
from riskloom.operators.skew import lookup_join
from riskloom.policy import SEED
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.workspace import Scratch, materialize

SAMPLES_PER_LIST = 16
LISTS_PER_CELL = 8
MAX_CELL_VALUES = 1 << 22
QUERIES_PER_TASK = 4_096


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: valid vectors in materialized ``tiles``, plus small arrays to route queries."""

    rotation: np.ndarray
    layout: ListLayout
    probes: int
    tiles: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        recall: float = 0.97,
        sample_size: int = 32_768,
        seed: int = SEED,
    ) -> "VectorIndex":
        """Build an index from (vec_id, embedding) rows.

        The inverted lists and the number of probes needed to reach ``recall`` are fitted on at
        most ``sample_size`` vectors. A row is skipped if its id is null, or if its vector is null,
        all zeros, not of the most common dimension, or has a null or non-finite component. Rows
        are deduplicated by id, keeping the lexicographically smallest vector.
        """
        spark = vectors.sparkSession
        with Scratch(spark, "vector-index") as scratch:
            valid_vectors = scratch.save(_filter_valid_vectors(vectors))
            length_counts = valid_vectors.groupBy(
                F.size("embedding").alias("length")
            ).count()
            most_common = length_counts.orderBy(F.desc("count"), "length").first()
            if most_common is None:
                empty_layout = ListLayout(np.empty((0, 0)), np.empty(0, np.int64), 1)
                return cls(
                    np.empty((0, 0)),
                    empty_layout,
                    0,
                    create_local_dataframe(spark, [], TILE_SCHEMA),
                )
            dimensions, num_vectors = most_common
            indexable = valid_vectors.where(F.size("embedding") == dimensions)

            sample = _sample_unit_vectors(indexable, num_vectors, sample_size, seed)
            num_lists = max(
                1, min(math.isqrt(num_vectors), len(sample) // SAMPLES_PER_LIST)
            )
            centroids, probes = fit_ivf_lists(sample, num_lists, recall)
            assigned = scratch.save(
                indexable.withColumn("list", _nearest_list(centroids))
            )
            list_sizes = np.zeros(num_lists, np.int64)
            for list_id, size in assigned.groupBy("list").count().collect():
                list_sizes[list_id] = size
            cell_size = min(
                LISTS_PER_CELL * num_vectors // num_lists,
                MAX_CELL_VALUES // dimensions + 1,
            )
            layout = ListLayout(centroids, list_sizes, cell_size)

            random_matrix = np.random.default_rng(seed).standard_normal(
                (dimensions, dimensions)
            )
            rotation = np.linalg.qr(random_matrix)[0].astype(np.float32)
            cells = assigned.withColumn("cell", _assign_cell(layout)).groupBy("cell")
            tiles = cells.applyInArrow(
                lambda rows: to_tiles(rows, rotation), TILE_SCHEMA
            )
            return cls(rotation, layout, probes, materialize(tiles, "vector-tiles"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        caution: float = 2.1,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each (vec_id, embedding) query.

        Returns (query_id, rank, vec_id, score). The score is the double-precision cosine
        similarity of the original vectors, and ties are broken by the smaller id. A query never
        matches its own id, and returns fewer than ``k`` rows only if the index has no more.
        Queries that are not valid for indexing return no rows. Increasing ``probes`` or
        ``caution`` (the pruning safety margin) improves recall at the cost of run time.
        """
        rotation, layout, probes = self.rotation, self.layout, probes or self.probes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from layout.visits(batch, probes, k)

        valid_queries = _filter_valid_vectors(queries).where(
            F.size("embedding") == len(rotation)
        )
        valid_queries = valid_queries.withColumnRenamed("vec_id", "query_id")
        routed = valid_queries.mapInArrow(
            route_queries,
            f"{valid_queries.schema.toDDL()}, cell long, lists array<long>",
        )

        # Salt the queries and replicate hot cells so each task handles a bounded number of queries.
        num_salts = F.ceil(F.count("*") / QUERIES_PER_TASK).alias("shifts")
        salt_counts = materialize(
            routed.groupBy("cell").agg(num_salts), "vector-demand"
        )
        num_probed_cells = salt_counts.count()
        routed = lookup_join(
            routed, salt_counts, num_probed_cells, ["cell"], "query_id"
        )
        routed = routed.withColumn("shift", F.pmod(F.xxhash64("query_id"), "shifts"))
        tiles = lookup_join(self.tiles, salt_counts, num_probed_cells, ["cell"], "ids")
        tiles = tiles.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
        )

        routed, tiles = (
            df.drop("shifts").groupBy("cell", "shift") for df in (routed, tiles)
        )
        matches = routed.cogroup(tiles).applyInArrow(
            lambda cell_queries, cell_tiles: scan_top_k(
                cell_queries, cell_tiles, rotation, k, caution
            ),
            MATCH_SCHEMA,
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the exact nearest neighbours by probing every list without probabilistic pruning."""
        return self.search(queries, k, probes=len(self.layout.sizes), caution=math.inf)

    def measure_recall(self, queries: DataFrame, k: int) -> float:
        """Return recall@k of ``search`` against exact search, or 1 if there are no neighbours."""
        join_keys = ["query_id", "vec_id"]
        approximate = self.search(queries, k).select(
            *join_keys, F.lit(1).alias("found")
        )
        compared = self.search_exactly(queries, k).join(approximate, join_keys, "left")
        hits, total = compared.agg(F.count("found"), F.count("*")).first()
        return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for finite, non-zero vectors, deduplicated by non-null id."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(embedding, lambda value: value != 0)
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(embedding).alias("embedding"))


def _sample_unit_vectors(
    vectors: DataFrame, num_vectors: int, size: int, seed: int
) -> np.ndarray:
    """Sample at most ``size`` vectors, normalised to unit length and in random order."""
    random_key = uniform_draw("vectors", seed, "vec_id")
    oversampled = vectors.where(
        random_key < (size + 8 * math.sqrt(size) + 32) / num_vectors
    )
    return normalise_rows(
        to_scaled_matrix(
            oversampled.orderBy(random_key, "vec_id").limit(size).toArrow()["embedding"]
        )
    )


def _nearest_list(centroids: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            nearest_list(normalise_rows(to_scaled_matrix(embeddings)), centroids)
        )

    return assign_list("embedding")


def _assign_cell(layout: ListLayout) -> Column:
    """Assign each vector to a cell by hashing its id to a position within its ``list``."""
    start, size = (
        F.get(constant_array(values.tolist(), "long"), F.col("list"))
        for values in (layout.starts, layout.sizes)
    )
    position = start + F.pmod(F.xxhash64("vec_id"), size)
    return F.call_function("div", position, F.lit(layout.cell_size))
