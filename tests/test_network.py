"""Graph tests on topologies where fixed hop limits and neighbour self-joins break down."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.operators import graph, skew, small_graph
from riskloom.queries import network
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.workspace import Scratch
from tests.comparison import assert_matches_sql
from tests.samples import make_txn, write_tables


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a long cycle, a long chain, cycles linked by one-way edges, and a bidirectional hub."""
    ring = [f"R{n:03}" for n in range(120)]
    edges = list(pairwise([*ring, ring[0]])) + list(
        pairwise(f"L{n:03}" for n in range(120))
    )
    for n in range(6):
        edges += [
            (f"A{n}", f"B{n}"),
            (f"B{n}", f"D{n}"),
            (f"D{n}", f"A{n}"),
            (f"D{n}", f"A{n + 1}"),
        ]
    for n in range(60):
        edges += [("HUB", f"S{n}"), (f"S{n + 30}", "HUB")]
    edges += [("S31", "S32"), ("S32", "S31")]
    rows = [
        make_txn(n, name_orig=src, name_dest=dst) for n, (src, dst) in enumerate(edges)
    ]

    # Stolen funds reach T9 by a late direct edge and by an earlier multi-hop path within one hour.
    trace_edges = [
        ("V", "T0", 5, 1),
        ("V", "T9", 50, 1),
        ("T9", "EARLY", 4, 0),
        ("T9", "ON", 20, 0),
    ]
    trace_edges += [(f"T{n}", f"T{n + 1}", 5, 0) for n in range(9)]
    rows += [
        make_txn(9000 + n, name_orig=src, name_dest=dst, step=step, is_fraud=label)
        for n, (src, dst, step, label) in enumerate(trace_edges)
    ]
    random.Random(1).shuffle(rows)
    return write_tables(tmp_path_factory.mktemp("shapes"), txn_log=rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (network.flow_groups, network.TRANSFER_NETWORKS_SQL),
        (network.flow_rings, network.TRANSFER_RINGS_SQL),
        (network.three_party_flows, network.THREE_PARTY_CYCLES_SQL),
    ],
    ids=["groups", "rings", "three parties"],
)
def test_matches_brute_force_sql(spark, shapes_dir, query, sql):
    assert_matches_sql(query(spark, shapes_dir), sql, shapes_dir)


def test_subgraphs_too_large_for_one_task_are_split_again(spark, tmp_path, monkeypatch):
    edges = [(f"N{n}", f"N{n + 1}") for n in range(14)]
    edges += [(f"N{n + 2}", f"N{n}") for n in range(0, 13, 3)]
    rows = [
        make_txn(n, name_orig=src, name_dest=dst) for n, (src, dst) in enumerate(edges)
    ]
    data_dir = write_tables(tmp_path, txn_log=rows)
    monkeypatch.setattr(graph, "MAX_PIECE_EDGES", 2)
    assert_matches_sql(
        network.flow_rings(spark, data_dir), network.TRANSFER_RINGS_SQL, data_dir
    )


@pytest.mark.parametrize("seed", range(20))
def test_cycle_members_match_strongly_connected_components(seed):
    adjacency = np.random.default_rng(seed).random((25, 25)) < 0.06
    np.fill_diagonal(adjacency, False)
    reachable = np.linalg.matrix_power(adjacency | np.eye(25, dtype=bool), 25)
    expected = {
        frozenset(np.flatnonzero(row))
        for row in reachable & reachable.T
        if row.sum() > 1
    }
    edges = pa.table(list(adjacency.nonzero()), ["src", "dst"])
    actual = small_graph.cycle_members(edges).to_pandas()
    assert {
        frozenset(group.node) for _, group in actual.groupby("component")
    } == expected


def test_funds_trace_follows_earliest_time_respecting_path(spark, shapes_dir):
    arrivals = {
        name: tuple(rest)
        for name, *rest in network.fraud_funds_trace(spark, shapes_dir).collect()
    }
    assert arrivals == {f"T{n}": (5, int(n in (0, 9))) for n in range(10)} | {
        "ON": (20, 0)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (network.flow_rings, network.TRANSFER_RINGS_SQL),
        (network.fraud_funds_trace, network.FRAUD_FUNDS_TRACE_SQL),
    ],
    ids=["rings", "trace"],
)
def test_large_graph_plans_match_sql(spark, awkward_dir, monkeypatch, query, sql):
    monkeypatch.setattr(graph, "MAX_SHUFFLED_STATE", 0)
    monkeypatch.setattr(graph, "PASSES_PER_ROUND", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_long_chain_converges_in_few_iterations_from_interior_node(spark, monkeypatch):
    chain = [(n, n + 1, n // 3) for n in range(1_300)] + [
        (1_300, 1_301, 0),
        (250, 900, 9_999),
    ]
    edges = create_local_dataframe(spark, chain, "src int, dst int, time int")
    sources = create_local_dataframe(spark, [(200, 0)], "node int, time int")
    with Scratch(spark, "test") as scratch:
        original_save, saved_dfs = scratch.save, []
        monkeypatch.setattr(
            scratch, "save", lambda df: saved_dfs.append(df) or original_save(df)
        )
        arrivals = dict(graph.earliest_arrivals(edges, sources, scratch).collect())
    assert arrivals == {200: 0} | {n + 1: n // 3 for n in range(200, 1_300)}
    assert len(saved_dfs) < 30


def test_long_chain_converges_in_few_iterations_despite_earlier_untraced_inflows(
    spark, monkeypatch
):
    chain = [(n, n + 1, n // 3) for n in range(1_300)]
    chain += [(-n, n, n // 3 - 2) for n in range(1, 1_300)] + [
        (n + 1, n, 1) for n in range(1_300)
    ]
    edges = create_local_dataframe(spark, chain, "src int, dst int, time int")
    sources = create_local_dataframe(spark, [(200, 0)], "node int, time int")
    with Scratch(spark, "test") as scratch:
        original_save, saved_dfs = scratch.save, []
        monkeypatch.setattr(
            scratch, "save", lambda df: saved_dfs.append(df) or original_save(df)
        )
        arrivals = dict(graph.earliest_arrivals(edges, sources, scratch).collect())
    reverse_arrivals = dict.fromkeys(range(200), 1)
    assert arrivals == {200: 0} | reverse_arrivals | {
        n + 1: n // 3 for n in range(200, 1_300)
    }
    # Funds flow in both directions and the two chains are traversed sequentially, so the
    # limit is twice that of a single chain.
    assert len(saved_dfs) < 60


def test_edge_pruning_between_hops_preserves_all_arrivals(spark, monkeypatch):
    monkeypatch.setattr(graph, "PASSES_PER_ROUND", 1)
    rng = random.Random(3)
    edge_list = [
        (n, n + rng.randint(-3, 6), n // 2 + rng.randint(0, 6))
        for n in [*range(60)] * 4
    ]
    expected = {0: 0, 1: 2, 30: 19}
    sources = create_local_dataframe(
        spark, list(expected.items()), "node int, time int"
    )
    for src, dst, time in edge_list * len(edge_list):
        if expected.get(src, 99) <= time < expected.get(dst, 99):
            expected[dst] = time
    assert len(expected) > 40
    edges = create_local_dataframe(spark, edge_list, "src int, dst int, time int")
    with Scratch(spark, "test") as scratch:
        assert (
            dict(graph.earliest_arrivals(edges, sources, scratch).collect()) == expected
        )


def test_hub_join_avoids_partition_skew_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = session.range(30_000).selectExpr(
        "id AS src", "IF(id % 3 = 0, 0, id) AS dst"
    )
    labels = session.range(30_000).selectExpr("id AS node", "-id AS label")
    joined = graph.join_endpoint_values(edges, labels, graph.find_hub_nodes(edges))
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 7_000
