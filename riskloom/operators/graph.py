"""Graph algorithms implemented as iterative joins and aggregations over an edge table (src, dst).

Every loop runs to convergence, with no hop limit. Each iteration checkpoints its results to shared
scratch storage, which keeps query plans short and limits recomputation after an executor failure
to that iteration. No step collects a hub's neighbours: minima are pre-aggregated in each task, and
joins are salted for the hubs detected by sampling.
"""

from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import small_graph
from riskloom.operators.skew import (
    SkewedKeys,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from riskloom.sources.records import union_by_name
from riskloom.sources.workspace import Scratch

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_graph)

# Maximum number of edges in a subgraph that a single task processes in memory.
MAX_PIECE_EDGES = 100_000

# Loops append their updates as separate tables and compact them after this many iterations.
PASSES_PER_ROUND = 8
# State with more rows than this is prefiltered to the candidate keys before the shuffle.
MAX_SHUFFLED_STATE = 500_000

# Row IDs stay below 2**56 for up to eight million partitions; the higher bits encode the degree.
_DEGREE_SHIFT = 56


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (name, component) for every node, ignoring edge direction.

    Each iteration contracts every node into the nearby node with the lowest ID, and the edges
    between the contracted groups form the next, smaller graph. IDs are assigned pseudo-randomly,
    so even a long chain shrinks by a constant factor per iteration.
    """
    nodes, active_edges = _assign_node_ids(edges, _compute_degrees(edges), scratch)
    iterations = []
    while edge_count := active_edges.count():
        endpoints = active_edges.selectExpr(
            "explode(array(src, dst)) AS node", "least(src, dst) AS label"
        )
        min_labels = scratch.save(_min_per_key(endpoints, "label"))
        hubs = find_hub_nodes(active_edges, edge_count)
        iterations.append((min_labels, hubs))
        contracted_edges = (
            join_endpoint_values(
                active_edges, _resolve_labels(min_labels, min_labels, hubs), hubs
            )
            .where("src_label != dst_label")
            .selectExpr("least(src_label, dst_label)", "greatest(src_label, dst_label)")
        )
        previous_edges = active_edges
        active_edges = scratch.save(contracted_edges.toDF("src", "dst").distinct())
        scratch.drop(previous_edges)
    # Compose the label mappings in reverse order so that only the final joins are large.
    labels = nodes.selectExpr("node", "node AS label").limit(0)
    for min_labels, hubs in reversed(iterations):
        labels = _resolve_labels(
            min_labels, _resolve_labels(min_labels, labels, hubs), hubs
        )
    return nodes.join(labels, "node").selectExpr("name", "label AS component")


def strongly_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (name, component) for the nodes that lie on a directed cycle.

    Each node is labelled with its minimum ancestor ID and minimum descendant ID. All nodes in a
    component share the same pair, so the pairs partition the graph into independent subgraphs.
    A subgraph whose two IDs are equal is a component. Of the rest, the many small subgraphs are
    solved in parallel, and those above ``MAX_PIECE_EDGES`` are partitioned again.
    """
    nodes, active_edges = _assign_node_ids(
        edges, _find_cycle_candidates(edges), scratch
    )
    members = nodes.selectExpr("node", "node AS component").limit(0)
    subgraph_keys = ["ancestor", "descendant"]
    while edge_count := active_edges.count():
        min_labels = _propagate_min_labels(active_edges, scratch)
        labelled = join_endpoint_values(
            active_edges, min_labels, find_hub_nodes(active_edges, edge_count)
        )
        subgraph_edges = scratch.save(
            labelled.where("src_lowest = dst_lowest").select(
                "src", "dst", "src_lowest.*"
            )
        )
        resolved = subgraph_edges.where("ancestor = descendant").select(
            "src", "ancestor"
        )
        unresolved = subgraph_edges.where("ancestor != descendant")
        sizes = unresolved.groupBy(*subgraph_keys).count()
        large = scratch.save(sizes.where(F.col("count") > MAX_PIECE_EDGES))
        with_sizes = lookup_join(
            unresolved, large, large.count(), subgraph_keys, "src", keep_unmatched=True
        )
        small = with_sizes.where(F.isnull("count")).groupBy(*subgraph_keys)
        small_members = small.applyInArrow(
            small_graph.cycle_members, "node long, component long"
        )
        members = members.union(resolved).union(small_members)
        active_edges = scratch.save(
            with_sizes.where(F.isnotnull("count")).select("src", "dst")
        )
    return nodes.join(members.distinct(), "node").select("name", "component")


def earliest_arrivals(
    timed_edges: DataFrame, seeds: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the earliest arrival (node, time) for each node reachable from ``seeds``.

    ``timed_edges`` has columns (src, dst, time) and ``seeds`` has (node, time). An edge can be
    traversed if its source was reached at or before the edge's time.

    Each round prunes the edges that can no longer be traversed or improve an arrival, expands the
    frontier of just-updated nodes by a few single hops, and writes only the updates. Anything left
    after the first round is likely to be a long chain, so later rounds start by following chains
    to their ends.
    """
    frontier = scratch.save(_min_per_key(seeds, "time"))
    edges = timed_edges
    deltas = [frontier]
    compacted = []
    while frontier_count := scratch.count(frontier):
        if len(deltas) > PASSES_PER_ROUND:
            arrivals = scratch.save(_min_per_key(union_by_name(deltas), "time"))
            compacted.append(arrivals)
            edges = _prune_unreachable_edges(
                scratch.save(_filter_improving_edges(edges, arrivals)),
                frontier,
                scratch,
            )
            frontier = scratch.save(
                union_by_name(
                    [frontier, *_propagate_arrivals(edges, frontier, scratch)]
                )
            )
            deltas = [frontier]
            continue
        outgoing = lookup_join(
            edges, frontier.toDF("src", "since"), frontier_count, ["src"], "dst"
        )
        candidates = outgoing.where("time >= since").selectExpr("dst AS node", "time")
        frontier = _save_improved_values(candidates, deltas, "time", scratch)
        deltas.append(frontier)
    return _min_per_key(union_by_name([*compacted, *deltas]), "time")


def directed_triangles(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each cycle of three distinct weighted edges (src, dst, weight) as a ``legs`` array.

    The legs are in cycle order, starting from an arbitrary one. A cycle is built only at its
    lowest-degree node, from that node's edges to higher-degree nodes. A hub has few such edges, so
    its neighbours are never cross-joined and the work is bounded by edges**1.5 (Suri and
    Vassilvitskii, 2011).
    """
    with_degrees = join_endpoint_values(
        edges, scratch.save(_find_cycle_candidates(edges)), find_hub_nodes(edges)
    )
    is_ascending = "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
    ranked = scratch.save(
        with_degrees.selectExpr("src", "dst", "weight", f"{is_ascending} AS climbs")
    )

    def as_legs(df: DataFrame, *names: str) -> DataFrame:
        return df.selectExpr("struct(src, dst, weight)", "src", "dst").toDF(*names)

    return (
        as_legs(ranked.where("NOT climbs"), "inward", "before", "corner")
        .join(as_legs(ranked.where("climbs"), "outward", "corner", "after"), "corner")
        .join(as_legs(ranked, "closing", "after", "before"), ["after", "before"])
        .select(F.array("inward", "outward", "closing").alias("legs"))
    )


def find_hub_nodes(edges: DataFrame, edge_count: int | None = None) -> SkewedKeys:
    """Detect skewed nodes that have too many edges for a single task."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS node")
    return SkewedKeys(
        endpoints, ["node"], 2 * (edges.count() if edge_count is None else edge_count)
    )


def join_endpoint_values(
    edges: DataFrame, lookup: DataFrame, hubs: SkewedKeys
) -> DataFrame:
    """Add ``src_x`` and ``dst_x`` from a (node, x) lookup; drop edges with an unmatched endpoint."""
    _, value_col = lookup.columns
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        edges = hubs.join(
            edges,
            lookup.toDF(endpoint, f"{endpoint}_{value_col}"),
            [endpoint],
            other_endpoint,
        )
    return edges


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return (name, degree, sent) for each node, where ``sent`` is the out-degree."""
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("is_source", "name")
    )
    return endpoints.groupBy("name").agg(
        F.count("*").alias("degree"), F.sum("is_source").alias("sent")
    )


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return (name, degree) for nodes with both in- and out-edges; only these can be on a cycle."""
    return _compute_degrees(edges).where("sent > 0 AND sent < degree").drop("sent")


def _assign_node_ids(
    edges: DataFrame, degrees: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return unique IDs (name, node) for the nodes in ``degrees``, and the edges among those IDs.

    Hubs get the lowest IDs, since labels starting there propagate in the fewest iterations;
    otherwise nodes are ordered by hash. The IDs are checkpointed before use because they are
    non-deterministic and could change on recomputation.
    """
    node_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2("degree")), _DEGREE_SHIFT
    )
    hash_ordered = degrees.sortWithinPartitions(F.xxhash64("name"))
    nodes = scratch.save(hash_ordered.select("name", node_id.alias("node")))
    indexed_edges = join_endpoint_values(edges, nodes, find_hub_nodes(edges)).select(
        "src_node", "dst_node"
    )
    return nodes, scratch.save(indexed_edges.toDF("src", "dst"))


def _resolve_labels(
    labels: DataFrame, label_mapping: DataFrame, hubs: SkewedKeys
) -> DataFrame:
    """Replace each label that is itself a node in ``label_mapping`` with that node's label."""
    next_labels = label_mapping.toDF("label", "next")
    joined = hubs.join(labels, next_labels, ["label"], "node", keep_unmatched=True)
    return joined.selectExpr("node", "coalesce(next, label) AS label")


def _propagate_min_labels(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, lowest), where ``lowest`` holds the minimum ancestor and descendant IDs.

    Labels propagate forwards and backwards at the same time. A node also receives updates from the
    nodes whose IDs it has held as labels, so a label crosses a long cycle in few iterations.
    """
    arcs = edges.selectExpr(
        "stack(2, true, dst, src, false, src, dst) AS (forward, node, source)"
    )
    initial_labels = arcs.selectExpr(
        "forward",
        "stack(2, node, least(source, node), source, source) AS (node, label)",
    )
    frontier = scratch.save(_min_per_key(initial_labels, "label"))
    state_tables = [frontier]
    while frontier_count := scratch.count(frontier):
        if len(state_tables) > PASSES_PER_ROUND:
            state_tables = [
                scratch.save(_min_per_key(union_by_name(state_tables), "label"))
            ]
        source_labels = frontier.toDF("forward", "source", "label")
        messages = lookup_join(
            arcs.union(union_by_name(state_tables)),
            source_labels,
            frontier_count,
            ["forward", "source"],
            "node",
        )
        frontier = _save_improved_values(
            messages.drop("source"), state_tables, "label", scratch
        )
        state_tables.append(frontier)
    min_labels = F.struct(
        F.expr("min(label) FILTER (WHERE forward) AS ancestor"),
        F.expr("min(label) FILTER (WHERE NOT forward) AS descendant"),
    )
    return scratch.save(
        union_by_name(state_tables).groupBy("node").agg(min_labels.alias("lowest"))
    )


def _filter_improving_edges(timed_edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep the edges that would improve on their destination's saved ``arrivals`` (node, time)."""
    best_times = arrivals.toDF("dst", "best")
    joined = lookup_join(
        timed_edges, best_times, best_times.count(), ["dst"], "src", keep_unmatched=True
    )
    return joined.where("best IS NULL OR time < best").select("src", "dst", "time")


def _prune_unreachable_edges(
    timed_edges: DataFrame, frontier: DataFrame, scratch: Scratch
) -> DataFrame:
    """Save the edges whose source is in ``frontier``, or has an incoming edge, by the edge's time.

    All future arrivals originate from the frontier, so edges before its earliest time are pruned
    too. If kept, unreachable edges could be selected as their destination's earliest incoming edge
    and break up the chains.
    """
    later_edges = timed_edges.where(
        F.col("time") >= frontier.agg(F.min("time")).first()[0]
    )
    min_times = _min_per_key(
        union_by_name([frontier, later_edges.selectExpr("dst AS node", "time")]), "time"
    )
    joined = salted_join(later_edges, min_times.toDF("src", "since"), ["src"], "dst")
    return scratch.save(joined.where("time >= since").drop("since"))


def _propagate_arrivals(
    timed_edges: DataFrame, frontier: DataFrame, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield (node, time) tables reachable from ``frontier`` via each node's earliest incoming edge.

    A path row means that reaching ``src`` by ``departure`` implies reaching ``node`` by ``time``.
    Each iteration doubles a path's length by prepending the path that leads to its ``src``
    (pointer jumping).
    """
    earliest_edges = timed_edges.groupBy("dst").agg(
        F.min(F.struct("time", "src")).alias("edge")
    )
    hops = earliest_edges.selectExpr(
        "dst AS node", "edge.time", "edge.src", "edge.time AS departure"
    )
    seeded_hops = lookup_join(
        hops,
        frontier.toDF("src", "since"),
        scratch.count(frontier),
        ["src"],
        "node",
        keep_unmatched=True,
    )
    paths = seeded_hops.selectExpr(
        *hops.columns, "(departure >= since) IS TRUE AS arrived"
    )
    arrivals, row_count = [], 0
    while True:
        paths = scratch.save(paths)
        arrived = paths.where("arrived")
        pending = paths.where("NOT arrived")
        if arrived.isEmpty():
            return
        yield arrived.select("node", "time")
        arrivals.append(arrived)
        row_count += scratch.count(paths)
        prefixes = union_by_name([pending, *arrivals]).selectExpr(
            "node AS src", "struct(*) AS before"
        )
        paths = (
            lookup_join(pending, prefixes, row_count, ["src"], "node")
            .where("before.time <= departure")
            .select("node", "time", "before.src", "before.departure", "before.arrived")
        )


def _min_per_key(df: DataFrame, value_col: str) -> DataFrame:
    """Return the minimum of ``value_col``, grouped by all other columns."""
    return df.groupBy(df.drop(value_col).columns).agg(F.min(value_col).alias(value_col))


def _save_improved_values(
    candidates: DataFrame,
    state_tables: Sequence[DataFrame],
    value_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Save each key's minimum candidate if it is new or lower than any in ``state_tables``."""
    keys = candidates.drop(value_col).columns
    state = union_by_name(state_tables)
    if sum(map(scratch.count, state_tables)) > MAX_SHUFFLED_STATE:
        candidates = scratch.save(_min_per_key(candidates, value_col))
        state = prefilter_by_keys(state, candidates, keys)
    grouped = union_by_name(
        [candidates, state.withColumnRenamed(value_col, "held")]
    ).groupBy(keys)
    minima = grouped.agg(F.min(value_col).alias(value_col), F.min("held").alias("held"))
    return scratch.save(
        minima.where(f"held IS NULL OR {value_col} < held").drop("held")
    )
