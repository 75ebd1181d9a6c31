"""In-memory cycle detection for a bounded-size subgraph within a single Spark task."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa


def cycle_members(edges: pa.Table) -> pa.Table:
    """Return (node, component) for nodes on a cycle of (src, dst) edges (Kosaraju's algorithm)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    visited = set()
    post_order = [
        node
        for start in list(successors)
        for node in _dfs_post_order(start, successors, visited)
    ]
    visited.clear()
    components = {}
    for start in reversed(post_order):
        members = list(_dfs_post_order(start, predecessors, visited))
        if len(members) > 1:
            components |= dict.fromkeys(members, start)
    columns = [
        pa.array(column, pa.int64())
        for column in (components.keys(), components.values())
    ]
    return pa.table(columns, ["node", "component"])


def _dfs_post_order(
    start: int, adjacency: Mapping[int, list[int]], visited: set[int]
) -> Iterator[int]:
    """Yield the unvisited nodes reachable from ``start`` in depth-first post-order."""
    stack = [(start, False)]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            yield node
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack += [(neighbour, False) for neighbour in adjacency[node]]
