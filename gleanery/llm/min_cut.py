"""Minimum-cost binary labeling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return the source-side nodes of a minimum cut, breaking ties by fewest nodes.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge
    from the node to the sink. `edges` holds undirected (u, v, cut cost) tuples. Each iteration runs
    a breadth-first search from the source and saturates every augmenting path it finds.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost
    while True:
        reachable = [node for node, capacity in enumerate(excess) if capacity > 0]
        parent = dict.fromkeys(reachable)
        for node in reachable:
            if excess[node] >= 0:
                for neighbour, capacity in residual[node].items():
                    if capacity and neighbour not in parent:
                        parent[neighbour] = node
                        reachable.append(neighbour)
        deficit_nodes = [node for node in reachable if excess[node] < 0]
        if not deficit_nodes:
            return sorted(reachable)
        for end in deficit_nodes:
            path, start = [], end
            while parent[start] is not None:
                path.append((parent[start], start))
                start = parent[start]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
