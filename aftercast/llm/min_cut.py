"""Minimum s-t cut for binary node labelling with pairwise smoothness costs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the source-side nodes of a minimum cut, choosing the smallest such set on ties.

    A positive terminal capacity is a node's capacity from the source, a negative one its capacity
    to the sink. ``edges`` holds undirected ``(u, v, capacity)`` tuples. Flow is pushed along
    shortest augmenting paths. Nodes that cannot reach the sink are never searched again, so the
    runtime is roughly linear on the chain-like graphs of web pages.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side: set[int] = set()

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        """Return the path's edges in reverse. If none exists, add visited nodes to ``source_side``."""
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if terminal_residual[node] < 0:
                path = []
                while node != start:
                    path.append((predecessors[node], node))
                    node = predecessors[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and neighbour not in source_side
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        source_side.update(queue)
        return []

    for start in range(len(terminal_residual)):
        while (
            terminal_residual[start] > 0
            and start not in source_side
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(
                terminal_residual[start],
                -terminal_residual[end],
                *(residual[u][v] for u, v in path),
            )
            terminal_residual[start] -= flow
            terminal_residual[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side
