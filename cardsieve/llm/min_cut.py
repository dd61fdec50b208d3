"""Minimum-cost binary labelling of a small graph, solved as a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is a node's capacity from the source, and a negative one its capacity to the sink.
    An edge (a, b, capacity) adds to the cost if it crosses the cut. Flow is pushed along shortest augmenting paths.
    If a breadth-first search finds no path, the nodes it visited are on the source side and later searches skip them,
    so long pages take roughly linear time.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, queue = {start: start}, deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, residual_capacity in residual[node].items():
                    if (
                        residual_capacity
                        and neighbour not in parents
                        and not on_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in parents:
                    on_source_side[node] = True
                break
            end = node = queue[0]
            path = []
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side
