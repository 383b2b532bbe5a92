"""Minimum cut and min-cost max flow for small graphs, such as page blocks or corpus shards."""

import math
from collections import deque


class FlowNetwork:
    """A flow network with zero-indexed nodes, a ``source``, a ``sink`` and integer capacities."""

    def __init__(self, num_nodes: int):
        self.source, self.sink = num_nodes, num_nodes + 1
        self._arcs_from: list[list[int]] = [[] for _ in range(num_nodes + 2)]
        # Arcs are stored in pairs: the reverse of arc i is i ^ 1.
        self._heads: list[int] = []
        self._room: list[int] = []
        self._costs: list[int] = []

    def add_arc(
        self, tail: int, head: int, capacity: int, cost: int = 0, back: int = 0
    ) -> int:
        """Add an arc with reverse capacity ``back`` and return its index."""
        arc = len(self._heads)
        self._arcs_from[tail].append(arc)
        self._arcs_from[head].append(arc + 1)
        self._heads += head, tail
        self._room += capacity, back
        self._costs += cost, -cost
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc that was added without reverse capacity."""
        return self._room[arc ^ 1]

    def minimum_cut(self) -> list[bool]:
        """Flag each node on the source side of the minimum cut. Ties use the smallest source side."""
        return [level >= 0 for level in self._saturate(self._arcs_from)[: self.source]]

    def send_at_least_cost(self) -> None:
        """Compute the min-cost max flow by saturating paths in order of increasing cost."""
        while (distances := self._cheapest_paths())[self.sink] < math.inf:
            self._saturate(
                [
                    [
                        arc
                        for arc in arcs
                        if distance + self._costs[arc] == distances[self._heads[arc]]
                    ]
                    for distance, arcs in zip(distances, self._arcs_from)
                ]
            )

    def _cheapest_paths(self) -> list[float]:
        distances = [math.inf] * len(self._arcs_from)
        distances[self.source], queue = 0, deque([self.source])
        while queue:
            node = queue.popleft()
            for arc in self._arcs_from[node]:
                head = self._heads[arc]
                distance = distances[node] + self._costs[arc]
                if self._room[arc] and distance < distances[head]:
                    distances[head] = distance
                    queue.append(head)
        return distances

    def _saturate(self, adjacency: list[list[int]]) -> list[int]:
        """Run Dinic's max-flow algorithm. Return each node's final BFS level, or -1 if unreachable."""
        while True:
            levels = [-1] * len(adjacency)
            queue = [self.source]
            levels[self.source] = 0
            for node in queue:
                for arc in adjacency[node]:
                    if self._room[arc] and levels[self._heads[arc]] < 0:
                        levels[self._heads[arc]] = levels[node] + 1
                        queue.append(self._heads[arc])
            if levels[self.sink] < 0:
                return levels
            self._fill_shortest_paths([list(arcs) for arcs in adjacency], levels)

    def _fill_shortest_paths(
        self, remaining_arcs: list[list[int]], levels: list[int]
    ) -> None:
        heads = self._heads
        residual = self._room
        path = []
        while remaining_arcs[self.source]:
            node = heads[path[-1]] if path else self.source
            if node == self.sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path.clear()
            elif not remaining_arcs[node]:
                remaining_arcs[heads[path.pop() ^ 1]].pop()
            elif (
                residual[arc := remaining_arcs[node][-1]]
                and levels[heads[arc]] == levels[node] + 1
            ):
                path.append(arc)
            else:
                remaining_arcs[node].pop()
