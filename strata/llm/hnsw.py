"""A navigable small-world graph over unit vectors, kept in flat neighbour arrays."""

from __future__ import annotations

import heapq

import numpy as np


class SmallWorld:
    """Layers of links between vectors; ``links[layer][node]`` lists neighbours, -1 for none.

    The lowest layer holds all nodes, each higher one about a sixteenth of those
    below. Searches descend from the top and widen on the lowest layer.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, width: int = 80,
              seed: int = 3) -> SmallWorld:
        """Insert all vectors (rows of length 1), each linked to diverse near ones."""
        rng = np.random.default_rng(seed)
        levels = np.minimum((-np.log(1 - rng.random(len(vectors))) / np.log(degree)).astype(int), 8)
        top = int(levels.max(initial=0))
        links = [np.full((len(vectors), 2 * degree if layer == 0 else degree), -1, np.int32)
                 for layer in range(top + 1)]
        graph = cls(vectors, links, 0)
        height = int(levels[0]) if len(vectors) else 0
        for node in range(1, len(vectors)):
            near = [graph.entry]
            for layer in range(height, -1, -1):
                found = graph._search(vectors[node], near, width if layer <= levels[node] else 1,
                                      layer)
                near = [n for _, n in found]
                if layer <= levels[node]:
                    chosen = graph._diverse(vectors[node], np.array(near), degree)
                    links[layer][node, : len(chosen)] = chosen
                    for other in chosen:
                        graph._link(int(other), node, layer)
            if levels[node] > height:
                height, graph.entry = int(levels[node]), node
        graph.links = links[: height + 1]
        return graph

    def _diverse(self, vector: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Nearest first, those that are nearer to a chosen one than to ``vector`` only to fill up."""
        held = self.vectors[near]
        own = held @ vector
        order = np.argsort(-own, kind="stable")
        between = held @ held.T
        chosen: list[int] = []
        rest: list[int] = []
        for i in order:
            if len(chosen) == most:
                break
            (rest if chosen and between[i, chosen].max() > own[i] else chosen).append(int(i))
        return near[(chosen + rest)[:most]]

    def _link(self, node: int, other: int, layer: int) -> None:
        row = self.links[layer][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = other
        else:
            row[:] = self._diverse(self.vectors[node], np.append(row, other), len(row))

    def _search(self, vector: np.ndarray, start: list[int], width: int, layer: int
                ) -> list[tuple[float, int]]:
        """Up to ``width`` nearest nodes (similarity, node) reached from ``start``, nearest first."""
        seen = np.zeros(len(self.vectors), bool)
        seen[start] = True
        best = [(float(s), n) for s, n in zip(self.vectors[start] @ vector, start)]
        todo = [(-s, n) for s, n in best]
        heapq.heapify(best)
        heapq.heapify(todo)
        links = self.links[layer]
        while todo:
            far, node = heapq.heappop(todo)
            if len(best) >= width and -far < best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for s, n in zip((self.vectors[near] @ vector).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                else:
                    continue
                heapq.heappush(todo, (-s, n))
        return sorted(best, reverse=True)

    def nearest(self, vector: np.ndarray, count: int, width: int = 120) -> list[int]:
        """Nodes with about the largest dot product with ``vector``, nearest first."""
        if not len(self.vectors):
            return []
        near = [self.entry]
        for layer in range(len(self.links) - 1, 0, -1):
            near = [self._search(vector, near, 1, layer)[0][1]]
        return [n for _, n in self._search(vector, near, max(width, count), 0)[:count]]
