"""A robust-pruned directed graph for one shard (Vamana; Subramanya et al., "DiskANN", 2019).

Inserting a point runs a beam search on the current graph, and the expanded nodes become its
candidate neighbours. Pruning keeps an edge only if no selected neighbour is much closer to its
target, which keeps edge directions diverse. Search and pruning are vectorised over point batches.

Points are unit vectors, and distance is cosine distance (one minus the inner product).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
_BATCH_SIZE = 256
_ENTRY_POINTS = 32

# A beam entry packs its distance, node id and expanded flag into one sortable int64.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _pack_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.abs(distances).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _select_nearest(entries: np.ndarray, count: int) -> np.ndarray:
    pad_width = max(count - entries.shape[1], 0)
    padded = np.hstack([entries, np.full((len(entries), pad_width), _EMPTY_ENTRY)])
    return np.sort(padded, axis=1)[:, :count]


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters: maximum out-degree, beam width and pruning relaxation factor."""

    degree: int = 48
    build_beam: int = 64
    alpha: float = 1.2


class ProximityGraph:
    """Row ``i`` of ``edges`` lists the neighbours of ``points[i]``, padded with ``NO_NODE``."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.points = points.astype(np.float32)
        self.edges = edges

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> ProximityGraph:
        """Insert the points in order, in batches of increasing size. The order should be random."""
        degree_with_slack = settings.degree + settings.degree // 4
        graph = cls(
            points, np.full((len(points), degree_with_slack), NO_NODE, np.int32)
        )
        num_added = 1
        while num_added < len(points):
            new_nodes = np.arange(
                num_added,
                min(
                    num_added + 1 + num_added // 8, num_added + _BATCH_SIZE, len(points)
                ),
            )
            entry_nodes = np.arange(min(num_added, _ENTRY_POINTS))
            candidates = graph._walk(
                graph.points[new_nodes], entry_nodes, settings.build_beam
            )[1]
            graph._prune(new_nodes, candidates, settings)
            graph._link_back(new_nodes, settings)
            num_added += len(new_nodes)
        overfull_nodes = np.flatnonzero(
            (graph.edges[:, settings.degree :] != NO_NODE).any(axis=1)
        )
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], settings)
        return cls(points, graph.edges[:, : settings.degree])

    def _distances(self, origins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return 1 - (self.points.take(nodes, axis=0) @ origins[:, :, None])[:, :, 0]

    def _walk(
        self, queries: np.ndarray, entry_nodes: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search for each query; return the final beams and the expanded nodes."""
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, entry_nodes] = visited[:, NO_NODE] = True
        beams = _select_nearest(
            _pack_entries(1 - queries @ self.points[entry_nodes].T, entry_nodes),
            beam_width,
        )
        paths = []
        while (is_unexpanded := beams & 1 == 0).any():
            rows = np.flatnonzero(is_unexpanded.any(axis=1))
            positions = is_unexpanded[rows].argmax(axis=1)
            beams[rows, positions] |= 1
            paths.append(np.full(len(queries), NO_NODE))
            paths[-1][rows] = _unpack_nodes(beams[rows, positions])
            neighbours = self.edges[paths[-1][rows]]
            new_entries = _pack_entries(
                self._distances(queries[rows], neighbours), neighbours
            )
            new_entries[visited[rows[:, None], neighbours]] = _EMPTY_ENTRY
            visited[rows[:, None], neighbours] = True
            beams[rows] = np.sort(np.hstack([beams[rows], new_entries]), axis=1)[
                :, :beam_width
            ]
        return _unpack_nodes(beams), np.column_stack(paths)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Set the edges of ``nodes`` to a diverse subset of their distinct ``candidates``."""
        for start in range(0, len(nodes), _BATCH_SIZE):
            sources = nodes[start : start + _BATCH_SIZE]
            targets = candidates[start : start + _BATCH_SIZE]
            entries = _pack_entries(
                self._distances(self.points[sources], targets), targets
            )
            entries = np.sort(
                np.where(targets == NO_NODE, _EMPTY_ENTRY, entries), axis=1
            )
            keep_mask = self._diverse(sources, _unpack_nodes(entries), settings)
            self.edges[sources] = _unpack_nodes(
                _select_nearest(
                    np.where(keep_mask, entries, _EMPTY_ENTRY), self.edges.shape[1]
                )
            )

    def _diverse(
        self, nodes: np.ndarray, sorted_candidates: np.ndarray, settings: GraphSettings
    ) -> np.ndarray:
        """Return a mask of candidates, selected nearest first, that no selected neighbour occludes.

        The strict pass (alpha = 1) runs first, so that a dense cluster can't displace the edges
        leading out of it. The relaxed pass fills the remaining slots.
        """
        vectors = self.points.take(sorted_candidates, axis=0)
        pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
        source_distances = self._distances(self.points[nodes], sorted_candidates)
        keep_mask = np.zeros(sorted_candidates.shape, bool)
        free_slots = np.full(len(nodes), settings.degree)
        for alpha in (1, settings.alpha):
            occludes = pairwise_distances <= (source_distances / alpha**2)[:, None, :]
            is_eligible = (sorted_candidates != NO_NODE) & ~keep_mask
            for rank in range(sorted_candidates.shape[1]):
                is_selected = is_eligible[:, rank] & (free_slots > 0)
                keep_mask[:, rank] |= is_selected
                free_slots -= is_selected
                is_eligible &= ~(occludes[:, rank] & keep_mask[:, rank, None])
        return keep_mask

    def _link_back(self, new_nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add a reverse edge for each new edge, and prune nodes whose adjacency lists overflow."""
        rows, columns = np.nonzero(self.edges[new_nodes] != NO_NODE)
        targets = self.edges[new_nodes[rows], columns]
        order = np.argsort(targets, kind="stable")
        nodes, first_idx, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        degrees = (self.edges[nodes] != NO_NODE).sum(axis=1)
        capacity = self.edges.shape[1]
        adjacency = np.full(
            (len(nodes), max(capacity, (degrees + counts).max())), NO_NODE, np.int32
        )
        adjacency[:, :capacity] = self.edges[nodes]
        positions = np.arange(len(order)) + np.repeat(degrees - first_idx, counts)
        adjacency[np.repeat(np.arange(len(nodes)), counts), positions] = new_nodes[
            rows[order]
        ]
        has_capacity = degrees + counts <= capacity
        self.edges[nodes[has_capacity]] = adjacency[has_capacity, :capacity]
        self._prune(nodes[~has_capacity], adjacency[~has_capacity], settings)

    def entry_points(self) -> np.ndarray:
        """Return the first inserted nodes, plus every node that is unreachable from them."""
        seed_nodes = frontier = np.arange(min(_ENTRY_POINTS, len(self.points)))
        visited = np.zeros(len(self.points) + 1, bool)
        visited[NO_NODE] = True
        while len(frontier):
            visited[frontier] = True
            neighbours = self.edges[frontier].ravel()
            frontier = np.unique(neighbours[~visited[neighbours]])
        return np.concatenate([seed_nodes, np.flatnonzero(~visited)])

    def search(
        self, queries: np.ndarray, entry_nodes: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found for each query, padded with ``NO_NODE``."""
        return self._walk(queries.astype(np.float32), entry_nodes, beam_width)[0]
