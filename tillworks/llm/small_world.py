"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of vectors.

All adjacency lists are stored in one flat array. Each node has `2 * degree` slots for the bottom layer,
followed by `degree` slots for each higher layer it belongs to; empty slots hold -1. Nodes are numbered
in descending order of level, so node 0 is the entry point. Searches and insertions are batched so that
the work is vectorized in NumPy.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm.arrays import run_start_mask, counts_to_offsets, expand_ranges

_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_PAIRS_IN_CACHE = 1024


class SmallWorldGraph:
    """An HNSW index over distinct `vectors`, using Euclidean distance."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, neighbours: np.ndarray):
        self.vectors = vectors
        self.levels = levels
        self.neighbours = neighbours
        self.degree = len(neighbours) // int((levels + 2).sum())
        self.offsets = counts_to_offsets((levels + 2) * self.degree)
        # Search only needs to rank distances, so it uses centred, rescaled float32 vectors.
        self._centre = np.median(vectors, axis=0)
        self._scale = np.median(np.abs(vectors - self._centre).max(axis=1)) or 1.0
        self._points = self._projected(vectors)

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, rng: np.random.Generator
    ) -> SmallWorldGraph:
        """Build the graph in batches that are small relative to its size. `vectors` should be in random order."""
        levels = np.sort(rng.geometric(1 - 1 / degree, len(vectors)) - 1)[::-1]
        graph = cls(vectors, levels, np.full((levels + 2).sum() * degree, -1, np.int32))
        size = 1
        while size < len(vectors):
            batch = np.arange(size, min(size + min(size, _BATCH_SIZE), len(vectors)))
            graph._insert(batch, beam_width)
            size += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each query, nearest first and padded with -1."""
        points = self._projected(queries)
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in range(self.levels[0], -1, -1):
            nodes = self._walk(
                points, nodes, layer, self.degree // 2 if layer else beam_width
            )
        return nodes

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def _places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        """Return the indices into `neighbours` of each node's slots on the given layer."""
        columns = np.arange(
            (layer + 1) * self.degree if layer else 0, (layer + 2) * self.degree
        )
        return self.offsets[nodes][:, None] + columns

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute squared distances from each point to the nodes in its row, with infinity for -1 padding."""
        valid_indices = np.flatnonzero(nodes >= 0)
        distances = np.full(nodes.size, np.inf, np.float32)
        for start in range(0, len(valid_indices), _PAIRS_IN_CACHE):
            chunk = valid_indices[start : start + _PAIRS_IN_CACHE]
            differences = self._points.take(nodes.take(chunk), axis=0)
            differences -= points.take(chunk // nodes.shape[1], axis=0)
            distances[chunk] = np.einsum("ij,ij->i", differences, differences)
        return distances.reshape(nodes.shape)

    def _entries(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack nodes into int64 sort keys. From high to low bits: distance, node id + 1, and an unexpanded flag."""
        return (
            self._distances(points, nodes).view(np.int32).astype(np.int64) << 32
            | (nodes + 1) << 1
            | (nodes >= 0)
        )

    def _walk(
        self, points: np.ndarray, entry_nodes: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        """Run best-first search on one layer from `entry_nodes` until each point's beam is fully expanded."""
        results = np.full((len(points), beam_width), -1, np.int32)
        rows = np.arange(len(points))
        beam = np.sort(self._entries(points, entry_nodes))
        # Each point has a visited flag per node, preceded by one for the -1 padding, which is always set.
        visited = np.zeros(len(points) * (len(self.vectors) + 1), bool)
        visited_offsets = rows[:, None] * (len(self.vectors) + 1) + 1
        visited[visited_offsets - 1] = visited[visited_offsets + entry_nodes] = True
        while len(rows):
            beam_rows = np.arange(len(rows))
            unexpanded = (beam & 1).astype(bool)
            discovered = []
            for _ in range(_EXPANSIONS_PER_STEP):
                nearest = beam_rows, unexpanded.argmax(axis=1)
                unexpanded[nearest] = False
                beam[nearest] &= ~1
                links = self.neighbours.take(
                    self._places(_decode_node_ids(beam[nearest]), layer)
                )
                visited_indices = visited_offsets[rows] + links
                discovered.append((links + 1) * ~visited.take(visited_indices) - 1)
                visited[visited_indices] = True
            beam = np.sort(
                np.hstack([beam, self._entries(points[rows], np.hstack(discovered))])
            )[:, :beam_width]
            is_active = (beam & 1).any(axis=1)
            results[rows[~is_active], : beam.shape[1]] = _decode_node_ids(
                beam[~is_active]
            )
            rows, beam = rows[is_active], beam[is_active]
        return results

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        points = self._points[batch]
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in range(self.levels[0], -1, -1):
            new_nodes = batch[self.levels[batch] >= layer]
            nearest = self._walk(
                points, nearest, layer, beam_width if len(new_nodes) else 1
            )
            if len(new_nodes):
                # Nodes in this batch are not yet reachable by search, so add them to each other's candidates.
                peers = np.where(new_nodes == new_nodes[:, None], -1, new_nodes)
                selected = self._diverse(
                    new_nodes,
                    np.hstack([nearest[: len(new_nodes)], peers]),
                    self.degree,
                    beam_width,
                )
                self.neighbours[
                    self._places(new_nodes, layer)[:, : selected.shape[1]]
                ] = selected
                rows, columns = np.nonzero(selected >= 0)
                self._link_back(selected[rows, columns], new_nodes[rows], layer)

    def _link_back(self, nodes: np.ndarray, new_nodes: np.ndarray, layer: int) -> None:
        """Add reverse links from `nodes` to `new_nodes`. On overflow, prune a node's old and new links together."""
        is_new = (
            self.neighbours[self._places(nodes, layer)] != new_nodes[:, None]
        ).all(axis=1)
        if not is_new.any():
            return
        nodes = nodes[is_new]
        new_nodes = new_nodes[is_new]
        order = np.argsort(nodes, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(nodes[order]))
        counts = np.diff(group_starts, append=len(nodes))
        sources = nodes[order][group_starts]
        new_links = np.full((len(sources), counts.max()), -1)
        new_links[
            np.repeat(np.arange(len(sources)), counts), expand_ranges(0, counts)
        ] = new_nodes[order]

        slots = self._places(sources, layer)
        max_degree = slots.shape[1]
        links = -np.sort(-np.hstack([self.neighbours[slots], new_links]), axis=1)
        overflow_rows = np.flatnonzero(links[:, max_degree] >= 0)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            rows = overflow_rows[start : start + _BATCH_SIZE]
            links[rows, :max_degree] = self._diverse(
                sources[rows], links[rows], max_degree, 2 * max_degree
            )
        self.neighbours[slots] = links[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int, max_candidates: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Candidates are taken nearest first, but those closer to a selected neighbour than to the node rank last.
        """
        rows = np.arange(len(nodes))[:, None]
        distances = self._distances(self._points[nodes], candidates)
        order = rows, np.argsort(distances, axis=1)[:, :max_candidates]
        candidates = candidates[order]
        distances = distances[order]
        differences = self._points[candidates] - self._points[nodes, None]
        # |a - b|^2 < |b|^2 is the same as |a|^2 < 2 a.b
        dominates = distances[:, :, None] < 2 * differences @ differences.transpose(
            0, 2, 1
        )
        pruned = candidates < 0
        for column in range(candidates.shape[1] - 1):
            pruned[:, column + 1 :] |= (
                dominates[:, column, column + 1 :] & ~pruned[:, column, None]
            )
        return candidates[rows, np.argsort(pruned, axis=1, kind="stable")[:, :count]]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.int32) >> 1) - 1
