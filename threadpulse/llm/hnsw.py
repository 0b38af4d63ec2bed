"""Hierarchical navigable small-world (HNSW) graphs over unit vectors (Malkov and Yashunin, 2018).

Searches are batched and run in lockstep, so each step is a few vectorised array operations. Vectors
must be shuffled beforehand, because each layer is simply a prefix of the layer below.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from threadpulse.llm.arrays import (
    iter_batch_slices,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# Neighbours selected for a new node. Reverse edges can raise its degree to twice this value.
DEGREE = 16
BUILD_BEAM = 48
SEARCH_BATCH_SIZE = 512
MAX_VALUES_PER_BATCH = 4 * 1024 * 1024


class Graph:
    """HNSW index, top layer first. Each layer has one adjacency row per node, padded with its ID."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the graph by inserting vectors in order, seeding each layer from the one above."""
        graph, num_inserted = cls(vectors, []), 0
        for size in layer_sizes(len(vectors)):
            layer = np.arange(size, dtype=np.int32)[:, None].repeat(2 * DEGREE, axis=1)
            if graph.layers:
                layer[:num_inserted] = graph.layers[-1]
            graph.layers.append(layer)
            while num_inserted < size:
                end = min(
                    num_inserted + min(num_inserted // 2 + DEGREE, SEARCH_BATCH_SIZE),
                    size,
                )
                graph._insert(np.arange(num_inserted, end))
                num_inserted = end
        return graph

    def nearest(
        self, queries: np.ndarray, entry_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest nodes and cosine similarities, best first.

        The search starts from ``entry_points`` plus the node reached by greedy descent through the
        upper layers. The beam width equals the number of ``entry_points``.
        """
        start = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:-1]:
            start, _ = self._walk(layer, queries, start, 1)
        entry_points = np.broadcast_to(
            entry_points, (len(queries), entry_points.shape[-1])
        )
        return self._walk(
            self.layers[-1],
            queries,
            np.hstack([start, entry_points]),
            entry_points.shape[1],
        )

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct query and node index pairs with similarity >= ``min_cosine``.

        Beam search results are expanded along edges in both directions while they meet the
        threshold, so a query can have far more matches than ``beam_width``. The search is exact
        when the beam covers all nodes.
        """
        nodes, cosines = self.nearest(
            queries, np.arange(min(beam_width, len(self.vectors)))
        )
        query_ids, ranks = np.nonzero(cosines >= min_cosine)
        pending = [(query_ids, nodes[query_ids, ranks])]
        is_visited = np.zeros((len(queries), len(self.vectors)), bool)
        is_visited[pending[0]] = True
        neighbours, offsets = self._both_ways
        while pending:
            query_ids, matches = pending.pop()
            yield query_ids, matches
            degrees = offsets[matches + 1] - offsets[matches]
            for batch in iter_batch_slices(
                degrees, MAX_VALUES_PER_BATCH // queries.shape[1] + 1
            ):
                flat_indices = (query_ids[batch] * len(self.vectors)).repeat(
                    degrees[batch]
                )
                flat_indices += neighbours[
                    concat_ranges(offsets[matches[batch]], degrees[batch])
                ]
                flat_indices = np.sort(flat_indices[~is_visited.take(flat_indices)])
                rows, nodes = np.divmod(
                    flat_indices[find_run_offsets(flat_indices)[:-1]], len(self.vectors)
                )
                is_visited[rows, nodes] = True
                is_match = (
                    np.einsum("ij,ij->i", queries[rows], self.vectors[nodes])
                    >= min_cosine
                )
                if is_match.any():
                    pending.append((rows[is_match], nodes[is_match]))

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """Undirected adjacency of the base layer in CSR form: neighbours and per-node offsets."""
        base = self.layers[-1]
        sources = np.arange(len(base)).repeat(base.shape[1])
        targets = base.ravel().astype(np.int64)
        edges = np.sort(
            np.append(sources * len(base) + targets, targets * len(base) + sources)
        )
        sources, targets = np.divmod(edges[find_run_offsets(edges)[:-1]], len(base))
        return targets, sizes_to_offsets(np.bincount(sources, minlength=len(base)))

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the best unexpanded node until none remain."""
        rows = np.arange(len(queries))
        is_visited = np.zeros((len(queries), len(layer)), bool)
        is_visited[rows[:, None], entry_points] = True
        cosines = self._cosines(queries, entry_points)
        cosines[:, 1:][entry_points[:, 1:] == entry_points[:, :1]] = -np.inf
        beams = np.sort(_pack_beam_entries(entry_points, cosines), axis=1)[
            :, :beam_width
        ]
        active_beams = beams
        while len(rows):
            best_unexpanded = np.arange(len(rows)), (active_beams & 1).argmin(axis=1)
            neighbours = layer[(active_beams[best_unexpanded] & 0xFFFFFFFF) >> 1]
            active_beams[best_unexpanded] |= 1
            cosines = self._cosines(queries[rows], neighbours)
            flat_indices = neighbours + (rows * len(layer))[:, None]
            cosines[is_visited.take(flat_indices)] = -np.inf
            is_visited.put(flat_indices, True)
            active_beams = np.sort(
                np.hstack([active_beams, _pack_beam_entries(neighbours, cosines)]),
                axis=1,
            )[:, :beam_width]
            is_done = (active_beams & 1).all(axis=1)
            beams[rows[is_done]] = active_beams[is_done]
            rows = rows[~is_done]
            active_beams = active_beams[~is_done]
        return (beams & 0xFFFFFFFF) >> 1, 2 - (beams >> 32).astype(np.int32).view(
            np.float32
        )

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Link consecutive new nodes to nearby existing and new nodes, then add reverse edges."""
        layer = self.layers[-1]
        vectors = self.vectors[new_nodes]
        nodes = np.broadcast_to(new_nodes, (len(new_nodes), len(new_nodes)))
        cosines = vectors @ vectors.T
        if new_nodes[0]:
            search_result = self.nearest(
                vectors, np.arange(min(BUILD_BEAM, new_nodes[0]))
            )
            nodes = np.hstack([nodes, search_result[0]])
            cosines = np.hstack([cosines, search_result[1]])
        num_candidates = min(BUILD_BEAM, nodes.shape[1])
        top_indices = np.argpartition(-cosines, num_candidates - 1, axis=1)[
            :, :num_candidates
        ]
        layer[new_nodes] = self._choose(
            new_nodes, np.take_along_axis(nodes, top_indices, axis=1), DEGREE
        )

        sources = new_nodes.repeat(layer.shape[1])
        targets = layer[new_nodes].ravel()
        is_missing = (layer[targets] != sources[:, None]).all(axis=1) & (
            sources != targets
        )
        order = targets[is_missing].argsort(kind="stable")
        sources = sources[is_missing][order]
        targets = targets[is_missing][order]
        batch_ids, slots = np.divmod(
            concat_ranges(0, np.diff(find_run_offsets(targets))), DEGREE // 2
        )
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            target_nodes, rows = np.unique(targets[in_batch], return_inverse=True)
            candidates = target_nodes[:, None].repeat(DEGREE // 2, axis=1)
            candidates[rows, slots[in_batch]] = sources[in_batch]
            self._accept(target_nodes, np.hstack([layer[target_nodes], candidates]))

    def _accept(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Store the candidates as neighbours, pruning rows that overflow to leave spare capacity."""
        layer = self.layers[-1]
        is_padding = candidates == nodes[:, None]
        candidates = np.take_along_axis(
            candidates, is_padding.argsort(axis=1, stable=True), axis=1
        )
        layer[nodes] = candidates[:, : layer.shape[1]]
        overflow_rows = np.flatnonzero(candidates[:, layer.shape[1]] != nodes)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            layer[nodes[batch]] = self._choose(
                nodes[batch], candidates[batch], 3 * DEGREE // 2
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` diverse neighbours per node, as padded adjacency rows.

        Candidates are considered nearest first, and skipped if they are closer to an already
        selected neighbour than to the node. This preserves edges that lead out of dense clusters.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        is_diverse = vectors @ vectors.transpose(0, 2, 1) <= cosines[:, None, :]
        is_selected = candidates != nodes[:, None]
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= (
                is_diverse[:, rank, rank + 1 :] | ~is_selected[:, rank, None]
            )
        slots = is_selected.cumsum(axis=1) - 1
        rows, ranks = np.nonzero(is_selected & (slots < max_neighbours))
        selected = nodes[:, None].repeat(2 * DEGREE, axis=1)
        selected[rows, slots[rows, ranks]] = candidates[rows, ranks]
        return selected


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, top layer first."""
    return (
        [*layer_sizes(num_nodes // DEGREE), num_nodes]
        if num_nodes >= 2 * DEGREE
        else [num_nodes]
    )


def _pack_beam_entries(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Pack nodes and cosines into int64 keys that sort nearest first. Bit 0 is the expanded flag."""
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1
