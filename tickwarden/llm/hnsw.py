"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Searches are vectorized across queries, so each step takes only a
few array operations. Nodes are inserted in batches using the same search.
"""

from dataclasses import dataclass

import numpy as np

from tickwarden.llm.batches import ranges, run_starts

_NO_NODE = -1
_BATCH_SIZE = 128


@dataclass(frozen=True)
class HnswConfig:
    """Links per node per layer (M, doubled on layer 0) and build beam width (efConstruction)."""

    degree: int = 16
    build_beam: int = 100


class Graph:
    """HNSW graph over a set of vectors, with adjacency lists stored in one flat array.

    Node i's neighbours are ``links[offsets[i] : offsets[i + 1]]``: ``2 * degree`` slots for layer
    0, then ``degree`` for each higher layer it belongs to. Unused slots hold -1. Nodes are ordered
    by descending level, so node 0 is the entry point and each layer is a prefix of the nodes.
    """

    def __init__(
        self, vectors: np.ndarray, links: np.ndarray, offsets: np.ndarray, degree: int
    ):
        self.vectors = vectors
        self.links = links
        self.offsets = offsets
        self.degree = degree
        self.levels = np.diff(offsets) // degree - 2

    @classmethod
    def build(cls, vectors: np.ndarray, config: HnswConfig) -> "Graph":
        """Build the graph. Vector order determines node levels, so it should be pseudo-random."""
        n_nodes, degree = len(vectors), config.degree
        levels = (np.log(n_nodes / np.arange(1, n_nodes + 1)) / np.log(degree)).astype(
            np.int64
        )
        offsets = np.append(0, np.cumsum((levels + 2) * degree))
        graph = cls(vectors, np.full(offsets[-1], _NO_NODE, np.int32), offsets, degree)
        n_inserted = 1
        while n_inserted < n_nodes:
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(_BATCH_SIZE, 1 + n_inserted // 8), n_nodes),
            )
            graph._insert(batch, config.build_beam)
            n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, nearest first and padded with -1."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int64)
            for layer in range(self.levels[0], 0, -1):
                nodes, _ = self._explore(batch, nodes, layer, self.degree)
            # The first nodes are a random sample. Using them as extra entry points avoids getting
            # stuck in one cluster, and makes the search exhaustive if the shard fits in the beam.
            sample = np.tile(
                np.arange(min(beam_width, len(self.vectors))), (len(batch), 1)
            )
            entry_points = np.hstack(
                [np.where(nodes < beam_width, _NO_NODE, nodes), sample]
            )
            results.append(self._explore(batch, entry_points, 0, beam_width)[0])
        return np.vstack(results)

    def _places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        """Return the indices into ``links`` of each node's neighbour slots on ``layer``."""
        start = (layer + 1 if layer else 0) * self.degree
        stop = (layer + 2) * self.degree
        return self.offsets[nodes][..., None] + np.arange(start, stop)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, products)

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until every node in each beam has been expanded."""
        rows = np.arange(len(queries))[:, None]
        expansions_per_step = max(beam_width // 32, 1)
        nodes = np.pad(
            entry_points, ((0, 0), (0, beam_width)), constant_values=_NO_NODE
        )
        scores = self._scores(queries, nodes)
        is_open = nodes != _NO_NODE
        # The -1 sentinel indexes the extra last column, which is always marked as visited.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[rows, nodes] = True
        while True:
            top_k = np.argpartition(-scores, beam_width - 1, axis=1)[:, :beam_width]
            nodes = nodes[rows, top_k]
            scores = scores[rows, top_k]
            is_open = is_open[rows, top_k]
            if not is_open.any():
                order = np.argsort(-scores, axis=1, kind="stable")
                return nodes[rows, order], scores[rows, order]
            new_nodes = []
            for _ in range(expansions_per_step):
                best_open = np.where(is_open, scores, -np.inf).argmax(
                    axis=1, keepdims=True
                )
                can_expand = is_open[rows, best_open]
                is_open[rows, best_open] = False
                expanded = np.where(can_expand, nodes[rows, best_open], 0)[:, 0]
                neighbours = self.links[self._places(expanded, layer)]
                new_nodes.append(
                    np.where(
                        can_expand & ~visited[rows, neighbours], neighbours, _NO_NODE
                    )
                )
                visited[rows, new_nodes[-1]] = True
            new_nodes = -np.sort(-np.hstack(new_nodes), axis=1)
            new_nodes = new_nodes[:, : (new_nodes != _NO_NODE).sum(axis=1).max()]
            nodes = np.hstack([nodes, new_nodes])
            scores = np.hstack([scores, self._scores(queries, new_nodes)])
            is_open = np.hstack([is_open, new_nodes != _NO_NODE])

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        vectors = self.vectors[batch]
        nodes = np.zeros((len(batch), 1), np.int64)
        for layer in range(self.levels[0], -1, -1):
            in_layer = self.levels[batch] >= layer
            nodes, scores = self._explore(
                vectors, nodes, layer, beam_width if in_layer.any() else 1
            )
            if in_layer.any():
                neighbours = self._link(
                    batch[in_layer], nodes[in_layer], scores[in_layer], layer
                )
                self._link_back(batch[in_layer], neighbours, layer)

    def _link(
        self,
        sources: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
        layer: int,
    ) -> np.ndarray:
        """Select and store each source node's neighbours from candidates sorted nearest first.

        A candidate closer to an already selected neighbour than to the source is pruned and only
        used to fill remaining slots. This preserves links leading out of dense clusters.
        """
        slots = self._places(sources, layer)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates == _NO_NODE
        for column in range(candidates.shape[1] - 1):
            remaining = slice(column + 1, None)
            is_pruned[:, remaining] |= (
                dominates[:, column, remaining] & ~is_pruned[:, column, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")[:, : slots.shape[1]]
        neighbours = np.take_along_axis(candidates, order, axis=1)
        self.links[slots[:, : neighbours.shape[1]]] = neighbours
        return neighbours

    def _link_back(self, batch: np.ndarray, neighbours: np.ndarray, layer: int) -> None:
        """Relink each new node's first ``degree`` neighbours with that node as a candidate."""
        neighbours = neighbours[:, : self.degree]
        sources = np.repeat(batch, (neighbours != _NO_NODE).sum(axis=1))
        targets = neighbours[neighbours != _NO_NODE]
        order = np.argsort(targets, kind="stable")
        target_starts = run_starts(targets[order])
        counts = np.diff(target_starts, append=len(order))
        # Batch targets with similar numbers of incoming links to minimize padding.
        by_count = np.argsort(counts, kind="stable")
        for start in range(0, len(by_count), _BATCH_SIZE):
            group = by_count[start : start + _BATCH_SIZE]
            group_targets = targets[order[target_starts[group]]]
            n_incoming = counts[group]
            incoming = np.full((len(group), n_incoming.max()), _NO_NODE)
            is_valid = np.arange(incoming.shape[1]) < n_incoming[:, None]
            incoming[is_valid] = sources[
                order[ranges(target_starts[group], n_incoming)]
            ]
            nodes = np.hstack(
                [self.links[self._places(group_targets, layer)], incoming]
            )
            scores = self._scores(self.vectors[group_targets], nodes)
            ranking = np.argsort(-scores, axis=1, kind="stable")
            nodes, scores = (
                np.take_along_axis(array, ranking, axis=1) for array in (nodes, scores)
            )
            self._link(group_targets, nodes, scores, layer)
