"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard of unit vectors.

Queries and insertions are processed in batches so that each step is vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 256

# Beam width in the upper layers, which are searched only to find the next layer's entry point.
_DESCENT_BEAM = 4


def _top_k_by_cosine(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        cosines, order, axis=1
    )


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW graph, where ``layers[l][i]`` is node i's adjacency list in layer l, padded with i itself.

    Vectors must be in random order, because each layer holds a prefix of the layer below it and
    node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build the graph with ``degree`` edges per inserted vector; reverse edges may add up to ``degree`` more."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.repeat(np.arange(size, dtype=np.int32)[:, None], 2 * degree, axis=1)
            for size in layer_sizes
        ]
        graph = cls(vectors.astype(np.float32), layers)
        n_inserted = 1
        for level in reversed(range(len(layer_sizes))):
            while n_inserted < layer_sizes[level]:
                batch_end = min(
                    2 * n_inserted, n_inserted + BATCH_SIZE, layer_sizes[level]
                )
                graph._insert(
                    np.arange(n_inserted, batch_end), level, degree, beam_width
                )
                n_inserted = batch_end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours and their cosine similarities.

        Results are sorted by descending similarity. Unfilled slots have a similarity of ``-inf``.
        """
        entry_points = np.zeros((len(queries), 1), np.int32)
        for adjacency in self.layers[:0:-1]:
            entry_points = self._walk(adjacency, queries, entry_points, _DESCENT_BEAM)[
                0
            ][:, :1]
        return self._walk(self.layers[0], queries, entry_points, beam_width)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]

    def _walk(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ):
        """Run a best-first search in one layer, until every node in each query's beam has been expanded."""
        queries = queries.astype(np.float32)
        nodes = np.repeat(entry_points, beam_width, axis=1)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, :1] = self._cosines(queries, entry_points)
        # State per (query, node) pair: 0 = unvisited, 1 = visited, 2 = expanded.
        state = np.zeros(len(queries) * len(adjacency), np.uint8)
        offsets = np.arange(len(queries))[:, None] * len(adjacency)
        state[offsets + entry_points] = 1
        active = np.arange(len(queries))
        best_nodes = entry_points
        while len(active):
            state[offsets[active] + best_nodes] = 2
            neighbours = adjacency[best_nodes[:, 0]]
            state_idx = offsets[active] + neighbours
            is_unvisited = state[state_idx] == 0
            state[state_idx[is_unvisited]] = 1
            scores = np.where(
                is_unvisited, self._cosines(queries[active], neighbours), -np.inf
            )
            beam = _top_k_by_cosine(
                np.hstack([nodes[active], neighbours]),
                np.hstack([cosines[active], scores]),
                beam_width,
            )
            nodes[active], cosines[active] = beam
            is_unexpanded = state[offsets[active] + beam[0]] == 1
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            best_nodes = nodes[
                active, is_unexpanded[has_unexpanded].argmax(axis=1), None
            ]
        return nodes, cosines

    def _insert(
        self, new_nodes: np.ndarray, level: int, degree: int, beam_width: int
    ) -> None:
        queries = self.vectors[new_nodes]
        # The batch is not in the graph yet, so find candidates within it by pairwise comparison.
        batch_cosines = queries @ queries.T
        np.fill_diagonal(batch_cosines, -np.inf)
        batch_top_k = _top_k_by_cosine(
            np.broadcast_to(new_nodes, batch_cosines.shape), batch_cosines, degree
        )
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for layer, adjacency in reversed(list(enumerate(self.layers))):
            graph_top_k = self._walk(
                adjacency,
                queries,
                entry_points,
                beam_width if layer <= level else _DESCENT_BEAM,
            )
            entry_points = graph_top_k[0][:, :1]
            if layer <= level:
                candidates = _top_k_by_cosine(
                    *map(np.hstack, zip(graph_top_k, batch_top_k)), beam_width
                )
                adjacency[new_nodes, :degree] = self._diverse(
                    new_nodes, *candidates, degree
                )
                self._link_back(
                    adjacency,
                    np.repeat(new_nodes, degree),
                    adjacency[new_nodes, :degree].ravel(),
                )

    def _diverse(
        self,
        base_nodes: np.ndarray,
        candidates: np.ndarray,
        cosines: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Select ``k`` neighbours from candidates sorted by descending similarity.

        Prefer candidates that are closer to the base node than to any neighbour already selected.
        """
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.matmul(vectors, vectors.transpose(0, 2, 1)) > cosines[:, None, :]
        is_valid = cosines > -np.inf
        is_selected = is_valid.copy()
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        order = np.argsort(~is_selected, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(
            np.where(is_valid, candidates, base_nodes[:, None]), order, axis=1
        )

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, and prune adjacency lists that exceed the maximum degree."""
        is_missing = (sources != targets) & (
            adjacency[targets] != sources[:, None]
        ).all(axis=1)
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        unique_targets, first_idx, row_idx = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        col_idx = np.arange(len(order)) - first_idx[row_idx]
        max_degree = adjacency.shape[1]
        incoming = np.repeat(
            unique_targets[:, None], col_idx.max(initial=0) + 1, axis=1
        )
        incoming[row_idx, col_idx] = sources[order]
        for start in range(0, len(unique_targets), BATCH_SIZE):
            batch = unique_targets[start : start + BATCH_SIZE]
            nodes = np.hstack([adjacency[batch], incoming[start : start + BATCH_SIZE]])
            cosines = np.where(
                nodes != batch[:, None],
                self._cosines(self.vectors[batch], nodes),
                -np.inf,
            )
            nodes, cosines = _top_k_by_cosine(nodes, cosines, 2 * max_degree)
            overflows = cosines[:, max_degree] > -np.inf
            adjacency[batch] = nodes[:, :max_degree]
            adjacency[batch[overflows]] = self._diverse(
                batch[overflows], nodes[overflows], cosines[overflows], max_degree
            )
