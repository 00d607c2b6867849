"""Build a flat, robust-pruned proximity graph over one shard's unit vectors and range-search it.

The construction follows Subramanya et al., "DiskANN" (2019).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# An edge is pruned if a retained neighbour is closer to its target by this factor.
ALPHA = 1.2

# Searches start with the first beam width and retry with the next if they find nothing in range.
_BEAM_WIDTHS = (4, 16, 64)

# Range expansion traverses nodes within this multiple of the radius, as they may lead to matches.
_SEARCH_RADIUS_FACTOR = 1.5

# Maximum number of vector components gathered in one step.
_MAX_GATHERED_VALUES = 2 << 20


def cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between unit vectors with cosine similarity ``threshold``."""
    return (2 - 2 * threshold) ** 0.5


def build_graph(vectors: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``degree`` edges per vector as (sources, targets), sorted by source.

    Two thirds of the edges are selected by pruning the vector's nearest neighbours. The rest are
    selected from random vectors, which lets a search escape a dense cluster.
    """
    vectors, num_nodes, random_degree = (
        vectors.astype(np.float32),
        len(vectors),
        degree // 3,
    )
    num_candidates = min(2 * degree, num_nodes)
    random_candidates = np.random.default_rng(num_nodes).integers(
        num_nodes, size=(num_nodes, 2 * random_degree)
    )
    targets = []
    for nodes in _split_into_chunks(
        np.arange(num_nodes), max(num_nodes, num_candidates * vectors.shape[1])
    ):
        nearest = np.argpartition(-vectors[nodes] @ vectors.T, num_candidates - 1)[
            :, :num_candidates
        ]
        near_edges = robust_prune(vectors, nodes, nearest, degree - random_degree)
        targets.append(
            np.c_[
                near_edges,
                robust_prune(vectors, nodes, random_candidates[nodes], random_degree),
            ]
        )
    targets = np.concatenate(targets)
    return np.nonzero(targets >= 0)[0], targets[targets >= 0]


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Return each node's candidates, nearest first, with pruned candidates replaced by -1.

    A candidate is pruned if a retained neighbour occludes it (see ``ALPHA``). At most ``degree``
    candidates are retained.
    """
    sq_dists = 2 - 2 * _cosine_similarities(vectors, nodes, candidates)
    order = np.argsort(sq_dists, kind="stable")
    candidates, sq_dists = (
        np.take_along_axis(array, order, 1) for array in (candidates, sq_dists)
    )
    candidate_vectors = vectors[candidates]
    pairwise_sq_dists = 2 - 2 * (candidate_vectors @ candidate_vectors.swapaxes(1, 2))
    keep_mask = candidates != nodes[:, None]
    for rank in range(candidates.shape[1]):
        remaining = slice(rank + 1, None)
        is_occluded = (
            ALPHA**2 * pairwise_sq_dists[:, rank, remaining] <= sq_dists[:, remaining]
        )
        keep_mask[:, remaining] &= ~(keep_mask[:, rank, None] & is_occluded)
    return np.where(keep_mask & (keep_mask.cumsum(axis=1) <= degree), candidates, -1)


class RangeSearch:
    """Search a graph for each vector's neighbours with cosine similarity at least ``threshold``."""

    def __init__(
        self,
        vectors: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        threshold: float,
    ):
        self._exact = vectors
        self._rough = vectors.astype(np.float32)
        self._threshold = threshold
        self._near = (
            1 - (_SEARCH_RADIUS_FACTOR * cosine_to_distance(threshold)) ** 2 / 2 - 1e-6
        )
        nodes = np.arange(len(vectors))
        edge_keys = (
            np.r_[sources, targets, nodes] * len(nodes) + np.r_[targets, sources, nodes]
        )
        edge_sources, self._neighbours = np.divmod(np.unique(edge_keys), len(nodes))
        self._first = np.searchsorted(edge_sources, nodes)
        # Greedy search uses an evenly spaced sample of a hub's edges. Range expansion uses all.
        degrees = np.bincount(edge_sources)
        width = min(degrees.max(), 2 * int(np.median(degrees)))
        edge_offsets = np.arange(width) * np.maximum(degrees, width)[:, None] // width
        sampled_neighbours = self._neighbours.take(
            self._first[:, None] + edge_offsets, mode="clip"
        )
        self._routes = np.where(edge_offsets < degrees[:, None], sampled_neighbours, -1)

    def links(self) -> np.ndarray:
        """Return the symmetric adjacency matrix of matches, each verified in double precision."""
        entry_nodes = np.arange(len(self._exact))
        medoid = int((self._rough @ self._rough.sum(axis=0)).argmax())
        pending = entry_nodes.copy()
        for width in _BEAM_WIDTHS:
            chunks = _split_into_chunks(
                pending, self._routes.shape[1] * max(width, self._exact.shape[1])
            )
            matches = np.concatenate(
                [self._descend(queries, medoid, width) for queries in chunks]
            )
            entry_nodes[pending[matches >= 0]] = matches[matches >= 0]
            pending = pending[matches < 0]
        # Queries with no match at any beam width fall back to their own node as the entry node.
        adjacency = self._expand(entry_nodes)
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T

    def _descend(self, queries: np.ndarray, start_node: int, width: int) -> np.ndarray:
        """Return the first in-range node that greedy beam search finds for each query, or -1."""
        beam = np.full((len(queries), width), start_node)
        scores = np.full(beam.shape, -np.inf, np.float32)
        scores[:, 0] = self._rough[queries] @ self._rough[start_node]
        unexpanded = np.isfinite(scores)
        while len(
            active := np.flatnonzero(
                unexpanded.any(axis=1) & (scores[:, 0] < self._threshold)
            )
        ):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = self._routes[beam[active, best]]
            is_new = (neighbours >= 0) & (
                neighbours[:, None, :] != beam[active, :, None]
            ).all(axis=1)
            cosines = np.where(
                is_new,
                _cosine_similarities(self._rough, queries[active], neighbours),
                -np.inf,
            )
            order = np.argsort(-np.c_[scores[active], cosines], kind="stable")[
                :, :width
            ]
            for state, new_values in (
                (beam, neighbours),
                (scores, cosines),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.c_[state[active], new_values], order, 1
                )
        return np.where(scores[:, 0] >= self._threshold, beam[:, 0], -1)

    def _expand(self, entry_nodes: np.ndarray) -> np.ndarray:
        """Search breadth-first from each query's entry node, with a bitset of queries per node."""
        num_nodes = len(entry_nodes)
        adjacency = np.zeros((num_nodes, num_nodes), bool)
        frontier = np.zeros((num_nodes, -(-num_nodes // 64) * 64), bool)
        frontier[entry_nodes, np.arange(num_nodes)] = True
        visited = np.zeros((num_nodes, frontier.shape[1] // 64), np.uint64)
        while frontier.any():
            frontier_bits = np.packbits(frontier, axis=1).view(np.uint64)
            reached = (
                np.bitwise_or.reduceat(frontier_bits[self._neighbours], self._first)
                & ~visited
            )
            visited |= reached
            frontier[:] = False
            pairs = np.flatnonzero(np.unpackbits(reached.view(np.uint8)).view(bool))
            for chunk in _split_into_chunks(pairs, self._exact.shape[1]):
                nodes, queries = np.divmod(chunk, frontier.shape[1])
                cosines = np.einsum(
                    "ij,ij->i", self._exact[nodes], self._exact[queries]
                )
                adjacency[nodes, queries] = cosines >= self._threshold
                frontier[nodes, queries] = cosines >= self._near
        return adjacency


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each node to every vector in its row of ``candidates``."""
    return (vectors[candidates] @ vectors[nodes, :, None])[..., 0]


def _split_into_chunks(items: np.ndarray, values_per_item: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, _MAX_GATHERED_VALUES // values_per_item)
    return (
        items[start : start + chunk_size]
        for start in range(0, max(len(items), 1), chunk_size)
    )
