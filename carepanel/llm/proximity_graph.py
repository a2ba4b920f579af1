"""A flat proximity graph over unit vectors, with robust pruning and greedy range search.

Both follow Subramanya et al., "DiskANN" (2019), and are vectorized over batches of nodes or queries.
"""

from typing import NamedTuple

import numpy as np

from carepanel.llm.arrays import lengths_to_offsets, expand_ranges

_NODE_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 1 << 20


class Graph(NamedTuple):
    """Unit vectors and their adjacency lists in compressed sparse row (CSR) format."""

    vectors: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray


def build_undirected_graph(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> Graph:
    """Build a graph with every edge in both directions, deduplicated."""
    edges = np.unique(
        np.concatenate([sources << 32 | targets, targets << 32 | sources])
    )
    return Graph(
        vectors,
        edges & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(edges >> 32, minlength=len(vectors))),
    )


def cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each indexed pair of unit vectors, in the dtype of ``vectors``."""
    similarities = np.empty(len(left), vectors.dtype)
    batch_size = max(1, _MAX_BATCH_ELEMENTS // vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        similarities[batch] = np.einsum(
            "ij,ij->i",
            vectors.take(left[batch], axis=0),
            vectors.take(right[batch], axis=0),
        )
    return similarities


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the highest total similarity to all others."""
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Return a mask selecting each node's neighbours from its candidates, which must be sorted nearest first.

    A candidate is pruned if a selected neighbour is closer to it than the node is, by a given factor.
    The first pass uses factor 1 to leave room for long-range edges; the second fills the rest using ``alpha``.
    """
    candidate_vectors = vectors[candidates]
    node_distances = 1 - np.einsum("ij,ikj->ik", vectors[nodes], candidate_vectors)
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    selected = np.zeros(candidates.shape, bool)
    for factor in (1, alpha**2):
        pruned = candidates == nodes[:, None]
        for rank in range(candidates.shape[1]):
            selected[:, rank] |= ~pruned[:, rank] & (selected.sum(axis=1) < max_degree)
            pruned |= selected[:, [rank]] & (
                factor * pairwise_distances[:, rank] <= node_distances
            )
    return selected


def build_edges(
    vectors: np.ndarray, max_degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated adjacency lists after pruning, and each node's out-degree.

    Candidates are the nearest nodes plus farther ones at geometrically spaced ranks, which link out of dense clusters.
    """
    far_ranks = np.geomspace(
        max_degree, max(max_degree, len(vectors) - 1), max_degree
    ).astype(np.int64)
    ranks = np.unique(
        np.minimum(np.append(np.arange(max_degree), far_ranks), len(vectors) - 1)
    )
    neighbours, degrees = [], []
    for nodes in np.array_split(
        np.arange(len(vectors)), len(vectors) // _NODE_BATCH_SIZE + 1
    ):
        candidates = np.argsort(-vectors[nodes] @ vectors.T, axis=1)[:, ranks]
        selected = robust_prune(vectors, nodes, candidates, max_degree, alpha)
        neighbours.append(candidates[selected])
        degrees.append(selected.sum(axis=1))
    return np.concatenate(neighbours), np.concatenate(degrees)


def range_search(
    graph: Graph,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a query-by-node mask of the nodes found with a cosine similarity of at least ``min_cosine``.

    Queries are node indices. From ``entry_points``, the best frontier node is expanded until the top ``beam_width``
    nodes have all been expanded. Every in-range frontier node is then expanded until none remain.
    """
    similarity = np.full((len(queries), len(graph.vectors)), -np.inf, np.float32)
    frontier = similarity.copy()

    def visit(reached: np.ndarray) -> None:
        rows, nodes = np.nonzero(reached & (similarity == -np.inf))
        similarity[rows, nodes] = frontier[rows, nodes] = cosine_similarities(
            graph.vectors, queries[rows], nodes
        )

    def expand(rows: np.ndarray, nodes: np.ndarray) -> None:
        frontier[rows, nodes] = -np.inf
        degrees = np.diff(graph.offsets)[nodes]
        reached = np.zeros(similarity.shape, bool)
        reached[
            np.repeat(rows, degrees),
            graph.neighbours[expand_ranges(graph.offsets[nodes], degrees)],
        ] = True
        visit(reached)

    all_nodes = np.arange(len(graph.vectors))
    beam_scores = np.full((len(queries), beam_width), -np.inf, np.float32)
    visit(np.isin(all_nodes, entry_points))
    while (rows := np.flatnonzero(frontier.max(axis=1) > beam_scores.min(axis=1))).size:
        nodes = frontier[rows].argmax(axis=1)
        beam_scores[rows, beam_scores[rows].argmin(axis=1)] = frontier[rows, nodes]
        expand(rows, nodes)
    while (in_range := frontier >= min_cosine).any():
        expand(*np.nonzero(in_range))
    return similarity >= min_cosine
