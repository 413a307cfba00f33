"""A proximity graph over one shard of unit vectors (Subramanya et al., "DiskANN", NeurIPS 2019).

The graph is stored as a matrix with one adjacency list per row, padded with the sentinel ``len(points)``. The metric
is cosine distance. Searches and insertions are batched so that they can be vectorized with NumPy.
"""

import numpy as np

BATCH_SIZE = 256

# Searches start from the first points. A single entry point, such as the medoid, could be in a cluster of duplicates
# with no edges to the rest of the graph.
_NUM_ENTRY_POINTS = 16

# Each beam entry is packed into one integer for fast sorting: distance bits, point id, and a 1-bit expanded flag.
_POINT_MASK = 2**31 - 1
_EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph with at most ``degree`` edges per point, inserting points in order in batches that double in size.

    For each new point, beam search finds candidate neighbours, pruning selects among them, and reverse edges are
    added. Adjacency lists have spare capacity for reverse edges, so they only need occasional re-pruning.
    """
    num_points = len(points)
    spare_slots = max(degree // 2, 1)
    graph = np.full((num_points, degree + spare_slots), num_points, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        new_nodes = np.arange(
            num_inserted, min(num_inserted + min(num_inserted, BATCH_SIZE), num_points)
        )
        _, visited = beam_search(
            points, graph, points[new_nodes], beam_width, num_inserted
        )
        graph[new_nodes, :degree] = robust_prune(
            points, new_nodes, visited, degree, alpha
        )
        _add_reverse_edges(points, graph, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)
    _prune_in_place(
        points, graph, np.flatnonzero(graph[:, degree] < num_points), degree, alpha
    )
    return graph[:, :degree]


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    num_inserted: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, return the ``beam_width`` nearest points found, nearest first, and all expanded points."""
    sentinel = len(points)
    active = np.arange(len(queries))
    visited = []
    seen = np.zeros((len(queries), sentinel + 1), bool)
    seen[:, sentinel] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    candidates = np.tile(
        np.arange(min(num_inserted or sentinel, _NUM_ENTRY_POINTS)), (len(queries), 1)
    )
    while len(active):
        row, column = np.nonzero(~seen[active[:, None], candidates])
        query_ids = active[row]
        point_ids = candidates[row, column].astype(np.int64)
        seen[query_ids, point_ids] = True
        distances = np.abs(
            1
            - np.einsum(
                "ij,ij->i",
                points.take(point_ids, axis=0),
                queries.take(query_ids, axis=0),
            )
        )
        entries = np.full(candidates.shape, _EMPTY_SLOT)
        entries[row, column] = (
            distances.astype(np.float32).view(np.int32).astype(np.int64) << 32
            | point_ids << 1
        )
        beams[active] = merged = np.sort(np.hstack([beams[active], entries]))[
            :, :beam_width
        ]

        unexpanded = merged & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        next_slot = unexpanded[has_unexpanded].argmax(axis=1)
        beams[active, next_slot] |= 1
        visited.append(np.full(len(queries), sentinel))
        visited[-1][active] = beams[active, next_slot] >> 1 & _POINT_MASK
        candidates = graph[visited[-1][active]]
    return np.minimum(beams >> 1 & _POINT_MASK, sentinel), np.column_stack(visited)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` directionally diverse neighbours for each node from its candidates.

    Repeatedly selects the nearest candidate and drops any other that is more than ``alpha`` times closer to it than to
    the node. An ``alpha`` above 1 retains some long-range edges, which shorten search paths.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))
    vectors = points.take(candidates, axis=0, mode="clip")
    scaled_pair_distances = alpha * (1 - vectors @ vectors.transpose(0, 2, 1))
    distances = np.where(
        candidates < sentinel,
        1 - np.einsum("ijk,ik->ij", vectors, points[nodes]),
        np.inf,
    )
    neighbours = np.full((len(nodes), degree), sentinel)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], sentinel
        )
        distances[scaled_pair_distances[rows, nearest] < distances] = np.inf
        distances[rows, nearest] = np.inf
    return neighbours


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for the new nodes, in batches that fit each target's spare capacity."""
    sentinel, capacity = len(points), graph.shape[1]
    row, column = np.nonzero(graph[new_nodes] < sentinel)
    order = np.argsort(graph[new_nodes[row], column], kind="stable")
    sources = new_nodes[row[order]]
    targets = graph[new_nodes[row], column][order]
    batch_ids, offsets = np.divmod(
        np.arange(len(targets)) - targets.searchsorted(targets), capacity - degree
    )
    for batch_id in range(batch_ids.max() + 1):
        mask = batch_ids == batch_id
        overflows = (graph[targets[mask]] < sentinel).sum(axis=1) + offsets[
            mask
        ] >= capacity
        _prune_in_place(
            points, graph, np.unique(targets[mask][overflows]), degree, alpha
        )
        graph[
            targets[mask], (graph[targets[mask]] < sentinel).sum(axis=1) + offsets[mask]
        ] = sources[mask]


def _prune_in_place(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = nodes[start : start + BATCH_SIZE]
        graph[batch, :degree] = robust_prune(points, batch, graph[batch], degree, alpha)
        graph[batch, degree:] = len(points)
