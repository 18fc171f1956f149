"""Build a robust-pruned neighbour graph for one shard of vectors and query it with beam search.

This is the Vamana graph of Subramanya et al., "DiskANN" (2019). Points are inserted in batches, and
all searches in a batch run in lockstep, one expansion per step, so they can be vectorised in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from pixelgrove.llm.arrays import expand_ranges

NO_NODE = -1
_BATCH_SIZE = 256
_INITIAL_ENTRY_POINTS = 16
# A beam entry packs a cost, a node ID and an "expanded" flag into one sortable integer.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters: maximum out-degree, candidate beam width and pruning factor."""

    degree: int = 32
    build_width: int = 64
    alpha: float = 1.2


@dataclass(frozen=True)
class Graph:
    """Adjacency lists, padded with :data:`NO_NODE`, and the entry points for searches."""

    edges: np.ndarray
    entries: np.ndarray

    def search(
        self, vectors: np.ndarray, queries: np.ndarray, width: int
    ) -> np.ndarray:
        """Return each query's approximate top ``width`` nodes by inner product, padded with NO_NODE."""
        points = (vectors / np.abs(vectors).max()).astype(np.float32)
        negated_queries = (
            -queries / np.abs(queries).max(axis=1, keepdims=True)
        ).astype(np.float32)
        batches = (
            negated_queries[start : start + _BATCH_SIZE]
            for start in range(0, len(negated_queries), _BATCH_SIZE)
        )
        return np.concatenate(
            [_beam_search(self, points, batch, width)[0] for batch in batches]
        )


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> Graph:
    """Build a graph over distinct vectors, with every node reachable from the entry points."""
    points = _mobius_transform(vectors)
    # Add a dimension so that the inner product ranks points by Euclidean distance from a query.
    augmented_points = np.column_stack([points, (points**2).sum(axis=1) / 2])
    queries = np.column_stack([-points, np.ones(len(points), np.float32)])
    insert_order = np.random.default_rng(0).permutation(len(points))
    # Over-allocate the adjacency lists so that not every reverse edge triggers pruning.
    edges = np.full((len(points), settings.degree * 3 // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = insert_order[
            num_inserted : num_inserted + min(num_inserted // 2 + 1, _BATCH_SIZE)
        ]
        partial_graph = Graph(
            edges, insert_order[: min(num_inserted, _INITIAL_ENTRY_POINTS)]
        )
        _, visited = _beam_search(
            partial_graph, augmented_points, queries[batch], settings.build_width
        )
        edges[batch, : settings.degree] = robust_prune(points, batch, visited, settings)
        _add_reverse_edges(edges, points, batch, settings)
        num_inserted += len(batch)
    nodes_to_prune = np.flatnonzero((edges != NO_NODE).sum(axis=1) > settings.degree)
    edges[nodes_to_prune, : settings.degree] = robust_prune(
        points, nodes_to_prune, edges[nodes_to_prune], settings
    )
    edges = edges[:, : settings.degree].copy()
    largest_norm_nodes = np.argsort(augmented_points[:, -1], kind="stable")[
        :_INITIAL_ENTRY_POINTS
    ]
    return Graph(
        edges,
        _ensure_reachability(
            edges, np.union1d(insert_order[:_INITIAL_ENTRY_POINTS], largest_norm_nodes)
        ),
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select diverse out-neighbours for each node from its candidates, nearest first.

    A candidate is dropped once a selected neighbour is ``alpha`` times closer to it than the node is.
    Candidates closer to the node than to any selected neighbour take priority, so that edges within
    a dense cluster cannot displace the edges that leave it.
    """
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        batch_candidates = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        offsets = points[batch_candidates] - points[nodes[batch], None]
        dot_products = offsets @ offsets.transpose(0, 2, 1).copy()
        sq_dist = np.einsum("ijj->ij", dot_products)
        sq_dist_to_selected = np.where(batch_candidates == NO_NODE, -1, np.inf).astype(
            np.float32
        )
        for slot in range(settings.degree):
            strict_mask = sq_dist_to_selected > sq_dist
            relaxed_mask = sq_dist_to_selected * settings.alpha**2 > sq_dist
            eligible = np.where(
                strict_mask.any(axis=1, keepdims=True), strict_mask, relaxed_mask
            )
            nearest = np.where(eligible, sq_dist, np.inf).argmin(axis=1)
            selected[batch, slot] = np.where(
                eligible[rows, nearest], batch_candidates[rows, nearest], NO_NODE
            )
            sq_dist_to_nearest = (
                sq_dist + sq_dist[rows, nearest, None] - 2 * dot_products[rows, nearest]
            )
            sq_dist_to_selected = np.minimum(sq_dist_to_selected, sq_dist_to_nearest)
            sq_dist_to_selected[rows, nearest] = -1
    return selected


def _mobius_transform(vectors: np.ndarray) -> np.ndarray:
    """Divide each vector by its squared norm (Zhou et al., 2019).

    Large-norm vectors, which dominate inner product search, move to the centre and become neighbours.
    Vectors of equal norm keep their relative positions.
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.maximum((scaled**2).sum(axis=1, keepdims=True), 1e-24)
    return (scaled / squared_norms).astype(np.float32)


def _beam_search(
    graph: Graph, points: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the ``width`` lowest inner product nodes found and all expanded nodes."""
    beams = np.full((len(queries), width), _EMPTY_SLOT)
    # The last column is a sentinel for NO_NODE.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    active = np.arange(len(queries))
    frontier = np.tile(graph.entries, (len(queries), 1))
    expanded = []
    while True:
        rows, columns = np.nonzero(~seen[active[:, None], frontier])
        nodes = frontier[rows, columns]
        query_ids = active[rows]
        seen[query_ids, nodes] = True
        costs = np.einsum(
            "ij,ij->i", points.take(nodes, axis=0), queries.take(query_ids, axis=0)
        )
        new_entries = np.full(frontier.shape, _EMPTY_SLOT)
        new_entries[rows, columns] = _to_sortable_ints(costs) << 32 | nodes << 1
        merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[:, :width]
        beams[active] = merged
        unexpanded = merged & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        if not has_unexpanded.any():
            return np.where(
                beams == _EMPTY_SLOT, NO_NODE, _unpack_node_ids(beams)
            ), np.column_stack(expanded)
        active = active[has_unexpanded]
        best_slots = unexpanded[has_unexpanded].argmax(axis=1)
        beams[active, best_slots] |= 1
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = _unpack_node_ids(beams[active, best_slots])
        frontier = graph.edges[expanded[-1][active]]


def _add_reverse_edges(
    edges: np.ndarray, points: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    """Add reverse edges for the new nodes in place, pruning adjacency lists that overflow."""
    rows, columns = np.nonzero(edges[batch] != NO_NODE)
    sources = batch[rows]
    targets = edges[batch[rows], columns]
    nodes, counts = np.unique(targets, return_counts=True)
    degrees = (edges[nodes] != NO_NODE).sum(axis=1)
    capacity = edges.shape[1]
    adjacency = np.pad(
        edges[nodes], ((0, 0), (0, counts.max())), constant_values=NO_NODE
    )
    insert_indices = np.repeat(np.arange(len(nodes)), counts), expand_ranges(
        degrees, counts
    )
    adjacency[insert_indices] = sources[np.argsort(targets, kind="stable")]
    overflow = degrees + counts > capacity
    adjacency[overflow, : settings.degree] = robust_prune(
        points, nodes[overflow], adjacency[overflow], settings
    )
    adjacency[overflow, settings.degree :] = NO_NODE
    edges[nodes] = adjacency[:, :capacity]


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return ``entry_points`` plus one for each subgraph that pruning left unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE], frontier = True, entry_points
    while not visited.all():
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entry_points = np.append(entry_points, frontier)
        visited[frontier] = True
        frontier = np.unique(edges[frontier][~visited[edges[frontier]]])
    return entry_points


def _to_sortable_ints(costs: np.ndarray) -> np.ndarray:
    """Map 32-bit floats to integers with the same sort order."""
    bits = costs.view(np.int32).astype(np.int64)
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1
