"""Blockwise scoring of queries against candidates, shared by all nearest-neighbour searches.

Queries have a unique ``query_id`` and a ``point``; candidates have a unique ``path`` and a
``point``. For cross-class searches, both also need a non-null ``label``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from pixelgrove.functions.batches import to_matrix
from pixelgrove.runtime.layout import top_n_per_group
from pixelgrove.runtime.shipping import distribute_package

# Approximate limit on the number of elements in a temporary matrix.
MAX_BLOCK_ELEMENTS = 1 << 21

# Conservative error bound for matmul-based squared distances, relative to the squared norms.
MATMUL_TOLERANCE = 1e-10


def squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimated pairwise squared distances and an error bound for each left row."""
    left_norms, right_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)
    )
    estimates = (-2 * left) @ right.T
    estimates += right_norms
    estimates += left_norms[:, None]
    return estimates, MATMUL_TOLERANCE * (left_norms + right_norms.max())[:, None]


def nearest_rows(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    label_codes: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for each query's ``k`` nearest points.

    Candidates are shortlisted with a matrix product, then their distances are recomputed directly
    so that identical points tie exactly. Results are ordered nearest first, with ties broken by
    lowest index. If ``label_codes`` is given, points in the query's own class are excluded.
    """
    block_results = []
    kth = min(k, len(points)) - 1
    for block in _block_slices(len(queries), len(points)):
        estimates, error_bound = squared_distances(queries[block], points)
        if label_codes is not None:
            estimates[label_codes[0][block, None] == label_codes[1]] = np.inf
        cutoff = np.partition(estimates, kth, axis=1)[:, [kth]] + 2 * error_bound
        query_idx, point_idx = np.nonzero(
            estimates <= np.minimum(cutoff, np.finfo(float).max)
        )
        query_idx += block.start
        distances = np.empty(len(query_idx))
        for chunk in _block_slices(len(query_idx), points.shape[1]):
            distances[chunk] = np.linalg.norm(
                queries[query_idx[chunk]] - points[point_idx[chunk]], axis=1
            )
        order = np.lexsort((point_idx, distances, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        block_results.append((query_idx[top_k], point_idx[top_k], distances[top_k]))
    return tuple(np.concatenate(column) for column in zip(*block_results))


def encode_labels(
    queries: pa.Table, candidates: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Encode both tables' labels as shared integer codes, using -1 for query-only labels."""
    candidate_labels = pc.unique(candidates["label"])
    return tuple(
        pc.index_in(table["label"], candidate_labels).fill_null(-1).to_numpy()
        for table in (queries, candidates)
    )


def nearest_in_cells(
    queries: pa.Table, candidates: pa.Table, k: int, cross_class: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run :func:`nearest_rows` on the candidates whose ``cell`` is in each query's ``cells``."""
    probes = queries["cells"].combine_chunks()
    candidate_cells = candidates["cell"].to_numpy()
    probe_queries = pc.list_parent_indices(probes).to_numpy()
    probe_cells = probes.flatten().to_numpy()
    left = to_matrix(queries["point"])
    right = to_matrix(candidates["point"])
    label_codes = encode_labels(queries, candidates) if cross_class else None
    neighbors = np.full((len(left), k), len(right))
    distances = np.full((len(left), k), np.inf)
    candidates_by_cell = _positions_by_value(candidate_cells)
    for cell, probe_idx in _positions_by_value(probe_cells).items():
        if cell not in candidates_by_cell:
            continue
        query_idx = probe_queries[probe_idx]
        candidate_idx = candidates_by_cell[cell]
        cell_labels = (
            (label_codes[0][query_idx], label_codes[1][candidate_idx])
            if cross_class
            else None
        )
        rows, columns, cell_distances = nearest_rows(
            left[query_idx], right[candidate_idx], k, cell_labels
        )
        slots = k + np.arange(len(rows)) - np.searchsorted(rows, rows)
        merged_idx = np.pad(
            neighbors[query_idx], ((0, 0), (0, k)), constant_values=len(right)
        )
        merged_dist = np.pad(
            distances[query_idx], ((0, 0), (0, k)), constant_values=np.inf
        )
        merged_idx[rows, slots], merged_dist[rows, slots] = (
            candidate_idx[columns],
            cell_distances,
        )
        top_k = np.lexsort((merged_idx, merged_dist))[:, :k]
        neighbors[query_idx], distances[query_idx] = (
            np.take_along_axis(a, top_k, 1) for a in (merged_idx, merged_dist)
        )
    is_match = neighbors < len(right)
    return np.nonzero(is_match)[0], neighbors[is_match], distances[is_match]


def nearest_pairs(
    queries: pa.Table, candidates: pa.Table, k: int, cross_class: bool
) -> pa.Table:
    """Pair each query with its ``k`` nearest candidates, following :func:`pair_schema`."""
    candidates = candidates.sort_by("path")
    label_codes = encode_labels(queries, candidates) if cross_class else None
    matches = nearest_rows(
        to_matrix(queries["point"]), to_matrix(candidates["point"]), k, label_codes
    )
    return as_pairs(queries, candidates, matches)


def as_pairs(
    queries: pa.Table, candidates: pa.Table, matches: tuple[np.ndarray, ...]
) -> pa.Table:
    """Convert a :func:`nearest_rows` result to a table matching :func:`pair_schema`."""
    query_idx, candidate_idx, distances = matches
    left = queries.drop_columns("point").take(query_idx)
    right = candidates.drop_columns("point").take(candidate_idx)
    names = [
        *left.column_names,
        *(f"neighbor_{name}" for name in right.column_names),
        "distance",
    ]
    return pa.table([*left.columns, *right.columns, distances], names)


def pair_schema(query_schema: StructType, candidate_schema: StructType) -> StructType:
    """Build the schema for query-neighbour pairs.

    It has the query columns, the candidate columns prefixed with ``neighbor_``, and ``distance``.
    Both ``point`` columns are omitted.
    """
    fields = [
        StructField(prefix + field.name, field.dataType)
        for prefix, schema in (("", query_schema), ("neighbor_", candidate_schema))
        for field in schema
        if field.name != "point"
    ]
    return StructType(fields).add("distance", DoubleType())


def rank_pairs(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest pairs per query with ``neighbor_rank``, breaking ties by path."""
    return top_n_per_group(
        pairs_df, ["query_id"], ["distance", "neighbor_path"], k, "neighbor_rank"
    )


def search_by_scan(
    queries: pa.Table,
    query_schema: StructType,
    candidates_df: DataFrame,
    k: int,
    cross_class: bool,
) -> DataFrame:
    """Find the exact nearest neighbours of a small query set in one scan of the candidates.

    Queries are broadcast to avoid shuffling the candidates. Each batch emits only its top ``k``
    matches per query.
    """
    distribute_package(candidates_df.sparkSession)
    broadcast_queries = candidates_df.sparkSession.sparkContext.broadcast(queries)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from nearest_pairs(
                broadcast_queries.value, pa.table(batch), k, cross_class
            ).to_batches()

    input_df = candidates_df if queries.num_rows else candidates_df.limit(0)
    return rank_pairs(
        input_df.mapInArrow(
            score_batches, pair_schema(query_schema, candidates_df.schema)
        ),
        k,
    )


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _block_slices(num_rows: int, elements_per_row: int) -> Iterator[slice]:
    step = max(MAX_BLOCK_ELEMENTS // max(elements_per_row, 1), 1)
    return (slice(start, start + step) for start in range(0, num_rows, step))
