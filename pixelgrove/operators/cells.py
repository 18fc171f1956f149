"""k-nearest-neighbour search for any number of queries, as a join on k-means cells (IVF index).

Candidates are partitioned by hierarchical k-means until a cell holds about :data:`LEAF_ROWS` rows.
At each level a query probes the cells with the nearest centroids. The number of probes (nprobe)
needed for the target recall is estimated on a sample and is never capped. Centroids are broadcast
when small enough, and otherwise joined like candidates. Exact search keeps all rows in one cell,
split into blocks.

Nearby cells get nearby IDs, and a range of IDs forms a cell group (the ``district`` column). A
query vector is shuffled once per cell group, regardless of how many of the group's cells it probes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from pixelgrove.functions.batches import map_batches, to_lists, to_matrix
from pixelgrove.functions.draws import uniform_draw
from pixelgrove.operators.scoring import (
    as_pairs,
    nearest_in_cells,
    nearest_rows,
    pair_schema,
    rank_pairs,
    search_by_scan,
)
from pixelgrove.runtime.layout import (
    broadcast_if_small,
    collect_if_small,
    top_n_per_group,
    target_partition_count,
    join_group_stats,
    with_row_number,
)
from pixelgrove.runtime.shipping import distribute_package
from pixelgrove.runtime.storage import materialize

# Routing a query to a cell costs about as much as comparing it with this many candidates.
LEAF_ROWS = 512
# Typical branching factor. A cell that needs far more children stays large and is scored in blocks.
FAN_OUT = 1024
SAMPLES_PER_CENTROID = 48
KMEANS_ITERATIONS = 6

CALIBRATION_QUERIES = 512

# Oversized cells are split so that a task holds about this many queries and this many candidates.
TILE_ROWS = 10_000

# Vector elements per task for each side (queries, candidates) of a cell group: 100 MB per side.
DISTRICT_VALUES = 12_800_000
# Cell sizes vary, so a typical cell group targets only this fraction of that capacity.
CELL_GROUP_FILL_FACTOR = 0.75
# Broadcast threshold for centroids below the first level, in vector elements: 32 MB.
BROADCAST_VALUES = 4_000_000


def search_by_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    other_label: bool,
    recall: float = 1.0,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates, exactly or with roughly ``recall`` or better.

    Both inputs are read several times, so they should be stored or materialized tables.
    """
    probes, index = _assign_probe_cells(queries, candidates, k, other_label, recall)
    return rank_pairs(
        _score_block_pairs(probes, index, k, other_label, exact=recall >= 1), k
    )


def assign_to_cells(
    queries: DataFrame, candidates: DataFrame, k: int, other_label: bool, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Return one row per query and probed ``cell``, and the candidates with their ``cell``."""
    probes, index = _assign_probe_cells(queries, candidates, k, other_label, recall)
    return probes.withColumn("cell", F.explode("cells")).drop("cells"), index


def _assign_probe_cells(
    queries: DataFrame, candidates: DataFrame, k: int, other_label: bool, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with the ``cells`` to probe, and the candidates with their ``cell``."""
    distribute_package(queries.sparkSession)
    # Among duplicate candidates, only the k lowest paths can appear in the results.
    # The hash is the leading key so that the sort rarely has to compare arrays.
    dedup_cols = [name for name in ("label", "point") if name in candidates.columns]
    pruned = top_n_per_group(
        candidates, [F.xxhash64(*dedup_cols), *dedup_cols], ["path"], k, "_copy"
    )
    root_cell = F.lit(0).cast("bigint")
    index = materialize(pruned.drop("_copy").withColumn("cell", root_cell))
    probes = queries.withColumn("cells", F.array(root_cell))
    num_leaves = index.count() / LEAF_ROWS
    if recall >= 1 or num_leaves <= 1:
        return probes, index

    sample_key = uniform_draw(F.col("query_id").cast("string"), "cells")
    sample = (
        queries.orderBy(sample_key, "query_id").limit(CALIBRATION_QUERIES).toArrow()
    )
    ground_truth = search_by_scan(sample, queries.schema, index, k, other_label)
    ground_truth = materialize(
        ground_truth.select("query_id", F.col("neighbor_path").alias("path"))
    )
    num_levels = math.ceil(math.log(num_leaves, FAN_OUT))
    for level in range(num_levels):
        centroids = materialize(_train_centroids(index, num_levels - level))
        to_assign = index.withColumn("cells", F.array("cell")).drop("cell")
        assigned = _assign_child_cells(
            to_assign.withColumnRenamed("path", "query_id"), centroids, 1, False
        )
        assigned = assigned.withColumn("cell", F.explode("cells")).drop("cells")
        index = assigned.withColumnRenamed("query_id", "path")
        centroids = materialize(
            centroids.join(_non_empty_cells(index, other_label), "path")
        )
        true_cells = ground_truth.join(index, "path").select("query_id", "cell")
        nprobe = _estimate_nprobe(
            sample, true_cells, centroids, other_label, 1 - (1 - recall) / num_levels
        )
        # Every probed cell holds an eligible candidate, so k probes yield at least k neighbours.
        probes = _assign_child_cells(probes, centroids, max(nprobe, k), other_label)
    return probes, index


def _train_centroids(index: DataFrame, remaining_levels: int) -> DataFrame:
    """Train centroids on a sample of each ``cell``. A centroid's ``path`` is its child cell ID."""
    num_splits = F.ceil(F.pow(F.col("count") / LEAF_ROWS, 1 / remaining_levels))
    num_splits = F.least(num_splits, F.lit(4 * FAN_OUT))
    cell_sizes = index.groupBy("cell").count().withColumn("splits", num_splits)
    points = index.select(
        "cell", "point", uniform_draw("path", "centres").alias("draw")
    )
    sample = join_group_stats(points, cell_sizes, "cell", size="count").where(
        F.col("draw") * F.col("count") < SAMPLES_PER_CENTROID * F.col("splits")
    )
    schema = "cell bigint, step bigint, point array<double>"
    centroids = sample.groupBy("cell").applyInArrow(_k_means, schema)
    return with_row_number(centroids, "path", "cell", "step").drop("step")


def _k_means(sample: pa.Table) -> pa.Table:
    points = to_matrix(sample.sort_by("draw")["point"])
    cell = sample["cell"][0].as_py()
    centroids = points[: sample["splits"][0].as_py()].copy()
    for _ in range(KMEANS_ITERATIONS):
        cluster_ids = nearest_rows(points, centroids, 1)[1]
        non_empty, sizes = np.unique(cluster_ids, return_counts=True)
        sums = np.add.reduceat(
            points[np.argsort(cluster_ids, kind="stable")], np.cumsum(sizes) - sizes
        )
        centroids[non_empty] = sums / sizes[:, None]
    steps = _nearest_neighbor_order(centroids)
    return pa.table(
        {"cell": [cell] * len(steps), "step": steps, "point": to_lists(centroids)}
    )


def _nearest_neighbor_order(points: np.ndarray) -> np.ndarray:
    """Return each point's position in a greedy nearest-neighbour traversal."""
    steps = np.zeros(len(points), np.int64)
    unvisited = np.arange(1, len(points))
    current = 0
    for step in range(1, len(points)):
        current = unvisited[
            np.linalg.norm(points[unvisited] - points[current], axis=1).argmin()
        ]
        steps[current], unvisited = step, unvisited[unvisited != current]
    return steps


def _non_empty_cells(index: DataFrame, other_label: bool) -> DataFrame:
    """Return non-empty cells. Single-class cells get a ``label`` so same-class queries can skip them."""
    label = F.col("label") if other_label else F.lit("")
    single_label = F.when(F.min(label) == F.max(label), F.min(label)).alias("label")
    return index.groupBy(F.col("cell").alias("path")).agg(single_label)


def _get_vector_dim(rows: DataFrame) -> int:
    first = rows.select(F.size("point")).first()
    return max(first[0] or 1, 1) if first else 1


def _assign_child_cells(
    rows: DataFrame, centroids: DataFrame, count: int, other_label: bool
) -> DataFrame:
    """Replace each row's ``cells`` with the ``count`` nearest of their child cells."""
    local_centroids = collect_if_small(
        centroids, max(BROADCAST_VALUES // _get_vector_dim(centroids), 4 * FAN_OUT)
    )
    if local_centroids is None:
        pairs = rank_pairs(
            _score_block_pairs(rows, centroids, count, other_label), count
        )
        assignments = pairs.groupBy("query_id").agg(
            F.collect_list("neighbor_path").alias("cells")
        )
        return materialize(rows.drop("cells").join(assignments, "query_id"))
    centroids_bc = rows.sparkSession.sparkContext.broadcast(
        local_centroids.sort_by("path")
    )

    def find_nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cells = centroids_bc.value["path"].combine_chunks()
        for batch in map(pa.Table.from_struct_array, batches):
            row_idx, centroid_idx, _ = nearest_in_cells(
                batch, centroids_bc.value, count, other_label
            )
            offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
            yield pa.ListArray.from_arrays(offsets, cells.take(centroid_idx))

    cells = map_batches(
        find_nearest_cells,
        "array<bigint>",
        F.struct("point", "cells", *["label"] * other_label),
    )
    return materialize(rows.withColumn("cells", cells))


def _estimate_nprobe(
    sample: pa.Table,
    true_cells: DataFrame,
    centroids: DataFrame,
    other_label: bool,
    recall: float,
) -> int:
    """Estimate how many cells a query must probe to reach ``recall`` on ``true_cells``."""
    schema, max_probes = from_arrow_schema(sample.schema), 32
    while True:
        nearest = search_by_scan(sample, schema, centroids, max_probes, other_label)
        nearest = nearest.select(
            "query_id", F.col("neighbor_path").alias("cell"), "neighbor_rank"
        )
        matches = true_cells.join(nearest, true_cells.columns, "left").collect()
        ranks = [row.neighbor_rank or max_probes + 1 for row in matches]
        nprobe = int(np.quantile(ranks or [0], recall, method="inverted_cdf"))
        if nprobe <= max_probes:
            return nprobe
        max_probes *= 8


def _score_block_pairs(
    probes: DataFrame, index: DataFrame, k: int, other_label: bool, exact: bool = False
) -> DataFrame:
    """Score every query block against every candidate block within each cell group."""
    spark = probes.sparkSession
    block_keys = ["district", "visitor_part", "resident_part"]
    schema = pair_schema(probes.drop("cells").schema, index.drop("cell").schema)
    arrow_schema = to_arrow_schema(schema)

    block_size = query_block_size = TILE_ROWS
    if not exact:
        block_size = max(DISTRICT_VALUES // _get_vector_dim(index), TILE_ROWS)
        queries_per_core = probes.count() // spark.sparkContext.defaultParallelism
        query_block_size = min(max(queries_per_core, TILE_ROWS), block_size)
    cells_per_group = math.ceil(CELL_GROUP_FILL_FACTOR * block_size / LEAF_ROWS)

    def get_cell_group(cell: Column) -> Column:
        return F.floor(cell / cells_per_group)

    index = index.withColumn("district", get_cell_group(F.col("cell")))
    probes = probes.withColumn(
        "district", F.explode(F.array_distinct(F.transform("cells", get_cell_group)))
    ).withColumn(
        "cells",
        F.filter("cells", lambda cell: get_cell_group(cell) == F.col("district")),
    )

    def count_blocks(rows: DataFrame, block_col: str, size: int) -> DataFrame:
        return rows.groupBy("district").agg(
            F.ceil(F.count("*") / size).alias(f"{block_col}s")
        )

    block_counts = count_blocks(probes, "visitor_part", query_block_size)
    block_counts = materialize(
        block_counts.join(count_blocks(index, "resident_part", block_size), "district")
    )
    num_block_pairs = F.col("visitor_parts") * F.col("resident_parts")
    # One task per large block pair keeps the sorts that precede scoring from spilling.
    num_partitions = max(
        target_partition_count(spark),
        0 if exact else block_counts.agg(F.sum(num_block_pairs)).first()[0] or 0,
    )
    block_counts = broadcast_if_small(block_counts.where(num_block_pairs > 1))

    def group_by_block_pair(
        rows: DataFrame, key: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        other_block_ids = F.sequence(
            F.lit(0).cast("bigint"), F.col(f"{other_block_col}s") - 1
        )
        keyed = (
            rows.join(block_counts, "district", "left")
            .fillna(1, block_counts.columns[1:])
            .select(
                # Re-alias to avoid ambiguous columns when both sides come from the same table.
                *(F.col(name).alias(name) for name in rows.columns),
                F.pmod(F.xxhash64(key), F.col(f"{block_col}s")).alias(block_col),
                F.explode(other_block_ids).alias(other_block_col),
            )
        )
        return keyed.repartition(num_partitions, *block_keys).groupBy(*block_keys)

    def score_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return arrow_schema.empty_table()
        candidates = candidates.sort_by("path")
        neighbors = nearest_in_cells(queries, candidates, k, other_label)
        sides = queries.drop_columns([*block_keys, "cells"]), candidates.drop_columns(
            [*block_keys, "cell"]
        )
        return as_pairs(*sides, neighbors).cast(arrow_schema)

    left = group_by_block_pair(probes, "query_id", "visitor_part", "resident_part")
    right = group_by_block_pair(index, "path", "resident_part", "visitor_part")
    return left.cogroup(right).applyInArrow(score_block_pair, schema)
