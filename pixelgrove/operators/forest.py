"""Distributed random forest training on any number of rows, with one aggregation per tree level.

Rows are binned and partitioned once and never shuffled again. For each level, every partition
builds class histograms per node, candidate feature and bin. These are grouped by tree and node
range to find the best splits, which are appended to the tree table. Rows, histograms and trees are
never collected to the driver, whereas MLlib builds all nodes of a forest in driver memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from pixelgrove.functions.batches import iter_chunks, map_batches, to_lists, to_matrix
from pixelgrove.functions.draws import uniform_draw
from pixelgrove.functions.splits import (
    Histograms,
    find_best_splits,
    distinct_keys,
    sum_by_key,
)
from pixelgrove.functions.vectors import to_array
from pixelgrove.operators.forest_model import (
    BINNING_BATCH_ROWS,
    NODE_SCHEMA,
    SPLITS,
    Bins,
    RandomForestModel,
    descend,
    new_forest_folder,
    read_trees,
)
from pixelgrove.runtime.shipping import distribute_package
from pixelgrove.runtime.storage import materialize

if TYPE_CHECKING:
    from pixelgrove.operators.learners import Forest

HISTOGRAM_SCHEMA = "grove int, tree int, node_range bigint, histograms array<binary>"

# As in MLlib, bin thresholds are quantiles of about this many rows. Histograms use all rows.
BINNING_SAMPLE_ROWS = 10_000

# Partition size bounds: the minimum rows, and the maximum values read for one level of one tree.
MIN_BLOCK_ROWS = 256
MAX_BLOCK_VALUES = 1 << 20

# The number of nodes of one tree whose splits are computed together.
NODES_PER_RANGE = 512

# Size of the tree group (``grove``) that a task loads at a time: rows x trees, a bound on its nodes.
TREE_GROUP_SIZE = 1 << 25


def fit_random_forest(
    rows: DataFrame, settings: "Forest", features: str, label: str, copies: Column
) -> RandomForestModel:
    """Fit a forest on rows with a ``path``, a vector and a class index, weighted by ``copies``.

    All sampling is determined by seed and path, and all counts are integers, so the forest does not
    depend on how the rows are partitioned.
    """
    spark = rows.sparkSession
    distribute_package(spark)
    num_rows, max_label = rows.agg(F.count("*"), F.max(label).cast("int")).first()
    sample_size = max(BINNING_SAMPLE_ROWS, settings.max_bins**2)
    sample = rows.where(
        uniform_draw("path", "thresholds", settings.seed) * num_rows < sample_size
    )
    bins = _fit_bins(sample.select(to_array(features)), settings.max_bins)

    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        num_rows * math.sqrt(len(bins.thresholds)) / MAX_BLOCK_VALUES / num_cores
    )
    num_partitions = min(
        tasks_per_core * num_cores, math.ceil(num_rows / MIN_BLOCK_ROWS)
    )
    num_tree_groups = num_cores * math.ceil(
        num_rows * settings.trees / TREE_GROUP_SIZE / num_cores
    )
    num_tree_groups = min(num_tree_groups, num_partitions, settings.trees)
    binned = rows.select(
        F.col(label).cast("int").alias("label"),
        F.xxhash64("path").alias("key"),
        copies.cast("bigint").alias("copies"),
        _bin_vectors(to_array(features), bins).alias("bins"),
    )
    # Rows of one class share histogram entries, so partitions with few classes shuffle less data.
    partitioned = materialize(
        materialize(binned).repartitionByRange(num_partitions, "label", "key")
    )

    forest_dir = new_forest_folder(spark)
    schema = to_arrow_schema(DataType.fromDDL(NODE_SCHEMA))
    for depth in range(max(settings.max_depth, 1)):
        num_active_nodes = spark.sparkContext.accumulator(0)
        builder = _LevelBuilder(
            settings,
            bins,
            max_label + 1,
            forest_dir,
            num_tree_groups,
            NODES_PER_RANGE,
            depth,
            schema,
            num_active_nodes,
        )
        counts = partitioned.mapInArrow(
            builder.count, HISTOGRAM_SCHEMA
        ).repartitionById(num_tree_groups, "grove")
        nodes = counts.groupBy("grove", "tree", "node_range").applyInArrow(
            builder.splitter(), NODE_SCHEMA
        )
        nodes.write.mode("append").partitionBy("grove").parquet(forest_dir)
        if not num_active_nodes.value:
            break
    return RandomForestModel(
        forest_dir,
        bins,
        featuresCol=features,
        predictionCol=f"{settings.name}_index",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        numClasses=max_label + 1,
        numGroves=num_tree_groups,
        seed=settings.seed,
    )


def _fit_bins(vectors: DataFrame, max_bins: int) -> Bins:
    """Compute each feature's bin thresholds as midpoints between adjacent distinct values.

    Features with more than ``max_bins`` distinct values use only the midpoints at the quantiles.
    """

    def transpose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(
            (batch.column(0) for batch in batches), BINNING_BATCH_ROWS
        ):
            values = to_matrix(chunk).T
            yield pa.record_batch(
                {"feature": np.arange(len(values)), "values": to_lists(values)}
            )

    def compute_thresholds(feature: pa.Table) -> pa.Table:
        values, counts = np.unique(
            pc.list_flatten(feature["values"]), return_counts=True
        )
        lower_idx = np.arange(len(values) - 1)
        if len(values) > max_bins:
            quantiles = np.arange(1, max_bins) * counts.sum() / max_bins
            lower_idx = np.unique(
                np.minimum(counts.cumsum().searchsorted(quantiles), lower_idx[-1])
            )
        midpoints = values[lower_idx] / 2 + values[lower_idx + 1] / 2
        return pa.table({"feature": feature["feature"][:1], "values": [midpoints]})

    schema = "feature bigint, values array<double>"
    features = vectors.mapInArrow(transpose_batches, schema).groupBy("feature")
    thresholds = (
        features.applyInArrow(compute_thresholds, schema).toArrow().sort_by("feature")
    )
    return Bins([np.array(edges) for edges in thresholds["values"].to_pylist()])


def _bin_vectors(vectors: Column, bins: Bins) -> Column:
    def encode_bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches, BINNING_BATCH_ROWS):
            yield pa.array([row.tobytes() for row in bins.of(chunk)], pa.binary())

    return map_batches(encode_bins, "binary", vectors)


@dataclass(frozen=True, eq=False)
class _LevelBuilder:
    """Adds the nodes at ``depth`` to all trees in two steps: build histograms, then find splits."""

    settings: "Forest"
    bins: Bins
    classes: int
    folder: str
    groves: int
    range_nodes: int
    depth: int
    schema: pa.Schema
    growing: Accumulator

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute one partition's histograms, with one row per tree and node range."""
        batches = list(batches)
        if not batches:
            return
        partition = pa.Table.from_batches(batches)
        labels, keys, copies = (
            partition[name].to_numpy() for name in ("label", "key", "copies")
        )
        row_type = pa.binary((self.bins.varying.sum() + 1) * self.bins.dtype.itemsize)
        buffer = pa.concat_arrays(partition["bins"].cast(row_type).chunks).buffers()[1]
        binned = (
            np.frombuffer(buffer, self.bins.dtype).reshape(len(partition), -1).T.copy()
        )
        trees = read_trees(self.folder, self.groves, SPLITS)
        for tree_id in range(self.settings.trees):
            tree = next(trees) if self.depth else None
            # Each non-root node has one growing parent branch, so a tree with fewer growing
            # branches than nodes is complete.
            if tree and np.count_nonzero(tree["grows"]) < len(tree["cut"]):
                continue
            weights = self._bootstrap(tree_id, keys) * copies
            # Include out-of-bag rows at the root, so a tree with an empty sample still has a root.
            rows = np.arange(len(partition))
            nodes = np.zeros(len(partition), np.int64)
            if tree:
                rows = np.flatnonzero(weights != 0)
                branches = descend(tree, self.bins, binned, rows)
                active_idx = np.flatnonzero(tree["grows"].take(branches))
                rows = rows[active_idx]
                nodes = tree["grows"].cumsum()[branches[active_idx]]
            if len(rows):
                yield self._count_tree(
                    tree_id, nodes, labels[rows], weights[rows], binned, rows
                )

    def _count_tree(
        self, tree: int, nodes, labels, weights, binned, rows
    ) -> pa.RecordBatch:
        pairs, pair_idx = distinct_keys(nodes * self.classes + labels)
        unique_nodes, node_idx = distinct_keys(pairs // self.classes)
        columns = self.bins.columns[self._tried(tree, unique_nodes)][node_idx]
        num_bins = self.bins.count
        stride = columns.shape[1] * self.bins.count
        base_keys = np.where(
            columns, np.arange(columns.size).reshape(columns.shape) * num_bins, -1
        )
        offsets = (columns * binned.shape[1]).take(pair_idx, axis=0)
        offsets += rows[:, None]
        bin_keys = base_keys.take(pair_idx, axis=0)
        bin_keys += binned.take(offsets)
        totals = np.bincount(pair_idx, weights).astype(np.int64)
        histograms = Histograms(pairs, totals, *sum_by_key(bin_keys, weights[:, None]))

        ranges, starts = np.unique(
            pairs // self.classes // self.range_nodes, return_index=True
        )
        packed = [
            histograms.between(*bounds, stride).pack()
            for bounds in pairwise([*starts, len(pairs)])
        ]
        return pa.record_batch(
            {
                "grove": np.full(
                    len(packed), tree * self.groves // self.settings.trees, np.int32
                ),
                "tree": np.full(len(packed), tree, np.int32),
                "node_range": ranges,
                "histograms": packed,
            }
        )

    def splitter(self):
        """Wrap :meth:`split` in a plain function so that Spark detects a one-argument signature."""
        return lambda counts: self.split(counts)

    def split(self, counts: pa.Table) -> pa.Table:
        """Merge a node range's partial histograms and return its best splits as a tree table row."""
        settings = self.settings
        tree = counts["tree"][0].as_py()
        partials = [
            Histograms.unpack(packed) for packed in counts["histograms"].to_pylist()
        ]
        nodes = np.unique(
            np.concatenate([partial.pairs for partial in partials]) // self.classes
        )
        feature_subsets = self._tried(tree, nodes)
        num_bins = self.bins.count
        histograms = Histograms.merged(partials, feature_subsets.shape[1] * num_bins)
        node_idx = nodes.searchsorted(histograms.pairs // self.classes)
        labels = histograms.pairs % self.classes
        min_rows = settings.min_rows_per_leaf if settings.max_depth else math.inf
        subset_idx, split_bin, gain, left_counts = find_best_splits(
            histograms, node_idx, feature_subsets.shape[1], num_bins, min_rows
        )

        row_counts = np.concatenate([left_counts, histograms.totals - left_counts])
        branches = np.concatenate([2 * node_idx, 2 * node_idx + 1])
        labels = np.tile(labels, 2)
        can_split = np.repeat(gain > 0, 2) & (self.depth + 1 < settings.max_depth)
        can_split &= np.bincount(branches, row_counts > 0) > 1
        can_split &= np.bincount(branches, row_counts) >= 2 * min_rows
        self.growing.add(int(can_split.sum()))
        in_leaf = (row_counts > 0) & ~can_split[branches]
        row = {
            "grove": counts["grove"][0].as_py(),
            "tree": tree,
            "depth": self.depth,
            "first_node": nodes[0],
            "feature": feature_subsets[np.arange(len(nodes)), subset_idx].astype(
                np.int32
            ),
            "cut": split_bin.astype(np.int32),
            "gain": gain,
            "grows": can_split,
            "leaf_branch": branches[in_leaf] + 2 * nodes[0],
            "leaf_class": labels[in_leaf].astype(np.int32),
            "leaf_rows": row_counts[in_leaf],
        }
        return pa.Table.from_pylist([row], self.schema)

    def _bootstrap(self, tree: int, keys: np.ndarray) -> np.ndarray:
        """Return each row's Poisson bootstrap count for a tree, from its key's SplitMix64 hash."""
        hashes = keys.view(np.uint64) + self._random(tree, 0).integers(
            1 << 64, dtype=np.uint64
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> shift)) * np.uint64(factor)
        rate = self.settings.subsample
        pmf = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(15)]
        uniforms = (hashes >> 11) / 2**53
        counts = np.zeros(len(keys), np.uint8)
        for cdf in np.cumsum(pmf):
            exceeds_cdf = uniforms > cdf
            if not exceeds_cdf.any():
                break
            counts += exceeds_cdf
        return counts

    def _tried(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Sample sqrt(n) of the n features per node; constant features come last or are omitted.

        The nodes of a level take consecutive slices of one circular permutation of the features.
        """
        num_features = len(self.bins.thresholds)
        subset_size = math.ceil(math.sqrt(num_features))
        permutation = self._random(tree, self.depth + 1).permutation(num_features)
        if self.bins.varying.all():
            return permutation[
                (nodes[:, None] * subset_size + np.arange(subset_size)) % num_features
            ]
        wrapped = np.tile(permutation, 2)
        is_varying = self.bins.varying[wrapped]
        prefix_sum = np.append(0, is_varying.cumsum())
        starts = nodes * subset_size % num_features
        indices = prefix_sum[starts, None] + np.arange(
            max((prefix_sum[subset_size:] - prefix_sum[:-subset_size]).max(), 1)
        )
        candidates = np.append(wrapped[is_varying], self.bins.varying.argmin())
        return candidates[
            np.where(indices < prefix_sum[starts + subset_size, None], indices, -1)
        ]

    def _random(self, tree: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed % (1 << 64), tree, stream_id])
