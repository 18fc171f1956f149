"""A random forest model stored as a Parquet table, so no process has to load every tree.

Each row holds consecutive nodes from one level of one tree. Nodes are numbered breadth-first and
have two branches each. A branch with ``grows`` set points to a node on the next level. Any other
branch is a leaf, with its class counts in the ``leaf_`` columns. The table is partitioned by
``grove``, a group of consecutive trees, and tasks read one partition at a time from shared storage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.batches import iter_chunks, map_batches, to_lists, to_matrix
from pixelgrove.functions.vectors import to_array
from pixelgrove.runtime.shipping import distribute_package
from pixelgrove.runtime.storage import join_path, qualify_path, make_scratch_path
from pixelgrove.sources.walking import resolve_filesystem

NODE_SCHEMA = (
    "grove int, tree int, depth int, first_node bigint, feature array<int>, cut array<int>, "
    "gain array<double>, grows array<boolean>, "
    "leaf_branch array<bigint>, leaf_class array<int>, leaf_rows array<bigint>"
)
SPLITS = ("feature", "cut", "grows")
LEAVES = ("leaf_branch", "leaf_class", "leaf_rows")

# Rows are scored in blocks capped at roughly this many feature values or class votes.
SCORING_BLOCK_VALUES = 1 << 24
SCORED_VOTES = 1 << 21
BINNING_BATCH_ROWS = 1024

# Number of levels to traverse between attempts to filter out rows that have reached a leaf.
LEVELS_PER_PASS = 4


@dataclass(frozen=True, eq=False)
class Bins:
    """Sorted ``thresholds`` per feature. A value's bin is the number of thresholds below it."""

    thresholds: list[np.ndarray]

    @cached_property
    def varying(self) -> np.ndarray:
        """Mask of features with at least one threshold. Binned rows omit all other features."""
        return np.array([len(edges) > 0 for edges in self.thresholds])

    @cached_property
    def columns(self) -> np.ndarray:
        """Each feature's index in a binned row. Constant features share the all-zero column 0."""
        return self.varying.cumsum() * self.varying

    @cached_property
    def count(self) -> int:
        """The maximum number of bins across all features."""
        return max(map(len, self.thresholds)) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(self.count - 1)

    def of(self, vectors: pa.Array) -> np.ndarray:
        """Convert a column of feature arrays to a matrix of bin indices."""
        values = to_matrix(vectors)
        binned = np.zeros((len(values), self.varying.sum() + 1), self.dtype)
        for column, feature in enumerate(np.flatnonzero(self.varying), start=1):
            binned[:, column] = self.thresholds[feature].searchsorted(
                values[:, feature]
            )
        return binned


def read_trees(folder: str, num_groups: int, columns: Sequence[str]) -> Iterator[dict]:
    """Yield each stored tree as a dict of ``levels`` and one array per column. Runs in a task."""
    file_system, path = resolve_filesystem(folder)
    for group_id in range(num_groups):
        table = _read_tree_group(
            file_system, join_path(path, f"grove={group_id}"), columns
        )
        _, offsets, lengths = np.unique(
            table["tree"], return_index=True, return_counts=True
        )
        for rows in map(table.slice, offsets, lengths):
            arrays = {name: pc.list_flatten(rows[name]).to_numpy() for name in columns}
            yield arrays | {"levels": rows["depth"][-1].as_py() + 1}


def descend(tree: dict, bins: Bins, binned: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the leaf branch each of ``rows`` reaches: ``2 * node``, plus 1 for a right branch.

    ``binned`` is transposed so that rows at the same node read nearby memory.
    """
    # State 0 points to the root and state b + 1 is branch b. Leaf branches point to themselves.
    transitions = np.arange(len(tree["grows"]) + 1)
    internal = np.flatnonzero(np.append(True, tree["grows"]))[: len(tree["cut"])]
    offsets = np.zeros_like(transitions)
    cuts = np.full(len(transitions), bins.count - 1, binned.dtype)
    transitions[internal] = 2 * np.arange(len(internal)) + 1
    offsets[internal], cuts[internal] = (
        bins.columns[tree["feature"]] * binned.shape[1],
        tree["cut"],
    )
    is_internal = np.zeros(len(transitions), bool)
    is_internal[internal] = True
    states, final_states = np.zeros((2, len(rows)), np.int64)
    active = np.arange(len(rows))
    for level in range(tree["levels"]):
        if level and not level % LEVELS_PER_PASS:
            is_active = is_internal.take(states)
            # Filtering costs about as much as traversing a level, so skip it if few rows are done.
            if np.count_nonzero(is_active) <= len(rows) * (1 - 1 / LEVELS_PER_PASS):
                final_states[active], indices = states, np.flatnonzero(is_active)
                active = active.take(indices)
                rows = rows.take(indices)
                states = states.take(indices)
        go_right = binned.take(rows + offsets.take(states)) > cuts.take(states)
        states = transitions.take(states) + go_right
    final_states[active] = states
    return final_states - 1


class RandomForestModel(
    Model,
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
    MLReadable,
    MLWritable,
):
    """A fitted random forest stored in ``folder``, with an API that mirrors MLlib's.

    A class's probability is its mean relative frequency across the leaves that a row reaches.
    """

    numTrees = Param(Params._dummy(), "numTrees", "the number of trees")
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the greatest depth that a tree may have"
    )
    numClasses = Param(Params._dummy(), "numClasses", "the number of classes")
    numGroves = Param(
        Params._dummy(), "numGroves", "the partitions of the table of trees"
    )

    def __init__(self, folder: str = "", bins: Bins | None = None, **kwargs) -> None:
        super().__init__()
        self.folder, self.bins = folder, bins
        self._set(probabilityCol="", **kwargs)

    @property
    def nodes(self) -> DataFrame:
        """The nodes of all trees as a DataFrame."""
        return SparkSession.active().read.schema(NODE_SCHEMA).parquet(self.folder)

    @property
    def trees(self) -> list["StoredTree"]:
        """A lazy handle for each tree; nothing is read until it is used."""
        return [StoredTree(self, tree_id) for tree_id in range(self.getNumTrees)]

    @property
    def treeWeights(self) -> list[float]:
        """The weight of each tree, always 1.0."""
        return [1.0] * self.getNumTrees

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return self.getOrDefault(self.numTrees)

    def getMaxDepth(self) -> int:
        """Return the maximum allowed tree depth."""
        return self.getOrDefault(self.maxDepth)

    @property
    def numFeatures(self) -> int:
        """The number of input features."""
        return len(self.bins.thresholds)

    @property
    def totalNumNodes(self) -> int:
        """The total number of split and leaf nodes across all trees."""
        num_splits = self.nodes.agg(F.sum(F.size(F.array_remove("gain", 0.0)))).first()[
            0
        ]
        return self.getNumTrees + 2 * num_splits

    @property
    def featureImportances(self) -> DenseVector:
        """Normalized impurity decrease per feature, averaged over trees with at least one split."""
        num_features = self.numFeatures

        def compute_importances(tree: pa.Table) -> pa.Table:
            tree = tree.sort_by("first_node")
            features, gains = (
                pc.list_flatten(tree[name]) for name in ("feature", "gain")
            )
            totals = np.bincount(features.to_numpy(), gains.to_numpy(), num_features)
            return pa.table(
                {"tree": tree["tree"][:1], "shares": [totals / (totals.sum() or 1)]}
            )

        nodes_df = self.nodes.select("tree", "first_node", "feature", "gain")
        distribute_package(nodes_df.sparkSession)
        per_tree_df = nodes_df.groupBy("tree").applyInArrow(
            compute_importances, "tree int, shares array<double>"
        )
        importances = to_matrix(per_tree_df.toArrow().sort_by("tree")["shares"]).sum(
            axis=0
        )
        return DenseVector(importances / (importances.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        folder, bins = self.folder, self.bins
        num_groups = self.getOrDefault(self.numGroves)
        num_classes = self.getOrDefault(self.numClasses)
        block_rows = max(
            min(SCORING_BLOCK_VALUES // self.numFeatures, SCORED_VOTES // num_classes),
            1,
        )

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in _iter_binned_blocks(batches, bins, block_rows):
                votes = np.zeros((len(block), num_classes))
                rows = np.arange(len(block))
                binned = block.T.copy()
                for tree in read_trees(folder, num_groups, SPLITS + LEAVES):
                    votes += _leaf_probabilities(
                        tree, descend(tree, bins, binned, rows), num_classes
                    )
                # Trees that sampled no rows cast no vote. With no votes, use a uniform distribution.
                votes[~votes.any(axis=1)] = 1
                yield to_lists(votes / votes.sum(axis=1, keepdims=True))

        probs = F.col("_shares")
        output_cols = {
            self.getPredictionCol(): F.array_position(probs, F.array_max(probs)) - 1.0
        }
        if self.getProbabilityCol():
            output_cols[self.getProbabilityCol()] = array_to_vector(probs)
        probs_expr = map_batches(
            predict_probabilities, "array<double>", to_array(self.getFeaturesCol())
        )
        return (
            dataset.withColumn("_shares", probs_expr)
            .withColumns(output_cols)
            .drop("_shares")
        )

    def write(self) -> "_ForestWriter":
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> "_ForestReader":
        return _ForestReader(cls)


@dataclass(frozen=True)
class StoredTree:
    """A handle to a single tree in a stored forest."""

    forest: RandomForestModel
    number: int

    @property
    def toDebugString(self) -> str:
        """A header followed by each split condition, in breadth-first order."""
        nodes_df = self.forest.nodes.filter(F.col("tree") == self.number).drop(*LEAVES)
        thresholds = self.forest.bins.thresholds
        conditions = (
            f"{'  ' * row.depth}feature {feature} <= {thresholds[feature][cut]}\n"
            for row in nodes_df.orderBy("first_node").toLocalIterator()
            for feature, cut, gain in zip(row.feature, row.cut, row.gain)
            if gain
        )
        return f"Tree {self.number}\n{''.join(conditions)}"


def new_forest_folder(spark: SparkSession) -> str:
    """Return a new scratch path for a node table, readable by every task."""
    return qualify_path(spark, make_scratch_path(spark, "forest"))


def _read_tree_group(
    file_system: fs.FileSystem, folder: str, columns: Sequence[str]
) -> pa.Table:
    """Read a partition's small per-level files directly, avoiding slow Arrow dataset scanner setup."""
    tables = []
    for entry in file_system.get_file_info(fs.FileSelector(folder)):
        if not entry.base_name.startswith((".", "_")):
            with file_system.open_input_file(entry.path) as file:
                column_names = ["tree", "depth", "first_node", *columns]
                tables.append(
                    pq.ParquetFile(file).read(column_names, use_threads=False)
                )
    return pa.concat_tables(tables).sort_by(
        [("tree", "ascending"), ("first_node", "ascending")]
    )


def _iter_binned_blocks(
    batches: Iterator[pa.Array], bins: Bins, rows: int
) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in iter_chunks(batches, min(rows, BINNING_BATCH_ROWS)):
        buffer.append(bins.of(chunk))
        if sum(map(len, buffer)) >= rows:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _leaf_probabilities(tree: dict, branches: np.ndarray, classes: int) -> np.ndarray:
    """Return class probabilities for each leaf in ``branches``, densifying only those leaves."""
    is_reached = np.zeros(len(tree["grows"]), bool)
    is_reached[branches] = True
    dense_indices = is_reached.cumsum() - 1
    leaf_mask = is_reached[tree["leaf_branch"]]
    leaf_branches, labels, row_counts = (tree[name][leaf_mask] for name in LEAVES)
    counts = np.zeros((dense_indices[-1] + 1, classes))
    counts[dense_indices[leaf_branches], labels] = row_counts
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return counts.take(dense_indices[branches], axis=0)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model = self.instance
        bins_data = {
            "feature": np.arange(model.numFeatures),
            "thresholds": model.bins.thresholds,
        }
        bins_df = self.sparkSession.createDataFrame(pa.table(bins_data))
        bins_df.coalesce(1).write.parquet(join_path(path, "bins"))
        model.nodes.write.partitionBy("grove").parquet(join_path(path, "trees"))


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> RandomForestModel:
        model = super().load(path)
        spark = self.sparkSession
        bins_table = (
            spark.read.parquet(join_path(path, "bins")).toArrow().sort_by("feature")
        )
        model.bins = Bins(
            [np.array(edges) for edges in bins_table["thresholds"].to_pylist()]
        )
        # Copy the trees to scratch: tasks read them directly, but the model path may only be
        # accessible through Spark's readers.
        model.folder = new_forest_folder(spark)
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(join_path(path, "trees"))
        nodes_df.write.partitionBy("grove").parquet(model.folder)
        return model
