"""Logistic regression, decision tree and random forest learners with default hyperparameters."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.draws import SEED, uniform_draw
from pixelgrove.operators.forest import fit_random_forest
from pixelgrove.runtime.storage import materialize

INPUT, TARGET = "model_input", "label_index"

# Training runs many short passes, each incurring per-task overhead. The task count therefore
# scales with the square root of the data size, until partitions reach the usual 128 MiB of doubles.
MIN_TASKS = 4
SINGLE_TASK_MAX_VALUES = 1 << 18
MAX_VALUES_PER_TASK = 1 << 24

CONCURRENT_FITS = 4


@dataclass(frozen=True)
class TrainingSet:
    """Training data with :data:`INPUT` and :data:`TARGET` columns.

    ``values`` is the total number of feature values and ``weight`` is an optional weight column.
    """

    rows: DataFrame
    values: int
    weight: str | None = None

    def columns_for(self, name: str) -> dict[str, str]:
        """Return the column params for a classifier that outputs only ``<name>_index``."""
        column_params = {
            "featuresCol": INPUT,
            "labelCol": TARGET,
            "predictionCol": f"{name}_index",
        }
        weight_param = {"weightCol": self.weight} if self.weight else {}
        return {
            **column_params,
            **weight_param,
            "rawPredictionCol": "",
            "probabilityCol": "",
        }

    def at_most(self, limit: int, seed: int) -> "TrainingSet":
        """Downsample to at most ``limit`` rows, keeping paths with the lowest seeded random keys."""
        row_count = self.rows.count()
        if row_count <= limit:
            return self
        sample_key = uniform_draw("path", "training", seed)
        lowest_keys_df = (
            self.rows.select(sample_key.alias("draw")).orderBy("draw").limit(limit + 1)
        )
        sampled_df = self.rows.filter(
            sample_key < lowest_keys_df.agg(F.max("draw")).first()[0]
        )
        values = math.ceil(self.values * limit / row_count)
        return TrainingSet(
            materialize_training_input(sampled_df, values), values, self.weight
        )


def materialize_training_input(df: DataFrame, values: int) -> DataFrame:
    """Materialize training data in a deterministic order so that seeded fits are reproducible."""
    num_partitions = max(
        MIN_TASKS,
        math.sqrt(values / SINGLE_TASK_MAX_VALUES),
        values / MAX_VALUES_PER_TASK,
    )
    partitioned_df = df.repartition(math.ceil(num_partitions), "path")
    return materialize(partitioned_df.sortWithinPartitions("path", INPUT))


class Learner(Protocol):
    """A classifier configuration. ``name`` is the prefix of its output column."""

    name: str

    def fit(self, training: TrainingSet) -> Model:
        """Fit the classifier and return an MLlib model."""


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression with an L2 penalty."""

    name: ClassVar[str] = "lr"
    penalty: float = 0.01
    max_iterations: int = 100

    def fit(self, training: TrainingSet) -> Model:
        # Perfectly balanced classes give initial intercepts of exactly 0, in which case MLlib does
        # not clear its work buffer. The first loss is then wrong and can stop training immediately.
        # Perturb one class's weight slightly as a workaround.
        class_weight = F.when(F.col(TARGET) == 0, 1 + 1e-6).otherwise(1.0)
        weight = (
            class_weight * F.col(training.weight) if training.weight else class_weight
        )
        reweighted = TrainingSet(
            training.rows.withColumn("_weight", weight), training.values, "_weight"
        )
        return LogisticRegression(
            family="multinomial",
            regParam=self.penalty,
            maxIter=self.max_iterations,
            **reweighted.columns_for(self.name),
        ).fit(reweighted.rows)


@dataclass(frozen=True)
class Tree:
    """A decision tree classifier using Gini impurity."""

    name: ClassVar[str] = "dt"
    max_depth: int = 10
    seed: int = SEED

    def fit(self, training: TrainingSet) -> Model:
        column_params = training.columns_for(self.name)
        tree = DecisionTreeClassifier(
            maxDepth=self.max_depth, seed=self.seed, **column_params
        )
        return tree.fit(training.rows)


@dataclass(frozen=True)
class Forest:
    """A random forest that considers ``sqrt(num_features)`` candidate features at each node.

    Trains on all rows, or on a sample keyed by path if ``max_training_rows`` is set.
    The same data and seed produce the same forest on any cluster.
    """

    name: ClassVar[str] = "rf"
    trees: int = 200
    max_depth: int = 20
    min_rows_per_leaf: int = 1
    max_bins: int = 32
    subsample: float = 1.0
    seed: int = SEED
    max_training_rows: int | None = None

    def fit(self, training: TrainingSet) -> Model:
        lower_bound_margins = (
            self.trees - 1,
            self.max_depth,
            self.min_rows_per_leaf - 1,
            self.max_bins - 2,
        )
        if min(lower_bound_margins) < 0 or not 0 < self.subsample <= 1:
            raise ValueError(f"A setting is out of range in {self}")
        if self.max_training_rows is not None:
            training = training.at_most(self.max_training_rows, self.seed)
        weight = F.col(training.weight) if training.weight else F.lit(1)
        return fit_random_forest(training.rows, self, INPUT, TARGET, weight)


# Forest presets for classification, exploration, and features without dimensionality reduction.
MAIN_FOREST = Forest()
DEEP_FOREST = Forest(trees=150, max_depth=30, min_rows_per_leaf=2, subsample=0.8)
UNREDUCED_FOREST = Forest(trees=150, max_depth=20, min_rows_per_leaf=2)


def ensemble(forest: Forest = MAIN_FOREST) -> tuple[Learner, ...]:
    """Return the voting ensemble's three learners. The forest comes first, so it breaks ties."""
    return forest, Logistic(), Tree(seed=forest.seed)


def run_in_parallel(spark: SparkSession, function: Callable, items: Sequence) -> list:
    """Apply ``function`` to ``items`` in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]
