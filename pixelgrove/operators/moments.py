"""Single-pass mean and covariance of a vector column.

Each task reduces its partition to a count, a mean and a scatter matrix using native BLAS. These
partial results are combined by tree aggregation, so no task holds more than a few of them and at
most the final one is collected. Merging uses the formula of Chan, Golub and LeVeque (1979), which
avoids catastrophic cancellation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.batches import iter_chunks, to_matrix
from pixelgrove.runtime.shipping import distribute_package

PARTIAL_MOMENTS_SCHEMA = "count bigint, mean binary, scatter binary"
FAN_IN = 16
MATMUL_BLOCK_ROWS = 4096


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, mean and scatter matrix (the sum of outer products of the mean-centred rows)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance; zero for a single row."""
        return self.scatter / max(self.count - 1, 1)

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Compute the moments of a matrix. Modifies ``rows`` in place."""
        # Shift by the first row so that constant dimensions become exactly zero.
        origin = rows[0].copy()
        rows -= origin
        offset = rows.mean(axis=0)
        rows -= offset
        return cls(len(rows), origin + offset, rows.T @ rows)

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets of rows."""
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = np.outer(delta * (self.count * other.count / count), delta)
        scatter += self.scatter
        scatter += other.scatter
        return Moments(count, self.mean + delta * (other.count / count), scatter)


def vector_moments(rows: DataFrame, column: str) -> Moments | None:
    """Return the moments of a column of finite, equal-length arrays, or None for empty input."""
    return _merge_moments(
        _deserialize_moments(_aggregate_moments(rows, column).toArrow())
    )


def map_moments(
    rows: DataFrame, column: str, function: Callable[[Moments], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to the column's :func:`vector_moments` within the final merge task."""

    def apply_function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for moments in _deserialize_moments(pa.table(batch)):
                yield from function(moments).to_batches()

    return _aggregate_moments(rows, column).mapInArrow(apply_function, schema)


def _aggregate_moments(rows: DataFrame, column: str) -> DataFrame:
    """Tree-aggregate the column into one row of serialized moments, or no rows for empty input."""
    distribute_package(rows.sparkSession)
    vectors_df = rows.select(column)
    num_partials = vectors_df.rdd.getNumPartitions()
    partials_df = vectors_df.mapInArrow(
        _compute_partial_moments, PARTIAL_MOMENTS_SCHEMA
    ).withColumn("slot", F.spark_partition_id())
    while num_partials > 1:
        num_partials = math.ceil(num_partials / FAN_IN)
        grouped = partials_df.withColumn(
            "parent", F.expr(f"int(slot div {FAN_IN})")
        ).groupBy("parent")
        partials_df = grouped.applyInArrow(
            _merge_group, f"{PARTIAL_MOMENTS_SCHEMA}, slot int"
        )
    return partials_df


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks((batch.column(0) for batch in batches), MATMUL_BLOCK_ROWS)
    moments = _merge_moments(Moments.of(to_matrix(chunk)) for chunk in chunks)
    if moments is not None:
        yield pa.record_batch(_serialize_moments(moments))


def _merge_group(group: pa.Table) -> pa.Table:
    return pa.table(
        {
            **_serialize_moments(_merge_moments(_deserialize_moments(group))),
            "slot": group["parent"][:1],
        }
    )


def _merge_moments(parts: Iterable[Moments]) -> Moments | None:
    return reduce(
        lambda acc, part: part if acc is None else acc.merge(part), parts, None
    )


def _serialize_moments(moments: Moments) -> dict[str, list]:
    lower_triangle = moments.scatter[np.tri(len(moments.mean), dtype=bool)]
    return {
        "count": [moments.count],
        "mean": [moments.mean.tobytes()],
        "scatter": [lower_triangle.tobytes()],
    }


def _deserialize_moments(partials: pa.Table) -> Iterator[Moments]:
    """Yield partial moments in ``slot`` order so that floating-point rounding is reproducible."""
    for index in np.argsort(partials["slot"].to_numpy()).tolist():
        mean = np.frombuffer(partials["mean"][index].as_buffer())
        tril_mask = np.tri(len(mean), dtype=bool)
        scatter = np.empty(tril_mask.shape)
        scatter[tril_mask] = scatter.T[tril_mask] = np.frombuffer(
            partials["scatter"][index].as_buffer()
        )
        yield Moments(partials["count"][index].as_py(), mean, scatter)
