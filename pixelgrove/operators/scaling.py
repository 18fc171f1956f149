"""Feature scaling and per-dimension statistics."""

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.vectors import to_array


class ArrayToVector(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Pipeline stage that converts an array column to an MLlib vector column."""

    def __init__(self, inputCol: str = "features", outputCol: str = "vector") -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(self.getInputCol())
        )


def fit_scaler(
    rows: DataFrame, output_col: str, *, with_std: bool = True, with_mean: bool = False
) -> PipelineModel:
    """Fit a pipeline that scales the ``features`` array into an MLlib vector in ``output_col``."""
    to_vector = ArrayToVector("features", "_unscaled")
    scaler = StandardScaler(
        inputCol="_unscaled", outputCol=output_col, withStd=with_std, withMean=with_mean
    )
    return PipelineModel([to_vector, scaler.fit(to_vector.transform(rows))])


def fit_scaling(rows: DataFrame, **options: bool) -> Callable[[DataFrame], DataFrame]:
    """Fit a scaler on ``rows`` and return a function that adds ``scaled`` to any feature table."""
    if rows.isEmpty():
        return lambda df: df.withColumn("scaled", F.lit(None).cast("array<double>"))
    scaler = fit_scaler(rows, "scaled", **options)
    scaled = to_array("scaled").alias("scaled")
    return lambda df: scaler.transform(df).select(*df.columns, scaled)


def scale_features(
    rows: DataFrame, *, with_std: bool = True, with_mean: bool = False
) -> DataFrame:
    """Add ``scaled``: each feature divided by its dimension's sample standard deviation.

    Constant dimensions become 0. Mean centring is off by default, so zeros stay zero.
    """
    return fit_scaling(rows, with_std=with_std, with_mean=with_mean)(rows)


def dimension_stats(rows: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each feature dimension.

    Accepts batch or streaming input with finite feature values. Each task partially aggregates the
    moments per dimension before the shuffle.
    """
    exploded_df = rows.select(F.posexplode("features").alias("dimension", "value"))
    # Merging partial moments can introduce rounding error even when the true variance is zero.
    has_variance = F.min("value") < F.max("value")
    return exploded_df.groupBy("dimension").agg(
        F.count("*").alias("samples"),
        F.avg("value").alias("mean_value"),
        F.when(has_variance, F.stddev_samp("value")).otherwise(0.0).alias("std_value"),
    )
