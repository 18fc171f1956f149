"""Principal component analysis (PCA) and explained variance for feature vectors."""

from collections.abc import Sequence
from functools import partial
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelgrove.functions.batches import to_lists, to_matrix
from pixelgrove.functions.projection import project
from pixelgrove.functions.vectors import leading_components
from pixelgrove.operators.moments import Moments, map_moments, vector_moments
from pixelgrove.operators.sampling import SAMPLE_ROWS, sample_capped
from pixelgrove.runtime.storage import join_path
from pixelgrove.sources.tables import from_records

# Default number of principal components.
COMPONENTS = 100

# Components with less than this fraction of the largest variance are treated as rounding noise.
VARIANCE_TOLERANCE = 1e-12

# Fitting allocates several square matrices. Up to this width they fit in driver memory, where a
# lock allows one fit at a time. Wider matrices are decomposed on an executor.
MAX_COLLECT_WIDTH = 256
_fit_lock = Lock()

PCA_MODEL_SCHEMA = (
    "dimension bigint, rows bigint, variance double, loadings array<double>"
)


class PrincipalComponents(Estimator, HasInputCol, HasOutputCol):
    """An estimator that fits unit-variance scaling and PCA in a single pass.

    The covariance of scaled features is the correlation of the unscaled ones, so both steps share
    one set of moments. MLlib's scaler and PCA would scan the data several times and decompose the
    matrix without native LAPACK.
    """

    def __init__(
        self,
        count: int = COMPONENTS,
        inputCol: str = "features",
        outputCol: str = "components",
        *,
        scale: bool = True,
    ) -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)
        self.count, self.scale = count, scale

    def _fit(self, dataset: DataFrame) -> "PrincipalComponentsModel":
        model = self._copyValues(PrincipalComponentsModel())
        input_col = self.getInputCol()
        decompose = partial(_decompose, count=self.count, scale=self.scale)
        first_row = dataset.select(F.array_size(input_col).alias("width")).first()
        if first_row is None:
            model.loadings = np.zeros((0, self.count))
            return model
        if (first_row.width or 0) > MAX_COLLECT_WIDTH:
            return _populate_model(
                model,
                map_moments(dataset, input_col, decompose, PCA_MODEL_SCHEMA).toArrow(),
            )
        with _fit_lock:
            return _populate_model(model, decompose(vector_moments(dataset, input_col)))


class PrincipalComponentsModel(
    Model, HasInputCol, HasOutputCol, MLReadable, MLWritable
):
    """Projects vectors onto the top principal components, with scaling but no centring.

    ``rows`` is the training row count, ``variances`` holds every component's variance in descending
    order, and ``loadings`` has one column per retained component. Zero-variance components output 0.
    """

    def __init__(self) -> None:
        super().__init__()
        self.rows = 0
        self.variances = np.zeros(0)
        self.loadings = np.zeros((0, 0))

    @property
    def count(self) -> int:
        """The number of retained components: the requested count, capped at the input dimension."""
        return self.loadings.shape[1]

    @property
    def shares(self) -> list[float]:
        """The explained variance ratio of every component; empty if the total variance is zero."""
        total = self.variances.sum()
        return (self.variances / total).tolist() if total > 0 else []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), project(self.getInputCol(), self.loadings)
        )

    def write(self) -> "_ModelWriter":
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> "_ModelReader":
        return _ModelReader(cls)


def pca_project(rows: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Replace ``features`` with their top PCA ``components``. Empty if given fewer than two rows."""
    model = PrincipalComponents(count).fit(rows)
    return model.transform(rows if model.rows > 1 else rows.limit(0)).drop("features")


def projection_2d(
    rows: DataFrame, model: PrincipalComponentsModel, sample_size: int = SAMPLE_ROWS
) -> DataFrame:
    """Compute ``pca_1`` and ``pca_2`` for a sample of the rows that ``model`` was fitted on."""
    projected_df = model.transform(sample_capped(rows, sample_size, total=model.rows))
    return projected_df.select(
        "path", "label", *leading_components(model.getOutputCol())
    )


def explained_variance(
    spark: SparkSession, model: PrincipalComponentsModel, count: int | None = None
) -> DataFrame:
    """Return the explained variance ``ratio`` and its ``cumulative`` sum per component.

    Includes the first ``count`` components, or all of them if ``count`` is None.
    """
    ratios = enumerate(model.shares[:count], start=1)
    return cumulative_variance(
        from_records(spark, ratios, "component int, ratio double")
    )


def cumulative_variance(shares: DataFrame) -> DataFrame:
    """Add the running sum of ``ratio``. With one row per dimension, a single partition suffices."""
    window = Window.orderBy("component").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return shares.coalesce(1).withColumn("cumulative", F.sum("ratio").over(window))


def components_for_threshold(
    variance_df: DataFrame,
    percents: Sequence[int] = (95, 99),
    configured: int = COMPONENTS,
) -> DataFrame:
    """Return the fewest components that explain each percentage of variance; null if unreachable.

    ``within_configured`` holds the same number if it is at most ``configured``, and null otherwise.
    """
    thresholds = (
        F.struct(
            F.lit(percent).alias("threshold_percent"),
            F.min(
                F.when(F.col("cumulative") >= percent / 100, F.col("component"))
            ).alias("components_needed"),
        )
        for percent in percents
    )
    num_needed = F.col("components_needed")
    thresholds_df = variance_df.agg(F.array(*thresholds).alias("thresholds")).select(
        F.inline("thresholds")
    )
    return thresholds_df.withColumn(
        "within_configured", F.when(num_needed <= configured, num_needed)
    )


def _decompose(moments: Moments, count: int, scale: bool) -> pa.Table:
    """Compute the PCA model from ``moments`` as a table matching :data:`PCA_MODEL_SCHEMA`."""
    num_features = len(moments.mean)
    nonconstant = np.flatnonzero(moments.scatter.diagonal())
    covariance = moments.covariance[np.ix_(nonconstant, nonconstant)]
    scale_factors = (
        covariance.diagonal() ** -0.5 if scale else np.ones(len(nonconstant))
    )
    covariance *= np.outer(scale_factors, scale_factors)
    variances, axes = _ranked_axes(covariance, count)
    loadings = np.zeros((num_features, min(count, num_features)))
    loadings[nonconstant, : axes.shape[1]] = axes * scale_factors[:, None]
    return _build_model_table(
        moments.count, np.pad(variances, (0, num_features - len(variances))), loadings
    )


def _build_model_table(
    rows: int, variances: np.ndarray, loadings: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "dimension": np.arange(len(variances)),
            "rows": np.full(len(variances), rows),
            "variance": variances,
            "loadings": to_lists(loadings),
        }
    )


def _populate_model(
    model: PrincipalComponentsModel, model_table: pa.Table
) -> PrincipalComponentsModel:
    model_table = model_table.sort_by("dimension")
    model.rows = model_table["rows"][0].as_py()
    model.variances = model_table["variance"].to_numpy()
    model.loadings = to_matrix(model_table["loadings"])
    return model


def _ranked_axes(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues above the tolerance, descending, and the top ``count`` eigenvectors.

    Each eigenvector is signed so that its largest-magnitude entry (the first, on ties) is positive.
    """
    if not covariance.size:
        return np.zeros(0), covariance
    variances, axes = np.linalg.eigh(covariance)
    order = np.flatnonzero(variances > VARIANCE_TOLERANCE * variances[-1])[::-1]
    axes = axes[:, order[:count]]
    magnitudes = np.abs(axes)
    max_indices = np.isclose(
        magnitudes, magnitudes.max(axis=0), rtol=VARIANCE_TOLERANCE, atol=0
    ).argmax(axis=0)
    return variances[order], axes * np.sign(axes[max_indices, np.arange(axes.shape[1])])


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model = self.instance
        model_table = _build_model_table(model.rows, model.variances, model.loadings)
        model_df = self.sparkSession.createDataFrame(model_table)
        model_df.coalesce(1).write.parquet(join_path(path, "data"))


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> PrincipalComponentsModel:
        model = super().load(path)
        return _populate_model(
            model, self.sparkSession.read.parquet(join_path(path, "data")).toArrow()
        )
