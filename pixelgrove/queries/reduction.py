"""Feature scaling and PCA queries over the usable rows of a feature table."""

from pyspark.sql import DataFrame, SparkSession

from pixelgrove.operators import reduction, scaling
from pixelgrove.operators.reduction import COMPONENTS, PrincipalComponents
from pixelgrove.queries.inputs import USABLE_ROWS_SQL, read_usable_features
from pixelgrove.runtime.storage import make_scratch_path
from pixelgrove.sources import datasets

EXPLODED_FEATURES_SQL = f"""(
    SELECT path, label, unnest(range(1280))::INT AS dimension, unnest(features)::DOUBLE AS value
    FROM {USABLE_ROWS_SQL}
)"""

DIMENSION_STATS_SQL = f"""
SELECT dimension, count(*) AS samples, avg(value) AS mean_value,
       coalesce(stddev_samp(value), 0) AS std_value
FROM {EXPLODED_FEATURES_SQL}
GROUP BY dimension
"""


def scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each dimension's mean and the standard deviation used to scale it."""
    return scaling.dimension_stats(read_usable_features(spark, folder))


SCALED_FEATURES_SQL = f"""
SELECT path, label, list(if(std_value > 0, value / std_value, 0) ORDER BY dimension) AS scaled
FROM {EXPLODED_FEATURES_SQL} JOIN ({DIMENSION_STATS_SQL}) USING (dimension)
GROUP BY path, label
"""


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Divide each feature by its dimension's standard deviation, without centering."""
    return scaling.scale_features(read_usable_features(spark, folder)).drop("features")


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project each row's scaled features onto the top 100 principal components."""
    return reduction.pca_project(read_usable_features(spark, folder))


def export_components_csv(
    spark: SparkSession, folder: str, single_file: bool = False
) -> DataFrame:
    """Export the output of :func:`pca_project` as wide-format CSV and read it back."""
    output_path = make_scratch_path(spark, "components")
    components_df = pca_project(spark, folder)
    datasets.export_components_csv(
        components_df, output_path, COMPONENTS, single_file=single_file
    )
    return datasets.read_components_csv(spark, output_path, COMPONENTS)


def explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute individual and cumulative explained variance ratios for the top 100 components."""
    model = PrincipalComponents().fit(read_usable_features(spark, folder))
    return reduction.explained_variance(spark, model, COMPONENTS)


def components_for_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many components explain 95% and 99% of the variance, and whether 100 suffice."""
    model = PrincipalComponents().fit(read_usable_features(spark, folder))
    return reduction.components_for_threshold(
        reduction.explained_variance(spark, model)
    )


def projection_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 2-D PCA on all rows and sample about 1000 labeled points for a scatter plot."""
    features_df = read_usable_features(spark, folder)
    return reduction.projection_2d(features_df, PrincipalComponents(2).fit(features_df))
