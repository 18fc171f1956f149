"""Queries that inspect, clean and write a feature table."""

from pyspark.sql import DataFrame, SparkSession

from pixelgrove.operators import features
from pixelgrove.queries.inputs import image_features
from pixelgrove.runtime.storage import make_scratch_path
from pixelgrove.sources.datasets import read_features, write_features
from pixelgrove.sources.tables import read_table

FEATURE_SHAPE_SQL = """
SELECT count(*) AS row_count,
       count(*) FILTER (features IS NULL) AS null_vectors,
       min(len(features))::INT AS min_width,
       max(len(features))::INT AS max_width,
       count(*) FILTER (len(features) <> 1280) AS wrong_width
FROM image_features
"""


def feature_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature table's row count and vector widths for validation before training."""
    return features.feature_shape(image_features(spark, folder))


CONFORMED_VECTORS_SQL = """
SELECT path, label,
       [coalesce(v, 0)::DOUBLE FOR v IN list_resize(coalesce(features, []), 1280)] AS dense_features
FROM image_features
"""


def conform_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate or pad each stored vector to 1280 doubles, filling missing values with zeros."""
    return features.conform_feature_vectors(image_features(spark, folder))


FIRST_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY path))::INT AS row_no, path, label, features
FROM image_features
QUALIFY row_no <= 5
"""


def preview_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows by path."""
    return features.preview(image_features(spark, folder))


STORED_FEATURES_SQL = "SELECT path, label, features FROM image_features"


def feature_store_round_trip(
    spark: SparkSession, folder: str, legacy: bool = False
) -> DataFrame:
    """Write the feature table to Parquet and read it back."""
    output_path = make_scratch_path(spark, "features")
    write_features(image_features(spark, folder), output_path, legacy=legacy)
    return read_features(spark, output_path)


EMBEDDINGS_AS_FEATURES_SQL = """
SELECT vec_id::VARCHAR AS path, label::VARCHAR AS label, embedding AS features FROM embeddings
"""


def project_features(spark: SparkSession, folder: str) -> DataFrame:
    """Map external embeddings to the feature table schema that the operators expect."""
    embeddings = read_table(spark, folder, "embeddings")
    return features.project_features(embeddings, "vec_id", "label", "embedding")
