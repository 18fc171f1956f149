"""Nearest-neighbor queries over image feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.operators import neighbors
from pixelgrove.operators.extraction import NetworkExtractor
from pixelgrove.operators.features import FEATURE_WIDTH, filter_finite_vectors
from pixelgrove.operators.neighbors import as_points
from pixelgrove.operators.reduction import pca_project
from pixelgrove.operators.scaling import dimension_stats, fit_scaling
from pixelgrove.plans.gallery import build_gallery
from pixelgrove.queries.inputs import (
    FINITE_VECTORS_SQL,
    USABLE_ROWS_SQL,
    load_backbone,
    read_usable_features,
)
from pixelgrove.queries.reduction import DIMENSION_STATS_SQL, SCALED_FEATURES_SQL
from pixelgrove.runtime.storage import materialize
from pixelgrove.sources.tables import read_table

NEAREST_IMAGES = 5


def cross_class_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 3 nearest cross-class neighbors of each of 5 class anchors in 2-D PCA space."""
    points = materialize(
        as_points(pca_project(read_usable_features(spark, folder), 2), "components")
    )
    return neighbors.cross_class_neighbors(neighbors.class_anchors(points), points)


CLASS_LOOKALIKES_SQL = f"""
WITH points AS MATERIALIZED ({SCALED_FEATURES_SQL}),
anchors AS (FROM points QUALIFY row_number() OVER (PARTITION BY label ORDER BY path) = 1),
pairs AS (
    SELECT a.label AS anchor_label, a.path AS anchor_path, p.path AS neighbor_path,
           p.label AS neighbor_label, list_distance(a.scaled, p.scaled) AS distance
    FROM anchors a JOIN points p ON a.label <> p.label
)
SELECT anchor_label,
       (row_number() OVER (PARTITION BY anchor_label ORDER BY distance, neighbor_path))::INT
           AS neighbor_rank,
       anchor_path, neighbor_path, neighbor_label, distance
FROM pairs
QUALIFY neighbor_rank <= 3
"""


def class_lookalikes_all_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 3 nearest cross-class neighbors of each class anchor using all scaled features."""
    features_df = read_usable_features(spark, folder)
    scale = fit_scaling(features_df)
    anchors = as_points(
        scale(neighbors.class_anchors(features_df, classes=None)), "scaled"
    )
    return neighbors.cross_class_neighbors(
        anchors, as_points(scale(features_df), "scaled")
    )


def approx_lookalikes_every_image(spark: SparkSession, folder: str) -> DataFrame:
    """Find 3 approximate nearest cross-class neighbors per image using 100 PCA components."""
    points = as_points(pca_project(read_usable_features(spark, folder)), "components")
    return neighbors.approx_cross_class_neighbors(materialize(points))


NEAREST_TO_PROBES_SQL = f"""
WITH pairs AS (
    SELECT probe_id, path, label,
           list_distance(probe.features::DOUBLE[], image.features::DOUBLE[]) AS distance
    FROM {FINITE_VECTORS_SQL.format("probe_vectors")} probe, {USABLE_ROWS_SQL} image
)
SELECT probe_id,
       (row_number() OVER (PARTITION BY probe_id ORDER BY distance, path))::INT AS neighbor_rank,
       path, label, distance
FROM pairs
QUALIFY neighbor_rank <= {NEAREST_IMAGES}
"""


def nearest_to_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 stored images nearest to each probe vector using unscaled features."""
    probes = filter_finite_vectors(read_table(spark, folder, "probe_vectors")).toDF(
        "query_id", "point"
    )
    candidates = as_points(read_usable_features(spark, folder), "features")
    return neighbors.nearest_neighbors(probes, candidates, NEAREST_IMAGES).select(
        F.col("query_id").alias("probe_id"),
        "neighbor_rank",
        F.col("neighbor_path").alias("path"),
        F.col("neighbor_label").alias("label"),
        "distance",
    )


NEAREST_TO_MEAN_SQL = f"""
SELECT path, label,
       list_distance(
           features::DOUBLE[],
           (SELECT list(mean_value ORDER BY dimension) FROM ({DIMENSION_STATS_SQL}))
       ) AS distance
FROM {USABLE_ROWS_SQL}
ORDER BY distance, path
LIMIT {NEAREST_IMAGES}
"""


def nearest_to_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 images nearest to the mean feature vector, i.e. the least distinctive ones."""
    features_df = read_usable_features(spark, folder)
    centroid = (
        dimension_stats(features_df)
        .orderBy("dimension")
        .limit(FEATURE_WIDTH)
        .toArrow()["mean_value"]
    )
    return neighbors.nearest_to_point(
        as_points(features_df, "features"), centroid.to_numpy(), NEAREST_IMAGES
    )


def lookalike_gallery(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gallery of 5 class anchors and 3 cross-class neighbors each, with image bytes."""
    extractor = NetworkExtractor(load_backbone(spark, folder))
    return build_gallery(read_table(spark, folder, "image_files"), extractor)
