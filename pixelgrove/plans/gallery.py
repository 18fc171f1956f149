"""Build a gallery of similar images from different classes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.operators.extraction import Extractor, labelled_features
from pixelgrove.operators.neighbors import (
    ANCHOR_CLASSES,
    NUM_NEIGHBORS,
    as_points,
    attach_content,
    class_anchors,
    cross_class_neighbors,
)
from pixelgrove.operators.reduction import PrincipalComponents
from pixelgrove.runtime.layout import repartition_small_scan
from pixelgrove.runtime.storage import materialize


def build_gallery(
    files: DataFrame,
    extractor: Extractor,
    num_classes: int = ANCHOR_CLASSES,
    k: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Return anchor images and their ``k`` nearest neighbors from other classes, with content.

    One anchor is selected from each of the first ``num_classes`` classes. Distance is measured on
    the first two principal components. The anchor itself has ``neighbor_rank`` 0.
    """
    features = labelled_features(repartition_small_scan(files), extractor)
    pca_model = PrincipalComponents(2).fit(features)
    points = materialize(as_points(pca_model.transform(features), "components"))
    anchors = class_anchors(points, num_classes)
    anchor_rows = anchors.select(
        F.col("path").alias("anchor_path"),
        F.lit(0).alias("neighbor_rank"),
        F.col("label").alias("anchor_label"),
        "path",
        "label",
        F.lit(0.0).alias("distance"),
    )
    neighbor_rows = cross_class_neighbors(anchors, points, k).withColumnsRenamed(
        {"neighbor_path": "path", "neighbor_label": "label"}
    )
    return attach_content(anchor_rows.unionByName(neighbor_rows), files)
