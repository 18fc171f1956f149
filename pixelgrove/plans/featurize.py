"""Jobs that write features or principal components for a directory tree of photos."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pixelgrove.operators.extraction import Extractor, featurize, labelled_features
from pixelgrove.operators.features import feature_shape
from pixelgrove.operators.reduction import COMPONENTS, PrincipalComponents
from pixelgrove.runtime.storage import join_path, validate_no_path_overlap
from pixelgrove.sources.datasets import (
    export_components_csv,
    read_components_csv,
    read_features,
    write_features,
)
from pixelgrove.sources.trees import ScanConfig, scan_files

log = logging.getLogger(__name__)

FEATURES_FOLDER = "features"
COMPONENTS_FOLDER = "components"


def featurize_photos(
    spark: SparkSession,
    root: str,
    results: str,
    extractor: Extractor,
    *,
    legacy: bool = False,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Write features for every photo under ``root`` to ``<results>/features`` and validate them.

    Reading, decoding, inference and writing run in a single stage, so images are never shuffled.
    """
    output_path = join_path(results, FEATURES_FOLDER)
    validate_no_path_overlap(spark, root, output_path)
    photos = scan_files(spark, root, scan)
    write_features(featurize(photos, extractor), output_path, legacy=legacy)

    stored = read_features(spark, output_path)
    shape = feature_shape(stored).first()
    expected_count = photos.count()
    if shape.row_count != expected_count or shape.min_width != shape.max_width:
        raise RuntimeError(
            f"{output_path} should hold {expected_count} vectors of one width, but has {shape}"
        )
    log.info(
        "Stored %d vectors of width %s in %s",
        shape.row_count,
        shape.max_width,
        output_path,
    )
    return stored


def export_photo_components(
    spark: SparkSession,
    root: str,
    results: str,
    extractor: Extractor,
    *,
    components: int = COMPONENTS,
    single_file: bool = False,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Export PCA projections of the readable, labelled photos to ``<results>/components`` as CSV."""
    output_path = join_path(results, COMPONENTS_FOLDER)
    validate_no_path_overlap(spark, root, output_path)
    features = labelled_features(scan_files(spark, root, scan), extractor)
    model = PrincipalComponents(components).fit(features)
    export_components_csv(
        model.transform(features), output_path, model.count, single_file=single_file
    )
    return read_components_csv(spark, output_path, model.count)
