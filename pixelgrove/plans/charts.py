"""Chart data for comparing network and hand-crafted feature spaces on the same photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.networks import Network
from pixelgrove.functions.vectors import leading_components, to_array
from pixelgrove.operators.classifier import evaluate_holdout, top_feature_importances
from pixelgrove.operators.extraction import (
    HandcraftedExtractor,
    NetworkExtractor,
    labelled_images,
)
from pixelgrove.operators.images import union_all
from pixelgrove.operators.learners import INPUT, UNREDUCED_FOREST, Forest
from pixelgrove.operators.reduction import PrincipalComponents, explained_variance
from pixelgrove.operators.sampling import is_training, train_test_split
from pixelgrove.runtime.layout import coalesce_small_partitions
from pixelgrove.runtime.storage import join_path, materialize, validate_no_path_overlap
from pixelgrove.sources.datasets import overwrite_dataset
from pixelgrove.sources.trees import ScanConfig, scan_files

TABLES = ("points_2d", "axis_variance", "importances")


def chart_feature_spaces(
    spark: SparkSession,
    root: str,
    results_dir: str,
    network: Network,
    forest: Forest = UNREDUCED_FOREST,
    *,
    scan: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Compute two 2-D PCA projections of all readable, labelled photos and return the saved points.

    PCA for network features is fitted on the training rows. Hand-crafted features are scaled with
    training statistics, but their PCA is fitted on all rows. Overwrites three tables under
    ``results_dir``: ``points_2d``, ``axis_variance`` for both projections, and ``importances`` for
    all hand-crafted features.
    """
    output_paths = [join_path(results_dir, name) for name in TABLES]
    for output_path in output_paths:
        validate_no_path_overlap(spark, root, output_path)
    extractors = {
        "features": HandcraftedExtractor(),
        "learned": NetworkExtractor(network),
    }
    feature_cols = {
        name: extractor(F.col("pixels")) for name, extractor in extractors.items()
    }
    images_df = train_test_split(labelled_images(scan_files(spark, root, scan)))
    features_df = coalesce_small_partitions(
        materialize(images_df.withColumns(feature_cols).drop("pixels"))
    )

    # Materialized rows are read without column pruning and the forest makes many passes, so train
    # it on a copy without the wide vectors.
    holdout = evaluate_holdout(
        materialize(features_df.drop("learned")), [forest], components=None
    )
    classifier = holdout.classifier
    if classifier is None:
        raise ValueError(
            f"No readable, labelled photo of {root} fell into the training set"
        )
    scaled_df = holdout.prepared.withColumn("features", to_array(INPUT))
    projections = {
        "network": (
            features_df,
            PrincipalComponents(2, "learned").fit(features_df.filter(is_training())),
        ),
        "handcrafted": (scaled_df, PrincipalComponents(2, scale=False).fit(scaled_df)),
    }
    point_dfs, variance_dfs = [], []
    for name, (df, pca_model) in projections.items():
        extractor, coordinates = F.lit(name).alias("extractor"), leading_components(
            "components"
        )
        point_dfs.append(
            pca_model.transform(df).select(
                extractor, "path", "label", "split", *coordinates
            )
        )
        variance_dfs.append(
            explained_variance(spark, pca_model, pca_model.count).select(extractor, "*")
        )
    importances_df = top_feature_importances(
        spark, classifier.forest, classifier.width, "feature_"
    )
    tables = (union_all(point_dfs), union_all(variance_dfs), importances_df)
    saved_points_df, *_ = map(overwrite_dataset, tables, output_paths)
    return saved_points_df
