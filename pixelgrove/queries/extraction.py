"""Queries for feature extraction and feature store updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.vectors import pool_features
from pixelgrove.operators.extraction import (
    Extractor,
    HandcraftedExtractor,
    NetworkExtractor,
    extract_features,
    featurize,
)
from pixelgrove.operators.images import decode_images
from pixelgrove.plans.store import FeatureStore
from pixelgrove.queries.inputs import load_backbone, image_files
from pixelgrove.runtime.storage import make_scratch_path
from pixelgrove.sources.tables import read_table


def _featurize_image_files(
    spark: SparkSession, folder: str, extractor: Extractor
) -> DataFrame:
    return featurize(image_files(spark, folder), extractor).select(
        "path", "label", "features"
    )


def handcrafted_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract 512 colour and texture features per file, using zeros for unreadable files."""
    return _featurize_image_files(spark, folder, HandcraftedExtractor())


def embed_images(spark: SparkSession, folder: str) -> DataFrame:
    """Extract network features; unreadable files get null so they are not mistaken for data."""
    return _featurize_image_files(
        spark, folder, NetworkExtractor(load_backbone(spark, folder), on_error="null")
    )


def embed_images_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Extract network features, using zeros for unreadable files."""
    return _featurize_image_files(
        spark, folder, NetworkExtractor(load_backbone(spark, folder), on_error="zeros")
    )


def pool_feature_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return both average-pooled and flattened penultimate-layer features per readable image."""
    network = load_backbone(spark, folder).without_last_layer()
    images = decode_images(image_files(spark, folder))
    feature_maps = extract_features(
        images, NetworkExtractor(network, pooling="flatten")
    )
    pooled = pool_features("features", network.channels).alias("pooled")
    return feature_maps.select("path", pooled, F.col("features").alias("flattened"))


def upsert_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build a feature store from the image files, upsert the uploads and return its contents."""
    extractor = NetworkExtractor(load_backbone(spark, folder))
    store = FeatureStore(spark, make_scratch_path(spark, "store"), extractor)
    store.rebuild(image_files(spark, folder))
    store.merge(read_table(spark, folder, "image_uploads"))
    return store.read()
