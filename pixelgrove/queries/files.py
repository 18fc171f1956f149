"""Queries that profile and validate file collections before image processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions import text
from pixelgrove.functions.codec import image_size
from pixelgrove.operators import classes, images
from pixelgrove.queries.inputs import LABEL_SQL
from pixelgrove.runtime.layout import repartition_small_scan
from pixelgrove.sources.tables import read_table
from pixelgrove.sources.trees import ScanConfig

COLLECTIONS = ("photo_files", "image_files", "image_uploads")


def _read_scanned_photos(spark: SparkSession, folder: str) -> DataFrame:
    return images.with_label(
        read_table(spark, folder, "photo_files").filter(ScanConfig().takes())
    )


def validate_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each scanned photo is valid, to catch corrupt files before expensive stages."""
    validated = images.validate_images(
        repartition_small_scan(_read_scanned_photos(spark, folder))
    )
    return validated.select("path", "label", "is_valid")


def filter_valid_images(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid scanned photos with their content, as input for downstream stages."""
    return images.filter_valid_images(_read_scanned_photos(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid photos in each class."""
    return classes.class_distribution(filter_valid_images(spark, folder))


def image_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Read each photo's width and height from its header, or zeros if unavailable."""
    photos = read_table(spark, folder, "photo_files").withColumn(
        "size", image_size("content")
    )
    return photos.select("path", "size.width", "size.height")


DISCOVERED_IMAGES_SQL = r"""
SELECT path, folder, extension, count(*) OVER (PARTITION BY folder) AS folder_files
FROM (
    SELECT path,
           CASE WHEN contains(path, '/') THEN regexp_replace(path, '/[^/]*$', '') END AS folder,
           lower(regexp_extract(path, '\.([^./]*)$', 1)) AS extension
    FROM image_files
)
WHERE extension IN ('jpg', 'jpeg', 'png', 'webp', 'bmp', 'tiff')
"""


def discover_images(spark: SparkSession, folder: str) -> DataFrame:
    """List files with image extensions and their count per folder, without reading content."""
    discovered = images.discover_images(read_table(spark, folder, "image_files"))
    return discovered.select("path", "folder", "extension", "folder_files")


ALL_COLLECTIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS collection, path, {LABEL_SQL} AS label, modification_time,
           octet_length(content) AS length
    FROM {name}
    """ for name in COLLECTIONS)


def union_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Union photos, images and uploads into one labelled listing, keeping duplicates."""
    return images.union_collections(
        {name: read_table(spark, folder, name) for name in COLLECTIONS}
    )


COLLAPSED_WHITESPACE_SQL = r"""
SELECT doc_id, regexp_replace(text, '[ \t\n\v\f\r]+', ' ', 'g') AS cleaned FROM documents
"""


def collapse_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse consecutive whitespace in each document to a single space."""
    cleaned = text.collapse_whitespace(F.col("text")).alias("cleaned")
    return repartition_small_scan(read_table(spark, folder, "documents")).select(
        "doc_id", cleaned
    )
