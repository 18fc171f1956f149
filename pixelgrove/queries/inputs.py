"""Spark input readers and DuckDB SQL fragments shared by the queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pixelgrove.functions.networks import TileNetwork
from pixelgrove.operators.features import filter_usable_rows
from pixelgrove.runtime.layout import repartition_small_scan
from pixelgrove.runtime.storage import join_path, make_scratch_path
from pixelgrove.sources.networks import network_from_table
from pixelgrove.sources.tables import read_table

log = logging.getLogger(__name__)

LABEL_SQL = "string_split(path, '/')[-2]"

SCANNED_SQL = (
    "length > 0 AND suffix(path, '.jpg') AND NOT regexp_matches(path, '(^|/)[_.]')"
)

# Hashes a row's path to a uniform value in [0, 1); the placeholder is a per-purpose salt.
RANDOM_DRAW_SQL = "(('0x' || md5('42:{}:' || path)[:13])::BIGINT / pow(16, 13))"

# Rows with 1280 finite features, zero-filling null or empty vectors; the placeholder is the table.
FINITE_VECTORS_SQL = """(
    SELECT * REPLACE (
        CASE WHEN len(features) > 0 THEN features ELSE repeat([0]::FLOAT[], 1280) END AS features
    )
    FROM {}
    WHERE coalesce(len(features), 0) = 0
       OR (len(features) = 1280 AND len([v FOR v IN features IF isfinite(v)]) = 1280)
)"""

USABLE_ROWS_SQL = (
    f"(FROM {FINITE_VECTORS_SQL.format('image_features')} WHERE label IS NOT NULL)"
)


def image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lossless image files, repartitioning a small scan for expensive per-row work."""
    return repartition_small_scan(read_table(spark, folder, "image_files"))


def photo_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the photo files, repartitioning a small scan for expensive per-row work."""
    return repartition_small_scan(read_table(spark, folder, "photo_files"))


def image_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature table without filtering."""
    return read_table(spark, folder, "image_features")


def read_usable_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feature rows that have a label and a finite vector of the standard width."""
    return filter_usable_rows(image_features(spark, folder))


def load_backbone(spark: SparkSession, folder: str) -> TileNetwork:
    """Load the frozen backbone network from its weights table."""
    return network_from_table(read_table(spark, folder, "backbone_weights"))


def side_output_path(spark: SparkSession, results: str | None, name: str) -> str:
    """Return the path for a query's side output, under ``results`` or a new scratch folder."""
    output_path = join_path(results or make_scratch_path(spark, "results"), name)
    log.info("Writing the %s to %s", name, output_path)
    return output_path
