"""Extract feature vectors from decoded images with handcrafted descriptors or a frozen network."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.descriptors import color_and_texture
from pixelgrove.functions.networks import Network, embed
from pixelgrove.functions.vectors import pad_or_truncate
from pixelgrove.operators.images import decode_images, with_label
from pixelgrove.runtime.layout import coalesce_small_partitions
from pixelgrove.runtime.storage import materialize


class Extractor(Protocol):
    """Interface for image feature extractors."""

    def __call__(self, pixels: Column) -> Column:
        """Return an array of floats for each image."""

    def describe(self) -> dict[str, str | int]:
        """Return the extractor's settings as fields for the run report."""


@dataclass(frozen=True)
class HandcraftedExtractor:
    """Extracts colour and texture descriptors, zero-padded to ``width``; all zeros for null pixels."""

    input_side: int = 128
    width: int = 512

    def __call__(self, pixels: Column) -> Column:
        return pad_or_truncate(color_and_texture(pixels, self.input_side), self.width)

    def describe(self) -> dict[str, str | int]:
        return {
            "extractor": "handcrafted",
            "input_side": self.input_side,
            "feature_dimension": self.width,
        }


@dataclass(frozen=True)
class NetworkExtractor:
    """Extracts embeddings with a frozen network; see :func:`pixelgrove.functions.networks.embed`."""

    network: Network
    on_error: str = "zeros"
    pooling: str = "average"

    def __call__(self, pixels: Column) -> Column:
        return embed(pixels, self.network, pooling=self.pooling, on_error=self.on_error)

    def describe(self) -> dict[str, str | int]:
        return {
            "extractor": "network",
            "input_side": self.network.input_side,
            "weights_bytes": self.network.nbytes,
        }


def extract_features(images: DataFrame, extractor: Extractor) -> DataFrame:
    """Add ``features`` to decoded images and drop their ``content`` and ``pixels``."""
    return images.withColumn("features", extractor(F.col("pixels"))).drop(
        "content", "pixels"
    )


def featurize(files: DataFrame, extractor: Extractor) -> DataFrame:
    """Compute ``label`` and ``features`` for every file; the extractor handles unreadable ones."""
    return extract_features(
        decode_images(with_label(files), keep_unreadable=True), extractor
    )


def labelled_images(files: DataFrame) -> DataFrame:
    """Return ``path``, ``label`` and ``pixels`` for the readable files in class directories."""
    labelled = with_label(files).filter(F.col("label").isNotNull())
    return decode_images(labelled).select("path", "label", "pixels")


def labelled_features(files: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract and materialize the features of :func:`labelled_images` for multi-pass training."""
    return coalesce_small_partitions(
        materialize(extract_features(labelled_images(files), extractor))
    )
