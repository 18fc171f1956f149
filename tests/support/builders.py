"""Builders for small test inputs. All images and corrupt files are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pixelgrove.functions.batches import PIXELS_SCHEMA
from pixelgrove.functions.networks import TileNetwork
from pixelgrove.sources.networks import network_from_table
from pixelgrove.sources.tables import (
    FEATURES_SCHEMA,
    FILES_SCHEMA,
    SCHEMAS,
    UPLOADS_SCHEMA,
    from_records,
)
from tests.support.formats import write_png

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
ERROR_PAGE = b"<html>503</html>"
FRUIT_COLORS = {
    "Red, Ripe": (200, 40, 40),
    'Green "A+B" ': (40, 200, 40),
    "Blå 50%": (40, 40, 200),
}


def make_noise_image(height: int, width: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3), np.uint8)


def make_fruit_image(label: str, seed: int) -> np.ndarray:
    """Return a small noisy image in the color of the given class."""
    return (make_noise_image(9, 12, seed) // 8 + FRUIT_COLORS[label]).astype(np.uint8)


def make_edge_case_images() -> dict[str, np.ndarray | None]:
    """Return images with edge-case shapes and colors, keyed by name."""
    return {
        "wide": make_noise_image(7, 19),
        "tall": make_noise_image(150, 33, seed=1),
        "large": make_noise_image(230, 300, seed=2),
        "dot": make_noise_image(1, 1, seed=3),
        "row": make_noise_image(1, 9, seed=4),
        "column": make_noise_image(9, 1, seed=5),
        "black": np.zeros((5, 6, 3), np.uint8),
        "plain": np.full((6, 5, 3), (255, 90, 5), np.uint8),
        "missing": None,
    }


def make_sample_files(per_class: int = 20) -> dict[str, bytes]:
    """Return contents by path for three image classes, plus edge-case files jobs must handle."""
    files = {
        f"lot/{label}/{i}.jpg": write_png(make_fruit_image(label, i))
        for label in FRUIT_COLORS
        for i in range(per_class)
    }
    valid_png = write_png(make_noise_image(8, 8))
    return files | {
        "lot/Red, Ripe/error.jpg": ERROR_PAGE,
        "lot/Red, Ripe/cut.jpg": valid_png[:-20],
        "lot/Red, Ripe/empty.jpg": b"",
        "lot/Red, Ripe/.hidden.jpg": valid_png,
        "lot/Red, Ripe/notes.txt": b"tray 4",
        "loose.jpg": valid_png,
    }


def create_file_tree(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_file_tree(root: Path | str) -> dict[str, bytes]:
    file_paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in file_paths}


def make_files_df(spark: SparkSession, files: dict[str, bytes | None]) -> DataFrame:
    rows = [
        (path, NOON, len(content or b""), content) for path, content in files.items()
    ]
    return from_records(spark, rows, FILES_SCHEMA).repartition(2)


def make_uploads_df(spark: SparkSession, uploads: list[tuple]) -> DataFrame:
    """Build an uploads DataFrame from (upload ID, path, hours after ``NOON``, content) tuples."""
    rows = [
        (id_, path, NOON + timedelta(hours=hours), NOON, data)
        for id_, path, hours, data in uploads
    ]
    return from_records(spark, rows, UPLOADS_SCHEMA)


def make_pixels_df(
    spark: SparkSession, images: dict[str, np.ndarray | None]
) -> DataFrame:
    rows = [
        (path, None if image is None else (*image.shape[:2], image.tobytes()))
        for path, image in images.items()
    ]
    return from_records(spark, rows, f"path string, pixels {PIXELS_SCHEMA}")


def pixels_to_image(pixels: dict | None) -> np.ndarray | None:
    if pixels is None:
        return None
    return np.frombuffer(pixels["data"], np.uint8).reshape(
        pixels["height"], pixels["width"], 3
    )


def make_features_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return from_records(spark, rows, FEATURES_SCHEMA)


def make_clustered_features(
    sizes: dict[str, int], width: int = 12, seed: int = 0
) -> list[tuple]:
    """Return (path, label, features) rows drawn from one Gaussian cluster per class."""
    rng, rows = np.random.default_rng(seed), []
    for label, size in sizes.items():
        vectors = rng.normal(rng.normal(0, 4, width), 1, (size, width)).astype(
            np.float32
        )
        rows += [
            (f"{label}/{i}", label, vector.tolist()) for i, vector in enumerate(vectors)
        ]
    return rows


def make_small_layers() -> list[dict]:
    """Return the layers of a small network with shapes 224x224x3 -> 7x7x6 -> 7x7x10."""
    rng = np.random.default_rng(7)
    shapes = [(32, 3, 6), (1, 6, 10)]
    return [
        {
            "layer_no": layer_no,
            "kernel_size": size,
            "in_channels": in_channels,
            "out_channels": out_channels,
            "weights": np.float32(
                rng.normal(0, 0.5 / size, size * size * in_channels * out_channels)
            ).tolist(),
            "bias": np.float32(rng.uniform(0.5, 2, out_channels)).tolist(),
        }
        for layer_no, (size, in_channels, out_channels) in enumerate(shapes)
    ]


def make_small_network(spark: SparkSession) -> TileNetwork:
    return network_from_table(
        from_records(spark, make_small_layers()[::-1], SCHEMAS["backbone_weights"])
    )
