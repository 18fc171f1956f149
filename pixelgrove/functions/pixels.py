"""Image transforms for a pixel column. Null input returns null.

Nested calls run in one Python worker, without a round trip through the JVM.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column

from pixelgrove.functions.batches import PIXELS_SCHEMA, map_images
from pixelgrove.functions.resampling import METHODS, resample_image

WHITE = 255


def resize(
    pixels: Column | str, width: int, height: int, method: str = "bicubic"
) -> Column:
    """Resize to ``width`` x ``height``, ignoring the aspect ratio."""
    if method not in METHODS:
        raise ValueError(f"Unknown method {method!r}; choose one of {METHODS}")
    if min(width, height) < 1:
        raise ValueError("The target size must be at least 1x1")
    return map_images(
        partial(resample_image, width=width, height=height, method=method),
        PIXELS_SCHEMA,
        pixels,
    )


def rotate(pixels: Column | str, degrees: float) -> Column:
    """Rotate counter-clockwise with nearest-neighbour sampling and white fill, keeping the size."""
    return map_images(partial(_rotate_image, degrees=degrees), PIXELS_SCHEMA, pixels)


def flip(pixels: Column | str) -> Column:
    """Flip each image horizontally."""
    return map_images(np.fliplr, PIXELS_SCHEMA, pixels)


def adjust_brightness(pixels: Column | str, factor: float) -> Column:
    """Multiply pixel values by ``factor``, rounding down and clipping to 0..255."""
    return map_images(partial(_brighten_image, factor=factor), PIXELS_SCHEMA, pixels)


def augment_pixels(
    pixels: Column | str, angle: Column, flipped: Column, factor: Column
) -> Column:
    """Rotate, flip and adjust brightness with per-row parameters. A null parameter skips its step."""
    return map_images(_augment_image, PIXELS_SCHEMA, pixels, angle, flipped, factor)


def normalize(pixels: Column | str) -> Column:
    """Scale pixel values to floats in [-1, 1], the input range of an image network."""
    return map_images(
        lambda image: to_unit_range(np.float32(image.ravel())), "array<float>", pixels
    )


def to_unit_range(values: np.ndarray) -> np.ndarray:
    """Rescale floats in 0..255 to ``v / 127.5 - 1`` in place, with only one rounding step."""
    values -= 127.5
    values /= 127.5
    return values


def _rotate_image(image: np.ndarray, degrees: float) -> np.ndarray:
    height, width, _ = image.shape
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    dx = np.arange(width) + 0.5 - width / 2
    dy = np.arange(height)[:, None] + 0.5 - height / 2
    columns = np.floor(width / 2 + dx * cos - dy * sin).astype(np.intp)
    rows = np.floor(height / 2 + dx * sin + dy * cos).astype(np.intp)
    result = image.reshape(-1, 3).take(rows * width + columns, axis=0, mode="clip")
    result[(columns < 0) | (columns >= width) | (rows < 0) | (rows >= height)] = WHITE
    return result


def _brighten_image(image: np.ndarray, factor: float) -> np.ndarray:
    # The epsilon stops floating-point error from truncating a product such as 90 * 0.7 to 62.
    lookup_table = (
        (np.arange(WHITE + 1) * factor + 1e-9).clip(0, WHITE).astype(np.uint8)
    )
    return lookup_table.take(image)


def _augment_image(
    image: np.ndarray, angle: float | None, flipped: bool, factor: float | None
):
    if angle is not None:
        image = _rotate_image(image, angle)
    if flipped:
        image = np.fliplr(image)
    return image if factor is None else _brighten_image(image, factor)
