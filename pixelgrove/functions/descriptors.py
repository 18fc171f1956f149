"""Colour and texture descriptors for a pixel column. Null input returns null."""

import numpy as np
from pyspark.sql import Column

from pixelgrove.functions.batches import map_images
from pixelgrove.functions.resampling import resample_image

CHANNELS = ("R", "G", "B")
LEVELS = np.arange(256)
HISTOGRAM_BINS = 16

# RGB weights for greyscale conversion.
GRAY_WEIGHTS = (0.2989, 0.5870, 0.1140)


def to_grayscale(pixels: Column | str) -> Column:
    """Return the unrounded greyscale intensity of each pixel."""
    return map_images(lambda image: _to_gray(image).ravel(), "array<double>", pixels)


def color_histogram(pixels: Column | str, bins: int = HISTOGRAM_BINS) -> Column:
    """Return concatenated R, G and B histograms, each with ``bins`` equal bins over 0..255."""
    if not 1 <= bins <= len(LEVELS):
        raise ValueError("bins must lie between 1 and 256")
    return map_images(
        lambda image: _bin_counts(_level_counts(image), bins).ravel(),
        "array<bigint>",
        pixels,
    )


def channel_stats(pixels: Column | str) -> Column:
    """Compute the mean, population standard deviation, minimum and maximum of each channel."""

    def compute_stats(image):
        return list(
            zip(
                CHANNELS,
                *(
                    column.tolist()
                    for column in _stats_from_counts(_level_counts(image))
                ),
            )
        )

    fields = (
        "channel:string,mean_value:double,std_value:double,min_value:int,max_value:int"
    )
    return map_images(compute_stats, f"array<struct<{fields}>>", pixels)


def channel_totals(pixels: Column | str) -> Column:
    """Compute per-channel integer totals that aggregate across images without rounding error."""

    def compute_totals(image):
        counts = _level_counts(image)
        sums = ((counts @ LEVELS**power).tolist() for power in range(3))
        return list(zip(CHANNELS, *sums, _bin_counts(counts, HISTOGRAM_BINS)))

    fields = "channel:string,samples:bigint,total:bigint,squares:bigint,histogram:array<bigint>"
    return map_images(compute_totals, f"array<struct<{fields}>>", pixels)


def gradient_stats(pixels: Column | str) -> Column:
    """Compute the mean absolute value and standard deviation of the x and y greyscale gradients.

    The statistics for an axis are null if the image has only one pixel along it.
    """
    fields = "dx_mean_abs:double,dx_std:double,dy_mean_abs:double,dy_std:double"
    return map_images(_texture_stats, f"struct<{fields}>", pixels)


def color_and_texture(pixels: Column | str, side: int) -> Column:
    """Resize to a square and extract 64 features: histograms, channel and gradient statistics."""
    if side < 2:
        raise ValueError("Texture needs a side of at least 2 pixels")

    def extract_features(image):
        resized = resample_image(image, side, side)
        counts = _level_counts(resized)
        feature_groups = [
            _bin_counts(counts, HISTOGRAM_BINS),
            np.column_stack(_stats_from_counts(counts)),
            _texture_stats(resized),
        ]
        return np.concatenate(feature_groups, axis=None, dtype=np.float32)

    return map_images(extract_features, "array<float>", pixels)


def _to_gray(image: np.ndarray) -> np.ndarray:
    red, green, blue = GRAY_WEIGHTS
    return red * image[..., 0] + green * image[..., 1] + blue * image[..., 2]


def _level_counts(image: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.bincount(channel, minlength=len(LEVELS))
            for channel in image.reshape(-1, 3).T
        ]
    )


def _bin_counts(counts: np.ndarray, bins: int) -> np.ndarray:
    bin_starts = np.ceil(np.arange(bins) * len(LEVELS) / bins).astype(int)
    return np.add.reduceat(counts, bin_starts, axis=1)


def _stats_from_counts(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    num_pixels = counts.sum(axis=1)
    mean = counts @ LEVELS / num_pixels
    std = np.sqrt((counts * (LEVELS - mean[:, None]) ** 2).sum(axis=1) / num_pixels)
    present = counts > 0
    return mean, std, present.argmax(axis=1), (present * LEVELS).max(axis=1)


def _texture_stats(image: np.ndarray) -> tuple[float | None, ...]:
    gray = _to_gray(image)
    stats = ()
    for gradient in (gray[:, 1:] - gray[:, :-1], gray[1:] - gray[:-1]):
        stats += (
            (np.abs(gradient).mean(), gradient.std()) if gradient.size else (None, None)
        )
    return stats
