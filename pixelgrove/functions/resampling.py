"""Image resizing, implemented as matrix products that are exact in double precision."""

from functools import lru_cache

import numpy as np

# Weights are multiples of 2^-22, the precision at which 8-bit images are commonly resampled.
WEIGHT_SCALE = 1 << 22

# Target rows are computed in bands, since each band depends on only a few source rows.
BAND_ROWS = 32

# Large images are converted to floats in strips of about this many samples.
STRIP_SAMPLES = 1 << 20

LEVEL_RANGE = np.int16(0), np.int16(255)


def _triangle(x: np.ndarray) -> np.ndarray:
    return np.maximum(1 - x, 0)


def _cubic(x: np.ndarray) -> np.ndarray:
    inner = 1.5 * x**3 - 2.5 * x**2 + 1
    outer = -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2
    return np.select([x < 1, x < 2], [inner, outer])


def _lanczos(x: np.ndarray) -> np.ndarray:
    return np.where(x < 3, np.sinc(x) * np.sinc(x / 3), 0)


# Maps each method to its kernel (a function of the absolute offset) and its support radius.
KERNELS = {"bilinear": (_triangle, 1), "bicubic": (_cubic, 2), "lanczos": (_lanczos, 3)}
METHODS = ("nearest", *KERNELS)


def resample_image(
    image: np.ndarray, width: int, height: int, method: str = "bicubic"
) -> np.ndarray:
    """Resample an 8-bit image horizontally, then vertically. The channel axis is optional."""
    resized_strips = [
        _resample_first_axis(np.moveaxis(s, 0, -1), width, method)
        for s in split_into_strips(image)
    ]
    return _resample_first_axis(
        np.moveaxis(np.concatenate(resized_strips, -1), -1, 0), height, method
    )


def split_into_strips(image: np.ndarray) -> list[np.ndarray]:
    """Split the image into views of consecutive rows, each small enough to convert to floats."""
    strip_rows = max(STRIP_SAMPLES // image[0].size, 1)
    return [image[top : top + strip_rows] for top in range(0, len(image), strip_rows)]


def _resample_first_axis(image: np.ndarray, target: int, method: str) -> np.ndarray:
    source = len(image)
    if method == "nearest" or source == target:
        return image[(2 * np.arange(target) + 1) * source // (2 * target)]
    samples = image.astype(np.float64, order="C").reshape(source, -1)
    pixels = np.empty((target, samples.shape[1]), np.int16)
    for target_rows, source_rows, weights in _build_weight_bands(
        source, target, method
    ):
        interpolated = weights @ samples[source_rows]
        interpolated += 0.5
        pixels[target_rows] = interpolated
    pixels.clip(*LEVEL_RANGE, out=pixels)
    return pixels.astype(np.uint8).reshape(target, *image.shape[1:])


@lru_cache(maxsize=256)
def _build_weight_bands(
    source: int, target: int, method: str
) -> list[tuple[slice, slice, np.ndarray]]:
    kernel, support = KERNELS[method]
    scale = source / target
    filter_scale = max(scale, 1.0)
    bands = []
    for start in range(0, target, BAND_ROWS):
        centres = (np.arange(start, min(start + BAND_ROWS, target)) + 0.5) * scale
        low = max(int(centres[0] - support * filter_scale), 0)
        high = min(int(centres[-1] + support * filter_scale) + 1, source)
        weights = kernel(
            np.abs(np.arange(low, high) + 0.5 - centres[:, None]) / filter_scale
        )
        weights = np.rint(weights / weights.sum(axis=1, keepdims=True) * WEIGHT_SCALE)
        bands.append(
            (slice(start, start + BAND_ROWS), slice(low, high), weights / WEIGHT_SCALE)
        )
    return bands
