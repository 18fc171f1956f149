"""Perceptual hashes as arrays of 64-bit words. Similar images have a small Hamming distance."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelgrove.functions.batches import map_images
from pixelgrove.functions.resampling import split_into_strips, resample_image

# The default hash has 16 x 16 bits, packed into four words.
HASH_SIZE = 16
WORD_BITS = 64
HASH_WORDS = HASH_SIZE**2 // WORD_BITS

# RGB weights for 8-bit greyscale conversion, in units of 1/65536.
LUMA_WEIGHTS = (19595, 38470, 7471)

# A DCT coefficient must exceed the median by this margin to set a bit. Otherwise rounding noise
# would determine the hash of a uniform image.
NOISE_MARGIN = 1e-6


def perceptual_hash(pixels: Column | str, hash_size: int = HASH_SIZE) -> Column:
    """Compute a pHash of ``hash_size**2`` bits, most significant first; null for null pixels.

    The image is converted to greyscale and resized to a square of side ``4 * hash_size``. Each bit
    indicates whether one of the lowest-frequency DCT coefficients exceeds their median.
    """
    if hash_size < 8 or hash_size % 8:
        raise ValueError(
            "hash_size must be a multiple of 8, so that the bits fill whole words"
        )
    side = 4 * hash_size
    dct_basis = np.cos(
        np.pi * np.outer(np.arange(hash_size), np.arange(side) + 0.5) / side
    )
    luma = np.array(LUMA_WEIGHTS, np.float32) / 65536

    def hash_image(image):
        gray_strips = [
            (strip.reshape(-1, 3) @ luma + 0.5).astype(np.uint8)
            for strip in split_into_strips(image)
        ]
        gray = np.concatenate(gray_strips).reshape(image.shape[:2])
        coeffs = dct_basis @ resample_image(gray, side, side, "lanczos") @ dct_basis.T
        return (
            np.packbits(coeffs - np.median(coeffs) > NOISE_MARGIN)
            .view(">i8")
            .astype(np.int64)
        )

    return map_images(hash_image, "array<bigint>", pixels)


def is_valid_hash(phash: Column | str, num_words: int = HASH_WORDS) -> Column:
    """Check that a hash has exactly ``num_words`` words, all non-null. Never returns null."""
    is_valid = (F.size(phash) == num_words) & F.forall(
        phash, lambda word: word.isNotNull()
    )
    return F.coalesce(is_valid, F.lit(False))


def hamming_distance(
    left: Column, right: Column, num_words: int = HASH_WORDS
) -> Column:
    """Count the bits that differ between two hashes."""
    return sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(num_words))
