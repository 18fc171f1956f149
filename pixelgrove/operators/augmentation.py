"""Reproducible random augmentation of training images."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.codec import encode_jpeg
from pixelgrove.functions.draws import SEED, uniform_draw
from pixelgrove.functions.pixels import augment_pixels
from pixelgrove.operators.images import decode_images


@dataclass(frozen=True)
class Augmentation:
    """Rotation, flip and brightness steps, in order, each applied independently with ``chance``."""

    chance: float = 0.5
    angles: tuple[float, float] = (-20.0, 20.0)
    factors: tuple[float, float] = (0.8, 1.2)
    seed: int = SEED

    def draws(self) -> dict[str, Column]:
        """Sample ``angle``, ``flipped`` and ``factor`` deterministically from the seed and path."""
        return {
            "angle": F.when(
                self._happens("rotate"), self._between("angle", *self.angles)
            ),
            "flipped": self._happens("flip"),
            "factor": F.when(
                self._happens("brighten"), self._between("factor", *self.factors)
            ),
        }

    def _happens(self, step: str) -> Column:
        return uniform_draw("path", step, self.seed) < self.chance

    def _between(self, param_name: str, low: float, high: float) -> Column:
        return low + (high - low) * uniform_draw("path", param_name, self.seed)


def augment_images(
    images: DataFrame, augmentation: Augmentation = Augmentation()
) -> DataFrame:
    """Augment ``pixels`` and add the ``angle``, ``flipped`` and ``factor`` that were applied.

    The angle or factor is null if its step was skipped. All four columns are null for null pixels.
    """
    is_readable = F.col("pixels").isNotNull()
    params = {
        name: F.when(is_readable, param) for name, param in augmentation.draws().items()
    }
    return images.withColumns(params).withColumn(
        "pixels", augment_pixels("pixels", *map(F.col, params))
    )


def with_augmented_copies(
    images: DataFrame, condition: Column, augmentation: Augmentation = Augmentation()
) -> DataFrame:
    """Return the original images plus an augmented copy of each one matching ``condition``.

    Copies are flagged ``augmented``. Both versions are produced in a single pass, so no file is
    read or decoded twice.
    """
    augmented_flags = F.when(condition, F.lit([False, True])).otherwise(F.lit([False]))
    params = (
        F.when(F.col("augmented"), param) for param in augmentation.draws().values()
    )
    exploded = images.withColumn("augmented", F.explode(augmented_flags))
    return exploded.withColumn("pixels", augment_pixels("pixels", *params))


def augment_to_jpeg(
    files: DataFrame, augmentation: Augmentation = Augmentation()
) -> DataFrame:
    """Replace ``content`` with the augmented image as JPEG. Unreadable files keep their bytes."""
    augmented = augment_images(decode_images(files, keep_unreadable=True), augmentation)
    content = F.coalesce(encode_jpeg("pixels"), "content")
    encoded = augmented.withColumns(
        {"content": content, "is_valid": F.col("pixels").isNotNull()}
    )
    return encoded.withColumn("length", F.length("content").cast("bigint")).drop(
        "pixels"
    )
