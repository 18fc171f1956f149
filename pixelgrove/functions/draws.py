"""Deterministic random numbers that are stable across reruns, task retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed for all sampling and models.
SEED = 42

# Thirteen hex digits are 52 bits, which a double represents exactly.
HEX_DIGITS = 13


def uniform_draw(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniform value in [0, 1). Different salts give independent values."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), key))
    return (
        F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("bigint")
        / 16.0**HEX_DIGITS
    )
