"""Persist fitted models for reuse across runs."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from pixelgrove.runtime.storage import join_path, list_entry_names, write_bytes
from pixelgrove.sources.datasets import SUCCESS_MARKER, is_complete

Fitted = TypeVar("Fitted")


def load_or_fit(
    spark: SparkSession,
    model_dir: str,
    load: Callable[[str], Fitted],
    fit: Callable[[], Fitted],
) -> Fitted:
    """Load the model saved in ``model_dir``, or fit and save one if none exists.

    Each attempt saves to its own subdirectory and writes the success marker last, so a partially
    written model is never loaded.
    """
    attempt_dirs = [
        join_path(model_dir, name) for name in list_entry_names(spark, model_dir)
    ]
    for attempt_dir in attempt_dirs:
        if is_complete(spark, attempt_dir):
            return load(attempt_dir)
    model = fit()
    attempt_dir = join_path(model_dir, f"attempt-{len(attempt_dirs) + 1}")
    model.save(attempt_dir)
    write_bytes(spark, join_path(attempt_dir, SUCCESS_MARKER), b"")
    return model
