"""Ensemble voting over model predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def majority_vote(first: Column, second: Column, third: Column) -> Column:
    """Return the majority of three predictions, falling back to ``first`` if all differ."""
    return F.when(second == third, second).otherwise(first)
