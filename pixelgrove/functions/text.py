"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return F.regexp_replace(text, r"\s+", " ")
