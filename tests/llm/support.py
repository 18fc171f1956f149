"""Helpers that build small synthetic corpora for testing the text operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.sources.tables import from_records

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ("ka", "lo", "mi", "ner", "to", "sa", "vu", "ré", "din", "po", "wel", "gur")

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "salt",
        "score",
        "label",
        "shard",
        "order",
        "start",
        "length",
        "window",
        "key",
    ),
    *(
        "size",
        "root",
        "words",
        "hash",
        "width",
        "digest",
        "directory",
        "removed",
        "a.b",
    ),
)


def generate_text(words: int, seed: int, syllables: tuple[str, ...] = SYLLABLES) -> str:
    """Generate a string of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def corpus(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, adding columns with conflicting names."""
    df = from_records(spark, rows, schema).repartition(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list:
    """Sort rows by ``repr`` for a deterministic order regardless of value types."""
    return sorted(rows, key=repr)
