"""Shared helpers for the document classifiers: sampling labelled data and making predictions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.tables import null_to_empty
from pixelgrove.llm.workers import configure_workers
from pixelgrove.runtime.layout import top_n_per_group, target_partition_count


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, full ``text`` and 0/1 ``label`` of at most ``max_rows`` documents.

    Sampling uses a hash of the id, so it does not depend on partitioning. Rows with a null id or
    label are dropped. An id with multiple labels is positive if any label is; an id with multiple
    texts keeps the first in sort order. Only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col(label_col).cast("int") != 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", null_to_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    partitioned = sampled_docs.repartition(
        target_partition_count(docs.sparkSession), "doc_id"
    )
    return top_n_per_group(partitioned, ["doc_id"], ["text"], 1, "copy").drop("copy")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def with_predictions(
    docs: DataFrame, margin_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add a model's ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``)."""
    configure_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(margin_fn(texts)))

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    scored = docs.withColumn("score", score.asNondeterministic()(null_to_empty()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
