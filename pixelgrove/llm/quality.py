"""Document quality classification with gradient-boosted trees on byte, word and line statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.arrays import to_list_array
from pixelgrove.llm.boosting import BoostingSettings, FlatTrees, fit_trees
from pixelgrove.llm.training import sample_labelled_documents, with_predictions
from pixelgrove.runtime.shipping import distribute_package

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "prose_mark": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "byte_entropy",
    "bytes",
    "words",
    "bytes_per_word",
    "distinct_word_share",
    "words_per_line",
    "distinct_line_share",
    "sentence_line_share",
)


@dataclass(frozen=True)
class QualityModel:
    """A gradient-boosted tree classifier over the features listed in :data:`STATISTICS`."""

    trees: FlatTrees

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text is high quality."""
        return self.trees.margins(document_statistics(texts))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 30_000,
    boosting: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Train a quality classifier on at most ``max_training_rows`` labelled documents.

    Features are computed from the full texts on the executors, so no text is collected to the
    driver. With single-class training data the model always predicts that class, and with no
    training data it scores every text 0.5. See :func:`sample_labelled_documents` for how nulls and
    duplicate ids are handled.
    """
    distribute_package(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            document_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    sample = sample_labelled_documents(docs, labels, label, max_training_rows)
    table = sample.select(
        "doc_id", "label", extract_features("text").alias("values")
    ).toArrow()
    table = table.sort_by("doc_id")
    features = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return QualityModel(fit_trees(features, table["label"].to_numpy(), boosting))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) columns without a shuffle.

    Null and empty texts are scored with all features set to zero. Identical texts get the same score.
    """
    return with_predictions(docs, model.margins)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` features per text. Texts must be non-null."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    counts = np.stack(
        [np.bincount(np.frombuffer(c, np.uint8), minlength=256) for c in contents]
    )
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(freqs * np.log2(np.where(counts > 0, freqs, 1))).sum(axis=1)
    class_freqs = [
        freqs[:, list(class_bytes)].sum(axis=1) for class_bytes in BYTE_CLASSES.values()
    ]
    return np.column_stack(
        [*class_freqs, entropy, [_layout_statistics(content) for content in contents]]
    )


def _layout_statistics(content: bytes) -> tuple[float, ...]:
    words = content.split()
    lines = [line for line in map(bytes.strip, content.splitlines()) if line]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    return (
        len(content),
        len(words),
        len(content) / word_count,
        len(set(words)) / word_count,
        len(words) / line_count,
        len(set(lines)) / line_count,
        sum(line[-1] in b'.!?"' for line in lines) / line_count,
    )
