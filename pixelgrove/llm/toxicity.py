"""Linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted logistic regression of Wang and Manning, "Baselines and Bigrams" (2012).
Each feature is a binary indicator for a hashed n-gram, scaled by the log ratio of its frequency in
toxic and non-toxic documents. Spark counts the n-grams and scores the corpus; only a table of
bounded size is collected to the driver to fit the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.arrays import distinct, to_list_array, iter_text_chunks
from pixelgrove.llm.tables import saved
from pixelgrove.llm.training import sample_labelled_documents, sigmoid, with_predictions
from pixelgrove.llm.workers import configure_workers

NGRAM_SIZES = range(3, 7)
HASH_BITS = 23
# Maximum value of a uint16 document counter; tasks flush their counts before they overflow.
MAX_COUNT = 65_535
# 2**32 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing pseudocount added to every n-gram, split between the classes in proportion to their
# sizes. It shrinks the log ratios of rare n-grams towards zero.
PRIOR_DOCUMENTS = 4.0
L2_PENALTY = 1.0
DESCENT_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their log-count ratios, and the linear model's coefficients."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each text is toxic."""
        scaled_weights = self.ratios * self.weights
        weighted_sums = [
            np.bincount(rows, scaled_weights[features], num_texts)
            for num_texts, rows, features in _extract_binary_features(
                texts, self.ngrams
            )
        ]
        return np.concatenate(weighted_sums) + self.bias


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_training_rows`` labelled documents.

    The model keeps the ``max_features`` most discriminative n-grams. If either class is missing,
    it scores every text with the smoothed fraction of toxic examples, which stays below 0.5 if
    there are none. See :func:`sample_labelled_documents` for nulls and duplicate ids.
    """
    configure_workers(docs.sparkSession)
    sample = saved(
        sample_labelled_documents(docs, labels, label, max_training_rows),
        "toxicity-sample",
    )
    num_docs, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_toxic in (0, num_docs):
        prior_log_odds = np.log((num_toxic + 0.5) / (num_docs - num_toxic + 1))
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), np.empty(0), float(prior_log_odds)
        )
    ngrams, ratios = _log_count_ratios(sample, max_features)

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            to_list_array(
                features.astype(np.int32), np.bincount(rows, minlength=num_texts)
            )
            for num_texts, rows, features in _extract_binary_features(texts, ngrams)
        )

    table = sample.select(
        "doc_id", "label", extract_features("text").alias("features")
    ).toArrow()
    table = table.sort_by("doc_id")
    feature_lists = table["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    weights, bias = _fit_logistic(rows, features, ratios, table["label"].to_numpy())
    return ToxicityModel(ngrams, ratios, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``), without a shuffle.

    Null and empty texts have no n-grams and are scored by the bias alone. Identical texts get
    identical scores.
    """
    return with_predictions(docs, model.margins)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, leaving all columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("predicted") == 0).select("row.*")


def _hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of the lowercased texts' n-grams, for each n-gram size."""
    padded = [f" {text.lower()} ".replace("\n", " ") for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    hashes = code_points * HASH_MULTIPLIER
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
        ) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            in_same_text = rows[: len(hashes)] == rows[size - 1 :]
            yield rows[size - 1 :][in_same_text], hashes[in_same_text] >> (
                32 - HASH_BITS
            )


def _extract_binary_features(
    texts: pa.Array, ngrams: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the text count and distinct (row, feature) index pairs for each chunk of texts."""
    is_feature = np.zeros(1 << HASH_BITS, bool)
    is_feature[ngrams] = True
    for chunk in iter_text_chunks(texts):
        pairs = []
        for rows, hashes in _hashed_ngrams(chunk):
            matches = np.flatnonzero(is_feature.take(hashes))
            pairs.append(rows[matches].astype(np.int64) << 32 | hashes[matches])
        pairs = distinct(np.concatenate(pairs))
        yield len(chunk), pairs >> 32, np.searchsorted(ngrams, pairs & 0xFFFFFFFF)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial document frequencies for each n-gram, by class."""
    counts = np.zeros((2, 1 << HASH_BITS), np.uint16)
    num_docs = 0
    for batch in (
        b[start : start + MAX_COUNT]
        for b in batches
        for start in range(0, len(b), MAX_COUNT)
    ):
        if num_docs + len(batch) > MAX_COUNT:
            yield _counts_to_batch(counts)
            counts[:], num_docs = 0, 0
        num_docs += len(batch)
        for label, class_counts in enumerate(counts):
            for chunk in iter_text_chunks(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                pairs = [r.astype(np.int64) << 32 | h for r, h in _hashed_ngrams(chunk)]
                np.add.at(
                    class_counts,
                    distinct(np.concatenate(pairs)) & 0xFFFFFFFF,
                    np.uint16(1),
                )
    yield _counts_to_batch(counts)


def _counts_to_batch(counts: np.ndarray) -> pa.RecordBatch:
    ngrams = np.flatnonzero(counts.any(axis=0))
    clean_counts, toxic_counts = (
        class_counts[ngrams].astype(np.int32) for class_counts in counts
    )
    return pa.record_batch(
        {"ngram": ngrams, "clean": clean_counts, "toxic": toxic_counts}
    )


def _log_count_ratios(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by likelihood-ratio statistic, sorted by hash, and their ratios."""
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "ngram long, clean int, toxic int"
    )
    sum_exprs = [F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")]
    counts = saved(partial_counts.groupBy("ngram").agg(*sum_exprs), "toxicity-counts")
    clean_total, toxic_total = (
        (total or 0) + 1 for total in counts.agg(*sum_exprs).first()
    )
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    toxic_freq = F.col("toxic") / toxic_fraction + PRIOR_DOCUMENTS
    clean_freq = F.col("clean") / (1 - toxic_fraction) + PRIOR_DOCUMENTS
    overall_freq = F.col("toxic") + F.col("clean") + PRIOR_DOCUMENTS
    log_likelihood_ratio = F.col("toxic") * F.log(toxic_freq / overall_freq) + F.col(
        "clean"
    ) * F.log(clean_freq / overall_freq)
    top_ngrams = counts.orderBy(log_likelihood_ratio.desc(), "ngram").limit(
        max_features
    )
    table = (
        top_ngrams.select("ngram", F.log(toxic_freq / clean_freq).alias("ratio"))
        .toArrow()
        .sort_by("ngram")
    )
    return table["ngram"].to_numpy(), table["ratio"].to_numpy()


def _fit_logistic(
    rows: np.ndarray, features: np.ndarray, ratios: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression on a sparse matrix using Rprop.

    In resilient backpropagation, each coefficient has its own step size, which grows while its
    gradient keeps the same sign. A shared step size would not work, because the features differ in
    scale and frequency by orders of magnitude.
    """
    coefficients = np.zeros(len(ratios) + 1)
    step_sizes = np.full_like(coefficients, 0.01)
    previous_signs = np.zeros_like(coefficients)
    for _ in range(DESCENT_STEPS):
        weights = coefficients[:-1]
        bias = coefficients[-1]
        margins = np.bincount(rows, (ratios * weights)[features], len(labels)) + bias
        errors = sigmoid(margins) - labels
        gradients = (
            ratios * np.bincount(features, errors[rows], len(ratios))
            + L2_PENALTY * weights
        )
        signs = np.sign(np.append(gradients, errors.sum()))
        sign_agreement = signs * previous_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        previous_signs = np.where(sign_agreement < 0, 0.0, signs)
        coefficients -= step_sizes * previous_signs
    return coefficients[:-1], float(coefficients[-1])
