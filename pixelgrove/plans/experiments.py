"""Holdout experiments on a table of image files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.operators.augmentation import Augmentation, with_augmented_copies
from pixelgrove.operators.classifier import PREDICTION, evaluate_holdout
from pixelgrove.operators.extraction import (
    Extractor,
    HandcraftedExtractor,
    extract_features,
    labelled_images,
)
from pixelgrove.operators.learners import Learner, Logistic, run_in_parallel
from pixelgrove.operators.reduction import COMPONENTS
from pixelgrove.operators.sampling import is_training, train_test_split
from pixelgrove.runtime.storage import materialize

log = logging.getLogger(__name__)

Scores = dict[str, float | None]


def train_with_augmentation(
    files: DataFrame,
    extractor: Extractor,
    learner: Learner = Logistic(),
    components: int | None = COMPONENTS,
    augmentation: Augmentation = Augmentation(),
) -> tuple[DataFrame, Scores]:
    """Train on each training image plus an augmented copy; return predictions and test scores.

    The data is split before augmentation to prevent test set leakage. Predictions cover only the
    original images, and ``examples`` is the number of training examples each one contributed.
    """
    images = train_test_split(labelled_images(files))
    augmented_images = with_augmented_copies(images, is_training(), augmentation)
    features = materialize(extract_features(augmented_images, extractor))
    holdout = evaluate_holdout(features, [learner], components)
    example_count = F.when(is_training(), 2).otherwise(0).alias("examples")
    originals = holdout.predictions.filter(~F.col("augmented"))
    predictions = originals.select("path", "label", "split", example_count, PREDICTION)
    return predictions, holdout.scores[PREDICTION]


def compare_extractors(
    files: DataFrame,
    network_extractor: Extractor,
    learner: Learner = Logistic(),
    components: int = COMPONENTS,
) -> tuple[DataFrame, dict[str, Scores]]:
    """Compare classifiers on handcrafted and PCA-reduced network features, using the same split.

    Returns each image's ``handcrafted_label`` and ``network_label``, and both sets of test scores.
    """
    extractors = {"handcrafted": HandcraftedExtractor(), "network": network_extractor}
    pca_components = {"handcrafted": None, "network": components}
    feature_cols = {
        name: extractor(F.col("pixels")) for name, extractor in extractors.items()
    }
    all_features = materialize(
        train_test_split(labelled_images(files))
        .withColumns(feature_cols)
        .drop("pixels")
    )

    def evaluate(name: str) -> tuple[DataFrame, Scores]:
        features = all_features.select(
            "path", "label", "split", F.col(name).alias("features")
        )
        holdout = evaluate_holdout(features, [learner], pca_components[name])
        log.info("Test scores with %s features: %s", name, holdout.scores[PREDICTION])
        prediction_col = F.col(PREDICTION).alias(f"{name}_label")
        predictions = holdout.predictions.select(
            "path", "label", "split", prediction_col
        )
        return predictions, holdout.scores[PREDICTION]

    (left, right), scores = zip(
        *run_in_parallel(files.sparkSession, evaluate, list(extractors))
    )
    return left.join(right.drop("label", "split"), "path"), dict(
        zip(extractors, scores)
    )
