"""Classifier training and inference queries.

Queries that use a holdout set return their predictions and write the test metrics to the ``scores``
table under ``results``, which defaults to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.operators import classifier
from pixelgrove.operators.classifier import PREDICTION, evaluate_holdout, fit_pipeline
from pixelgrove.operators.extraction import NetworkExtractor
from pixelgrove.operators.learners import (
    MAIN_FOREST,
    UNREDUCED_FOREST,
    Learner,
    Logistic,
    Tree,
    ensemble,
)
from pixelgrove.operators.reduction import COMPONENTS
from pixelgrove.operators.sampling import is_training, train_test_split
from pixelgrove.plans.deployment import score_uploads, train_model
from pixelgrove.plans.experiments import compare_extractors, train_with_augmentation
from pixelgrove.queries.inputs import (
    load_backbone,
    image_features,
    image_files,
    side_output_path,
    read_usable_features,
)
from pixelgrove.runtime.storage import make_scratch_path
from pixelgrove.sources.reports import write_scores
from pixelgrove.sources.tables import read_table

BASE_COLUMNS = ("path", "label", "split")


def _train_and_predict(
    spark: SparkSession, folder: str, results: str | None, *learners: Learner, **options
) -> DataFrame:
    split_df = train_test_split(read_usable_features(spark, folder))
    holdout = evaluate_holdout(split_df, learners, **options)
    scores = {
        learner.name: holdout.scores[f"{learner.name}_label"] for learner in learners
    }
    ensemble_scores = {"vote": holdout.scores[PREDICTION]} if len(learners) > 1 else {}
    write_scores(
        spark, scores | ensemble_scores, side_output_path(spark, results, "scores")
    )
    return holdout.predictions


def train_random_forest(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Fit a random forest on 100 PCA components of the training set and predict all usable rows."""
    return _train_and_predict(spark, folder, results, MAIN_FOREST).select(
        *BASE_COLUMNS, PREDICTION
    )


def train_logistic(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Like :func:`train_random_forest`, but with multinomial logistic regression."""
    return _train_and_predict(spark, folder, results, Logistic()).select(
        *BASE_COLUMNS, PREDICTION
    )


def train_decision_tree(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Like :func:`train_random_forest`, but with a single decision tree."""
    return _train_and_predict(spark, folder, results, Tree()).select(
        *BASE_COLUMNS, PREDICTION
    )


def ensemble_classify(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Train a random forest, logistic regression and decision tree on the same split.

    Returns each model's predictions and the ensemble vote.
    """
    return _train_and_predict(spark, folder, results, *ensemble())


def train_on_rebalanced(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Like :func:`train_logistic`, but with minority classes oversampled in the training set."""
    predictions = _train_and_predict(spark, folder, results, Logistic(), rebalance=True)
    return predictions.select(*BASE_COLUMNS, F.col("copies").cast("int"), PREDICTION)


def top_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most important PCA components for the :func:`train_random_forest` model."""
    train_df = train_test_split(read_usable_features(spark, folder)).filter(
        is_training()
    )
    forest = (
        None
        if train_df.isEmpty()
        else fit_pipeline(train_df, [MAIN_FOREST], COMPONENTS).forest
    )
    return classifier.top_feature_importances(spark, forest)


def predict_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Classify unlabeled rows with a random forest trained on the labeled rows' scaled features."""
    unlabeled_df = (
        image_features(spark, folder).filter(F.col("label").isNull()).drop("label")
    )
    if unlabeled_df.isEmpty():
        return unlabeled_df.select("path", F.lit(None).cast("string").alias(PREDICTION))
    model = fit_pipeline(read_usable_features(spark, folder), [UNREDUCED_FOREST])
    return model.predict(unlabeled_df).select("path", PREDICTION)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a model, then predict the top 3 classes for each upload."""
    model_path = make_scratch_path(spark, "model")
    uploads_df = read_table(spark, folder, "image_uploads")
    train_model(image_files(spark, folder), model_path, load_backbone(spark, folder))
    return score_uploads(uploads_df, model_path, make_scratch_path(spark, "guesses"))


def train_on_augmented(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Train on the original and augmented training images, then classify every image."""
    extractor = NetworkExtractor(load_backbone(spark, folder))
    predictions, scores = train_with_augmentation(image_files(spark, folder), extractor)
    write_scores(
        spark, {Logistic.name: scores}, side_output_path(spark, results, "scores")
    )
    return predictions


def compare_feature_extractors(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Compare per-image predictions from hand-crafted and network features on the same split."""
    extractor = NetworkExtractor(load_backbone(spark, folder))
    predictions, scores = compare_extractors(image_files(spark, folder), extractor)
    write_scores(spark, scores, side_output_path(spark, results, "scores"))
    return predictions
