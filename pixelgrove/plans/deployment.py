"""Model training and batch inference jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.functions.networks import Network
from pixelgrove.operators.classifier import PREDICTION, ImageClassifier, fit_pipeline
from pixelgrove.operators.extraction import (
    NetworkExtractor,
    extract_features,
    labelled_features,
)
from pixelgrove.operators.images import decode_images
from pixelgrove.operators.learners import MAIN_FOREST, Forest
from pixelgrove.operators.reduction import COMPONENTS
from pixelgrove.runtime.layout import top_n_per_group, repartition_small_scan
from pixelgrove.runtime.storage import (
    join_path,
    list_entry_names,
    validate_no_inputs_in_target,
)
from pixelgrove.sources.datasets import is_complete, overwrite_dataset
from pixelgrove.sources.networks import load_network, save_network

TOP_K_PREDICTIONS = 3
CLASSIFIER_FOLDER = "classifier"
NETWORK_FOLDER = "network"


def train_model(
    files: DataFrame,
    model_path: str,
    network: Network,
    forest: Forest = MAIN_FOREST,
    components: int = COMPONENTS,
) -> None:
    """Train a classifier on the readable, labelled files and save it to ``model_path``.

    The saved model includes the network, class names, scaler, PCA components and random forest.
    The folder must be missing or empty. The network is written last, so its presence marks the
    model as complete.
    """
    spark = files.sparkSession
    if list_entry_names(spark, model_path):
        raise FileExistsError(f"The model folder {model_path} is not empty")
    features = labelled_features(files, NetworkExtractor(network))
    fit_pipeline(features, [forest], components).save(
        join_path(model_path, CLASSIFIER_FOLDER)
    )
    save_network(spark, network, join_path(model_path, NETWORK_FOLDER))


def score_uploads(
    uploads: DataFrame,
    model_path: str,
    output_path: str,
    guesses: int = TOP_K_PREDICTIONS,
) -> DataFrame:
    """Score uploads with a saved model and overwrite ``output_path`` with the top predictions.

    Each upload gets up to ``guesses`` rows, ranked from 1. An unreadable upload gets a single row
    with rank 0 and a null class and probability. Uploads are deduplicated by ``upload_id`` after
    scoring to avoid shuffling image content.
    """
    spark = uploads.sparkSession
    validate_no_inputs_in_target(uploads, output_path)
    if not is_complete(spark, join_path(model_path, NETWORK_FOLDER)):
        raise FileNotFoundError(f"{model_path} holds no complete model")
    extractor = NetworkExtractor(
        load_network(spark, join_path(model_path, NETWORK_FOLDER)), on_error="null"
    )
    classifier = ImageClassifier.load(join_path(model_path, CLASSIFIER_FOLDER))

    files = repartition_small_scan(uploads.select("upload_id", "path", "content"))
    images = decode_images(files, keep_unreadable=True)
    features = extract_features(
        images.withColumn("is_valid", F.isnotnull("pixels")), extractor
    )
    scored = top_n_per_group(
        classifier.guess(features, guesses), ["upload_id"], ["path"], 1, "nth"
    )
    ranked = F.posexplode_outer(F.when(F.col("is_valid"), F.col("guesses"))).alias(
        "place", "guess"
    )
    predictions = scored.select("upload_id", "path", ranked).select(
        "upload_id",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("guess_rank"),
        "path",
        F.col("guess.label").alias(PREDICTION),
        "guess.probability",
    )
    return overwrite_dataset(predictions, output_path)
