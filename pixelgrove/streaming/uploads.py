"""Streaming jobs that compute features, daily counts and class predictions for uploads.

An upload can be redelivered at any time or arrive months late, so no watermark is set: the counting
and append streams keep every upload ID in state. Large collections should use the RocksDB state
store, which :func:`pixelgrove.runtime.session.build_session` configures. Image bytes are always
reduced to a few values before the deduplication shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelgrove.functions.times import utc_date
from pixelgrove.operators.classifier import PREDICTION, ImageClassifier, fit_pipeline
from pixelgrove.operators.extraction import (
    Extractor,
    HandcraftedExtractor,
    extract_features,
    labelled_features,
)
from pixelgrove.operators.images import decode_images, validate_images, with_label
from pixelgrove.operators.learners import UNREDUCED_FOREST, Learner
from pixelgrove.plans.store import FeatureStore
from pixelgrove.runtime.storage import join_path
from pixelgrove.sources.commits import KeyedDataset
from pixelgrove.sources.models import load_or_fit
from pixelgrove.streaming.inbox import start, get_output_table_path

DAILY_COUNTS_SCHEMA = (
    "file_date date, label string, valid_uploads bigint, invalid_uploads bigint"
)
PREDICTIONS_SCHEMA = (
    f"upload_id bigint, path string, is_valid boolean, {PREDICTION} string"
)


def get_feature_store(
    spark: SparkSession, stream_dir: str, extractor: Extractor
) -> FeatureStore:
    """Return the feature store that :func:`featurize_uploads` maintains in ``stream_dir``."""
    return FeatureStore(spark, get_output_table_path(stream_dir), extractor)


def featurize_uploads(
    uploads_df: DataFrame,
    stream_dir: str,
    extractor: Extractor,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a feature store. Merges are idempotent, so no state is needed."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_feature_store(batch_df.sparkSession, stream_dir, extractor).merge(
            batch_df, ties_by_id=True
        )

    return start(uploads_df.writeStream.foreachBatch(merge_batch), stream_dir, interval)


def get_daily_counts_table(spark: SparkSession, stream_dir: str) -> KeyedDataset:
    """Return the table that :func:`count_uploads` maintains in ``stream_dir``."""
    return KeyedDataset(
        spark,
        get_output_table_path(stream_dir),
        DAILY_COUNTS_SCHEMA,
        key=["file_date", "label"],
    )


def count_uploads(
    uploads_df: DataFrame, stream_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Count valid and invalid uploads by class and UTC modification date.

    Each micro-batch upserts the new totals of the groups it changed, so replays are idempotent.
    """
    counts_df = (
        validate_images(with_label(uploads_df))
        .select(
            "upload_id",
            utc_date("modification_time").alias("file_date"),
            "label",
            "is_valid",
        )
        .transform(_deduplicate_uploads)
        .groupBy("file_date", "label")
        .agg(
            F.count_if("is_valid").alias("valid_uploads"),
            F.count_if(~F.col("is_valid")).alias("invalid_uploads"),
        )
    )

    def upsert_counts(updates_df: DataFrame, batch_id: int) -> None:
        get_daily_counts_table(updates_df.sparkSession, stream_dir).upsert(updates_df)

    return start(
        counts_df.writeStream.outputMode("update").foreachBatch(upsert_counts),
        stream_dir,
        interval,
    )


def read_upload_predictions(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Read the predictions that :func:`classify_uploads` writes to ``stream_dir``."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(
        get_output_table_path(stream_dir)
    )


def classify_uploads(
    uploads_df: DataFrame,
    stream_dir: str,
    training_files_df: DataFrame,
    extractor: Extractor = HandcraftedExtractor(),
    learners: Sequence[Learner] = (UNREDUCED_FOREST,),
    interval: str | None = None,
) -> StreamingQuery:
    """Append one prediction per upload, with a null prediction for unreadable images.

    The model is fitted on ``training_files_df`` on the first run and saved in ``stream_dir``.
    Restarts reload it, so an image's predicted class never depends on when it arrived.
    """

    def fit_classifier() -> ImageClassifier:
        return fit_pipeline(labelled_features(training_files_df, extractor), learners)

    classifier = load_or_fit(
        uploads_df.sparkSession,
        join_path(stream_dir, "model"),
        ImageClassifier.load,
        fit_classifier,
    )
    images_df = decode_images(uploads_df, keep_unreadable=True)
    features_df = extract_features(
        images_df.withColumn("is_valid", F.col("pixels").isNotNull()), extractor
    )
    prediction = F.when(F.col("is_valid"), F.col(PREDICTION)).alias(PREDICTION)
    predictions_df = (
        classifier.predict(features_df)
        .select("upload_id", "path", "is_valid", prediction)
        .transform(_deduplicate_uploads)
    )
    writer = predictions_df.writeStream.format("parquet").option(
        "path", get_output_table_path(stream_dir)
    )
    return start(writer, stream_dir, interval)


def _deduplicate_uploads(deliveries: DataFrame) -> DataFrame:
    # Streaming dropDuplicates shuffles every row, so a frequently redelivered upload would become
    # a hot key and overload one task. Deduplicate within each Arrow batch first to limit the skew.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["upload_id"], return_index=True)[1])

    return deliveries.mapInArrow(deduplicate_batches, deliveries.schema).dropDuplicates(
        ["upload_id"]
    )
