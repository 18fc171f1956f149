"""Tests for training and saving a model, then scoring uploads using only the saved artifacts."""

import pytest

from pixelgrove.functions.networks import OnnxNetwork
from pixelgrove.operators.learners import Forest
from pixelgrove.plans.deployment import score_uploads, train_model
from pixelgrove.sources.networks import load_network, save_network
from tests.support.builders import (
    FRUIT_COLORS,
    make_files_df,
    make_fruit_image,
    make_sample_files,
    make_uploads_df,
)
from tests.support.formats import write_png


def test_saved_model_returns_ranked_predictions_for_uploads(
    spark, tmp_path, results, extractor
):
    model_path = str(tmp_path / "model")
    labels = list(FRUIT_COLORS)
    valid_uploads = [
        (n, "new.png", 0, write_png(make_fruit_image(label, 99)))
        for n, label in enumerate(labels)
    ]
    uploads_df = make_uploads_df(
        spark, [*valid_uploads, valid_uploads[0], (7, "lost.png", 0, None)]
    )
    with pytest.raises(FileNotFoundError, match="no complete model"):
        score_uploads(uploads_df, model_path, str(results))
    train_model(
        make_files_df(spark, make_sample_files()),
        model_path,
        extractor.network,
        Forest(9, 3),
        components=3,
    )
    with pytest.raises(FileExistsError):
        train_model(
            make_files_df(spark, make_sample_files()), model_path, extractor.network
        )

    *predictions, unscored_row = sorted(
        score_uploads(uploads_df, model_path, str(results), guesses=5).collect()
    )
    assert unscored_row == (7, 0, "lost.png", None, None) and len(predictions) == 9
    for upload_id, label in enumerate(labels):
        upload_rows = [row for row in predictions if row.upload_id == upload_id]
        assert upload_rows == sorted(
            upload_rows, key=lambda row: (-row.probability, row.predicted_label)
        )
        assert [row.guess_rank for row in upload_rows] == [1, 2, 3] and upload_rows[
            0
        ].predicted_label == label
        assert sum(row.probability for row in upload_rows) == pytest.approx(1)


def test_onnx_network_round_trip_preserves_settings(spark, tmp_path):
    network = OnnxNetwork(
        b"made-up model bytes", feature_tensor="pooled", input_side=96
    )
    save_network(spark, network, str(tmp_path / "network"))
    assert vars(load_network(spark, str(tmp_path / "network"))) == vars(network)
