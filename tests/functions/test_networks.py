"""Tests for batch inference: error policies, pooling, batching and ONNX models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from pixelgrove.functions import networks
from pixelgrove.functions.networks import embed, encode_protobuf_field
from pixelgrove.sources.networks import read_onnx_network
from tests.support import plain
from tests.support.builders import (
    make_edge_case_images,
    make_pixels_df,
    make_small_layers,
    make_small_network,
)
from tests.support.compare import collect_by_path

IMAGES = make_edge_case_images()


def vectors(spark, network, **options) -> dict:
    df = make_pixels_df(spark, IMAGES).coalesce(1)
    return collect_by_path(
        df.withColumn("vector", embed("pixels", network, **options)), "vector"
    )


def build_onnx_model(
    nodes: list[tuple[str, str, str]], input_shape: tuple[int | str, ...]
) -> bytes:
    """Serialize (operator, input, output) nodes as an ONNX model mapping ``image`` to ``out``."""

    def encode_string(field_number: int, value: str) -> bytes:
        return encode_protobuf_field(field_number, value.encode())

    dims = [
        encode_string(2, dim) if isinstance(dim, str) else bytes([8, dim])
        for dim in input_shape
    ]
    tensor_type = b"\x08\x01" + encode_protobuf_field(
        2, b"".join(encode_protobuf_field(1, dim) for dim in dims)
    )
    graph = b"".join(
        encode_protobuf_field(
            1, encode_string(1, src) + encode_string(2, dst) + encode_string(4, op)
        )
        for op, src, dst in nodes
    )
    graph += encode_protobuf_field(
        11,
        encode_string(1, "image")
        + encode_protobuf_field(2, encode_protobuf_field(1, tensor_type)),
    )
    graph += encode_protobuf_field(12, encode_string(1, "out"))
    return (
        b"\x08\x08"
        + encode_protobuf_field(7, graph)
        + encode_protobuf_field(8, b"\x10\x0d")
    )


@pytest.mark.parametrize(
    "policy, substitute",
    [
        ("null", None),
        ("zeros", np.zeros(10)),
        ("blank", plain.embedding(None, make_small_layers())),
    ],
)
def test_error_policy_applies_only_to_unreadable_images(spark, policy, substitute):
    embeddings = vectors(spark, make_small_network(spark), on_error=policy)
    assert embeddings.pop("missing") == pytest.approx(substitute, abs=1e-5)
    for path, vector in embeddings.items():
        assert vector == pytest.approx(
            plain.embedding(IMAGES[path], make_small_layers()), abs=1e-5
        )


def test_raise_policy_fails_on_unreadable_images(spark):
    df = make_pixels_df(spark, IMAGES)
    with pytest.raises(PythonException, match="cannot be read"):
        df.select(
            embed("pixels", make_small_network(spark), on_error="raise")
        ).collect()


def test_truncated_network_returns_flattened_feature_map(spark):
    embeddings = vectors(
        spark, make_small_network(spark).without_last_layer(), pooling="flatten"
    )
    expected = plain.feature_map(IMAGES["wide"], make_small_layers()[:1]).ravel()
    assert embeddings["wide"] == pytest.approx(expected, abs=1e-5)


def test_embeddings_are_identical_across_batch_sizes(spark):
    network = make_small_network(spark)
    assert vectors(spark, replace(network, batch_size=3)) == vectors(spark, network)


def test_onnx_model_extracts_features_from_intermediate_tensor(spark, tmp_path):
    nodes = [
        ("Relu", "image", "map"),
        ("GlobalAveragePool", "map", "pooled"),
        ("Neg", "pooled", "out"),
    ]
    (tmp_path / "model.onnx").write_bytes(build_onnx_model(nodes, ("any", 3, 16, 16)))
    feature_map = np.maximum(plain.resize(IMAGES["tall"], 16, 16) / 127.5 - 1, 0)
    channel_means = feature_map.mean(axis=(0, 1))

    def embed_tall_image(tensor_name, **options):
        network = read_onnx_network(
            spark, tmp_path / "model.onnx", feature_tensor=tensor_name, input_side=16
        )
        return vectors(spark, network, **options)["tall"]

    assert embed_tall_image(None) == pytest.approx(-channel_means, abs=1e-6)
    assert embed_tall_image("pooled") == pytest.approx(channel_means, abs=1e-6)
    assert embed_tall_image("map") == pytest.approx(channel_means, abs=1e-6)
    assert embed_tall_image("map", pooling="flatten") == pytest.approx(
        feature_map.ravel(), abs=1e-6
    )


@pytest.mark.parametrize("batch", ["any", 1])
def test_onnx_model_supports_channels_last_and_batch_size_one(spark, batch):
    model = build_onnx_model([("Neg", "image", "out")], (batch, 8, 8, 3))
    network = networks.OnnxNetwork(model, input_side=8)
    assert vectors(spark, network)["plain"] == pytest.approx(
        1 - np.array([255, 90, 5]) / 127.5
    )


def test_rejects_network_exceeding_broadcast_size_limit(spark, monkeypatch):
    network = make_small_network(spark)
    monkeypatch.setattr(networks, "MAX_NETWORK_BYTES", network.nbytes - 1)
    with pytest.raises(ValueError, match="too large"):
        embed("pixels", network)
