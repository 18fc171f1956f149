"""Load and save frozen networks defined by layer tables or ONNX files."""

from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.functions.networks import (
    MAX_NETWORK_BYTES,
    OnnxNetwork,
    PatchConvolution,
    TileNetwork,
)
from pixelgrove.runtime.storage import resolve_existing_path
from pixelgrove.sources.tables import SCHEMAS, from_records

MAX_LAYERS = 1_000

SAVED_LAYERS_SCHEMA = SCHEMAS["backbone_weights"] + ", input_side int"
SAVED_ONNX_SCHEMA = (
    "model binary, feature_tensor string, input_side int, batch_size int"
)


def network_from_table(layers_df: DataFrame) -> TileNetwork:
    """Build a network with one layer per row of ``layers_df``, ordered by ``layer_no``."""
    rows = layers_df.orderBy("layer_no").take(MAX_LAYERS + 1)
    if not 0 < len(rows) <= MAX_LAYERS:
        raise ValueError(f"A network needs between 1 and {MAX_LAYERS} layers")
    return TileNetwork(
        tuple(
            PatchConvolution(
                tile_side=row.kernel_size,
                weights=np.array(row.weights, np.float32).reshape(
                    row.kernel_size**2 * row.in_channels, row.out_channels
                ),
                bias=np.array(row.bias, np.float32),
            )
            for row in rows
        )
    )


def read_onnx_network(
    spark: SparkSession, location: str, **network_kwargs
) -> OnnxNetwork:
    """Read a model from a single ONNX file, passing ``network_kwargs`` to :class:`OnnxNetwork`."""
    files_df = spark.read.format("binaryFile").load(
        resolve_existing_path(spark, location)
    )
    rows = (
        files_df.filter(F.col("length") <= MAX_NETWORK_BYTES).select("content").take(2)
    )
    if len(rows) != 1:
        raise ValueError(
            f"{location} is not one model file of at most {MAX_NETWORK_BYTES} bytes"
        )
    return OnnxNetwork(bytes(rows[0].content), **network_kwargs)


def save_network(
    spark: SparkSession, network: TileNetwork | OnnxNetwork, location: str
) -> None:
    """Save a network and its settings as a new Parquet table."""
    if isinstance(network, OnnxNetwork):
        network_df = from_records(spark, [asdict(network)], SAVED_ONNX_SCHEMA)
    else:
        layer_records = (
            {
                "layer_no": layer_no,
                "kernel_size": layer.tile_side,
                "in_channels": len(layer.weights) // layer.tile_side**2,
                "out_channels": len(layer.bias),
                "weights": layer.weights.ravel(),
                "bias": layer.bias,
                "input_side": network.input_side,
            }
            for layer_no, layer in enumerate(network.layers)
        )
        network_df = from_records(spark, layer_records, SAVED_LAYERS_SCHEMA)
    network_df.coalesce(1).write.parquet(location)


def load_network(spark: SparkSession, location: str) -> TileNetwork | OnnxNetwork:
    """Load a network saved by :func:`save_network`."""
    network_df = spark.read.parquet(resolve_existing_path(spark, location))
    if "model" in network_df.columns:
        return OnnxNetwork(**network_df.limit(1).toArrow().to_pylist()[0])
    return replace(
        network_from_table(network_df),
        input_side=network_df.select("input_side").first()[0],
    )
