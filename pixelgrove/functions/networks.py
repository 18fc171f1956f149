"""Batch inference with a frozen image network."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession

from pixelgrove.functions.batches import (
    IMAGES_PER_CHUNK,
    iter_chunks,
    map_batches,
    to_images,
)
from pixelgrove.functions.pixels import to_unit_range
from pixelgrove.functions.resampling import resample_image

# The side, in pixels, of the square that common image networks take.
INPUT_SIDE = 224

# Every Python worker holds its own copy of the weights.
MAX_NETWORK_BYTES = 1 << 30

# What null pixels give: null, a zero vector, the features of an all-zero input, or an error.
ERROR_POLICIES = ("null", "zeros", "blank", "raise")
POOLINGS = ("average", "flatten")

# The ONNX field numbers of a model's graph, a graph's output and an output's name.
ONNX_GRAPH, ONNX_OUTPUT, ONNX_NAME = 7, 12, 1
# Those of a graph's node, and of a node's input and operator; and the operators of a dense layer.
ONNX_NODE, ONNX_INPUT, ONNX_OPERATOR = 1, 1, 4
DENSE_OPERATORS = (b"Gemm", b"MatMul")

ForwardFunction = Callable[[np.ndarray], np.ndarray]


class Network(Protocol):
    """Weights that can be pickled, and a way to turn them into a function inside a task."""

    input_side: int
    batch_size: int

    @property
    def nbytes(self) -> int:
        """The size of the weights."""

    def load(self) -> ForwardFunction:
        """A function from N x side x side x 3 floats to N vectors or N channel-last maps."""


@dataclass(frozen=True, eq=False)
class PatchConvolution:
    """A convolution over square tiles that do not overlap, clipped to 0..6.

    ``weights`` has a row per tile row, tile column and input channel, and a column per output.
    """

    tile_side: int
    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, maps: np.ndarray) -> np.ndarray:
        count = len(maps)
        side = maps.shape[1] // self.tile_side
        tiles = maps.reshape(count, side, self.tile_side, side, -1).swapaxes(2, 3)
        # One product per image keeps its result independent of the rest of the batch.
        outputs = tiles.reshape(count, side * side, -1) @ self.weights
        outputs += self.bias
        return outputs.clip(0.0, 6.0, out=outputs).reshape(count, side, side, -1)


@dataclass(frozen=True, eq=False)
class TileNetwork:
    """A stack of :class:`TileLayer`, run by NumPy."""

    layers: tuple[PatchConvolution, ...]
    input_side: int = INPUT_SIDE
    batch_size: int = 1

    @property
    def nbytes(self) -> int:
        return sum(layer.weights.nbytes + layer.bias.nbytes for layer in self.layers)

    @property
    def channels(self) -> int:
        """The number of channels in the last map."""
        return len(self.layers[-1].bias)

    def without_last_layer(self) -> "TileNetwork":
        """The network cut before its last layer."""
        return replace(self, layers=self.layers[:-1])

    def load(self) -> ForwardFunction:
        def forward(maps: np.ndarray) -> np.ndarray:
            for layer in self.layers:
                maps = layer(maps)
            return maps

        return forward


@dataclass(frozen=True, eq=False, repr=False)
class OnnxNetwork:
    """A pretrained model in ONNX format, with channels first or last. Needs ``onnxruntime``.

    ``feature_tensor`` names the inner tensor at which to cut the model, usually the input of its
    classification layer. Without it the model's own first output is taken.
    """

    model: bytes
    feature_tensor: str | None = None
    input_side: int = INPUT_SIDE
    batch_size: int = 32

    @property
    def nbytes(self) -> int:
        return len(self.model)

    def load(self) -> ForwardFunction:
        import onnxruntime

        task = TaskContext.get()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task.cpus() if task else 1
        session = onnxruntime.InferenceSession(self._with_feature_output(), options)
        source = session.get_inputs()[0]
        target = self.feature_tensor or session.get_outputs()[0].name

        def forward(inputs: np.ndarray) -> np.ndarray:
            if source.shape[-1] == 3:
                return session.run([target], {source.name: inputs})[0]
            outputs = session.run([target], {source.name: np.moveaxis(inputs, -1, 1)})[
                0
            ]
            return np.moveaxis(outputs, 1, -1)

        def one_by_one(inputs: np.ndarray) -> np.ndarray:
            return np.concatenate([forward(image[None]) for image in inputs])

        # Many models are exported with a fixed batch size of one.
        return one_by_one if source.shape[0] == 1 else forward

    def _with_feature_output(self) -> bytes:
        if self.feature_tensor is None:
            return self.model
        # Concatenated protobuf messages merge, so this adds an output to the model's graph.
        name = encode_protobuf_field(ONNX_NAME, self.feature_tensor.encode())
        return self.model + encode_protobuf_field(
            ONNX_GRAPH, encode_protobuf_field(ONNX_OUTPUT, name)
        )


def find_feature_tensor(model: bytes) -> str:
    """The tensor that feeds the last dense layer of an ONNX classifier, and holds its features."""
    nodes = [
        node
        for graph in _iter_field_payloads(model, ONNX_GRAPH)
        for node in _iter_field_payloads(graph, ONNX_NODE)
    ]
    for node in reversed(nodes):
        if next(_iter_field_payloads(node, ONNX_OPERATOR)) in DENSE_OPERATORS:
            return next(_iter_field_payloads(node, ONNX_INPUT)).decode()
    raise ValueError("The model has no dense layer at which to cut it")


def _iter_field_payloads(message: bytes, number: int) -> Iterator[bytes]:
    """The payloads of one length-delimited field of a protobuf message."""
    stream = io.BytesIO(message)

    def varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (varint() << 7)

    while stream.tell() < len(message):
        field, wire_type = divmod(varint(), 8)
        if wire_type == 0:
            varint()
        elif (
            payload := stream.read({1: 8, 5: 4}.get(wire_type) or varint())
        ) and field == number:
            yield payload


def encode_protobuf_field(number: int, payload: bytes) -> bytes:
    """``payload`` as a length-delimited protobuf field with a number below 16."""
    header = bytearray([number << 3 | 2])
    length = len(payload)
    while length > 0x7F:
        header.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes(header) + bytes([length]) + payload


def embed(
    pixels: Column | str,
    network: Network,
    *,
    pooling: str = "average",
    on_error: str = "null",
) -> Column:
    """One vector of floats per image: stretched, normalised, run through ``network`` and pooled.

    All steps happen in one pass, so the large input tensors never leave the Python worker. The
    weights are broadcast once and loaded once per task.
    """
    if pooling not in POOLINGS:
        raise ValueError(f"Unknown pooling {pooling!r}; choose one of {POOLINGS}")
    if on_error not in ERROR_POLICIES:
        raise ValueError(
            f"Unknown error policy {on_error!r}; choose one of {ERROR_POLICIES}"
        )
    if network.nbytes > MAX_NETWORK_BYTES:
        raise ValueError(
            f"A network of {network.nbytes} bytes is too large to broadcast"
        )
    weights = SparkSession.active().sparkContext.broadcast(network)
    side = network.input_side
    batch_size = network.batch_size

    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forward = weights.value.load()
        inputs = np.empty((batch_size, side, side, 3), np.float32)

        @cache
        def substitute() -> np.ndarray | None:
            if on_error == "raise":
                raise ValueError("An image cannot be read, and on_error is 'raise'")
            blank = _apply_pooling(forward(np.zeros_like(inputs[:1])), pooling)[0]
            return {"null": None, "zeros": np.zeros_like(blank), "blank": blank}[
                on_error
            ]

        def vectors_of(images: list[np.ndarray]) -> Iterator[np.ndarray]:
            for start in range(0, len(images), batch_size):
                batch = inputs[: len(images) - start]
                for square, image in zip(batch, images[start:]):
                    square[...] = resample_image(image, side, side)
                yield from _apply_pooling(forward(to_unit_range(batch)), pooling)

        for chunk in iter_chunks(batches, max(batch_size, IMAGES_PER_CHUNK)):
            images = to_images(chunk)
            vectors = vectors_of([image for image in images if image is not None])
            rows = [
                substitute() if image is None else next(vectors) for image in images
            ]
            yield pa.array(rows, pa.list_(pa.float32()))

    return map_batches(infer, "array<float>", pixels)


def _apply_pooling(outputs: np.ndarray, pooling: str) -> np.ndarray:
    if pooling == "flatten":
        return outputs.reshape(len(outputs), -1)
    return outputs.reshape(len(outputs), -1, outputs.shape[-1]).mean(axis=1)
