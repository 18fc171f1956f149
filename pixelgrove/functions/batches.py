"""Convert images and vectors between Arrow batches and NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pixelgrove.runtime.shipping import distribute_package

# A decoded image: 8-bit RGB values in row-major order, starting at the top left.
PIXELS_SCHEMA = "struct<height:int,width:int,data:binary>"

# Spark limits the byte size of UDF input batches but not of output batches, and a result can be
# much larger than its input image, so results are returned in small chunks.
IMAGES_PER_CHUNK = 128

BatchFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def map_batches(
    func: BatchFunction, return_type: DataType | str, column: Column | str
) -> Column:
    """Apply ``func`` to a column as a UDF over each task's iterator of Arrow batches."""
    distribute_package(SparkSession.active())
    return F.arrow_udf(func, return_type)(column)


def map_images(
    func: Callable, return_type: str, pixels: Column | str, *args: Column
) -> Column:
    """Apply ``func(image, *args)`` to every image, returning null for null pixels.

    ``func`` receives a height x width x 3 uint8 array, and must also return one if ``return_type``
    is :data:`PIXELS_SCHEMA`.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_image(image, *values):
        if image is None:
            return None
        result = func(image, *values)
        return (
            (*result.shape[:2], result.tobytes())
            if return_type == PIXELS_SCHEMA
            else result
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches, IMAGES_PER_CHUNK):
            images, *arg_columns = chunk.flatten() if has_args else [chunk]
            rows = zip(
                to_images(images), *(column.to_pylist() for column in arg_columns)
            )
            yield pa.array([process_image(*row) for row in rows], arrow_type)

    has_args = bool(args)
    return map_batches(
        process_batches, spark_type, F.struct(pixels, *args) if args else pixels
    )


def iter_chunks(batches: Iterator[pa.Array], chunk_size: int) -> Iterator[pa.Array]:
    """Split each batch into slices of at most ``chunk_size`` rows."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.slice(start, chunk_size)


def to_images(pixels: pa.StructArray) -> list[np.ndarray | None]:
    """Convert a pixel column to height x width x 3 arrays, mapping nulls to None."""
    heights, widths, buffers = (field.to_pylist() for field in pixels.flatten())
    return [
        (
            None
            if data is None
            else np.frombuffer(data, np.uint8).reshape(height, width, 3)
        )
        for height, width, data in zip(heights, widths, buffers)
    ]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix, one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    widths = np.diff(vectors.offsets.to_numpy())
    if vectors.null_count or widths.min() != widths.max():
        raise ValueError("Vectors must not be null and must all have the same width")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), widths[0])


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
