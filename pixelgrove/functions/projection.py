"""Matrix projection of a vector column."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pixelgrove.functions.batches import iter_chunks, map_batches, to_lists, to_matrix

# BLAS rounds differently in the partial tiles at the edge of a matrix. Padding every block to this
# many rows gives equal vectors bit-identical results, regardless of their position in a batch.
BLOCK_ROWS = 192


def project(vectors: Column | str, matrix: np.ndarray) -> Column:
    """Return each vector's dot products with the columns of ``matrix`` as an array of doubles."""

    def project_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = np.zeros((BLOCK_ROWS, len(matrix)))
        for chunk in iter_chunks(batches, BLOCK_ROWS):
            block[: len(chunk)] = to_matrix(chunk)
            yield to_lists((block @ matrix)[: len(chunk)])

    return map_batches(project_batches, "array<double>", vectors)
