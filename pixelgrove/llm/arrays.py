"""NumPy views of Arrow columns, and index arithmetic on runs and ranges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of about this many bytes, so temporaries stay in the CPU cache.
GROUP_BYTES = 1 << 17


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole, non-null texts. An oversized text gets its own chunk."""
    for chunk_slice in bounded_slices(
        np.diff(flatten_texts(texts)[1]) + 1, GROUP_BYTES
    ):
        yield texts[chunk_slice]


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``, or holding one oversized item."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        candidate_stop = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, "right"
        )
        stop = max(start + 1, int(candidate_stop))
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where any of the equal-length columns starts a new run."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of true values."""
    padded = np.concatenate([[False], mask, [False]])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2] - edges[::2]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Several times faster than ``numpy.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``max_length``; return starts, lengths and range indices."""
    chunk_counts = -(-lengths // max_length)
    range_idx = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
    return (
        starts[range_idx] + offsets,
        np.minimum(lengths[range_idx] - offsets, max_length),
        range_idx,
    )
