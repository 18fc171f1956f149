"""Route identical text windows to the same bucket, and prune windows that cannot be duplicates.

A window's anchor is its minimizer: the minimum hash of its substrings of a given length. Identical
windows have the same anchor, and adjacent windows usually do too. Each pass counts every anchor
across all shards:

- an anchor that occurs once guarantees that its windows are unique;
- a shared anchor is bucketed by the page of text where it first occurs, so the windows of a
  duplicated passage stay together and are shuffled as one string;
- a hot anchor is recounted with the full window as the anchor, which splits it by content.

An anchor that is still hot is a single very frequent string, so each shard sends only one
representative. Colliding anchors share a bucket, which adds work but never affects the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pixelgrove.llm.arrays import (
    bounded_slices,
    split_ranges,
    expand_ranges,
    flatten_texts,
    run_start_mask,
)

ANCHOR_COUNTS_SCHEMA = (
    "tally long, shard long, marks binary, pages binary, counts binary"
)
BUCKET_ASSIGNMENTS_SCHEMA = "shard long, tally long, marks binary, buckets binary"

HOT_ANCHOR_THRESHOLD = 64
PAGE_BYTES = 512
WORD_BYTES = 8
_WINDOWS_PER_CHUNK = 1 << 15
_PREFILTER_MASK = (1 << 20) - 1
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def anchor_sizes(window: int) -> list[int]:
    """Return the anchor length in bytes for each counting pass, in order."""
    return sorted({max(window // 2, WORD_BYTES), window})


class Shard:
    """Documents concatenated in id order, with the routing state of their windows.

    Windows are identified by their start offset and stored as ranges. ``routed`` holds those with a
    shared anchor, and ``open`` those with a hot or uncounted anchor; both are arrays of starts,
    lengths and buckets. After a counting pass, the open ranges are sorted by their anchor ``keys``.
    """

    def __init__(
        self, ids: np.ndarray, texts: pa.Array, window: int, tallies: int
    ) -> None:
        self.ids = ids
        self.window = window
        self.tallies = tallies
        self.data, self.bounds = flatten_texts(texts)
        window_counts = np.maximum(np.diff(self.bounds) - window + 1, 0)
        self.open = np.stack(
            [self.bounds[:-1], window_counts, np.zeros_like(window_counts)]
        )
        self.routed = np.empty((3, 0), np.int64)
        self.keys = np.zeros_like(window_counts)

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return self.ids[np.searchsorted(self.bounds, positions, "right") - 1]

    def progress(self) -> bytes:
        """Serialise the routed and open ranges so :meth:`resume` can continue without rehashing."""
        ranges = np.hstack([self.routed, self.open])
        ranges[2, self.routed.shape[1] :] = -1
        return _merge_adjacent_ranges(ranges.compress(ranges[1] > 0, axis=1)).tobytes()

    def resume(self, progress: bytes) -> None:
        """Restore the :meth:`progress` saved by an earlier task on the same documents."""
        ranges = np.frombuffer(progress, np.int64).reshape(3, -1)
        self.routed, self.open = ranges[:, ranges[2] >= 0], ranges[:, ranges[2] < 0]

    def census(self, anchor_bytes: int) -> dict[str, pa.Array]:
        """Return the first page and count of each distinct anchor in the open windows.

        Results are packed into one row per anchor partition (``tally``).
        """
        starts, lengths, keys = _sort_by_key(self._anchored(anchor_bytes))
        run_starts = np.flatnonzero(run_start_mask(keys))
        # A single anchor can cover a long periodic run, in which it occurs many times.
        occurrences = -(-lengths // (self.window - anchor_bytes + 1))
        return _pack_by_group(
            "tally",
            keys[run_starts] >> 32,
            marks=keys[run_starts].astype(np.uint32),
            pages=(np.minimum.reduceat(starts, run_starts) // PAGE_BYTES).astype(
                np.uint16
            ),
            counts=np.minimum(
                np.add.reduceat(occurrences, run_starts), HOT_ANCHOR_THRESHOLD + 1
            ).astype(np.uint8),
        )

    def apply(self, anchor_bytes: int, assignments: pa.Table) -> None:
        """Route open windows that have a shared anchor, leaving those with a hot anchor open."""
        assignments = assignments.sort_by("tally")
        hashes, sizes = _unpack_column(assignments["marks"], np.uint32)
        shared_keys = np.repeat(assignments["tally"].to_numpy(), sizes) << 32 | hashes
        # Most anchors are unique, so prefilter to avoid sorting them.
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        ranges = self._anchored(anchor_bytes)
        prefilter[shared_keys & _PREFILTER_MASK] = True
        starts, lengths, keys = _sort_by_key(
            ranges.compress(prefilter[ranges[2] & _PREFILTER_MASK], axis=1)
        )
        lower, upper = (
            np.searchsorted(keys, shared_keys, side) for side in ("left", "right")
        )
        matches = expand_ranges(lower, upper - lower)
        buckets = np.repeat(
            _unpack_column(assignments["buckets"], np.int32)[0], upper - lower
        )
        ranges = np.stack([starts[matches], lengths[matches], buckets])
        self.routed = np.hstack([self.routed, ranges.compress(buckets >= 0, axis=1)])
        self.open, self.keys = (
            ranges.compress(buckets < 0, axis=1),
            keys[matches[buckets < 0]],
        )

    def stand_ins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows still open after the last pass, and the representative of each.

        The representative is the first identical window in this shard, or the window itself on a
        hash collision.
        """
        (starts, lengths, _), is_run_start = self.open, run_start_mask(self.keys)
        representatives = np.minimum.reduceat(starts, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        windows = expand_ranges(starts, lengths)
        representatives = np.repeat(representatives, lengths)
        words = _uint64_view(self.data)
        last_offset = self.window - WORD_BYTES
        for offset in {*range(0, last_offset, WORD_BYTES), last_offset}:
            is_collision = words[offset:][windows] != words[offset:][representatives]
            representatives[is_collision] = windows[is_collision]
        return windows, representatives

    def passages(self) -> np.ndarray:
        """Return the ranges to shuffle: routed windows plus the representatives of open windows."""
        windows, representatives = self.stand_ins()
        selected = windows[windows == representatives]
        starts, _, buckets = _merge_adjacent_ranges(self.open)
        unit_ranges = [
            selected,
            np.ones_like(selected),
            ~buckets[np.searchsorted(starts, selected, "right") - 1],
        ]
        return _merge_adjacent_ranges(np.hstack([self.routed, np.stack(unit_ranges)]))

    def _anchored(self, anchor_bytes: int) -> np.ndarray:
        """Return ranges of open windows that share an anchor, each with its anchor key.

        A key packs the anchor partition (``tally``) and a 32-bit hash.
        """
        starts, lengths, _ = split_ranges(
            *_merge_adjacent_ranges(self.open * [[1], [1], [0]])[:2], _WINDOWS_PER_CHUNK
        )
        chunk_ranges = [
            self._anchor_ranges(starts[chunk], lengths[chunk], anchor_bytes)
            for chunk in bounded_slices(lengths + self.window, _WINDOWS_PER_CHUNK)
        ]
        return np.hstack([np.empty((3, 0), np.int64), *chunk_ranges])

    def _anchor_ranges(
        self, starts: np.ndarray, lengths: np.ndarray, anchor_bytes: int
    ) -> np.ndarray:
        span_sizes = lengths + self.window - 1
        text = np.concatenate(
            [self.data[start : start + size] for start, size in zip(starts, span_sizes)]
        )
        hashes = _sliding_reduce(
            _uint64_view(text).copy(),
            WORD_BYTES,
            anchor_bytes,
            lambda a, b: a * _HASH_MULTIPLIER ^ b,
        )
        anchors = _sliding_reduce(hashes, 1, self.window - anchor_bytes + 1, np.minimum)
        offsets = np.cumsum(span_sizes) - span_sizes
        run_starts = run_start_mask(anchors)
        run_starts[offsets] = run_starts[(offsets + lengths)[:-1]] = True
        run_starts = np.flatnonzero(run_starts)
        range_indices = np.searchsorted(offsets, run_starts, "right") - 1
        local_offsets = run_starts - offsets[range_indices]
        mixed_hashes = _mix_hash(_mix_hash(anchors[run_starts]))
        keys = (
            (mixed_hashes >> 32) % self.tallies << 32 | mixed_hashes & 0xFFFFFFFF
        ).view(np.int64)
        ranges = np.stack(
            [
                starts[range_indices] + local_offsets,
                np.diff(run_starts, append=len(anchors)),
                keys,
            ]
        )
        return ranges.compress(local_offsets < lengths[range_indices], axis=1)


def assign_anchor_buckets(anchor_counts: pa.Table) -> pa.Table:
    """Assign a bucket to each shard's repeated anchors, encoding hot anchors as ``~bucket``."""
    anchor_counts = anchor_counts.sort_by("shard")
    hashes, sizes = _unpack_column(anchor_counts["marks"], np.uint32)
    shards = np.repeat(anchor_counts["shard"].to_numpy(), sizes)
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys >> 32))
    counts = np.add.reduceat(
        _unpack_column(anchor_counts["counts"], np.uint8)[0][order],
        run_starts,
        dtype=np.int64,
    )
    first_pages = (shards << 16 | _unpack_column(anchor_counts["pages"], np.uint16)[0])[
        order[run_starts]
    ]
    buckets = (_mix_hash(first_pages.view(np.uint64)) >> 33).astype(np.int32)

    anchor_indices = np.empty(len(hashes), np.intp)
    anchor_indices[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(hashes))
    )
    is_shared = counts[anchor_indices] > 1
    assignments = np.where(counts > HOT_ANCHOR_THRESHOLD, ~buckets, buckets)[
        anchor_indices[is_shared]
    ]
    columns = _pack_by_group(
        "shard", shards[is_shared], marks=hashes[is_shared], buckets=assignments
    )
    return pa.table(
        columns | {"tally": anchor_counts["tally"][: len(columns["shard"])]}
    )


def _sort_by_key(ranges: np.ndarray) -> np.ndarray:
    return ranges.take(np.argsort(ranges[2]), axis=1)


def _merge_adjacent_ranges(ranges: np.ndarray) -> np.ndarray:
    """Sort ranges by start offset and merge adjacent ranges that have the same bucket."""
    starts, lengths, buckets = ranges.take(np.argsort(ranges[0]), axis=1)
    run_starts = np.flatnonzero(
        run_start_mask(buckets, starts - (np.cumsum(lengths) - lengths))
    )
    return np.stack(
        [starts[run_starts], np.add.reduceat(lengths, run_starts), buckets[run_starts]]
    )


def _uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at every offset as a uint64."""
    return np.ndarray(max(len(text) - WORD_BYTES + 1, 0), "<u8", text, strides=(1,))


def _sliding_reduce(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend a sliding-window reduction from ``current_width`` to ``width`` by doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _pack_by_group(
    key_column: str, group_keys: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build one row per run of equal ``group_keys``, packing each column's values as raw bytes."""
    bounds = np.append(np.flatnonzero(run_start_mask(group_keys)), len(group_keys))

    def to_buffers(values: np.ndarray) -> Iterator[pa.Buffer]:
        return map(pa.py_buffer, [(bounds * values.itemsize).astype(np.int32), values])

    return {key_column: pa.array(group_keys[bounds[:-1]])} | {
        column: pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, *to_buffers(values)]
        )
        for column, values in columns.items()
    }


def _unpack_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat ``dtype`` array and the number of values in each row."""
    data, bounds = flatten_texts(column)
    return data.view(dtype), np.diff(bounds) // np.dtype(dtype).itemsize
