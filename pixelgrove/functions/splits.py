"""Sparse class histograms for tree nodes, and split selection by Gini impurity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True, eq=False)
class Histograms:
    """Row counts, stored as integers so that their sums do not depend on partitioning.

    ``pairs`` holds the keys of ``totals``, encoded as ``node * classes + class``. ``cells`` holds
    the keys of ``counts``, encoded as ``pair_index * stride + slot * bins + bin``. A slot is one of
    the node's candidate features, and ``stride`` is ``slots * bins``. Only observed pairs and cells
    are stored, in ascending order.
    """

    pairs: np.ndarray
    totals: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, parts: list["Histograms"], stride: int) -> "Histograms":
        """Merge partial histograms by summing their counts."""
        pairs = np.unique(np.concatenate([part.pairs for part in parts]))
        totals, cells = np.zeros(len(pairs), np.int64), []
        for part in parts:
            indices = np.searchsorted(pairs, part.pairs)
            totals[indices] += part.totals
            cells.append(
                part.cells
                + (indices - np.arange(len(indices)))[part.cells // stride] * stride
            )
        counts = np.concatenate([part.counts for part in parts])
        return cls(pairs, totals, *sum_by_key(np.concatenate(cells), counts))

    def between(self, start: int, stop: int, stride: int) -> "Histograms":
        """Return the histograms for the pair indices in ``[start, stop)``."""
        cell_slice = slice(
            *np.searchsorted(self.cells, [start * stride, stop * stride])
        )
        shifted_cells = self.cells[cell_slice] - start * stride
        pairs = self.pairs[start:stop]
        totals = self.totals[start:stop]
        return Histograms(pairs, totals, shifted_cells, self.counts[cell_slice])

    def pack(self) -> list[bytes]:
        """Serialize for the shuffle. Sorted keys are delta-encoded so that they compress well."""
        deltas = (np.diff(keys, prepend=0) for keys in (self.pairs, self.cells))
        return [_compress(values) for values in (*deltas, self.totals, self.counts)]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> "Histograms":
        """Deserialize the output of :meth:`pack`."""
        pair_deltas, cell_deltas, totals, counts = map(_decompress, packed)
        return cls(pair_deltas.cumsum(), totals, cell_deltas.cumsum(), counts)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the inverse indices. Keys must be non-negative."""
    if keys.max(initial=0) >= 16 * keys.size:
        return np.unique(keys, return_inverse=True)
    is_present = np.zeros(keys.max() + 1, bool)
    is_present[keys] = True
    distinct = np.flatnonzero(is_present)
    positions = np.empty(len(is_present), np.int64)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions.take(keys)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys, excluding -1, and their summed counts. Overwrites ``keys``."""
    if keys.max(initial=0) < 4 * keys.size:
        keys += 1
        sums = np.bincount(
            keys.ravel(), np.broadcast_to(counts.astype(float), keys.shape).ravel()
        )
        distinct = np.flatnonzero(sums[1:] > 0)
        return distinct, sums[1:].take(distinct).astype(np.int64)
    # Pack each count into its key's low bits to use a plain sort, which is far faster than argsort.
    count_bits = int(counts.max(initial=0)).bit_length()
    keys <<= count_bits
    keys |= counts
    keys = keys.ravel()
    keys.sort()
    keys = keys[np.searchsorted(keys, 0) :]
    if not len(keys):
        return keys, keys
    cumulative_counts = (keys & ((1 << count_bits) - 1)).cumsum()
    keys >>= count_bits
    run_ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
    return keys[run_ends], np.diff(cumulative_counts[run_ends], prepend=0)


def find_best_splits(
    histograms: Histograms,
    pair_nodes: np.ndarray,
    n_slots: int,
    n_bins: int,
    min_rows: float,
) -> tuple[np.ndarray, ...]:
    """Return each node's best slot, split bin and gain, and each pair's left-child row count.

    ``pair_nodes`` holds the zero-based node index of each pair. The split bin is the last bin of
    the left child, and the gain is the impurity decrease times the node's row count. If no split
    has a positive gain and at least ``min_rows`` rows on both sides, all rows go left.
    """
    n_nodes = pair_nodes[-1] + 1
    counts = histograms.counts.astype(float)
    run_ids = histograms.cells // n_bins
    pair_idx = histograms.cells // (n_slots * n_bins)
    cell_offsets = histograms.cells - pair_idx * (n_slots * n_bins)
    class_totals = histograms.totals[pair_idx]
    run_starts = np.flatnonzero(np.diff(run_ids, prepend=-1))
    prefix_counts = counts.cumsum() - counts
    prefix_counts -= np.repeat(
        prefix_counts[run_starts], np.diff(run_starts, append=len(run_ids))
    )
    split_idx = pair_nodes[pair_idx] * (n_slots * n_bins) + cell_offsets

    def cumsum_bins(increments: np.ndarray) -> np.ndarray:
        bin_sums = np.bincount(split_idx, increments, n_nodes * n_slots * n_bins)
        return bin_sums.reshape(-1, n_bins).cumsum(axis=1).reshape(n_nodes, -1)

    node_sizes = np.maximum(np.bincount(pair_nodes, histograms.totals), 1)[:, None]
    sum_sq = np.bincount(pair_nodes, histograms.totals.astype(float) ** 2)[:, None]
    n_left = cumsum_bins(counts)
    left_sum_sq = cumsum_bins(counts * (2 * prefix_counts + counts))
    n_right = node_sizes - n_left
    right_sum_sq = sum_sq + left_sum_sq - cumsum_bins(2 * counts * class_totals)
    purity = left_sum_sq / np.maximum(n_left, 1) + right_sum_sq / np.maximum(n_right, 1)
    purity *= np.minimum(n_left, n_right) >= min_rows
    best_split = purity.argmax(axis=1)
    gain = purity.max(axis=1) - (sum_sq / node_sizes)[:, 0]
    has_gain = gain > 1e-12 * node_sizes[:, 0]
    slot, split_bin = np.divmod(best_split, n_bins)

    split_offsets = best_split[pair_nodes][pair_idx]
    goes_left = (cell_offsets <= split_offsets) & (
        cell_offsets >= (slot * n_bins)[pair_nodes][pair_idx]
    )
    left_counts = np.bincount(
        pair_idx[goes_left], counts[goes_left], len(pair_nodes)
    ).astype(np.int64)
    left_counts = np.where(has_gain[pair_nodes], left_counts, histograms.totals)
    return (
        slot,
        np.where(has_gain, split_bin, n_bins - 1),
        np.where(has_gain, gain, 0.0),
        left_counts,
    )


def _compress(values: np.ndarray) -> bytes:
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    header = bytes([downcast.itemsize]) + downcast.nbytes.to_bytes(4, "little")
    return header + pa.compress(downcast.tobytes(), "zstd", asbytes=True)


def _decompress(packed: bytes) -> np.ndarray:
    buffer = pa.decompress(packed[5:], int.from_bytes(packed[1:5], "little"), "zstd")
    return np.frombuffer(buffer, f"u{packed[0]}").astype(np.int64)
