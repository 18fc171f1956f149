"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

A BWT lists the symbol preceding each suffix of its strings, in sorted suffix order. Every string
has its own end marker, which sorts before all bytes, so the first rows of a BWT correspond to the
end markers in input order. Multiple BWTs are concatenated and processed as one batch.

The merge follows Holt and McMillan (2014), with the longest common prefix (LCP) computation of
Egidi and Manzini (2017).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pixelgrove.llm.arrays import expand_ranges, run_start_mask

END_MARKER = 0
# Maximum symbols sorted per call: a position, a collection id and four symbols must fit in 63 bits.
MAX_SYMBOLS = 1 << 15
_POSITION_BITS = 15
_INITIAL_DEPTH = 4
_WORD_SYMBOLS = 8
# Bit masks that select the first 0, 1, 2, ... symbols of a word.
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n) for n in range(_WORD_SYMBOLS + 1)], np.uint64
)


@dataclass(frozen=True)
class Transforms:
    """The concatenated ``symbols`` of several BWTs, with the row and string counts of each."""

    symbols: np.ndarray
    sizes: np.ndarray
    strings: np.ndarray

    @cached_property
    def end_rows(self) -> np.ndarray:
        """The row of each string's end marker."""
        return expand_ranges(np.cumsum(self.sizes) - self.sizes, self.strings)

    @cached_property
    def shorter(self) -> np.ndarray:
        """The psi array: for each non-end row, the row of its suffix without the first symbol."""
        symbol_order = np.argsort(self.symbols, kind="stable")
        bwt_ids = np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes)))
        return symbol_order[
            np.argsort(np.repeat(bwt_ids, self.sizes)[symbol_order], kind="stable")
        ]

    @cached_property
    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """The suffix array as each row's string id and suffix length, built by pointer jumping."""
        pointers = self.shorter.copy()
        lengths = np.ones(len(self.symbols), np.int32)
        pointers[self.end_rows], lengths[self.end_rows] = self.end_rows, 0
        while (increments := lengths.take(pointers)).any():
            lengths += increments
            pointers = pointers.take(pointers)
        string_ids = np.empty_like(pointers)
        string_ids[self.end_rows] = np.arange(len(self.end_rows))
        return string_ids[pointers], lengths


def build_transforms(strings: list[np.ndarray], counts: np.ndarray) -> Transforms:
    """Build one BWT per collection, where collection i holds the next ``counts[i]`` UTF-8 strings.

    Symbols are byte values plus one, reserving 0 for the end marker; UTF-8 never uses the byte 255.
    """
    lengths = np.array([len(string) for string in strings])
    text = np.insert(
        np.minimum(np.concatenate(strings), 254) + 1, np.cumsum(lengths), END_MARKER
    )
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"At most {MAX_SYMBOLS} symbols can be transformed at once")
    sizes = np.add.reduceat(lengths + 1, np.cumsum(counts) - counts)
    suffix_array = _build_suffix_array(text, np.repeat(np.arange(len(sizes)), sizes))
    return Transforms(text[suffix_array - 1], sizes, counts)


def merge_transforms(
    transforms: Transforms, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave all rows by at least the first ``depth`` symbols of their suffixes.

    Returns the rows in merged order and each row's LCP with the previous row, capped at ``depth``.
    Row order within each BWT is preserved, so no suffix is re-sorted. Symbols are read in words of
    eight. Given an interleave sorted on h words, stably bucketing its rows by the preceding word
    sorts it on h + 1. Adjacent rows then share h + 1 words if and only if they are in the same
    bucket and came from the same block of rows sharing h words.
    """
    words, prev_word_rows = _leading_words(transforms)
    # The words of each BWT are already sorted, so the stable sort only merges these runs.
    interleave = np.argsort(words, kind="stable")
    # A suffix that ends within its first word is already in its final position.
    is_short = transforms.suffixes[1].take(interleave) < _WORD_SYMBOLS
    short_positions = np.flatnonzero(is_short)
    short_rows = interleave[is_short]
    is_block_start = is_bucket_start = is_short | run_start_mask(words.take(interleave))
    buckets = np.empty(len(words), np.min_scalar_type(len(words)))
    buckets[interleave] = np.cumsum(is_bucket_start, dtype=buckets.dtype)
    prev_word_buckets = buckets.take(prev_word_rows)
    lcp_words = (~is_block_start).astype(np.uint16)
    for _ in range(_WORD_SYMBOLS, depth, _WORD_SYMBOLS):
        if is_block_start.all():
            break
        # On such small keys NumPy's stable sort is a counting sort.
        order = np.argsort(prev_word_buckets.take(interleave), kind="stable")
        interleave = prev_word_rows.take(interleave).take(order)
        interleave[short_positions] = short_rows
        is_block_start = is_bucket_start | run_start_mask(
            np.cumsum(is_block_start, dtype=buckets.dtype).take(order)
        )
        lcp_words += ~is_block_start
    lcp = _extend_common_prefixes(
        transforms, words, interleave, _WORD_SYMBOLS * lcp_words
    )
    return interleave, np.minimum(lcp, depth)


def _leading_words(transforms: Transforms) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first word, padded with end markers, and the row starting a word earlier."""
    next_rows, width = transforms.shorter, 1
    words = transforms.symbols.take(next_rows).astype(np.uint64)
    while width < _WORD_SYMBOLS:
        words = words << 8 * width | words.take(next_rows)
        next_rows = next_rows.take(next_rows)
        width = 2 * width
    prev_word_rows = np.empty_like(next_rows)
    prev_word_rows[next_rows] = np.arange(len(next_rows))
    return (
        words & _PREFIX_MASKS.take(transforms.suffixes[1], mode="clip"),
        prev_word_rows,
    )


def _extend_common_prefixes(
    transforms: Transforms, words: np.ndarray, interleave: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Extend the known ``lcp`` of adjacent rows by the common prefix of their next words."""
    string_ids, lengths = transforms.suffixes
    positions = np.cumsum(np.bincount(string_ids)).take(string_ids) - 1 - lengths
    word_at = np.empty_like(words)
    word_at[positions] = words
    positions = positions.take(interleave)
    diff_bits = word_at.take(positions + lcp) ^ word_at.take(
        np.roll(positions, 1) + lcp
    )
    for mask in _PREFIX_MASKS[1:]:
        lcp = lcp + (diff_bits <= ~mask)
    return np.minimum(lcp, lengths.take(interleave))


def _build_suffix_array(text: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Sort positions by collection and suffix, using prefix doubling on the suffixes still tied."""
    keys = collection_ids
    is_terminated = np.zeros(len(text), bool)
    for offset in range(_INITIAL_DEPTH):
        symbols = np.roll(text, -offset) * ~is_terminated
        keys = keys << 8 | symbols
        is_terminated = symbols == END_MARKER
    suffix_array, ranks = np.empty((2, len(text)), np.int64)
    rows = positions = np.arange(len(text))
    depth = _INITIAL_DEPTH
    while len(rows):
        keys = np.sort(keys << _POSITION_BITS | positions)
        suffix_array[rows] = positions = keys & (MAX_SYMBOLS - 1)
        is_run_start = run_start_mask(keys >> _POSITION_BITS) | is_terminated[positions]
        ranks[positions] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows = rows[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] << _POSITION_BITS | ranks[positions + depth]
        depth *= 2
    return suffix_array
