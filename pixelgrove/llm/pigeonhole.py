"""Hamming-distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to distance - m + 1. Two fingerprints within the distance then differ by at most the
threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
Any such allocation finds all pairs, so each fingerprint uses the one with the fewest estimated
candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.tables import salted_lookup, saved
from pixelgrove.llm.workers import configure_workers

BITS = 64
MAX_DISTANCE = 6
# Candidate counts are estimated from histograms over groups of at most this many bits.
HISTOGRAM_BITS = 11
# Buckets with more fingerprints than this are treated as hot and skip pairwise comparison.
CROWDED_BUCKET = 256
PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a histogram of all fingerprints per small group of bits."""

    bits: np.ndarray
    histograms: list[np.ndarray]

    def costs(self, prints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate probes plus candidates per fingerprint for thresholds -1 to ``distance``.

        Bit groups are assumed to be independent, so their distance distributions are convolved.
        """
        candidates = np.zeros((len(prints), distance + 1))
        candidates[:, 0] = total = self.histograms[0].sum()
        for group, histogram in zip(_histogram_groups(self.bits), self.histograms):
            values = _extract_bits(prints, group)
            bins = np.arange(len(histogram))
            previous = candidates
            candidates = np.zeros_like(candidates)
            for flips in range(min(distance, len(group)) + 1):
                masks = _flip_masks(range(len(group)), flips).astype(np.int64)
                fraction = histogram[bins[:, None] ^ masks].sum(axis=1) / total
                candidates[:, flips:] += (
                    previous[:, : distance + 1 - flips] * fraction[values, None]
                )
        probes = [comb(len(self.bits), flips) for flips in range(distance + 1)]
        return np.pad(np.cumsum(candidates + probes, axis=1), ((0, 0), (1, 0)))


def find_hamming_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Return all ``fingerprint`` pairs (``node`` > ``other``) within Hamming ``distance``.

    The result may contain duplicate pairs. Buckets within the size limit are probed and their
    candidates verified. Fingerprints in hot buckets are joined by :func:`_find_pairs_by_midpoint`
    instead, which is also exact and needs no pairwise comparison.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
    configure_workers(prints.sparkSession)
    prints = saved(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    entries = prints.mapInArrow(
        partial(_bucket_entries, _plan_partitions(prints, distance), distance),
        "fingerprint long, part long, value long, indexed boolean, probing boolean",
    )
    entries = entries.withColumn("bucket", F.xxhash64("part", "value")).drop(
        "part", "value"
    )
    entries = saved(entries, "bucket-entries")
    bucket_sizes = (
        entries.filter("indexed").groupBy("bucket").agg(F.count("*").alias("crowd"))
    )
    hot_buckets = bucket_sizes.filter(F.col("crowd") > CROWDED_BUCKET)
    entries = saved(
        salted_lookup(entries, hot_buckets, "bucket", F.col("fingerprint")),
        "bucket-crowds",
    )

    sparse_entries = entries.filter(F.col("crowd").isNull())
    probes = sparse_entries.filter("probing").select(
        "bucket", F.col("fingerprint").alias("node")
    )
    index = sparse_entries.filter("indexed").select(
        "bucket", F.col("fingerprint").alias("other")
    )
    within_distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= distance
    verified_pairs = (
        probes.join(index, "bucket").filter(within_distance).select("node", "other")
    )
    hot_prints = (
        entries.filter(F.col("crowd").isNotNull()).select("fingerprint").distinct()
    )
    return verified_pairs.union(_find_pairs_by_midpoint(hot_prints, distance)).filter(
        "node > other"
    )


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find minimum-cost valid thresholds per fingerprint and partition by dynamic programming.

    ``costs[p][f, t + 1]`` is the cost of threshold t for fingerprint f in partition p. Thresholds
    start at -1, so threshold t uses t + 1 budget units, and the units must sum to distance + 1.
    """
    rows = np.arange(len(costs[0]))
    width = costs[0].shape[1]
    prior_units = np.arange(width)[:, None] - np.arange(width)
    min_costs = np.tile(np.where(np.arange(width) == 0, 0.0, np.inf), (len(rows), 1))
    choices = []
    for cost in costs:
        options = np.where(
            prior_units >= 0, min_costs[:, prior_units] + cost[:, None], np.inf
        )
        choices.append(options.argmin(axis=2))
        min_costs = options.min(axis=2)
    remaining = np.full(len(rows), width - 1)
    units = []
    for choice in reversed(choices):
        units.append(choice[rows, remaining])
        remaining = remaining - units[-1]
    return np.column_stack(units[::-1]) - 1


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, parts: int
) -> list[np.ndarray]:
    """Split the bits evenly, greedily adding the most correlated unassigned bit to each partition.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits i and j set. Placing correlated
    bits next to each other puts them in the same histogram and makes partitions differ in
    selectivity, which non-uniform thresholds exploit.
    """
    means = np.diag(cooccurrence) / total
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(cooccurrence / total - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    free, groups = list(range(BITS)), []
    for size in map(len, np.array_split(np.arange(BITS), parts)):
        members = []
        while len(members) < size:
            members.append(
                free.pop(
                    correlation[np.ix_(free, members or free)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(members))
    return groups


def _plan_partitions(prints: DataFrame, distance: int) -> list[BitPartition]:
    """Build the bit partitions and their histograms with two aggregations over all fingerprints."""
    total = prints.count()
    if not total:
        return []
    cooccurrence = _aggregate_counts(prints, _bit_pair_counts).reshape(BITS, BITS)
    parts = min(
        range(1, distance + 2), key=partial(_estimate_uniform_cost, total, distance)
    )
    partitions = group_correlated_bits(cooccurrence, total, parts)
    groups = [group for bits in partitions for group in _histogram_groups(bits)]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(_extract_bits(values, g), None, 1 << len(g)) for g in groups]
        )

    bounds = np.cumsum([1 << len(group) for group in groups])
    counts = iter(np.split(_aggregate_counts(prints, compute_histograms), bounds))
    return [
        BitPartition(bits, [next(counts) for _ in _histogram_groups(bits)])
        for bits in partitions
    ]


def _estimate_uniform_cost(total: int, distance: int, parts: int) -> float:
    """Estimate bucket entries plus candidates per fingerprint, assuming uniformly random bits.

    Large tables favour a few wide partitions.
    """
    width = BITS // parts
    budgets = map(len, np.array_split(np.arange(distance + 1), parts))
    probes = sum(comb(width, flips) for units in budgets for flips in range(units))
    return parts + probes * (1 + total / 2**width)


def _aggregate_counts(prints: DataFrame, count) -> np.ndarray:
    """Sum the fixed-length vectors returned by ``count`` over all fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count(np.empty(0, np.uint64))
        for batch in batches:
            counts += count(batch["fingerprint"].to_numpy().view(np.uint64))
        yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

    sums = (
        prints.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    return sums.toArrow().sort_by("cell").column(1).to_numpy()


def _bit_pair_counts(prints: np.ndarray) -> np.ndarray:
    bits = (prints[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _bucket_entries(
    partitions: list[BitPartition], distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry per bit partition, plus probes within its thresholds."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        thresholds = allocate_thresholds(
            [part.costs(prints, distance) for part in partitions]
        )
        for part_id, (part, threshold) in enumerate(zip(partitions, thresholds.T)):
            index_keys = prints & _flip_masks(part.bits, len(part.bits))
            for flips in range(max(threshold.max(), 0) + 1):
                masks = _flip_masks(part.bits, flips)
                selected = np.flatnonzero((threshold >= flips) | (flips == 0))
                num_batches = len(selected) * len(masks) // PROBES_PER_BATCH + 1
                for rows in np.array_split(selected, num_batches):
                    values = (index_keys[rows, None] ^ masks).ravel()
                    yield pa.record_batch(
                        {
                            "fingerprint": np.repeat(prints[rows], len(masks)).view(
                                np.int64
                            ),
                            "part": np.full(len(values), part_id),
                            "value": values.view(np.int64),
                            "indexed": np.full(len(values), flips == 0),
                            "probing": np.repeat(threshold[rows] >= flips, len(masks)),
                        }
                    )


def _find_pairs_by_midpoint(prints: DataFrame, distance: int) -> DataFrame:
    """Find pairs within ``distance`` with a meet-in-the-middle join.

    Two fingerprints are within the distance if and only if some midpoint is within half of it from
    both (rounded up on one side and down on the other). The number of fingerprints that close to a
    midpoint is bounded, so even dense clusters produce no hot join keys. Every joined pair matches.
    """

    def expand_neighbours(alias: str, radius: int) -> DataFrame:
        df = prints.select(
            F.col("fingerprint").alias(alias), F.col("fingerprint").alias("middle")
        )
        df = df.withColumn("bit", F.lit(BITS))
        for _ in range(radius):
            # Flip bits in descending order; -1 means no further flips.
            lower_bits = F.sequence(F.lit(-1), F.greatest(F.col("bit") - 1, F.lit(-1)))
            df = df.withColumn("bit", F.explode(lower_bits))
            df = df.withColumn(
                "middle", F.expr("middle ^ if(bit < 0, 0, shiftleft(1L, bit))")
            )
        return df.drop("bit")

    pairs = expand_neighbours("node", distance - distance // 2).join(
        expand_neighbours("other", distance // 2), "middle"
    )
    return pairs.select("node", "other")


def _histogram_groups(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // HISTOGRAM_BITS))


def _extract_bits(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into an integer."""
    bit_values = (prints[:, None] >> bits.astype(np.uint64) & 1).astype(np.int64)
    return bit_values @ (1 << np.arange(len(bits)))


def _flip_masks(bits, flips: int) -> np.ndarray:
    """Return all bitmasks with exactly ``flips`` of the given bits set."""
    masks = [
        sum(1 << int(bit) for bit in subset) for subset in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64)
