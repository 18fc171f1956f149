"""Test SimHash grouping, the Hamming join and connected components against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pixelgrove.llm import pigeonhole
from pixelgrove.llm.components import connected_components
from pixelgrove.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_pairs,
)
from pixelgrove.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from pixelgrove.sources.tables import from_records
from tests.llm.support import corpus, sort_rows, generate_text, collect_sorted_rows
from tests.support.compare import get_shuffle_row_counts


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_groups(
    doc_ids: list[int], fingerprints: list[int], max_distance: int
) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    labels = np.array(doc_ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_fingerprints_match_reference():
    texts = [
        "",
        " \t",
        "One",
        "one TWO",
        "É é\x0ba\x1cb c d",
        "a b c " * 30_000,
        generate_text(99, 1),
    ]
    assert [simhash(text.encode()) for text in texts] == [
        reference_simhash(text) for text in texts
    ]


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    increments = np.random.default_rng(0).exponential(size=(3, 50, 4)) ** 3
    costs = list(np.pad(increments.cumsum(axis=2), ((0, 0), (0, 0), (1, 0))))
    valid_choices = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    allocations = allocate_thresholds(costs)
    for row, thresholds in enumerate(allocations):
        total_costs = {
            choice: sum(c[row, t + 1] for c, t in zip(costs, choice))
            for choice in valid_choices
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)
    assert len(np.unique(allocations, axis=0)) > 3


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        rng.random((4000, 2))[:, np.arange(64) % 2] > rng.random((4000, 64))
    ).astype(int)
    groups = group_correlated_bits(bits.T @ bits, len(bits), parts=2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


@pytest.mark.parametrize("distance, crowded", [(2, 256), (2, 4), (3, 4), (0, 256)])
def test_finds_hamming_pairs_in_sparse_and_oversized_buckets(
    spark, monkeypatch, distance, crowded
):
    monkeypatch.setattr(pigeonhole, "CROWDED_BUCKET", crowded)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**64 - 1] * 25
    fingerprints = [rng.choice(centres) for _ in range(600)]
    for _ in range(3):
        fingerprints = [
            value ^ rng.getrandbits(1) << rng.randrange(64) for value in fingerprints
        ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    pairs_df = find_hamming_pairs(
        from_records(spark, zip(signed), "fingerprint bigint"), distance
    )
    expected = {
        (a, b)
        for a in signed
        for b in signed
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(collect_sorted_rows(pairs_df, "node", "other")) == {
        (a, b) for a, b in expected if a > b
    }


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    roots_df = connected_components(
        from_records(spark, edges * 2, "node bigint, other bigint")
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert collect_sorted_rows(roots_df, "node", "root") == sort_rows(expected)


def test_near_duplicate_groups_match_brute_force(spark):
    base_text = generate_text(1500, 1)
    texts = [f"{base_text} {generate_text(n % 9, n)}" for n in range(40)] + [
        generate_text(30, n) for n in range(20)
    ]
    texts += [
        None,
        "",
        "  ",
        base_text.replace("ka", "KA"),
        texts[45],
        generate_text(70_000, 2),
    ]
    doc_ids = random.Random(2).sample(range(-50, 50), len(texts))
    rows = [*zip(doc_ids, texts), (doc_ids[0], texts[0])]
    fingerprints = [reference_simhash(text) for _, text in rows]
    component_ids = reference_groups([doc_id for doc_id, _ in rows], fingerprints, 2)
    assert len(set(component_ids)) < len(set(fingerprints))

    groups = near_duplicate_groups(corpus(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted(actual) == sorted(
        zip([doc_id for doc_id, _ in rows], fingerprints, component_ids)
    )


def test_deduplication_keeps_one_row_per_group(spark, with_setting):
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with_setting("spark.sql.adaptive.enabled", "false")
    text_a, text_b, text_c = (generate_text(30, seed) for seed in range(3))
    rows = [
        (4, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (2, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = corpus(spark, [*rows, (6, ""), (5, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        deduplicated_df.collect()
        and len(get_shuffle_row_counts(deduplicated_df, "row")) == 1
    )
    expected = [(2, text_a), (2, text_b), (None, text_c), (5, None)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).isEmpty()
