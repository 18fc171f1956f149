"""Tests for source mixing, checked by counting tokens in the output blocks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelgrove.llm import mixing
from pixelgrove.llm.mixing import (
    MixSettings,
    cycling_weights,
    mix_sources,
    permute_index,
)
from pixelgrove.sources.tables import from_records
from tests.llm.support import corpus, collect_sorted_rows
from tests.support.compare import get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
RECIPE = MixSettings(block_tokens=16, shard_blocks=20)


def make_traceable_document(doc_id: int, num_tokens: int, source: str | None) -> tuple:
    """Build a document row whose tokens encode their document ID and position."""
    return doc_id, "\t".join(f"{doc_id}.{i}" for i in range(num_tokens)), source


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    """Allocate tokens by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        tokens_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * tokens_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * tokens_per_weight
                for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_permutations_are_key_dependent_bijections(spark):
    cases = [
        (count, key, i)
        for count in (1, 2, 7, 200)
        for key in (1, 2)
        for i in range(count)
    ]
    df = from_records(spark, cases, "count bigint, key bigint, at bigint")
    permuted = df.withColumn(
        "to", permute_index(F.col("at"), F.col("count"), F.col("key"))
    ).collect()
    assert sorted((row["count"], row.key, row.to) for row in permuted) == cases
    first, second = (
        [r.to for r in permuted if (r["count"], r.key) == (200, key)] for key in (1, 2)
    )
    assert np.abs(np.corrcoef([range(200), first, second]) - np.eye(3)).max() < 0.2


def test_block_token_counts_match_usage_and_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_DOCUMENTS", 16)
    rows = [make_traceable_document(n, n % 50, "hot") for n in range(150)] + [
        make_traceable_document(150, 3000, "Zed")
    ]
    rows += [
        make_traceable_document(200, 21, "small"),
        make_traceable_document(201, 0, "void"),
        make_traceable_document(202, 900, None),
    ]
    rows += [make_traceable_document(203, 700, "é"), (204, None, "hot")]
    docs = corpus(spark, rows, SCHEMA)
    mix = mix_sources(docs, cycling_weights(docs), RECIPE)
    assert "Python" not in get_physical_plan(mix.blocks())
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = {"Zed": 1, "hot": 2, "small": 3, "void": 1, "é": 2, None: 3}
    targets = reference_target_sizes(sizes, weights)
    assert targets["small"] == 63
    token_counts = Counter(token for block in blocks for token in block.text.split())
    tokens_per_doc = Counter(
        int(token.partition(".")[0]) for token in token_counts.elements()
    )
    assert sorted(row.doc_id for row in usage) == sorted(
        doc_id for doc_id, _, _ in rows
    )
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == tokens_per_doc[row.doc_id] <= 3 * row.size
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
        occurrences = [
            token_counts[t]
            for _, text, s in rows
            if s == source
            for t in (text or "").split()
        ]
        assert max(occurrences, default=0) - min(occurrences, default=0) <= 1

    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert sum(block.n_tokens < 16 for block in blocks) <= 3 * len(sizes)
    for block in blocks:
        assert len(block.text.split(" ")) == block.n_tokens
        assert set(block.doc_ids) == {
            int(token.partition(".")[0]) for token in block.text.split()
        }
    rerun_df = mix_sources(docs.repartition(7), cycling_weights(docs), RECIPE).blocks()
    assert sorted(rerun_df.collect()) == sorted(blocks)


def test_shard_counts_follow_multinomial_distribution(spark):
    docs = corpus(
        spark,
        [
            make_traceable_document(1, 10_000, "a"),
            make_traceable_document(2, 10_000, "b"),
        ],
        SCHEMA,
    )
    weights = from_records(spark, [("a", 1.0), ("b", 3.0)], WEIGHTS_SCHEMA)
    slots = mix_sources(
        docs, weights, MixSettings(block_tokens=1, shard_blocks=100)
    ).slots
    shards = (
        slots.filter("shard < 180")
        .groupBy("shard")
        .agg(F.count_if(F.col("source") == "a"))
    )
    counts = np.array([row[1] for row in shards.collect()])
    assert counts.mean() == pytest.approx(25, abs=1)
    assert counts.var() == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


def test_duplicate_rows_null_ids_and_missing_weights(spark):
    rows = [(1, "a b c", "x")] * 2 + [
        (None, "d", "x"),
        (2, "e " * 90, "y"),
        (3, "f", "z"),
    ]
    weights = from_records(
        spark, [("x", 1.0), ("x", 1.0), ("z", 0.0), ("unused", 5.0)], WEIGHTS_SCHEMA
    )
    usage = mix_sources(corpus(spark, rows, SCHEMA), weights, RECIPE).usage()
    expected = [(1, 21.0, 9), (1, 21.0, 9), (2, 0.0, 0), (3, 0.0, 0), (None, 21.0, 3)]
    assert collect_sorted_rows(usage, "doc_id", "target", "taken") == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_tables_without_tokens(spark, rows):
    docs = corpus(spark, rows, SCHEMA)
    mix = mix_sources(docs, cycling_weights(docs))
    assert mix.blocks().isEmpty()
    assert collect_sorted_rows(mix.usage(), "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)
