"""Test substring deduplication against a reference implementation and BWTs against sorted suffixes."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelgrove.llm import bwt, repeats, routing
from pixelgrove.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from tests.llm.support import corpus, sort_rows, generate_text, collect_sorted_rows


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes, computed by brute force."""
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, content in sorted(ranked_docs, reverse=True):
        min_ranks.update(
            (content[i : i + window], rank) for i in range(len(content) - window + 1)
        )
    results = []
    for (doc_id, _), (rank, content) in zip(rows, ranked_docs):
        is_duplicate = np.zeros(len(content), bool)
        for i in range(len(content) - window + 1):
            if min_ranks[content[i : i + window]] < rank:
                is_duplicate[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        spans = [
            (start, stop - start)
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        results.append(
            (doc_id, spans, np.frombuffer(content, np.uint8)[~is_duplicate].tobytes())
        )
    return sort_rows(results)


def run_remove_repeats(spark, rows: list[tuple], **options) -> list[tuple]:
    result = find_duplicate_spans(corpus(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )


def build_bwt_transforms(collections: list[list[bytes]]) -> bwt.Transforms:
    strings = [
        np.frombuffer(string, np.uint8) for strings in collections for string in strings
    ]
    return bwt.build_transforms(
        strings, np.array([len(strings) for strings in collections])
    )


def test_bwt_matches_known_example():
    symbols = build_bwt_transforms([[b"banana"]]).symbols
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in symbols.tolist())
        == "annb$aa"
    )


STRING_FRAGMENTS = st.sampled_from(["a", "b", "\0", "é", "abababa", "a" * 8])
STRINGS = (
    st.lists(STRING_FRAGMENTS, min_size=1, max_size=14).map("".join).map(str.encode)
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
def test_merged_bwt_matches_bwt_of_all_strings(collections):
    strings = [string for strings in collections for string in strings]
    transforms = build_bwt_transforms(collections)
    interleave, lcp = bwt.merge_transforms(transforms, depth=120)
    assert (
        transforms.symbols[interleave].tolist()
        == build_bwt_transforms([strings]).symbols.tolist()
    )

    string_ids, lengths = (column[interleave] for column in transforms.suffixes)
    suffixes = [
        strings[i][len(strings[i]) - length :] for i, length in zip(string_ids, lengths)
    ]
    assert suffixes == sorted(
        string[i:] for string in strings for i in range(len(string) + 1)
    )
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 16, 50])
def test_lcp_is_capped_at_merge_depth(depth):
    strings = [generate_text(40, seed, ("ab", "a")).encode() for seed in (1, 2, 1, 3)]
    transforms = build_bwt_transforms([strings[:2], strings[2:]])
    interleave, lcp = bwt.merge_transforms(transforms, depth)
    string_ids, lengths = (column[interleave] for column in transforms.suffixes)
    prefixes = [
        strings[i][len(strings[i]) - length :][:depth]
        for i, length in zip(string_ids, lengths)
    ]
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def test_edge_cases_match_reference(spark):
    passage = generate_text(30, 1)
    other_passage = generate_text(40, 2)
    long_text = generate_text(20_000, 3)
    rows = [
        (-7, f"{generate_text(9, 4)} {passage}"),
        (5, f"{passage} {generate_text(9, 5)} {passage}"),
        (6, passage.encode()[:49].decode(errors="ignore")),
        (7, f"{other_passage} {other_passage}"),
        (7, f"{other_passage} {other_passage}"),
        (None, other_passage),
        (None, generate_text(20, 6)),
        (8, None),
        (9, ""),
        (10, long_text),
        (11, long_text[:60_000] + "!" + long_text[60_001:]),
        (12, "ha" * 40_000),
        (13, "x" + "ah" * 30),
        (14, "y" * 25),
        (15, "y" * 25),
        (16, "y" * 50),
        (2**62, "y" * 50),
    ]
    assert run_remove_repeats(
        spark, rows, shard_bytes=50_000
    ) == reference_remove_repeats(rows, 50)


@pytest.mark.parametrize("window", [9, 50])
def test_frequent_duplicates_across_shards_match_reference(spark, window):
    rng = random.Random(7)
    base_words = generate_text(60, 8).split()
    passage = generate_text(5, 9)
    texts = [" ".join(base_words)] * 120
    texts += [
        " ".join(w if rng.random() > 0.03 else "edit" for w in base_words)
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(8, seed)} {passage} {generate_text(8, -seed - 999)}"
        for seed in range(10, 190)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert run_remove_repeats(
        spark, rows, window=window, shard_bytes=9000
    ) == reference_remove_repeats(rows, window)


def test_bucket_exceeding_merge_limit_keeps_first_occurrence(monkeypatch):
    monkeypatch.setattr(repeats, "MERGE_SYMBOLS", 60)
    doc_ids = [5, 9, 7, 2, 8, 6, 3]
    rows = [
        {
            "bucket": 1,
            "shard": doc_id,
            "symbols": build_bwt_transforms(
                [[b"0123456789 and %d" % doc_id]]
            ).symbols.tobytes(),
            "ids": [doc_id],
            "stops": [16],
        }
        for doc_id in doc_ids
    ]
    merged = repeats._DedupTasks(10, 1, False).merge(
        iter([pa.RecordBatch.from_pylist(rows)])
    )
    ranges = {tuple(row.values()) for batch in merged for row in batch.to_pylist()}
    assert ranges == {(doc_id, 0, 6) for doc_id in doc_ids if doc_id != 2}


def test_shard_skips_unique_texts_and_emits_repeated_text_once():
    repeated_text = generate_text(40, 1)
    texts = [repeated_text] * 500 + [
        generate_text(40, seed, ("q", "z", "j", "x", "y")) for seed in range(20)
    ]
    shard = routing.Shard(np.arange(len(texts)), pa.array(texts), window=50, tallies=1)
    for size in routing.anchor_sizes(50):
        anchor_counts = pa.table(shard.census(size) | {"shard": [0]})
        shard.apply(size, routing.assign_anchor_buckets(anchor_counts))
    assert shard.passages()[1].sum() == len(repeated_text.encode()) - 49


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(20, 1)
    docs_df = corpus(
        spark, [(1, f"é{passage}é"), (2, f"a©{passage}èb"), (3, passage), (4, None)]
    )
    result_df = remove_duplicate_spans(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [(1, f"é{passage}é", "extra"), (2, "ab", "extra"), (4, None, "extra")]
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed") == expected


def test_handles_empty_input_and_rejects_small_window(spark):
    assert run_remove_repeats(spark, []) == []
    assert run_remove_repeats(spark, [(1, None), (2, "")]) == [
        (1, [], b""),
        (2, [], b""),
    ]
    with pytest.raises(ValueError, match="window"):
        find_duplicate_spans(corpus(spark, []), window=3)
