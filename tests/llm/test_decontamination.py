"""Tests for decontamination, checked against a brute-force n-gram search."""

import re

import pytest

from pixelgrove.llm import decontamination
from pixelgrove.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from pixelgrove.llm.tables import saved
from tests.llm.support import corpus, sort_rows, generate_text, collect_sorted_rows
from tests.support.compare import get_physical_plan, get_shuffle_row_counts

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(14, 1)
BENCHMARK = [
    (9, QUESTION),
    (10, QUESTION.replace(" ", ", ")),
    (10, "Two words"),
    (3, "ÉCOLE"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
DOCUMENTS = [
    (1, f"{generate_text(5, 2)} {QUESTION.replace('a', 'A')}\n{generate_text(5, 3)}"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, "two_words, TWO WORDS; école École"),
    (3, "two_words, TWO WORDS; école École"),
    (3, "words two"),
    (None, "(a nameless item) here"),
    (4, None),
    (5, ""),
    (6, f"{generate_text(60_000, 4)} {QUESTION}"),
]


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(text: str | None) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = tokenize_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_contamination_matches_reference(spark, monkeypatch, limit, join):
    plans = []

    def capture_plan_and_save(df, purpose):
        plans.append(get_physical_plan(df))
        return saved(df, purpose)

    monkeypatch.setattr(decontamination, "saved", capture_plan_and_save)
    docs = corpus(spark, DOCUMENTS)
    benchmark = corpus(spark, BENCHMARK * 2, ITEMS_SCHEMA)
    result_df = find_contamination(docs, benchmark, max_broadcast_bytes=limit)
    combined_plan = "".join([*plans, get_physical_plan(result_df)])
    assert f"{join} [xxhash64(window" in combined_plan and "Python" not in combined_plan
    expected = sort_rows(
        (doc_id, *reference_contamination(text)) for doc_id, text in DOCUMENTS
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_tokenization_uses_codegen_without_regex_ranges(spark, monkeypatch):
    plans = {}

    def capture_plan_and_save(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return saved(df, purpose)

    monkeypatch.setattr(decontamination, "saved", capture_plan_and_save)
    result_df = find_contamination(
        corpus(spark, DOCUMENTS[:3]), corpus(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    assert "lambdafunction" not in plans["benchmark-hits"]
    for plan in (plans["benchmark-hits"], get_physical_plan(result_df)):
        char_classes = re.findall(r"\[\^?(\\x00[^]]*)\]", plan)
        assert char_classes and not any(
            "-" in char_class for char_class in char_classes
        )


def test_only_ascii_punctuation_spaces_and_control_chars_separate_words(spark):
    # Synthetic input: every Latin-1 character and a few others, inside and around a benchmark item.
    chars = [
        *map(chr, range(256)),
        "\u2003",
        "\u2028",
        "\u212a",
        "\ufffd",
        "\U0001f600",
    ]
    rows = [(ord(char), f"{char}TWO{char}{char}words{char}") for char in chars]
    rows += [
        *rows[30:34],
        (None, "two words"),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \n?!"),
    ]
    result_df = find_contamination(
        corpus(spark, rows), corpus(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    expected = sort_rows(
        (doc_id, *reference_contamination(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = corpus(spark, DOCUMENTS[2:8])
    benchmark = corpus(spark, BENCHMARK, ITEMS_SCHEMA)
    filtered_df = drop_contaminated(docs, benchmark)
    redacted_df = remove_contaminated_spans(docs, benchmark)
    assert filtered_df.dtypes == redacted_df.dtypes == docs.dtypes
    clean_rows = [(3, "words two"), (4, None), (5, "")]
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == clean_rows
    redacted_rows = [(3, "école "), (3, "école "), (None, "(a here")]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        clean_rows + redacted_rows
    )


def test_clean_texts_are_not_shuffled(spark, with_setting):
    with_setting("spark.sql.adaptive.enabled", "false")
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (doc_id, generate_text(12, doc_id + 50) if doc_id % 50 else QUESTION)
        for doc_id in range(1000)
    ]
    docs = saved(corpus(spark, rows), "documents")
    result_df = find_contamination(docs, corpus(spark, BENCHMARK, ITEMS_SCHEMA))
    assert sum(not row.hit_words for row in result_df.collect()) == 980
    assert 20 <= sum(get_shuffle_row_counts(result_df, "row")) < 60


def test_empty_tables(spark):
    docs = corpus(spark, DOCUMENTS[:3])
    benchmark = corpus(spark, BENCHMARK, ITEMS_SCHEMA)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
