"""Tests for the toxicity, quality and language classifiers. All toxic and spam text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from pixelgrove.llm import language
from pixelgrove.llm.boosting import BoostingSettings, fit_trees
from pixelgrove.llm.language import identify_language, train_dictionaries
from pixelgrove.llm.quality import (
    STATISTICS,
    document_statistics,
    score_quality,
    train_quality,
)
from pixelgrove.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from pixelgrove.llm.training import sample_labelled_documents
from pixelgrove.sources.tables import from_records
from tests.llm.support import SYLLABLES, corpus, generate_text, collect_sorted_rows
from tests.support.compare import get_physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ("schö", "ung", "pf", "keit", "ber", "zu"),
    "cc": ("жи", "ло", "ва"),
}


def generate_toxic_text(words: int, seed: int) -> str:
    return f"{generate_text(words, seed)} you {('Nitwit', 'BLOCKHEAD')[seed % 2]}"


def generate_low_quality_text(words: int, seed: int) -> str:
    return (
        generate_text(words, seed).replace(" ", "### ") if seed % 2 else "buy " * words
    )


@pytest.fixture(scope="module")
def training(spark):
    generators = [
        generate_toxic_text,
        generate_low_quality_text,
        generate_text,
        generate_text,
        generate_text,
    ]
    docs = [(n, generators[n % 5](20 + n % 40, n)) for n in range(300)]
    labels = [(n, int(n % 5 != 1), int(n % 5 == 0)) for n in range(300)]
    edge_case_docs = [(None, "x"), (300, None), docs[0]]
    edge_case_labels = [(None, 1, 1), (300, None, None)]
    return corpus(spark, docs + edge_case_docs), corpus(
        spark, labels + edge_case_labels + labels[:9], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def toxicity(training):
    return train_toxicity(*training)


def test_sample_is_bounded_and_deduplicated_by_id(spark, training):
    docs = corpus(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = [(1, 0, 0), (1, 0, 1), (2, 0, 0), (3, 0, None), (4, 0, 1), (None, 0, 1)]
    sample = sample_labelled_documents(
        docs, from_records(spark, labels, LABELS_SCHEMA), "toxic", 10
    )
    assert collect_sorted_rows(sample, "doc_id", "text", "label") == [
        (1, "a", 1),
        (2, "", 0),
    ]
    assert sample_labelled_documents(*training, "toxic", 25).count() == 25


def test_toxicity_on_unseen_and_edge_case_texts(spark, toxicity):
    toxic = [(n, generate_toxic_text(30, n)) for n in range(1000, 1020)] + [
        (None, generate_toxic_text(50_000, 1))
    ]
    clean = [(n, generate_text(30, n)) for n in range(2000, 2020)]
    clean += [(1, None), (1, ""), (2, generate_text(50_000, 1))]
    scored = score_toxicity(
        corpus(spark, toxic + clean + toxic[:1]), toxicity
    ).collect()
    assert len(scored) == len(toxic + clean) + 1
    for row in scored:
        assert row.predicted == ((row.doc_id, row.text) in toxic) == (row.score >= 0.5)
        assert 0 <= row.score <= 1 and row.label == "extra"


def test_toxicity_score_is_independent_of_other_texts_in_batch(toxicity):
    texts = ["you nit", "wit", "", generate_toxic_text(5, 0)]
    unbatched_margins = [toxicity.margins(pa.array([text]))[0] for text in texts]
    assert toxicity.margins(pa.array(texts)).tolist() == unbatched_margins


def test_drop_toxic_scores_once_and_preserves_columns(spark, toxicity):
    docs = corpus(
        spark, [(1, generate_toxic_text(9, 1)), (2, generate_text(9, 2)), (3, None)]
    )
    filtered_df = drop_toxic(docs, toxicity)
    assert (
        filtered_df.columns == docs.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (2, "extra"),
        (3, "extra"),
    ]


def test_quality_on_unseen_and_edge_case_texts(spark, training):
    high_quality = [(n, generate_text(35, n)) for n in range(1000, 1020)]
    low_quality = [(n, generate_low_quality_text(35, n)) for n in range(2000, 2020)] + [
        (None, generate_low_quality_text(200_000, 2))
    ]
    docs = corpus(spark, high_quality + low_quality + [(1, None), (1, "")])
    scored = score_quality(docs, train_quality(*training)).collect()
    assert all(
        row.predicted == ((row.doc_id, row.text) in high_quality)
        for row in scored
        if row.text
    )
    null_text_score, empty_text_score = (row.score for row in scored if not row.text)
    assert 0 <= null_text_score == empty_text_score <= 1


@pytest.mark.parametrize(
    "train, score, unlabelled",
    [(train_toxicity, score_toxicity, 0), (train_quality, score_quality, 1)],
)
def test_classifiers_with_one_class_or_no_labels(spark, train, score, unlabelled):
    docs = corpus(spark, [(1, "one"), (2, "two")])
    for labels, expected in [
        ([(1, 0, 0)], 0),
        ([(1, 1, 1), (2, 1, 1)], 1),
        ([], unlabelled),
    ]:
        model = train(docs, from_records(spark, labels, LABELS_SCHEMA))
        assert collect_sorted_rows(score(docs, model), "predicted") == [(expected,)] * 2
    assert score(
        docs.limit(0), train(docs.limit(0), from_records(spark, [], LABELS_SCHEMA))
    ).isEmpty()


def test_document_statistics_match_known_values():
    values, empty_values = document_statistics(
        pa.array(["Go go go.\nGo go go.\n#1", ""])
    )
    stats = dict(zip(STATISTICS, values, strict=True))
    assert (stats["bytes"], stats["words"], stats["upper_case_share"]) == (
        22,
        7,
        2 / 22,
    )
    assert (
        stats["distinct_word_share"] == 4 / 7 and stats["distinct_line_share"] == 2 / 3
    )
    assert not empty_values.any()


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    values = np.random.default_rng(0).random((3000, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 2] > 0.6)).astype(int)
    trees = fit_trees(values[:2000], labels[:2000], BoostingSettings(trees=30))
    assert ((trees.margins(values[2000:]) > 0) == labels[2000:]).mean() > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    tree_arrays = list(zip(trees.features, trees.thresholds, trees.leaves))
    expected = [
        trees.base + sum(traverse_tree(row, *tree) for tree in tree_arrays)
        for row in values[:20]
    ]
    np.testing.assert_allclose(trees.margins(values[:20]), expected)


@pytest.fixture(scope="module")
def multilingual(spark):
    rows = [
        (n, generate_text(60, n, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(60)
    ]
    edge_case_rows = [
        (1, None, "dd"),
        (2, "123 !!", "ee"),
        (3, generate_text(9, 1), None),
        rows[0],
    ]
    return corpus(
        spark, rows + edge_case_rows, "doc_id bigint, text string, lang string"
    )


def test_language_identification_on_unseen_and_edge_case_texts(spark, multilingual):
    dictionaries = train_dictionaries(multilingual)
    assert dictionaries.keys() == SYLLABLES_BY_LANGUAGE.keys()
    assert dictionaries == train_dictionaries(multilingual.repartition(5))
    expected = {
        generate_text(25, 100 + n, SYLLABLES_BY_LANGUAGE[lang]): lang
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(10)
    }
    expected[
        generate_text(300, 1)
        + generate_text(30_000, 2, SYLLABLES_BY_LANGUAGE["bb"]).upper()
    ] = "bb"
    expected |= dict.fromkeys([None, "", "12 + 34 = ?"], "und")
    docs = corpus(spark, [(None, text) for text in expected] * 2)
    rows = identify_language(docs, dictionaries).collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert row.language == row.closest == expected[row.text]
        assert row.score == 0 if row.language == "und" else 0.9 < row.score <= 1


def test_low_margins_are_rejected_and_ties_break_alphabetically(spark):
    sample = generate_text(500, 1).encode()
    docs = corpus(spark, [(1, generate_text(30, 2))])
    columns = ("language", "closest", "margin", "score")
    for dictionaries, expected in [
        ({"b": sample, "a": sample}, ("und", "a", 0.0, 0.5)),
        ({"b": sample}, ("b", "b", 1.0, 1.0)),
        ({"b": b"b"}, ("b", "b", 1.0, 1.0)),
        ({}, ("und", "und", 0.0, 0.0)),
    ]:
        assert collect_sorted_rows(identify_language(docs, dictionaries), *columns) == [
            expected
        ]


def test_language_identification_handles_empty_input_and_enforces_max_languages(
    multilingual, monkeypatch
):
    assert train_dictionaries(multilingual.limit(0)) == {}
    assert identify_language(multilingual.limit(0), {}).isEmpty()
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(multilingual, rows_per_language=5)
