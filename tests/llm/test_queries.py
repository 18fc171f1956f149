"""Text queries on the sample tables, checked against SQL, brute-force results or held-out labels."""

import hashlib
import zlib
from collections import Counter

import pytest

from pixelgrove.llm import definitions, queries
from tests.llm import test_mixing, test_repeats, test_search, test_simhash
from tests.support.compare import assert_matches_sql, records, read_table_records


def accuracy(
    rows: list[dict], prediction_col: str, labels: dict, num_folds: int, fold: int
) -> float:
    """Check fold assignment and score range, then return accuracy on labelled held-out rows."""
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold
        )
        assert 0 <= row["score"] <= 1
    eval_rows = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None
    ]
    return sum(row[prediction_col] == labels[row["doc_id"]] for row in eval_rows) / len(
        eval_rows
    )


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read_table_records(data_dir, table)}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["archived_pages", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


@pytest.mark.parametrize(
    "query, column, truth, fold, floor",
    [
        (queries.toxicity_scores, "predicted", ("labels", "toxic"), (5, 0), 0.92),
        (queries.quality_scores, "predicted", ("labels", "quality"), (3, 1), 0.97),
        (queries.predicted_languages, "lang_pred", ("documents", "lang"), (4, 2), 0.95),
    ],
)
def test_held_out_accuracy(spark, tables, query, column, truth, fold, floor):
    rows = records(query(spark, tables))
    assert len(rows) == len(read_table_records(tables, "documents"))
    assert accuracy(rows, column, read_column_by_doc_id(tables, *truth), *fold) >= floor


def test_repeated_passages(spark, tables):
    texts = read_column_by_doc_id(tables, "documents", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in test_repeats.reference_remove_repeats(
            list(texts.items()), 50
        )
        for size in [len((texts[doc_id] or "").encode())]
    ]
    assert sorted(queries.repeated_passages(spark, tables).collect()) == sorted(
        expected
    )


def test_simhash_groups(spark, tables):
    texts = read_column_by_doc_id(tables, "documents", "text")
    fingerprints = [test_simhash.reference_simhash(text) for text in texts.values()]
    groups = test_simhash.reference_groups(list(texts), fingerprints, 2)
    expected = zip(texts, (f"{value:016x}" for value in fingerprints), groups)
    assert sorted(queries.simhash_groups(spark, tables).collect()) == sorted(expected)


def test_source_mix(spark, tables):
    docs = read_table_records(tables, "documents")
    rows = records(queries.source_mix(spark, tables))
    sizes = {doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in docs}
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(sizes.items())
    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = test_mixing.reference_target_sizes(
        source_sizes, {s: i % 3 + 1 for i, s in enumerate(sorted_sources)}
    )
    for row in rows:
        assert (
            row["taken"] <= 3 * row["size"]
            and row["source_size"] == source_sizes[row["source"]]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert sampled_tokens[row["source"]] == pytest.approx(row["target"], abs=0.5)


def test_embedding_neighbors(spark, tables):
    embedding_rows = read_table_records(tables, "embeddings")
    vectors = {
        row["vec_id"]: row["embedding"] for row in embedding_rows if row["embedding"]
    }
    expected = test_search.reference_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.embedding_neighbors(spark, tables).collect()
    hits = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    assert len(actual) == len(expected)
    assert sum(
        (query_id, vec_id, score) in hits for query_id, _, vec_id, score in expected
    ) >= 0.9 * len(expected)
