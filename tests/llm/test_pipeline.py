"""End-to-end corpus pipeline tests with known cases per stage. All text and insults are synthetic."""

import pytest

import corpus_pipeline
from pixelgrove.llm.tables import saved
from pixelgrove.sources.tables import from_records, get_table_path
from tests.llm.support import corpus, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(55, 1001)
QUESTION = generate_text(12, 1002)
TOXIC = set(range(0, 100, 5))
COPY = 101
QUOTING = 103
LEAKING = 104


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {n: generate_text(40, n) + " you nitwit" * (n in TOXIC) for n in range(100)}
    texts[COPY] = texts[1].replace(" ", "\n")
    texts |= {102: f"{PASSAGE}.", QUOTING: f"Said:{PASSAGE}é" * 2}
    texts |= {
        LEAKING: f"{generate_text(9, 1003)} {QUESTION}",
        105: None,
        106: "",
        107: generate_text(30_000, 1004),
    }
    rows = [
        (n, text, "aa", f"s{n % 4}", text and len(text) or 0)
        for n, text in texts.items()
    ]
    rows += [rows[2], (None, generate_text(40, 1005), None, None, None)]
    labels = [(n, int(n in TOXIC)) for n in range(80)]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, df in {
        "documents": corpus(spark, rows, DOCUMENTS_SCHEMA),
        "labels": from_records(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": from_records(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }.items():
        df.write.parquet(get_table_path(data_dir, name))
    return data_dir


def test_each_stage_removes_only_expected_content(spark, folder):
    docs = input_df = spark.read.parquet(get_table_path(folder, "documents"))
    current_rows = {row.doc_id: row for row in docs.collect()}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_dropped_ids in zip(
        filter_stages, [TOXIC, {COPY, 106}, set(), {LEAKING}], strict=True
    ):
        docs = saved(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
        previous_rows, current_rows = current_rows, {
            row.doc_id: row for row in docs.collect()
        }
        assert previous_rows.keys() - current_rows.keys() == expected_dropped_ids
        assert all(
            row == previous_rows[doc_id]
            for doc_id, row in current_rows.items()
            if doc_id != QUOTING
        )
    assert docs.count() == len(current_rows)
    assert (current_rows[QUOTING].text, current_rows[QUOTING].n_chars) == (
        "Said:éSaid:é",
        12,
    )

    blocks = mix_stage(spark, docs, folder).collect()
    word_count = sum(len((row.text or "").split()) for row in current_rows.values())
    assert sum(block.n_tokens for block in blocks) == pytest.approx(word_count, abs=3)
    assert {
        doc_id for block in blocks for doc_id in block.doc_ids
    } <= current_rows.keys()


def test_empty_corpus_produces_no_blocks(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(get_table_path(folder, name))
        df.limit(0).write.parquet(get_table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
