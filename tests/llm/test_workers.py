"""Test the limits on Python worker memory usage. All texts are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from pixelgrove.llm.toxicity import MAX_COUNT, _count_document_frequencies
from pixelgrove.llm.workers import BATCH_BYTES, BATCH_BYTES_SETTING, configure_workers


def test_limits_batch_size_without_splitting_long_texts(spark):
    def describe_batches(batches):
        pool = pa.default_memory_pool().backend_name
        for batch in batches:
            sizes = [len(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"sizes": [sizes], "pool": [pool]})

    configure_workers(spark)
    length = F.when(F.col("id") == 99, 3 * BATCH_BYTES).otherwise(100_000)
    texts_df = spark.range(0, 100, 1, 1).select(
        F.repeat(F.lit("a"), length).alias("text")
    )
    batches = texts_df.mapInArrow(
        describe_batches, "sizes array<long>, pool string"
    ).collect()
    assert [size for row in batches for size in row.sizes] == [100_000] * 99 + [
        3 * BATCH_BYTES
    ]
    assert all(
        sum(row.sizes[:-1]) <= BATCH_BYTES and row.pool == "system" for row in batches
    )


def test_preserves_user_configured_batch_size(spark, with_setting):
    configure_workers(spark)
    with_setting(BATCH_BYTES_SETTING, "12345678")
    configure_workers(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345678"


def test_document_frequency_counters_do_not_overflow():
    num_copies = MAX_COUNT + 10
    batch = pa.record_batch(
        {"text": ["a"] * (num_copies + 1), "label": [0] * num_copies + [1]}
    )
    counts = pa.Table.from_batches(
        _count_document_frequencies([batch, batch])
    ).to_pydict()
    assert len(set(counts["ngram"])) == 1
    assert (sum(counts["clean"]), sum(counts["toxic"])) == (2 * num_copies, 2)
