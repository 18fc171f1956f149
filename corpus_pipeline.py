"""Build training blocks from a raw corpus: filter, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
cluster's shared directory, so losing an executor never recomputes an earlier stage.

The first four stages preserve all columns, regardless of name, and accept texts of any length. Null
and empty texts are never flagged as toxic or contaminated; they are deduplicated to a single row,
which contributes nothing to the mix. Identical rows also count as duplicates. Ties are broken by
ascending id with nulls last, a null source is treated as a separate source, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pixelgrove.llm.decontamination import drop_contaminated
from pixelgrove.llm.mixing import cycling_weights, mix_sources
from pixelgrove.llm.queries import read_corpus_table
from pixelgrove.llm.repeats import remove_duplicate_spans
from pixelgrove.llm.simhash import drop_near_duplicates
from pixelgrove.llm.tables import saved
from pixelgrove.llm.toxicity import drop_toxic, train_toxicity
from pixelgrove.runtime.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(
        docs, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per connected component of near-duplicates (SimHash distance <= 2)."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte spans that occur in earlier documents, and drop documents left empty."""
    return remove_duplicate_spans(docs, window=50)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words into shuffled blocks, with the sources weighted 1, 2, 3, 1, ..."""
    return mix_sources(docs, cycling_weights(docs)).blocks()


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training blocks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the blocks, repartitioned by shard and in training order."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training blocks."
    )
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("blocks", help="a new folder for the result")
    args = parser.parse_args()
    blocks = run(build_session("corpus pipeline"), args.tables)
    blocks.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        args.blocks
    )


if __name__ == "__main__":
    main()
