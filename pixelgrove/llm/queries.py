"""Predefined ``(spark, folder)`` queries that apply the text operators to the standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelgrove.llm.decontamination import find_contamination
from pixelgrove.llm.language import identify_language, train_dictionaries
from pixelgrove.llm.mixing import cycling_weights, mix_sources
from pixelgrove.llm.quality import score_quality, train_quality
from pixelgrove.llm.repeats import find_duplicate_spans
from pixelgrove.llm.search import build_index, search_index
from pixelgrove.llm.simhash import near_duplicate_groups
from pixelgrove.llm.tables import null_to_empty
from pixelgrove.llm.toxicity import score_toxicity, train_toxicity
from pixelgrove.llm.warc import read_archives, resolve_revisits, write_archives
from pixelgrove.runtime.layout import repartition_small_scan
from pixelgrove.runtime.storage import make_scratch_path
from pixelgrove.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a text corpus table with all its columns."""
    return spark.read.parquet(get_table_path(folder, table_name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )
    return find_duplicate_spans(
        read_corpus_table(spark, folder, "documents"), window=50
    ).select(
        "doc_id",
        F.octet_length(null_to_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five folds from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_toxicity(repartition_small_scan(docs), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from dictionary training.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    return identify_language(
        repartition_small_scan(docs), train_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") != F.col("closest")).alias("rejected"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, holding out one of three folds from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = train_quality(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_quality(repartition_small_scan(docs), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives, storing duplicates as revisit records."""
    pages = read_corpus_table(spark, folder, "pages")
    archives = write_archives(
        pages, make_scratch_path(spark, "archives"), min_revisit_bytes=100
    )
    return resolve_revisits(read_archives(archives))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (distance 2)."""
    docs = repartition_small_scan(read_corpus_table(spark, folder, "documents"))
    groups = near_duplicate_groups(docs, shingle=3, distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words used from each document when mixing sources with weights 1, 2, 3, 1, ..."""
    docs = read_corpus_table(spark, folder, "documents")
    usage = mix_sources(docs, cycling_weights(docs)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
