"""Benchmark decontamination: find and remove test passages in training text.

The benchmark's word n-grams are broadcast as a hash table. Each sliding window of each document
probes it by a 64-bit hash within a single codegen loop, and hits are verified by comparing the
words. Hits are shuffled by document, so even a passage quoted by a third of the corpus creates no
hot key. A Bloom filter of the matched documents then lets clean documents bypass the shuffle. The
implementation uses only Spark SQL functions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.tables import packed, saved, unpack_columns, null_to_empty
from pixelgrove.runtime.layout import bloom_semi_join, bloom_anti_join

# All non-alphanumeric ASCII characters, as the body of a regex character class. They are listed
# individually, since Java uses a lookup table for single characters but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"
MAX_BROADCAST_BYTES = 256 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each document's n-gram overlap with the items (``item_id``, ``text``) of ``benchmark``.

    Words are compared with A-Z lowercased. Each n-gram has ``window`` words; a shorter item is a
    single n-gram, and a null item or one without words has none. The added columns are ``n_words``,
    ``hit_words`` (sorted zero-based positions of the words in any match) and ``item_ids`` (the
    distinct matching items, sorted as strings). An item with a null id produces hits but is not
    listed. If the n-gram table exceeds ``max_broadcast_bytes``, a sort-merge join is used instead
    of a broadcast join.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    ngrams = saved(_benchmark_ngrams(benchmark, window), "benchmark-ngrams")
    lengths, size_bytes = ngrams.agg(
        F.collect_set(F.size("ngram")), F.sum(_estimate_row_bytes())
    ).first()
    ngrams = ngrams.hint(
        "broadcast" if (size_bytes or 0) <= max_broadcast_bytes else "merge"
    )
    key_columns = {"id": F.struct("doc_id"), "text_hash": F.xxhash64("text")}
    tokenized = packed(docs, **key_columns, words=_tokenize(null_to_empty())).drop(
        "row"
    )
    windows = _explode_ngrams(
        tokenized, F.explode(F.lit(sorted(lengths)).cast("array<int>"))
    )
    join_condition = (F.xxhash64("window") == F.col("hash")) & _residual_equals(
        F.col("window"), F.col("ngram")
    )
    hit_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = (
        windows.join(ngrams, join_condition)
        .groupBy(*key_columns)
        .agg(
            _collect_array_union(hit_positions).alias("hit_words"),
            _collect_array_union(F.col("item_ids")).alias("item_ids"),
        )
    )
    hits = saved(hits, "benchmark-hits")
    packed_docs = packed(docs, **key_columns)
    hit_keys = hits.select(*key_columns)
    candidates = bloom_semi_join(packed_docs, hit_keys).join(
        hits, hit_keys.columns, "left"
    )
    return unpack_columns(
        candidates.unionByName(
            bloom_anti_join(packed_docs, hit_keys), allowMissingColumns=True
        ),
        n_words=F.regexp_count(null_to_empty("row.text"), F.lit(WORD)).cast("long"),
        hit_words=F.coalesce("hit_words", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents with no :func:`find_contamination` hits, unchanged."""
    packed_docs = packed(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    annotated = find_contamination(packed_docs, benchmark, window)
    return annotated.filter(F.size("hit_words") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the matched words and their trailing separators from each document.

    Texts without hits (including null texts) and all other columns are left unchanged.
    """
    packed_docs = packed(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    has_hits = F.size("hit_words") > 0
    tokens = F.regexp_extract_all("text", F.lit(f"{WORD}[{SEPARATORS}]*"), 0)
    annotated = find_contamination(packed_docs, benchmark, window).withColumn(
        "tokens", F.when(has_hits, tokens)
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), "hit_words"
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^[{SEPARATORS}]*", 0),
        F.array_join(
            F.transform(clean_positions, lambda position: F.get("tokens", position)), ""
        ),
    )
    text = F.when(has_hits, clean_text).otherwise(F.col("text"))
    return annotated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _explode_ngrams(rows: DataFrame, length: Column) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``length`` words, with a zero-based ``start``."""
    last_start = F.size("words") - F.col("length")
    starts = F.when(
        (last_start >= 0) & (F.col("length") > 0), F.sequence(F.lit(0), last_start)
    )
    return (
        rows.withColumn("length", length)
        .withColumn("start", F.explode(starts))
        .withColumn("window", F.slice("words", F.col("start") + 1, F.col("length")))
        .drop("words")
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize(null_to_empty()).alias("words")
    )
    return (
        _explode_ngrams(items, F.least(F.size("words"), F.lit(window)))
        .groupBy(F.col("window").alias("ngram"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("hash", F.xxhash64("ngram"))
    )


def _residual_equals(left: Column, right: Column) -> Column:
    """Test equality without Spark using it as a join key, so it runs only after a hash match."""
    return left.between(right, right)


def _estimate_row_bytes() -> Column:
    """Return an upper bound on the size in bytes of one n-gram in the hash table."""
    strings = F.concat("ngram", "item_ids")
    return 96 + 16 * F.size(strings) + F.octet_length(F.array_join(strings, ""))


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
