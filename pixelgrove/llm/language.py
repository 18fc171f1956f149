"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A document compresses
best with the dictionary that shares its words and suffixes, so the smallest output gives its language.
"""

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.tables import packed, unpack_columns, null_to_empty
from pixelgrove.runtime.layout import top_n_per_group, materialize_if_small
from pixelgrove.runtime.shipping import distribute_package

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 512
EXCERPT_CHARACTERS = 256
# Compress in chunks, or a long text would back-reference itself instead of the dictionary.
CHUNK_BYTES = 2048
# The lowest level that compares multiple candidate matches in the dictionary.
COMPRESSION_LEVEL = 5
# An output this many bytes smaller makes a language e times as likely as another.
BYTES_PER_LOG_ODDS = 2.0

_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()
_TO_SPACES = bytes.maketrans(
    _PUNCTUATION_AND_DIGITS, b" " * len(_PUNCTUATION_AND_DIGITS)
)


def train_dictionaries(
    docs: DataFrame, rows_per_language: int = 400
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from at most ``rows_per_language`` texts.

    Each text contributes one excerpt at a hash-derived offset, so a dictionary is diverse and at most
    about 100 kB. Excerpts are deduplicated. Rows with a null language or no letters are ignored.
    """
    texts = docs.select("lang", "text").dropna().filter(F.col("text").rlike(LETTER))
    distinct_counts = texts.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("variety")
    )
    distinct_counts = materialize_if_small(distinct_counts, MAX_LANGUAGES)
    if distinct_counts is None:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    # Downsample to a small multiple of the required rows before the shuffle.
    is_sampled = (
        F.pmod(F.xxhash64("lang", "text"), F.col("variety")) < 4 * rows_per_language
    )
    num_offsets = F.greatest(F.length("text") - EXCERPT_CHARACTERS + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("text"), num_offsets) + 1).cast("int")
    excerpts = (
        texts.join(F.broadcast(distinct_counts), "lang")
        .filter(is_sampled)
        .select("lang", F.substring("text", start, EXCERPT_CHARACTERS).alias("excerpt"))
        .distinct()
    )
    sort_keys = [F.xxhash64("excerpt"), "excerpt"]
    selected = top_n_per_group(excerpts, ["lang"], sort_keys, rows_per_language, "rank")
    excerpts_by_language = defaultdict(list)
    for row in sorted(selected.collect(), key=lambda row: row.rank):
        excerpts_by_language[row.lang].append(_normalize_text(row.excerpt))
    return {
        language: b" ".join(excerpts)
        for language, excerpts in excerpts_by_language.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Add language prediction columns to each document, without a shuffle.

    - ``closest``: the language with the smallest compressed size; ties are broken by name.
    - ``margin``: the size reduction relative to the second-best language; 1 if there is no other.
    - ``language``: ``closest``, or ``und`` if the margin is below ``min_margin``.
    - ``score``: the confidence in ``closest``, from 0 to 1.

    If the text is null or has no letters, or if there are no dictionaries, ``language`` and
    ``closest`` are ``und``, and ``margin`` and ``score`` are zero.
    """
    distribute_package(docs.sparkSession)
    names = sorted(dictionaries) or [UNDETERMINED]
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries.get(name, b"") for name in names]
    )

    @F.arrow_udf("closest string, margin double, score double")
    def rank_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in broadcast_dicts.value]
        for texts in batches:
            yield _select_best_language(
                np.array(
                    [_compressed_sizes(text.as_py(), compressors) for text in texts]
                ),
                names,
            )

    predictions = packed(
        docs,
        known=null_to_empty().rlike(LETTER) & F.lit(bool(dictionaries)),
        best=rank_languages.asNondeterministic()(null_to_empty()),
    )
    closest = F.when(F.col("known"), F.col("best.closest")).otherwise(UNDETERMINED)
    margin = F.when(F.col("known"), F.col("best.margin")).otherwise(0.0)
    return unpack_columns(
        predictions,
        language=F.when(margin >= min_margin, closest).otherwise(UNDETERMINED),
        closest=closest,
        margin=margin,
        score=F.when(F.col("known"), F.col("best.score")).otherwise(0.0),
    )


def _normalize_text(text: str) -> bytes:
    """Collapse whitespace and remove case, digits and punctuation, which carry no language signal."""
    return b" ".join(text.lower().encode().translate(_TO_SPACES).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    content = _normalize_text(text)
    chunks = [
        content[start : start + CHUNK_BYTES]
        for start in range(0, len(content) or 1, CHUNK_BYTES)
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]


def _select_best_language(sizes: np.ndarray, names: list[str]) -> pa.StructArray:
    """Return the best language, margin and confidence from a text-by-language matrix of sizes."""
    sorted_sizes = np.sort(
        np.column_stack([sizes, np.full(len(sizes), np.inf)]), axis=1
    )
    margins = 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
    scores = 1 / np.exp((sorted_sizes[:, :1] - sorted_sizes) / BYTES_PER_LOG_ODDS).sum(
        axis=1
    )
    closest = pa.array(names).take(sizes.argmin(axis=1))
    return pa.StructArray.from_arrays(
        [closest, margins, scores], ["closest", "margin", "score"]
    )
