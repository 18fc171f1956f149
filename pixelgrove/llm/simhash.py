"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so even a billion exact duplicates cost one row.
Distinct fingerprints are paired by :mod:`pigeonhole`, and groups are the connected components.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pixelgrove.llm.components import connected_components
from pixelgrove.llm.pigeonhole import BITS, find_hamming_pairs
from pixelgrove.llm.tables import (
    packed,
    salted_lookup,
    saved,
    null_to_empty,
    with_group_minimum,
)
from pixelgrove.llm.workers import configure_workers
from pixelgrove.runtime.layout import top_n_per_group

SEED = 42
# The largest chunk that cannot overflow the uint16 bit counts.
SHINGLES_PER_STEP = 65_535


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (bigint) and group ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and a group is
    identified by its smallest id. Null and blank texts have fingerprint zero and are linked as
    usual. Every row counts as a document, even with a duplicate or null id; a group with only null
    ids has a null ``component_id``. Other columns are ignored.
    """
    members = _assign_components(docs, shingle, distance)
    components = with_group_minimum(members, "root", "doc_id", "component_id")
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`near_duplicate_groups` group.

    Null ids sort last. Ties on id are broken by a hash of the text.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")
    first_per_group = (
        _assign_components(docs, shingle, distance)
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    retained_keys = first_per_group.select(
        F.zeroifnull("first.doc_id").alias("id"), "first.row_hash"
    )
    keyed_docs = packed(docs, id=F.zeroifnull("doc_id"), row_hash=_row_hash())
    deduplicated = top_n_per_group(keyed_docs, retained_keys.columns, ["id"], 1, "copy")
    return deduplicated.join(retained_keys, retained_keys.columns, "left_semi").select(
        "row.*"
    )


def simhash(content: bytes, shingle: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a UTF-8 text.

    The text is split on ASCII whitespace, with A-Z lowercased. Each sequence of ``shingle`` words
    (or the whole text, if shorter) is hashed with XXH64. A fingerprint bit is set if it is set in
    more than half of the hashes.
    """
    words = content.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _fingerprint(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def compute_fingerprints(contents: pa.Array) -> pa.Array:
        values = [simhash(content.as_py(), shingle) for content in contents]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return compute_fingerprints(text.cast("binary"))


def _assign_components(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Return one narrow row per document, with its group's smallest fingerprint as ``root``."""
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")
    configure_workers(docs.sparkSession)
    fingerprint = _fingerprint(null_to_empty(), shingle).alias("fingerprint")
    fingerprints = docs.select("doc_id", _row_hash().alias("row_hash"), fingerprint)
    fingerprints = saved(fingerprints, "fingerprints")
    roots = connected_components(find_hamming_pairs(fingerprints, distance))
    roots = roots.withColumnRenamed("node", "fingerprint")
    members = salted_lookup(fingerprints, roots, "fingerprint", F.col("doc_id"))
    return saved(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "group-members"
    )
