"""Exact substring deduplication: remove passages that already appear in an earlier document.

The corpus is hash-partitioned into shards. A global suffix array would not fit on one machine, so
it is built per bucket, and :mod:`routing` ensures that identical windows go to the same bucket.

1. Each shard sorts the suffixes of its passages for a bucket and shuffles their Burrows-Wheeler
   transform (BWT) instead of the text.
2. The shards' transforms are merged by interleave refinement, which yields the longest common
   prefix (LCP) of adjacent suffixes without sorting them again.
3. Adjacent suffixes that share a full window form a duplicate interval. Occurrences outside the
   earliest document are sent back to their shards as ranges, where the bytes are removed.

This runs as a single Spark job whose steps all reuse one shuffle of the text. A task holds one
shard, one anchor partition (``tally``) or one bounded batch of transforms in memory at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelgrove.llm import bwt
from pixelgrove.llm.arrays import (
    bounded_slices,
    split_ranges,
    expand_ranges,
    flatten_texts,
    to_list_array,
    run_start_mask,
    find_true_runs,
)
from pixelgrove.llm.routing import (
    ANCHOR_COUNTS_SCHEMA,
    BUCKET_ASSIGNMENTS_SCHEMA,
    WORD_BYTES,
    Shard,
    anchor_sizes,
    assign_anchor_buckets,
)
from pixelgrove.llm.tables import packed, unpack_columns, null_to_empty
from pixelgrove.llm.workers import configure_workers
from pixelgrove.runtime.layout import target_partition_count

TRANSFORMS_SCHEMA = (
    "bucket long, shard long, symbols binary, ids array<long>, stops array<long>"
)
PROGRESS_SCHEMA = "progress binary"
REPEATS_SCHEMA = "shard long, start long, length long"
REMOVALS_SCHEMA = "removed array<struct<start: long, length: long>>, kept binary"

MAX_WINDOW = 4096
MERGE_SYMBOLS = 1 << 15
SHARDS_PER_TASK = 4
# Per-row overhead added to the text size, so that empty documents also count towards shard size.
ROW_BYTES = 64
MAX_ID = 2**63 - 1


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Find all bytes in ``window``-byte substrings that also occur in a document with a smaller id.

    Adds ``removed``, the maximal duplicate spans as zero-based ``start`` and ``length``, and
    ``kept``, the remaining UTF-8 bytes. A span may split a character unless ``whole_characters``
    extends it to character boundaries. Substrings are matched against the original input and never
    cross document boundaries.

    Nothing is removed from texts that are null, empty or shorter than the window, and repeats
    within a single document are ignored. Rows with the same id are not deduplicated against each
    other. Null ids sort last.
    """
    if not WORD_BYTES <= window <= MAX_WINDOW:
        raise ValueError(f"The window must be from {WORD_BYTES} to {MAX_WINDOW} bytes")
    configure_workers(docs.sparkSession)
    total_bytes = (
        docs.agg(F.sum(F.octet_length(null_to_empty()) + ROW_BYTES)).first()[0] or 0
    )
    steps = _DedupTasks(window, total_bytes // shard_bytes + 1, whole_characters)
    num_partitions = max(
        target_partition_count(docs.sparkSession), steps.shards // SHARDS_PER_TASK
    )
    shards = (
        packed(
            docs,
            id=F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)),
            order=F.xxhash64("doc_id", "text"),
        )
        .withColumn("shard", F.pmod("order", F.lit(steps.shards)))
        .repartition(num_partitions, "shard")
    )

    def map_shards(
        step, state_df: DataFrame | None, schema: StructType | str
    ) -> DataFrame:
        """Apply ``step`` to each shard's documents, cogrouped with any state from earlier steps."""
        if state_df is None:
            return shards.groupBy("shard").applyInArrow(
                lambda rows: step(rows, None), schema
            )
        cogrouped = shards.groupBy("shard").cogroup(state_df.groupBy("shard"))
        return cogrouped.applyInArrow(lambda rows, state: step(rows, state), schema)

    assignments = None
    for pass_index in range(len(anchor_sizes(window))):
        anchor_counts = map_shards(
            partial(steps.census, pass_index),
            assignments,
            f"{ANCHOR_COUNTS_SCHEMA}, {PROGRESS_SCHEMA}",
        )
        grouped_counts = anchor_counts.repartition(num_partitions, "tally").groupBy(
            "tally"
        )
        assignments = grouped_counts.applyInArrow(
            _reduce_anchor_counts, f"{BUCKET_ASSIGNMENTS_SCHEMA}, {PROGRESS_SCHEMA}"
        )
        assignments = assignments.repartition(num_partitions, "shard")
    transforms = map_shards(
        steps.transform, assignments, TRANSFORMS_SCHEMA
    ).repartition(num_partitions, "bucket")
    duplicates = transforms.sortWithinPartitions("bucket").mapInArrow(
        steps.merge, REPEATS_SCHEMA
    )
    state_df = assignments.unionByName(
        duplicates.repartition(num_partitions, "shard"), allowMissingColumns=True
    )
    schema = StructType([shards.schema["row"], *StructType.fromDDL(REMOVALS_SCHEMA)])
    result = map_shards(steps.cut, state_df, schema)
    return unpack_columns(result, removed=F.col("removed"), kept=F.col("kept"))


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every character that overlaps a span found by :func:`find_duplicate_spans`.

    Fully duplicated documents are dropped. If the table has an ``n_chars`` column, it is recomputed
    for shortened documents. Everything else is unchanged.
    """
    rows = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("others"), "doc_id", "text"
    )
    has_duplicates = F.size("removed") > 0
    kept_text = F.col("kept").cast("string")
    row = F.col("others").withField(
        "text", F.when(has_duplicates, kept_text).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        char_count = F.when(has_duplicates, F.length(kept_text)).otherwise(
            F.col("others.n_chars")
        )
        row = row.withField("n_chars", char_count)
    retained_docs = find_duplicate_spans(rows, window, whole_characters=True).filter(
        ~has_duplicates | (kept_text != "")
    )
    return retained_docs.select(row.alias("row")).select("row.*")


def _reduce_anchor_counts(rows: pa.Table) -> pa.Table:
    """Assign buckets for one anchor partition, passing shard progress rows through unchanged."""
    assignments = assign_anchor_buckets(rows.filter(rows["progress"].is_null()))
    progress_rows = rows.select(["shard", "progress"]).drop_null()
    return pa.concat_tables(
        [assignments, progress_rows], promote_options="default"
    ).combine_chunks()


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps of the deduplication job, in execution order."""

    window: int
    shards: int
    whole_characters: bool

    def census(
        self, pass_index: int, docs: pa.Table, state: pa.Table | None
    ) -> pa.Table:
        """Count a shard's anchors and add a progress row that is returned with their assignments."""
        shard = self._shard(_sort_documents(docs), state, pass_index - 1)
        shard_id = docs["shard"][0]
        columns = shard.census(anchor_sizes(self.window)[pass_index])
        anchors = pa.table(
            columns | {"shard": pa.repeat(shard_id, len(columns["tally"]))}
        )
        progress_row = pa.table(
            {"tally": [shard_id], "shard": [shard_id], "progress": [shard.progress()]}
        )
        return pa.concat_tables(
            [anchors, progress_row], promote_options="default"
        ).combine_chunks()

    def transform(self, docs: pa.Table, state: pa.Table) -> pa.Table:
        shard = self._shard(_sort_documents(docs), state)
        passages = shard.passages()
        starts, window_counts, buckets = passages.take(np.argsort(passages[2]), axis=1)
        starts, window_counts, source_indices = split_ranges(
            starts, window_counts, MAX_WINDOW
        )
        buckets = buckets[source_indices]
        stops = starts + window_counts + self.window - 1
        tables = []
        for chunk in bounded_slices(stops - starts + 1, bwt.MAX_SYMBOLS):
            bucket_ids, counts = np.unique(buckets[chunk], return_counts=True)
            strings = [
                shard.data[start:stop]
                for start, stop in zip(starts[chunk], stops[chunk])
            ]
            transforms = bwt.build_transforms(strings, counts)
            symbols = np.split(transforms.symbols, np.cumsum(transforms.sizes)[:-1])
            columns = {
                "bucket": bucket_ids,
                "shard": pa.repeat(docs["shard"][0], len(bucket_ids)),
                "symbols": [part.tobytes() for part in symbols],
                "ids": to_list_array(shard.id_at(starts[chunk]), counts),
                "stops": to_list_array(stops[chunk], counts),
            }
            tables.append(pa.table(columns))
        return (
            pa.concat_tables(tables).combine_chunks()
            if tables
            else _empty_transforms_table()
        )

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge transforms in chunks of bounded symbol count. The input must be sorted by bucket.

        When a bucket spans chunks, transforms containing a first occurrence are carried over and
        merged with the next chunk. The rest can no longer affect the result.
        """
        carryover = []
        for batch in batches:
            for chunk in bounded_slices(
                np.diff(flatten_texts(batch["symbols"])[1]), MERGE_SYMBOLS
            ):
                rows = pa.concat_batches([*carryover, batch[chunk]])
                duplicates, has_first_occurrence = self._repeated_ranges(rows)
                buckets = rows["bucket"].to_numpy()
                carryover = [
                    rows.filter(has_first_occurrence & (buckets == buckets[-1]))
                ]
                yield duplicates

    def cut(self, docs: pa.Table, state: pa.Table) -> pa.Table:
        docs = _sort_documents(docs)
        shard = self._shard(docs, state)
        duplicates = state.select(["start", "length"]).drop_null()
        is_duplicate = np.zeros(len(shard.data), bool)
        is_duplicate[
            expand_ranges(
                duplicates["start"].to_numpy(), duplicates["length"].to_numpy()
            )
        ] = True
        windows, representatives = shard.stand_ins()
        is_duplicate[windows] = is_duplicate[representatives] | (
            shard.id_at(windows) > shard.id_at(representatives)
        )
        removed, kept = zip(
            *(
                self._cut_document(
                    shard.data[start:stop].tobytes(), is_duplicate[start:stop]
                )
                for start, stop in zip(shard.bounds, shard.bounds[1:])
            )
        )
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
        return pa.table(
            {"row": docs["row"], "removed": pa.array(removed, spans_type), "kept": kept}
        )

    def _shard(
        self, docs: pa.Table, state: pa.Table | None, pass_index: int = -1
    ) -> Shard:
        """Build a shard and apply the ``state`` from pass ``pass_index`` (the last by default)."""
        texts = pc.struct_field(docs["row"], "text").fill_null("")
        shard = Shard(docs["id"].to_numpy(), texts, self.window, self.shards)
        if state is not None:
            shard.resume(state["progress"].drop_null()[0].as_py())
            assignments = state.filter(state["marks"].is_valid())
            shard.apply(anchor_sizes(self.window)[pass_index], assignments)
        return shard

    def _repeated_ranges(
        self, rows: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the duplicate window ranges and a mask of the rows containing a first occurrence.

        A window is a duplicate if its suffix interval includes an earlier document.
        """
        row_indices, string_indices, lengths, intervals = _merge_suffixes(
            rows, self.window
        )
        ids = rows["ids"].flatten().to_numpy()[string_indices]
        min_ids = np.full(len(ids) + 1, MAX_ID)
        np.minimum.at(min_ids, intervals, ids)
        is_full_window = lengths >= self.window
        is_later_doc = ids > min_ids[intervals]
        has_first_occurrence = np.zeros(len(rows), bool)
        has_first_occurrence[row_indices[is_full_window & ~is_later_doc]] = True

        starts = rows["stops"].flatten().to_numpy()[string_indices] - lengths
        packed_offsets = np.sort(
            (row_indices << 40 | starts)[is_full_window & is_later_doc]
        )
        run_starts = np.flatnonzero(
            run_start_mask(packed_offsets - np.arange(len(packed_offsets)))
        )
        columns = {
            "shard": rows["shard"].take(packed_offsets[run_starts] >> 40),
            "start": packed_offsets[run_starts] & (1 << 40) - 1,
            "length": np.diff(run_starts, append=len(packed_offsets)),
        }
        return pa.record_batch(columns), has_first_occurrence

    def _cut_document(
        self, content: bytes, is_duplicate: np.ndarray
    ) -> tuple[list[tuple], bytes]:
        """Return the byte spans covered by duplicate windows, and the remaining bytes."""
        if not is_duplicate.any():
            return [], content
        bounds = [0]
        for start, window_count in np.transpose(find_true_runs(is_duplicate)).tolist():
            stop = start + window_count + self.window - 1
            while self.whole_characters and _is_utf8_continuation(content, start):
                start -= 1
            while self.whole_characters and _is_utf8_continuation(content, stop):
                stop += 1
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = stop
            else:
                bounds += start, stop
        bounds.append(len(content))
        removed = [
            (start, stop - start) for start, stop in zip(bounds[1::2], bounds[2::2])
        ]
        return removed, b"".join(
            content[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


def _merge_suffixes(rows: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return the transform index, string index, length and merged interval of each suffix.

    Duplicate passages produce identical transforms that interleave the same way, so each distinct
    transform is merged only once.
    """
    encoded = rows["symbols"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = rows["ids"].value_lengths().to_numpy()
    symbols, bounds = flatten_texts(encoded.dictionary)
    transforms = bwt.Transforms(
        symbols, np.diff(bounds), counts[np.unique(codes, return_index=True)[1]]
    )
    interleave, lcp = bwt.merge_transforms(transforms, window)
    intervals = np.empty_like(interleave)
    intervals[interleave] = np.cumsum(lcp < window)
    string_indices, lengths = transforms.suffixes

    sizes = transforms.sizes[codes]
    suffix_indices = expand_ranges(bounds[codes], sizes)
    index_offsets = np.repeat(
        np.cumsum(counts) - np.cumsum(transforms.strings)[codes], sizes
    )
    row_indices = np.repeat(np.arange(len(rows)), sizes)
    return (
        row_indices,
        string_indices[suffix_indices] + index_offsets,
        lengths[suffix_indices],
        intervals[suffix_indices],
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("id", "ascending"), ("order", "ascending")])


def _is_utf8_continuation(content: bytes, position: int) -> bool:
    return 0 < position < len(content) and content[position] & 0xC0 == 0x80


def _empty_transforms_table() -> pa.Table:
    long_type = pa.int64()
    list_type = pa.list_(pa.int64())
    fields = dict(
        bucket=long_type,
        shard=long_type,
        symbols=pa.binary(),
        ids=list_type,
        stops=list_type,
    )
    return pa.schema(fields).empty_table()
