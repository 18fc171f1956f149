"""Tests for upserting uploads into a feature store and resuming an interrupted extraction."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelgrove.plans.store import FeatureStore, featurize_incremental
from pixelgrove.sources.commits import AppendOnlyDataset
from tests.support.builders import (
    ERROR_PAGE,
    make_files_df,
    make_noise_image,
    make_uploads_df,
)
from tests.support.compare import collect_by_path, get_shuffle_row_counts
from tests.support.formats import write_png


@dataclass(frozen=True)
class WidthExtractor:
    """Stub extractor that returns the image width and a run marker. Raises at width `fails_at`."""

    mark: int = 0
    fails_at: int = -1

    def __call__(self, pixels):
        width = F.when(
            pixels.width == self.fails_at, F.raise_error("executor lost")
        ).otherwise(pixels.width)
        return F.array(width, F.lit(self.mark)).cast("array<float>")


def png(width: int) -> bytes:
    return write_png(make_noise_image(2, width))


FILES = {
    "k/same": png(1),
    "k/replaced": png(2),
    "k/tied": png(3),
    "k/damaged": ERROR_PAGE,
}
UPLOADS = [
    (1, "k/replaced", 5, png(11)),
    (2, "k/replaced", 5, png(12)),
    (2, "k/replaced", 5, png(12)),
    (3, "k/replaced", 4, png(13)),
    (4, "k/replaced", 9, png(14)[:-5]),
    (5, "k/tied", 0, png(15)),
    (6, "k/same", -1, png(16)),
    (7, "k/damaged", -1, png(17)),
    (8, "new", 0, png(18)),
    (9, "never", 0, None),
]


@pytest.fixture
def store(spark, tmp_path):
    def open_store(**extractor_kwargs) -> FeatureStore:
        return FeatureStore(spark, str(tmp_path), WidthExtractor(**extractor_kwargs))

    open_store().rebuild(make_files_df(spark, FILES))
    return open_store


def test_only_newer_readable_versions_are_extracted(spark, store):
    store(mark=1).merge(make_uploads_df(spark, UPLOADS))
    store(mark=2).merge(make_uploads_df(spark, UPLOADS))
    expected = {
        "k/same": [1, 0],
        "k/replaced": [12, 1],
        "k/tied": [3, 0],
        "k/damaged": [17, 1],
        "new": [18, 1],
    }
    assert collect_by_path(store().read(), "features") == expected
    assert collect_by_path(store().read(), "upload_id") == dict(
        zip(expected, [None, 2, None, 7, 8])
    )


def test_failed_merge_leaves_store_unchanged(spark, store):
    features_before = collect_by_path(store().read(), "features")
    with pytest.raises(Exception, match="executor lost"):
        store(fails_at=18).merge(make_uploads_df(spark, UPLOADS))
    assert collect_by_path(store().read(), "features") == features_before


@pytest.mark.parametrize("ties_by_id, winner", [(False, 1), (True, 2)])
def test_upload_id_breaks_timestamp_ties_across_merges_only_when_enabled(
    spark, store, ties_by_id, winner
):
    for upload_id in (1, 2):
        store().merge(
            make_uploads_df(spark, [(upload_id, "new", 3, png(5))]),
            ties_by_id=ties_by_id,
        )
    assert collect_by_path(store().read(), "upload_id")["new"] == winner


def test_large_merge_does_not_shuffle_content(
    spark, store, tiny_broadcasts, with_setting
):
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with_setting("spark.sql.adaptive.enabled", "false")
    changes_df = store().changes(
        make_uploads_df(spark, UPLOADS).repartition(9).checkpoint()
    )
    assert (
        len(changes_df.collect()) == 3
        and get_shuffle_row_counts(changes_df, "content") == []
    )


@pytest.fixture
def stored_table(spark, tmp_path_factory):
    """Return a factory that builds a Parquet table of files with two rows per part file."""

    def create_files_table(files: dict[str, bytes]):
        table_dir = tmp_path_factory.mktemp("files")
        rows = list(files.items())
        for offset in range(0, len(rows), 2):
            table = pa.table(
                list(zip(*rows[offset : offset + 2])), names=["path", "content"]
            )
            pq.write_table(table, table_dir / f"part {offset}.parquet")
        return spark.read.parquet(str(table_dir))

    return create_files_table


def test_each_source_part_file_is_read_by_one_batch(
    stored_table, tmp_path, monkeypatch
):
    scanned_file_counts = []

    def record_scanned_files(dataset, df):
        df.select("path").collect()
        plan = df._jdf.queryExecution().sparkPlan()
        scanned_file_counts.append(
            plan.collectLeaves().head().selectedPartitions().totalNumberOfFiles()
        )

    monkeypatch.setattr(AppendOnlyDataset, "append", record_scanned_files)
    files_df = stored_table({f"k/{i}": png(1) for i in range(36)})
    featurize_incremental(files_df, str(tmp_path), WidthExtractor(), files_per_slice=2)
    assert scanned_file_counts == [1] * 18


def test_retry_processes_only_remaining_files(stored_table, tmp_path):
    files_df = stored_table(
        {f"k/{width}": png(width) for width in range(1, 31)} | {"k/x": ERROR_PAGE}
    )
    extractors = iter([WidthExtractor(mark=1)] * 2)

    def fail_on_third_batch(pixels):
        return next(
            extractors, lambda _: F.raise_error("executor lost").cast("array<float>")
        )(pixels)

    with pytest.raises(Exception, match="executor lost"):
        featurize_incremental(
            files_df, str(tmp_path), fail_on_third_batch, files_per_slice=8
        )
    result_df = featurize_incremental(
        files_df, str(tmp_path), WidthExtractor(mark=2), files_per_slice=8
    )
    attempts = collect_by_path(result_df, "attempt")
    assert len(attempts) == 31 and set(attempts.values()) == {1, 2}
    assert {
        path: features[1]
        for path, features in collect_by_path(result_df, "features").items()
    } == attempts

    commits = set(tmp_path.iterdir())
    assert (
        collect_by_path(
            featurize_incremental(files_df, str(tmp_path), WidthExtractor(mark=3)),
            "attempt",
        )
        == attempts
    )
    assert set(tmp_path.iterdir()) == commits


def test_incremental_run_processes_only_new_files(stored_table, tmp_path):
    existing_files, new_files = (
        {f"{name}/{i}": png(1) for i in range(21)} for name in "ab"
    )
    featurize_incremental(stored_table(existing_files), str(tmp_path), WidthExtractor())
    result_df = featurize_incremental(
        stored_table(existing_files | new_files), str(tmp_path), WidthExtractor()
    )
    assert collect_by_path(result_df, "attempt") == dict.fromkeys(
        existing_files, 1
    ) | dict.fromkeys(new_files, 2)
