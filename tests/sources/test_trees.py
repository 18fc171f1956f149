"""Tests for reading, listing and writing directory trees."""

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from pixelgrove.sources import walking
from pixelgrove.sources.trees import ScanConfig, scan_files, scan_first_available
from tests.support.builders import make_files_df, create_file_tree, read_file_tree
from tests.support.compare import collect_by_path

TREE_SCANS = [ScanConfig(method="list"), ScanConfig(method="walk")]
SCANNED_FILES = {
    "top.jpg": b"1",
    "Class A/x.jpg": b"22",
    "A+B/50% %41.jpg": b"22",
    "A+B/#1 at 12:30?.jpg": b"22",
    "Pêlune, d'Hiver /a=1/[x] {y}*.jpg": b"333",
    "/".join(["deep"] * 12) + "/x.jpg": b"4",
}
SKIPPED_FILES = {
    "Class A/b.JPG": b"x",
    "Class A/c.jpeg": b"x",
    "Class A/d.jpg.gz": b"not compressed",
    "Class A/empty.jpg": b"",
    "Class A/_h.jpg": b"x",
    "Class A/_metadata.jpg": b"x",
    "Class A/.h.jpg": b"x",
    "_lot=1/x.jpg": b"x",
    ".trash/x.jpg": b"x",
}


@pytest.fixture
def root(tmp_path):
    return create_file_tree(
        tmp_path / "photos [2025] 5%", SCANNED_FILES | SKIPPED_FILES
    )


@pytest.mark.parametrize("scan", TREE_SCANS)
@pytest.mark.parametrize("spelling", ["{}", "file://{}/"])
def test_scan_preserves_relative_paths(spark, root, spelling, scan):
    files_df = scan_files(spark, spelling.format(root), scan)
    assert files_df.columns == ["path", "modification_time", "length", "content"]
    assert collect_by_path(files_df, "content") == SCANNED_FILES
    assert collect_by_path(files_df, "length") == {
        path: len(content) for path, content in SCANNED_FILES.items()
    }


def test_packed_scan_matches_directory_scan(spark, tmp_path):
    make_files_df(spark, SCANNED_FILES | SKIPPED_FILES).write.parquet(
        str(tmp_path / "packed")
    )
    files_df = scan_files(spark, str(tmp_path / "packed"), ScanConfig(method="packed"))
    assert collect_by_path(files_df, "content") == SCANNED_FILES


@pytest.mark.parametrize("method", ["list", "walk"])
@pytest.mark.parametrize(
    "glob, names",
    [
        ("*.JPG", ["b.JPG"]),
        ("*.{JPG,jpeg}", ["b.JPG", "c.jpeg"]),
        ("[!x].jp?*", ["c.jpeg", "d.jpg.gz"]),
    ],
)
def test_scan_filters_by_glob(spark, root, method, glob, names):
    matched_files = collect_by_path(
        scan_files(spark, root, ScanConfig(glob, method)), "length"
    )
    assert sorted(matched_files) == [f"Class A/{name}" for name in names]


def test_scan_lists_files_on_executors_by_default(spark, root):
    assert scan_files(spark, root).inputFiles() == []


def test_lists_large_directory_in_bounded_batches(spark, tmp_path):
    files = {f"bulk/{n}.jpg": b"x" for n in range(300)} | {
        f"bulk/{n}/y": b"x" for n in range(40)
    }
    root = create_file_tree(tmp_path, files)
    batches = list(
        walking._iter_listing_batches(
            f"file:{root}", 16, iter([pa.record_batch({"path": [""]})])
        )
    )
    assert len(batches) > 300 / 16 and max(map(len, batches)) == 16
    assert collect_by_path(
        walking.list_files(spark, root, 16), "length"
    ) == dict.fromkeys(files, 1)


@pytest.mark.parametrize("scan", TREE_SCANS)
def test_empty_root_returns_no_rows_and_missing_root_raises(spark, tmp_path, scan):
    assert scan_files(spark, str(tmp_path), scan).count() == 0
    with pytest.raises(FileNotFoundError, match="absent"):
        scan_files(spark, str(tmp_path / "absent"), scan)


def test_scan_combines_small_files_into_few_partitions(spark, tmp_path):
    root = create_file_tree(tmp_path, {f"a/{i}.jpg": b"x" for i in range(500)})
    assert (
        scan_files(spark, root).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_scans_only_first_available_root(spark, root, tmp_path):
    roots = {
        "gone": str(tmp_path / "absent"),
        "unknown store": "nowhere://bucket/photos",
        "copy": root,
        "older copy": create_file_tree(tmp_path / "older", {"old.jpg": b"x"}),
    }
    assert collect_by_path(
        scan_first_available(spark, roots), "root_name"
    ) == dict.fromkeys(SCANNED_FILES, "copy")


def test_scan_error_lists_all_attempted_roots(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="main.*fallback"):
        scan_first_available(
            spark, {"main": f"{tmp_path}/a", "fallback": f"{tmp_path}/b"}
        )


@pytest.mark.parametrize("entries_per_visit", [8, walking.ENTRIES_PER_VISIT])
def test_listing_finds_hidden_and_empty_files(spark, root, entries_per_visit):
    listing_df = walking.list_files(spark, root, entries_per_visit)
    assert (
        collect_by_path(walking.read_contents(listing_df, root), "content")
        == SCANNED_FILES | SKIPPED_FILES
    )


def test_list_and_walk_return_matching_modification_times(spark, root):
    listed, walked = (
        collect_by_path(scan_files(spark, root, scan), "modification_time")
        for scan in TREE_SCANS
    )
    assert all(
        abs(listed[path] - walked[path]).total_seconds() < 0.002
        for path in SCANNED_FILES
    )


def test_write_tree_writes_all_files_idempotently(spark, tmp_path):
    files = SCANNED_FILES | SKIPPED_FILES
    for _ in range(2):
        assert walking.write_tree(
            make_files_df(spark, files), str(tmp_path / "new root")
        ) == len(files)
        assert read_file_tree(tmp_path / "new root") == files


@pytest.mark.parametrize("path", ["../outside.jpg", "/absolute.jpg", "a//b.jpg"])
def test_write_tree_rejects_unsafe_paths(spark, tmp_path, path):
    with pytest.raises(PythonException, match="plain path"):
        walking.write_tree(make_files_df(spark, {path: b"x"}), str(tmp_path / "root"))
    assert read_file_tree(tmp_path) == {}
