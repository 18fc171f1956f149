"""Tests for pruning similar images from a directory tree and from a table of files."""

import pyarrow.parquet as pq
import pytest

from pixelgrove.plans.thin import thin_table, thin_tree
from tests.support import plain
from tests.support.builders import (
    make_files_df,
    make_noise_image,
    make_sample_files,
    create_file_tree,
    read_file_tree,
)
from tests.support.compare import assert_rows_equal
from tests.support.formats import read_image, write_tiff

FILES = make_sample_files()
MANIFEST = plain.manifest(
    {
        path: plain.perceptual_hash(read_image(data))
        for path, data in FILES.items()
        if plain.has_image_extension(path)
    }
)
DROPPED = {row["path"] for row in MANIFEST if row["action"] == "drop"}
RETAINED_FILES = {
    path: content for path, content in FILES.items() if path not in DROPPED
}


def test_output_tree_excludes_only_dropped_files(spark, root, results):
    assert_rows_equal(thin_tree(spark, root, str(results)).drop("phash"), MANIFEST)
    assert len(DROPPED) == 46
    assert read_file_tree(results) == RETAINED_FILES
    assert read_file_tree(root) == FILES


def test_interrupted_copy_requires_resume_flag(spark, root, results):
    create_file_tree(results, {"loose.jpg": FILES["loose.jpg"]})
    with pytest.raises(FileExistsError):
        thin_tree(spark, root, str(results))
    thin_tree(spark, root, str(results), resume=True)
    assert read_file_tree(results) == RETAINED_FILES


def test_rejects_missing_root_and_target_inside_root(spark, root, results):
    with pytest.raises(FileNotFoundError, match="missing"):
        thin_tree(spark, f"{root}-missing", str(results))
    with pytest.raises(ValueError, match="overlaps"):
        thin_tree(spark, root, f"{root}/thinned")


def test_thin_table_overwrites_all_three_output_datasets(spark, results):
    thin_table(make_files_df(spark, {"earlier/x.png": b""}), str(results))
    assert_rows_equal(thin_table(make_files_df(spark, FILES), str(results)), MANIFEST)
    remaining = pq.read_table(results / "remaining_files")
    assert remaining.column_names == ["path", "modification_time", "length", "content"]
    assert {
        row["path"]: row["content"] for row in remaining.to_pylist()
    } == RETAINED_FILES
    dropped_by_folder = {
        row["folder"]: row["files_dropped"]
        for row in pq.read_table(results / "summary").to_pylist()
    }
    assert dropped_by_folder["lot/Red, Ripe"] == 16


@pytest.mark.parametrize(
    "tiff, actions", [(False, {"unreadable"}), (True, {"keep", "drop"})]
)
def test_tiff_files_are_pruned_only_when_enabled(spark, results, tiff, actions):
    files_df = make_files_df(
        spark, {f"k/{n}.tiff": write_tiff(make_noise_image(8, 8, n)) for n in range(3)}
    )
    manifest_df = thin_table(files_df, str(results), keep=2, tiff=tiff)
    assert {row.action for row in manifest_df.collect()} == actions


def test_thin_table_rejects_output_path_overlapping_source(spark, tmp_path):
    source_path = str(tmp_path / "earlier run" / "remaining_files")
    make_files_df(spark, FILES).write.parquet(source_path)
    with pytest.raises(ValueError, match="overlaps"):
        thin_table(spark.read.parquet(source_path), str(tmp_path / "earlier run"))
