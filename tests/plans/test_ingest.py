"""Tests for ingesting directory trees into a table of valid images and a quarantine table."""

import pyarrow.parquet as pq
import pytest

from pixelgrove.plans.ingest import ingest_directories
from pixelgrove.sources.trees import ScanConfig
from tests.support.builders import (
    ERROR_PAGE,
    make_noise_image,
    create_file_tree,
    read_file_tree,
)
from tests.support.formats import write_bmp, write_png, write_tiff

IMAGE = make_noise_image(3, 5)
TREES = {
    "one": {
        "k/a.png": write_png(IMAGE),
        "k/b.png": write_bmp(IMAGE),
        "k/c.txt": b"skipped",
    },
    "two": {"k/a.png": ERROR_PAGE, "d.tiff": write_tiff(IMAGE), "k/empty.png": b""},
}


@pytest.mark.parametrize("tiff", [False, True])
def test_stores_valid_files_and_quarantines_unreadable_files(
    spark, tmp_path, results, tiff
):
    roots = {
        name: create_file_tree(tmp_path / name, files) for name, files in TREES.items()
    }
    create_file_tree(results / "quarantine", {"part-0-earlier.parquet": b"stale"})
    ingested_rows = ingest_directories(
        spark, roots, str(results), ScanConfig("*.{png,tiff}"), tiff=tiff
    ).collect()
    quarantined_fields = ("quarantined", None, None, None)
    assert sorted(row[:7] for row in ingested_rows) == [
        ("one", "k/a.png", "k", "stored", "png", 5, 3),
        ("one", "k/b.png", "k", "stored", "bmp", 5, 3),
        (
            "two",
            "d.tiff",
            None,
            *(("stored", "tiff", 5, 3) if tiff else quarantined_fields),
        ),
        ("two", "k/a.png", "k", *quarantined_fields),
    ]
    assert all(row.content == TREES[row.collection][row.path] for row in ingested_rows)
    assert pq.read_table(results / "quarantine").num_rows == 2 - tiff
    assert all(read_file_tree(roots[name]) == TREES[name] for name in TREES)


def test_rejects_output_path_overlapping_source(spark, root):
    with pytest.raises(ValueError, match="overlaps"):
        ingest_directories(spark, {"photos": root}, root)
