"""Tests for the shared directory and the path checks that stop jobs overwriting their sources."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pixelgrove.runtime import storage


def mock_session_without_shared_dir(master: str) -> SimpleNamespace:
    """Return a mock SparkSession with no shared directory configured."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_writes_intermediate_results_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_parts = set(checkpoint_dir.rglob("part-*"))
    assert storage.materialize(spark.range(10)).count() == 10
    assert set(checkpoint_dir.rglob("part-*")) - existing_parts
    assert Path(storage.make_scratch_path(spark, "trial")).parent == checkpoint_dir


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(mock_session_without_shared_dir("yarn"))


def test_local_session_creates_and_reuses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_dir("local[2]")
    shared_dir = storage.get_shared_dir(session)
    assert (
        Path(shared_dir).parent == tmp_path
        and storage.get_shared_dir(session) == shared_dir
    )


@pytest.mark.parametrize(
    "target", ["/data/photos", "file:///data/photos/", "/data", "/data/photos/out"]
)
def test_rejects_target_overlapping_source(spark, target):
    with pytest.raises(ValueError, match="overlaps"):
        storage.validate_no_path_overlap(spark, "/data/photos", target)


def test_allows_target_sharing_name_prefix_with_source(spark):
    storage.validate_no_path_overlap(spark, "/data/photos", "/data/photos-thinned")
