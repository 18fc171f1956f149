"""Tests for distributing code to executors."""

import zipfile
from pathlib import Path

from pyspark import SparkFiles

from pixelgrove.runtime import shipping


def test_distributes_full_package_only_once(spark):
    for _ in range(2):
        shipping.distribute_package(spark)
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("pixelgrove-*.zip")
    modules = set(zipfile.ZipFile(archive).namelist())
    assert {"pixelgrove/__init__.py", "pixelgrove/functions/resampling.py"} <= modules


def test_publishes_archive_to_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(shipping, "is_one_machine", lambda spark: False)
    uri = shipping.publish_archive(spark, ".zip", [("a/b.txt", b"content")])
    archive = Path(uri.removeprefix("file:"))
    assert archive.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert zipfile.ZipFile(archive).read("a/b.txt") == b"content"
