"""Distribute this package to Python workers, regardless of where the application was launched."""

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from importlib import resources
from weakref import WeakSet

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from pixelgrove.runtime.storage import (
    join_path,
    is_one_machine,
    get_shared_dir,
    write_bytes,
)

PACKAGE = "pixelgrove"

_shipped_contexts = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc not in _shipped_contexts:
        modules = _iter_module_sources(resources.files(PACKAGE), PACKAGE)
        sc.addPyFile(publish_archive(spark, ".zip", modules))
        _shipped_contexts.add(sc)


def publish_archive(
    spark: SparkSession, ending: str, entries: Iterable[tuple[str, bytes]]
) -> str:
    """Write ``(name, content)`` entries to a new zip archive for executors and return its URI.

    On a cluster, the archive is written to the shared directory. In local mode, it is written under
    the SparkFiles root directory, so it is cleaned up when the application exits.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for entry_name, content in entries:
            archive.writestr(entry_name, content)
    is_local = is_one_machine(spark)
    folder = (
        f"file:{SparkFiles.getRootDirectory()}" if is_local else get_shared_dir(spark)
    )
    archive_name = f"{PACKAGE}-{uuid.uuid4().hex}{ending}"
    return write_bytes(
        spark, join_path(folder, "code", archive_name), buffer.getvalue()
    )


def _iter_module_sources(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
