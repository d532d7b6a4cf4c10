"""Distribute this library to the executors for jobs that run Python code on them."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import SparkSession

from sirenlake.storage import files, scratch

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so that executors can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files("sirenlake"), "sirenlake"
            ):
                archive.writestr(name, source)
        path = f"{scratch.make_scratch_folder(spark, 'code')}/sirenlake-workers.zip"
        files.write_new_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify(spark, path))
        _shipped_to.add(spark.sparkContext)
