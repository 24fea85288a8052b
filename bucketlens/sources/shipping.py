"""Distribute the library to executors, for the few steps that run Python in tasks."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from bucketlens.sources.filesystem import FileSystem
from bucketlens.sources.scratch import application_path

_shipped_to: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = application_path(spark, "code") + ".zip"
        fs = FileSystem(spark, path)
        fs.create_bytes(path, buffer.getvalue())
        sc.addPyFile(fs.qualified(path))
        _shipped_to.add(sc.applicationId)
