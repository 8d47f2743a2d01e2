"""Distribute this package to executors so that tasks can import it without installation."""

import io
from importlib.resources import files
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import SparkSession

from clipwise.sources import folders
from clipwise.sources.scratch import create_temp_dir

_PACKAGE = "clipwise"
_LOCK = Lock()
_SHIPPED_APP_IDS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to all current and future executors, once per application."""
    sc, buffer = spark.sparkContext, io.BytesIO()
    with _LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS:
            return
        with ZipFile(buffer, "w") as archive:
            _add_sources(archive, files(_PACKAGE), _PACKAGE)
        path = folders.join_path(
            create_temp_dir(spark, "code"), f"{_PACKAGE}-{uuid4().hex}.zip"
        )
        sc.addPyFile(folders.write_bytes(spark, path, buffer.getvalue()))
        _SHIPPED_APP_IDS.add(sc.applicationId)


def _add_sources(archive: ZipFile, directory, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
