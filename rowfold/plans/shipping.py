"""Distribute this package to Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from rowfold.plans.workspace import get_checkpoint_dir
from rowfold.sources.files import HadoopDirectory

PACKAGE_DIR = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = f"{PACKAGE_DIR.name}-modules.zip"
# Spark rejects a second archive with the same name, so jobs starting in concurrent threads must not each add one.
_SHIPPING_LOCK = Lock()


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to the executors via the checkpoint directory, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _SHIPPING_LOCK:
        if PACKAGE_DIR.is_dir() and not any(
            path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            staging_dir = HadoopDirectory(
                spark, get_checkpoint_dir(spark)
            ).new_temporary_child("modules")
            HadoopDirectory(spark, staging_dir).publish(
                ARCHIVE_NAME, _build_module_archive()
            )
            spark.sparkContext.addPyFile(f"{staging_dir}/{ARCHIVE_NAME}")


def _build_module_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
