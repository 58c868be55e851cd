"""Distribute the package to executors so that Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from ledgerkit.session import shared_folder, unique_name
from ledgerkit.warehouse.files import HadoopFileSystem

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package to all current and future executors, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs = HadoopFileSystem(spark, shared_folder(spark))
    zip_path = f"{fs.root}/{unique_name(package_dir.name)}.zip"
    fs.write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
