"""Distribute the library's code to the executors' Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from holdfast.sources import files
from holdfast.sources.scratch import new_scratch_path

_lock = threading.Lock()
_shipped_application_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package once per application, so tasks can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was imported from an archive that `--py-files` already shipped.
        if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_application_ids.add(sc.applicationId)
