"""Making this package importable by Python workers on every executor.

Arrow-batched stages (chunking, encoding, search kernels, generation,
workbook decoding) run this package's code inside Python workers.  Those
workers do not see the driver's import path, so the package is zipped once
per Spark application and shipped with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def _zip_package() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="deskline-pkg-")
    target = os.path.join(out_dir, "deskline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("deskline", os.path.relpath(full, root)))
    return target


def ship_package(spark: SparkSession | None = None) -> None:
    """Add this package to the Python path of every executor, once per application."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        sc.addPyFile(_zip_package())
        _shipped.add(key)
