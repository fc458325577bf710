"""Files of a folder tree, listed and read by tasks.

Spark's own readers leave out names starting with '_' and escape others.  Here names are
as they are on disk, and only those at the top of the folder pass through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from deskline.operators.spread import spread
from deskline.workers import ship_package


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder named by path or address, and its path there."""
    return pafs.FileSystem.from_uri(folder.replace("file:/", "/", 1) if re.match("file:/[^/]", folder) else folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, relative to the folder, of every file at any depth."""
    ship_package(spark)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        for batch in batches:
            found = []
            for name in batch["path"]:
                entry = store.get_file_info(f"{root}/{name}")
                inner = store.get_file_info(pafs.FileSelector(entry.path, recursive=True)) if entry.type == pafs.FileType.Directory else [entry]
                found += [f.path[len(root):].lstrip("/") for f in inner if f.is_file]
            yield pd.DataFrame({"path": found}, dtype="object")

    store, root = open_folder(folder)
    top = [(f.base_name,) for f in store.get_file_info(pafs.FileSelector(root))]
    return spread(spark.createDataFrame(top, "path string")).mapInPandas(find, "path string")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """``path`` and ``content`` of the listed files, one file in memory at a time."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(f"{root}/{path}") as file:
                    yield pd.DataFrame({"path": [path], "content": [file.read()]})

    return spread(files.select("path")).mapInPandas(read, "path string, content binary")
