"""Knowledge-base documents: Markdown files as one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.sources.folders import list_files, read_files


def normalize_line_ends(c):
    return F.replace(c, F.lit("\r\n"), F.lit("\n"))


def is_document(path: Column) -> Column:
    """Whether the path ends in '.md' exactly and none of its parts starts with '.'."""
    return path.endswith(".md") & ~F.exists(F.split(path, "/"), lambda part: part.startswith("."))


def documents_from_listing(kb_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents of a file listing (file_id, path, content, ...).

    A file is a document when its path ends in '.md' exactly (case counts) and
    no part of the path starts with '.'.  Names starting with '_' are kept and
    empty files are documents with text ''.  Text has every CRLF turned into LF.
    The columns named in ``keep`` come along.
    """
    return (kb_files
            .filter(is_document(F.col("path")))
            .select("file_id", "path", normalize_line_ends(F.col("content")).alias("text"), *keep))


def documents_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Documents read straight from a folder tree of Markdown files: file_id, path, text.

    The rules are those of :func:`documents_from_listing`.  ``path`` is relative to the
    folder, with names as they are on disk; the file id is a 64-bit hash of it.
    """
    content = read_files(list_files(spark, folder).where(is_document(F.col("path"))), folder)
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return content.select(F.xxhash64("path").alias("file_id"), "path", normalize_line_ends(text).alias("text"))
