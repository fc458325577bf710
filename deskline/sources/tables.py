"""Readers for the landed tables a deployment keeps as Parquet.

Each table lives at ``<tables_dir>/<name>.parquet``.  Reads are lazy: column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskline.operators.spread import spread_scan
from deskline.workers import ship_package


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ticket rows as landed from exports: every field as text, plus lineage.

    Spread over all task slots when the files hold fewer splits than that
    (hash of the landing position, so the spread is repeatable).
    """
    return spread_scan(read_table(spark, tables_dir, "tickets"), "source_file", "sheet_row")


def intake_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, tables_dir, "intake_events"), "submission_id")


def kb_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kb_files")


def kb_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kb_vectors")


def query_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_vectors")


def agent_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, tables_dir, "agent_replies"), "reply_id")


def ticket_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticket_workbooks")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")
