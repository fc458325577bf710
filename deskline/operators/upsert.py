"""Keeping one current row per ticket number.

The current version of a ticket is its row with the latest ``loaded_at``,
then the greatest ``source_file``, then the greatest ``sheet_row``.  The pick
is an aggregate (``max`` of an ordered struct), so every task reduces its own
rows before the shuffle.

The stored table is partitioned into hash buckets of ``number``.  A merge
reads only the buckets its batch touches (partition pruning), picks the
winners over old and new rows, cuts the lineage, and overwrites just those
buckets (dynamic partition overwrite).  Buckets the batch does not touch are
never rewritten; replaying a batch gives the same winners, so it changes
nothing; an older batch loaded late cannot replace a newer row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline import storage
from deskline.schema import TICKET_FIELDS

ORDER = ["loaded_at", "source_file", "sheet_row"]
DEFAULT_BUCKETS = 256
ROWS_PER_FILE = 2_000_000


def latest_per_number(df: DataFrame) -> DataFrame:
    """One row per number: the 18 fields and ``loaded_at`` of its winning row."""
    others = [c for c in df.columns if c not in ORDER and c != "number"]
    best = F.max(F.struct(*ORDER, *others)).alias("best")
    return df.groupBy("number").agg(best).select(
        "number", *[F.col(f"best.{c}").alias(c) for c in ORDER + others])


def bucket_of_number(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("number"), F.lit(n_buckets)).cast("int")


def touched_buckets(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The stored rows of all buckets that ``incoming`` has rows for."""
    # At most n_buckets small ints: a static filter, so only touched partitions are scanned.
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    return stored.filter(F.col("bucket").isin(touched))


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge cleaned rows (18 fields plus lineage) into the table at ``target``."""
    cols = [*TICKET_FIELDS, *ORDER]
    incoming = batch.select(*cols).withColumn("bucket", bucket_of_number(n_buckets))
    stored = storage.try_read_parquet(spark, target)
    if stored is not None:
        incoming = incoming.unionByName(touched_buckets(stored, incoming).select(*cols, "bucket"))
    return replace_buckets(latest_per_number(incoming.drop("bucket")), target, n_buckets)


def replace_buckets(rows: DataFrame, target: str, n_buckets: int) -> DataFrame:
    """Overwrite the buckets of ``target`` that ``rows`` fall in, and return the whole table."""
    rows = storage.cut_lineage(rows.withColumn("bucket", bucket_of_number(n_buckets)))
    # Each touched bucket is written by several tasks when it is large (about
    # ROWS_PER_FILE rows per file), never by one task per bucket.
    files_per_bucket = max(1, -(-rows.count() // (n_buckets * ROWS_PER_FILE)))
    sub = F.pmod(F.xxhash64("number", F.lit("file")), F.lit(files_per_bucket))
    (rows.repartition("bucket", sub)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))
    return rows.sparkSession.read.parquet(target)


def current_rows(table: DataFrame) -> DataFrame:
    """The 18 clean fields plus ``loaded_at`` of a merged table."""
    return table.select(*TICKET_FIELDS, "loaded_at")
