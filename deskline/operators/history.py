"""Every version of every ticket, with the time during which it was the current one.

The stored table keeps one row for each load that a ticket appeared in, also where the
load brought nothing new: a load that arrives late may change what lies between two equal
rows, which then become two versions.  A ticket has at most as many rows as there were
loads, so its rows fit one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskline import storage
from deskline.operators.upsert import DEFAULT_BUCKETS, ORDER, bucket_of_number, replace_buckets, touched_buckets
from deskline.schema import TICKET_FIELDS

VERSION_COLUMNS = ["version_no", "valid_from", "valid_to", "changed_fields"]


def one_row_per_load(rows: DataFrame) -> DataFrame:
    """Of a ticket's rows in one load, that of the greatest source file and sheet row."""
    values = [c for c in [*ORDER, *TICKET_FIELDS] if c not in ("number", "loaded_at")]
    return (rows.groupBy("number", "loaded_at").agg(F.max(F.struct(*values)).alias("row"))
            .select("number", "loaded_at", "row.*"))


def with_versions(loads: DataFrame) -> DataFrame:
    """Add ``is_version`` and the version columns; a row equal to the one before it is no version."""
    by_time = Window.partitionBy("number").orderBy("loaded_at")
    later = Window.partitionBy("number").orderBy(F.desc("loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before")
    changed = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(before[f]), F.lit(f)) for f in TICKET_FIELDS]))
    return (loads.withColumn("before", F.lag(F.struct(*TICKET_FIELDS)).over(by_time))
            .withColumn("changed_fields", F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changed))
            .withColumn("is_version", before.isNull() | (F.size("changed_fields") > 0))
            .withColumn("version_no", F.count_if("is_version").over(by_time).cast("int"))
            .withColumn("valid_from", F.col("loaded_at"))
            .withColumn("valid_to", F.last(F.when(F.col("is_version"), F.col("loaded_at")), ignorenulls=True).over(later))
            .drop("before"))


def merge_history(spark: SparkSession, batch: DataFrame, target: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge cleaned rows (18 fields plus lineage) into the history at ``target`` and return its versions.

    Loads may come in any order.  Rows that are stored already are skipped, so that
    repeating a load rewrites nothing.
    """
    columns = [*TICKET_FIELDS, *ORDER]
    loads = one_row_per_load(batch.select(columns))
    stored = storage.try_read_parquet(spark, target)
    if stored is not None:
        known = stored.select("number", *ORDER)
        loads = storage.cut_lineage(loads.join(known, known.columns, "left_anti")
                                    .withColumn("bucket", bucket_of_number(n_buckets)))
        if loads.isEmpty():
            return versions(stored)
        loads = one_row_per_load(loads.unionByName(touched_buckets(stored, loads).select(*columns, "bucket")))
    return versions(replace_buckets(with_versions(loads), target, n_buckets))


def versions(history: DataFrame) -> DataFrame:
    """The versions in a stored history: number, version columns and the other clean fields."""
    return history.where("is_version").select("number", *VERSION_COLUMNS, *[f for f in TICKET_FIELDS if f != "number"])
