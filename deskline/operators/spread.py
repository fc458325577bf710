"""Spreading Python-heavy work over all task slots."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table just read if its files hold fewer splits than there are task slots.

    Landed tables often arrive as a few large row groups.  Counting the splits of a
    scan starts no job; tables split finer are left as they are.
    """
    few = df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    return spread(df, *keys) if few else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal computed rows over all task slots, or all shuffle partitions if these are more.

    A CPU-bound Arrow stage (chunking, encoding) would otherwise run on the few
    tasks that small rows are merged into.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
