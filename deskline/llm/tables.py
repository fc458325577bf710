"""Intermediate tables of the multi-step operators in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskline.storage import new_run_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    Cuts the lineage where a table is read several times or an iteration would
    grow its plan: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
