"""Seeded, repeatable train/test assignment by ticket number.

The side is a pure function of ``seed`` and ``number`` (MD5 of
``seed:number``), so all versions of a ticket fall on the same side, and the
result does not depend on partitioning, row order or executor count.  No
shuffle is needed, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions.hashing import split_label
from deskline.schema import SPLIT_SEED, TRAIN_PERCENT


def with_split(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT,
               number_col: str = "number", out: str = "split") -> DataFrame:
    """Add a 'train'/'test' column."""
    return df.withColumn(out, split_label(F.col(number_col), seed, train_percent))


def split_train_test(df: DataFrame, seed: int = SPLIT_SEED,
                     train_percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """The training and test parts of ``df``."""
    s = with_split(df, seed, train_percent)
    return (s.filter(F.col("split") == "train").drop("split"),
            s.filter(F.col("split") == "test").drop("split"))


def number_sides(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """One row per distinct number with its side."""
    return with_split(df.select("number").distinct(), seed, train_percent)
