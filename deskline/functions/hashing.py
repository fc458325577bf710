"""Hash-based column expressions: the seeded train/test rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """First 8 hex digits of MD5 of the UTF-8 text, as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_bucket(number: Column, seed: int) -> Column:
    """0..99 from MD5 of ``seed:number``; the same number always lands in the same bucket."""
    return F.pmod(md5_prefix_int(F.concat(F.lit(f"{seed}:"), number)), F.lit(100))


def split_label(number: Column, seed: int, train_percent: int = 80) -> Column:
    """'train' for buckets below ``train_percent``, else 'test'."""
    return F.when(split_bucket(number, seed) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
