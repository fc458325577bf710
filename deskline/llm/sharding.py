"""Stable placement of rows on named shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the lookup table, a prime; at over 100 slots a shard, shares differ by under 1 %.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The index of the shard that owns each slot.

    Every shard prefers the slots in an order of its own: from an offset in
    steps of a skip, both hashed from its name; as ``size`` is prime, the order
    visits all slots.  Shards take turns, each claiming the first free slot it
    prefers, until none is free.  Shares differ by one slot at most, and when a
    shard leaves, few slots of the others change hands.
    """
    if len(set(shards)) != len(shards) or not shards or len(shards) > size:
        raise ValueError(f"between 1 and {size} distinct shard names are needed")
    if size < 3 or any(size % n == 0 for n in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"the table size must be a prime above 2, not {size}")
    order = sorted(range(len(shards)), key=shards.__getitem__)  # turns do not depend on how shards are listed
    digests = {k: hashlib.blake2b(shards[k].encode(), digest_size=16).digest() for k in order}
    at = {k: int.from_bytes(digests[k][:8]) % size for k in order}
    skip = {k: int.from_bytes(digests[k][8:]) % (size - 1) + 1 for k in order}
    owner = np.full(size, -1, np.int32)
    free = size
    while free:
        for k in order[:free]:
            while owner[at[k]] >= 0:
                at[k] = (at[k] + skip[k]) % size
            owner[at[k]] = k
        free -= min(free, len(order))
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows ``slot, shard``."""
    owner = lookup_table(shards, size)
    return spark.createDataFrame([(slot, shards[k]) for slot, k in enumerate(owner.tolist())], "slot int, shard string")


def with_shard(df: DataFrame, key_col: str, shards: Sequence[str], size: int = TABLE_SIZE,
               out: str = "shard") -> DataFrame:
    """Add the shard of every row, found in constant time from the hash of its key.

    Equal keys share a shard, whatever the other columns; null keys, too.  The
    table has ``size`` rows, however large ``df`` is, and is broadcast, so no row
    is shuffled.  An existing column named ``out`` is replaced.
    """
    slots = slot_table(df.sparkSession, shards, size).select(
        F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    kept = [df[c] for c in df.columns if c.lower() != out.lower()]
    slot = F.pmod(F.xxhash64(df[key_col]), F.lit(size)).cast("int")
    placed = df.select(*kept, slot.alias("_slot"))
    return (placed.join(F.broadcast(slots), "_slot")
            .withColumnRenamed("_shard", out).drop("_slot"))


def write_shards(df: DataFrame, path: str, key_col: str, shards: Sequence[str], files_per_shard: int = 1) -> None:
    """Write ``df`` as Parquet with one folder a shard, each in ``files_per_shard`` files at most.

    Rows of one shard are dealt evenly over its files, so a frequent key does not
    make one file or task larger than the others.
    """
    placed = with_shard(df, key_col, shards)
    file_no = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard))
    (placed.withColumn("_file", file_no).repartition("shard", "_file").drop("_file")
     .write.partitionBy("shard").parquet(path))
