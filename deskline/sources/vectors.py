"""The searchable vector table: chunks with their vectors, encoder name and width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VECTOR_COLUMNS = ["file_id", "path", "chunk_no", "chunk_text", "encoder", "dim", "embedding"]


class EncoderMismatchError(ValueError):
    pass


def write_vector_table(df: DataFrame, path: str) -> DataFrame:
    """Write chunk vectors, replacing any earlier table, and return the table read back."""
    df.select(*VECTOR_COLUMNS).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rejection_reason(encoder: str, dim: int):
    """Why a stored row cannot be used with the query encoder, or null when it can."""
    return (F.when(F.col("encoder") != F.lit(encoder), F.lit("encoder"))
            .when(F.col("dim") != F.lit(dim), F.lit("width"))
            .when(F.col("embedding").isNull(), F.lit("missing vector"))
            .when(F.size("embedding") != F.lit(dim), F.lit("width")))


def split_by_encoder(vectors: DataFrame, encoder: str, dim: int) -> tuple[DataFrame, DataFrame]:
    """(rows usable with the query encoder, rejected rows with a ``reason``).

    Usable: same encoder name, same declared width, a non-null vector of that
    width.  Reasons, first that applies: 'encoder', 'width', 'missing vector'.
    """
    tagged = vectors.withColumn("reason", rejection_reason(encoder, dim))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def read_vector_table(spark: SparkSession, vectors: DataFrame, encoder: str, dim: int,
                      rejects_path: str | None = None) -> DataFrame:
    """Chunks usable with the query encoder; rejects written with their reason.

    Fails, naming the encoders and widths found, when no row is usable.
    """
    ok, rejected = split_by_encoder(vectors, encoder, dim)
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    if ok.isEmpty():
        found = vectors.groupBy("encoder", "dim").count().orderBy("encoder", "dim").collect()
        names = ", ".join(f"{r['encoder']}/{r['dim']}" for r in found) or "none"
        raise EncoderMismatchError(f"no vectors for encoder {encoder} width {dim}; found {names}")
    return ok
