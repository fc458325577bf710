"""Text encoders and the Spark operator that applies one to a column.

An encoder turns a batch of texts into equal-width float vectors.  The
default, ``hashed-tokens-768``, needs no network: it lower-cases the text,
splits it into words at whitespace, puts each word in the bucket given by the
first 8 hex digits of its MD5 modulo the width, counts words per bucket and
scales the counts to unit length.  It matches words, not meaning.

A caller may pass any object with ``name``, ``dim`` and
``encode(texts, kind) -> ndarray``; it runs inside Arrow-batched tasks, so a
client it opens lazily lives once per Python worker, not once per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from deskline.schema import DEFAULT_DIM, DEFAULT_ENCODER
from deskline.workers import ship_package

#: Texts whose vectors a task holds at a time; Spark hands over many more at once.
TEXTS_AT_ONCE = 1_000


class Encoder(Protocol):
    name: str
    dim: int

    def encode(self, texts: list[str], kind: str) -> np.ndarray: ...


class HashedTokenEncoder:
    """Bag of hashed lower-cased words, L2-normalized; text without words gives zeros."""

    def __init__(self, dim: int = DEFAULT_DIM, name: str | None = None, dtype: type = np.float32):
        self.dim = dim
        self.dtype = dtype
        self.name = name or (DEFAULT_ENCODER if dim == DEFAULT_DIM else f"hashed-tokens-{dim}")

    def bucket(self, token: str) -> int:
        return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.dim

    def encode(self, texts: list[str], kind: str = "document") -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=self.dtype)
        memo: dict[str, int] = {}
        for i, t in enumerate(texts):
            if not t:
                continue
            counts: dict[int, int] = {}
            for tok in t.lower().split():
                b = memo.get(tok)
                if b is None:
                    b = memo[tok] = self.bucket(tok)
                counts[b] = counts.get(b, 0) + 1
            if counts:
                weights = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
                out[i, list(counts)] = weights / np.sqrt(weights @ weights)
        return out


def default_encoder() -> HashedTokenEncoder:
    return HashedTokenEncoder()


def embedding_column(text: Column, encoder: Encoder | None = None, kind: str = "document") -> Column:
    """Vector of each text as ``array<float>``, or ``array<double>`` from an encoder of that ``dtype``; null gives null."""
    enc = encoder or default_encoder()
    width = enc.dim
    ship_package()

    dtype = getattr(enc, "dtype", np.float32)

    def vectors(texts: pd.Series) -> pd.Series:
        present = texts.notna().to_numpy()
        vals = texts[present].tolist()
        vecs = enc.encode(vals, kind) if vals else np.zeros((0, width), dtype=dtype)
        if vecs.shape[1] != width:
            raise ValueError(f"encoder {enc.name} returned width {vecs.shape[1]}, declared {width}")
        out: list = [None] * len(texts)
        for j, i in enumerate(np.nonzero(present)[0]):
            out[i] = vecs[j]
        return pd.Series(out)

    @pandas_udf("array<double>" if dtype == np.float64 else "array<float>")
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                yield vectors(texts.iloc[at:at + TEXTS_AT_ONCE])

    return _embed(text)


def embed(df: DataFrame, text_col: str, encoder: Encoder | None = None, kind: str = "document",
          out: str = "embedding") -> DataFrame:
    """Add an embedding column computed from ``text_col``."""
    return df.withColumn(out, embedding_column(F.col(text_col), encoder, kind))
