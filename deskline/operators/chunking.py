"""Cutting documents into overlapping chunks at natural breaks.

Chunks are spans of the text.  A stretch is cut before every blank line, or,
where it has none, before every line break, space or character.  The window
that becomes the next chunk grows by whole pieces while it fits ``size``; then
it is given out and its start moves on until what it still holds is at most
``overlap`` long and the next piece fits.  A piece too long for any window is a
stretch of its own, cut at the finer breaks.

A text is walked in order, so this runs as an Arrow-batched function per
document; Spark spreads the documents over tasks.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from deskline.schema import CHUNK_OVERLAP, CHUNK_SIZE
from deskline.workers import ship_package

#: From coarse to fine; where none is left, every character is a piece.
BREAKS = tuple(re.compile(b) for b in ("\n\n", "\n", " "))


def chunk_spans(text: str, begin: int, end: int, size: int, overlap: int,
                breaks: tuple[re.Pattern, ...] = BREAKS) -> Iterator[tuple[int, int]]:
    """Begin and end of every chunk of ``text[begin:end]``."""
    while breaks and not breaks[0].search(text, begin, end):
        breaks = breaks[1:]
    inner = (m.start() for m in breaks[0].finditer(text, begin, end)) if breaks else range(begin, end)
    edges = [begin, *(at for at in inner if at > begin), end]

    window: deque[int] = deque()  # where the pieces held so far begin; each ends where the next begins
    for at, after in pairwise(edges):
        too_long = after - at >= size
        if window and (too_long or after - window[0] > size):
            yield window[0], at
            while window and (too_long or at - window[0] > overlap or after - window[0] > size):
                window.popleft()
        if not too_long:
            window.append(at)
        elif breaks:
            yield from chunk_spans(text, at, after, size, overlap, breaks[1:])
        else:
            yield at, after
    if window:
        yield window[0], end


def split_text(text: str | None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> list[str]:
    """Chunks of one text, in order and stripped; empty, blank or missing text gives none."""
    spans = chunk_spans(text, 0, len(text), size, overlap) if text else ()
    return [chunk for a, b in spans if (chunk := text[a:b].strip())]


def chunk_texts(text, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP):
    """Column of chunk arrays, computed on Arrow batches."""
    ship_package()

    @pandas_udf("array<string>")
    def _chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([split_text(t, size, overlap) for t in texts])

    return _chunks(text)


def chunk_documents(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per chunk: file_id, the kept columns, chunk_no from 0, chunk_text."""
    exploded = docs.select(
        "file_id", *keep, F.posexplode(chunk_texts(F.col("text"), size, overlap)).alias("chunk_no", "chunk_text"))
    return exploded.select("file_id", *keep, F.col("chunk_no").cast("int"), "chunk_text")
