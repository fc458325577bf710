"""Remove passages that documents share, byte by byte and exactly.

A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere.
Hashing every such string of a corpus costs eight times its size, so starts are first
settled in groups.  The sample of a start is the position with the smallest hash among
those just behind it, so neighbours mostly share theirs, about a hundred at a time.
Equal strings hold equal samples, so starts with one sample form a group in every
copy, and

* a group whose core, the bytes that all its strings share, is unique holds no repeat;
* a group that occurs twice with all its bytes is repeated throughout;
* only the groups at the edges of shared passages are left, and there alone every
  start is hashed and counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.llm.memory import release_memory
from deskline.llm.tables import stored
from deskline.workers import ship_package

#: A start's sample lies at most this far, and half a string, behind it; hashes that choose it cover so many bytes.
REACH, GRAM = 200, 16
MIN_LENGTH = REACH + GRAM
#: Bytes hashed together; each takes about 60 bytes of memory.
BLOCK_BYTES = 1 << 19
#: Marked stretches that may be broadcast (up to 100 bytes each); more are joined by shuffle.
BROADCAST_MARKS = 3_000_000

_BASE = 0x9E3779B97F4A7C15
_HIGH = np.uint64(0xFFFFFFFF << 32)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(n, base, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


class HashedBytes:
    """Bytes of which any stretch can be hashed at once."""

    def __init__(self, data: bytes):
        size = 1 << max(len(data) + 1, BLOCK_BYTES).bit_length()
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[np.frombuffer(data, np.uint8)] * power[:len(data)], out=self._sums[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return ((self._sums[start + length] - self._sums[start]) * self._inverse[start]).view(np.int64)

    def samples(self, reach: int) -> np.ndarray:
        """For every position, the one with the smallest hash from there up to ``reach`` on; the first of equals."""
        n = len(self._sums) - GRAM
        value = (self._sums[GRAM:] - self._sums[:-GRAM]) * self._inverse[:n]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(_BASE)
        lowest, width = value & _HIGH | np.arange(n, dtype=np.uint64), 1
        while 2 * width <= reach + 1:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        rest = reach + 1 - width
        return (np.minimum(lowest[:len(lowest) - rest], lowest[rest:]) & ~_HIGH).astype(np.int64)


def start_groups(data: HashedBytes, begin: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Groups of starts in the documents that occupy ``begin:end``: document, first, last, core, whole.

    Every document has at least ``length`` bytes.
    """
    size, reach = end - begin - length + 1, min(REACH, length // 2)
    start = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    sample = data.samples(reach)[start]
    new = np.flatnonzero(np.diff(sample, prepend=-1))
    first, last, sample = start[new], start[np.append(new[1:], len(start)) - 1], sample[new]
    return (np.searchsorted(end, first, side="right"), first, last, data.hashes(sample, length - reach),
            data.hashes(first, last - first + length))


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, HashedBytes, np.ndarray, np.ndarray]]:
    """Rows of a batch with their bytes, some MB at a time, and where each text begins and ends."""
    sizes = batch["body"].map(len).to_numpy(np.int64)
    block = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    for _, rows in batch.groupby(block):
        end = np.cumsum(rows["body"].map(len).to_numpy(np.int64))
        yield rows, HashedBytes(b"".join(rows["body"])), np.concatenate([[0], end[:-1]]), end


def _find_groups(length: int) -> Callable:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, data, begin, end in _blocks(batch[batch["body"].map(len) >= length]):
                doc, first, last, core, whole = start_groups(data, begin, end, length)
                yield pd.DataFrame({"text_key": rows["text_key"].to_numpy()[doc], "first": first - begin[doc],
                                    "last": last - begin[doc], "core": core, "whole": whole})
        release_memory()

    return find


def _hash_starts(length: int) -> Callable:
    def hash_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, data, begin, _ in _blocks(batch):
                marks = [(k, m["first"], m["last"], m["open"]) for k, row in enumerate(rows["marks"]) for m in row]
                doc, first, last, is_open = (np.array(x) for x in zip(*marks, strict=True))
                size = last - first + 1
                start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                doc, is_open = np.repeat(doc, size), np.repeat(is_open, size)
                # Only open starts are asked for again; the others need no address.
                yield pd.DataFrame({"string": data.hashes(begin[doc] + start, length), "start": np.where(is_open, start, 0),
                                    "text_key": np.where(is_open, rows["text_key"].to_numpy()[doc], 0), "open": is_open})
        release_memory()

    return hash_starts


def _limited(side: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(side) if rows <= BROADCAST_MARKS else side


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: ``text_key, first, last``.

    ``texts`` has ``text_key, body``; a key may occur several times with one body.
    """
    groups = stored(texts.mapInPandas(_find_groups(length),
                                      "text_key long, first int, last int, core long, whole long"), "start-groups")
    cores = stored(groups.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                   .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "shared-cores")
    shared = stored(groups.join(cores, "core").drop("core"), "shared-groups")
    sure = shared.where("not mixed").select("text_key", "first", "last")

    # Of equal groups one speaks for all; a group without an equal is open until its starts are counted.
    edges = shared.where("mixed")
    wholes = stored(edges.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first")).alias("speaker")),
                    "edge-groups")
    edges = stored(edges.join(wholes, "whole").select(
        "text_key", "first", "last", (F.col("n") == 1).alias("open"),
        (F.col("speaker") == F.struct("text_key", "first")).alias("speaks")), "edges")
    speaking = edges.where("speaks")
    marks = speaking.groupBy("text_key").agg(
        F.collect_set(F.struct("first", "last", "open")).alias("marks"))
    strings = stored(texts.join(_limited(marks, speaking.count()), "text_key").mapInPandas(
        _hash_starts(length), "string long, start int, text_key long, open boolean"), "edge-strings")
    twice = stored(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    found = strings.where("open").join(twice, "string").select("text_key", F.col("start").alias("first"),
                                                               F.col("start").alias("last"))
    return sure.unionAll(edges.where("not open").select("text_key", "first", "last")).unionAll(found)


def removed_runs(firsts: np.ndarray, lasts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes covered by repeated strings begin and end, given the starts of these strings."""
    order = np.argsort(firsts, kind="stable")
    begin, end = firsts[order], np.maximum.accumulate(lasts[order] + length)
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    return begin[new], end[np.concatenate([new[1:], [True]])]


def cut_out(body: bytes, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """What is left of a text without these runs."""
    return b"".join(body[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(body)], strict=True))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Cut from every text the strings of ``length`` bytes that also start elsewhere in the table.

    All columns of ``docs`` stay; added, or replaced, are ``kept`` (the remaining bytes,
    joined), ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``.
    Strings are judged on the input, overlaps count, the other start may be in the same
    text, and no string crosses texts.  Null counts as empty; a repeated row is a copy of
    the first, so both lose their text if it is long enough.  Equality rests on 64-bit hashes.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"passages must have {MIN_LENGTH} bytes or more")
    ship_package(docs.sparkSession)
    added = {"kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"}
    columns = [docs[c] for c in docs.columns if c.lower() not in added]
    body = F.coalesce(docs[text_col].cast("binary"), F.lit(b""))
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64(docs[id_col], body).alias("text_key"), body.alias("body"))
    starts = stored(repeated_starts(rows.select("text_key", "body"), length), "repeated-starts")

    @F.pandas_udf("begins array<int>, ends array<int>")
    def runs(firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([removed_runs(f, l, length) for f, l in zip(firsts, lasts, strict=True)], columns=["begins", "ends"])

    # Repeated rows share a key, so each of their starts is listed once.
    spans = stored(starts.distinct().groupBy("text_key").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
        .select("text_key", runs("firsts", "lasts").alias("runs")).select("text_key", "runs.*"), "repeated-spans")

    @F.pandas_udf("binary")
    def cut(bodies: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([b if x is None else cut_out(b, x, y) for b, x, y in zip(bodies, begins, ends, strict=True)])

    n_runs = spans.agg(F.coalesce(F.sum(F.size("begins")), F.lit(0))).first()[0]
    joined = rows.join(_limited(spans, n_runs), "text_key", "left")
    # Spark would cut every text once more for a filter on what is kept, and start more workers for it.
    return (joined.withColumn("kept", cut.asNondeterministic()("body", "begins", "ends"))
            .select("row.*", "kept", F.octet_length("body").cast("long").alias("n_bytes"),
                    (F.octet_length("body") - F.octet_length("kept")).cast("long").alias("n_removed"),
                    F.coalesce(F.size("begins"), F.lit(0)).cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))
