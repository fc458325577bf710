"""Exact k-nearest-neighbour join by squared Euclidean distance.

Vectors travel as their non-zero coordinates, so hashed words take a fraction of
their width.  Two plans, chosen by the corpus size measured before anything is moved:

* **broadcast** - when the corpus fits under ``broadcast_bytes``, it is shipped
  once to every executor and each query partition is searched in place.
  Queries are never shuffled.
* **blocked** - otherwise both sides are hashed into blocks; every
  (query block, corpus block) cell is searched by the same kernel inside a
  ``cogroup``, which emits only its local top k per query, and a final
  per-query ``row_number`` (planned as a partial group limit before the
  shuffle) keeps the global top k.  No cell ever holds more than one block of
  each side, and no pair list is materialized.

The kernel lists the corpus by coordinate, so a query meets only vectors it shares one
with, and works on a bounded slice of the corpus at a time.  Near candidates are measured in double precision;
distances within 1e-9 of each other count as equal and are ordered by the corpus
key columns.  A pair counts only when both vectors are non-null and of the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from deskline.workers import ship_package

TIE_TOLERANCE = 1e-9
#: Unfolded corpus vectors that a task holds at a time.
SLICE_BYTES = 48 << 20
#: Queries that a task prepares at a time.
QUERY_SLICE = 10_000
#: Queries multiplied with a slice at once.
QUERIES_AT_ONCE = 128
#: Scores of which only the best is looked at first.
RUN = 64
#: A coordinate is common if its queries times its vectors exceed this many times all vectors.
COMMON = 3
#: Up to these squared lengths, |q|^2 + |c|^2 - 2 q.c is exact to far less than the tolerance.
_SAFE_SQUARE = 1e4


class Vectors:
    """The vectors of a table of :func:`folded` rows, one after another."""

    def __init__(self, table: pa.Table):
        at, weight = (pa.chunked_array(table.column(c)).combine_chunks() for c in ("_at", "_weight"))
        self.width = table.column("_width").to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(at).to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.at, self.weight = at.flatten().to_numpy(), weight.flatten().to_numpy()
        self._by_coordinate: dict[int, _Coordinates] = {}

    def by_coordinate(self, width: int) -> _Coordinates:
        """The vectors of one width, ready to be searched; listed once and kept for later searches."""
        if width not in self._by_coordinate:
            self._by_coordinate[width] = _Coordinates(self, width)
        return self._by_coordinate[width]

    def unfolded(self, rows: np.ndarray, width: int, dtype: type | None = None) -> np.ndarray:
        """One column per row of the given width."""
        counts = self.bounds[rows + 1] - self.bounds[rows]
        column = np.repeat(np.arange(len(rows)), counts)
        cells = np.arange(len(column)) + np.repeat(self.bounds[rows] - (np.cumsum(counts) - counts), counts)
        out = np.zeros((width, len(rows)), dtype=dtype or self.weight.dtype)
        out[self.at[cells], column] = self.weight[cells]
        return out


class _Query:
    """One query and the nearest corpus rows it has met, nearest first."""

    def __init__(self, at: np.ndarray, weight: np.ndarray, longest: float):
        self.at, self.weight = at, weight.astype(np.float64)
        self.square = float(self.weight @ self.weight)
        # Scores are rounded, the more so the more coordinates they sum.
        self.slack = 4 * np.finfo(weight.dtype).eps * (len(at) + 2) * (math.sqrt(self.square * longest) + longest) + TIE_TOLERANCE
        self.floor = -np.inf
        self.near, self.distance = np.zeros(0, dtype=np.int64), np.zeros(0)

    def split(self, place: np.ndarray, used: np.ndarray) -> None:
        """Part the coordinates that the corpus uses into common ones, which have a ``place``, and rare ones."""
        at = place[self.at]
        self.common, self.common_weight = at[at >= 0], self.weight[at >= 0]
        rare = (at < 0) & used[self.at]
        self.rare = list(zip(self.at[rare].tolist(), self.weight[rare].tolist(), strict=True))

    def take(self, score: np.ndarray, best: np.ndarray, part: _Slice, k: int) -> None:
        """Take in the scores of a slice of the corpus, ``best`` being those of each run; its rows come after all met before."""
        floor = self.floor
        if len(best) > k:
            floor = max(floor, np.partition(best, -k)[-k] - 2 * self.slack)
        near = (np.arange(RUN)[:, None] * len(best) + np.flatnonzero(best >= floor)).ravel()
        near = near[(score[near] >= floor) & (score[near] > -np.inf)]
        if len(near) > k:
            near = near[score[near] >= np.partition(score[near], -k)[-k] - 2 * self.slack]
        near, distance = np.concatenate([self.near, part.first + near]), np.concatenate([self.distance, part.distances(self, near)])
        # Rows are in order of their keys, so a stable sort settles ties.
        order = np.argsort(np.rint(distance / TIE_TOLERANCE), kind="stable")[:k]
        self.near, self.distance = near[order], distance[order]
        if len(order) == k:
            self.floor = (self.square - self.distance[-1]) / 2 - self.slack


class _Coordinates:
    """The corpus vectors of one width, listed by coordinate."""

    def __init__(self, corpus: Vectors, width: int):
        self.corpus, self.width = corpus, width
        self.rows = np.flatnonzero(corpus.width == width)
        of = np.repeat(np.arange(len(corpus.width), dtype=np.int32), np.diff(corpus.bounds))
        squares = np.bincount(of, np.square(corpus.weight, dtype=np.float64), len(corpus.width))
        # Vectors with a value that is no number are near to nothing.
        squares[~np.isfinite(squares)] = np.inf
        place = np.full(len(corpus.width), -1, dtype=np.int32)
        place[self.rows] = np.arange(len(self.rows))
        place[squares == np.inf] = -1
        column, at, weight = place[of], corpus.at.astype(np.uint16 if width <= 1 << 16 else np.int32), corpus.weight
        if (column < 0).any():
            at, weight, column = at[column >= 0], weight[column >= 0], column[column >= 0]
        order = np.argsort(at, kind="stable")
        self.column, self.weight = column[order], weight[order]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=width))])
        self.used = np.diff(self.bounds) > 0
        self.squares = squares[self.rows]
        self.longest = float(np.max(self.squares, initial=0, where=self.squares < np.inf))

    def search(self, queries: list[_Query], k: int) -> None:
        lengths = np.diff(self.bounds)
        users = np.bincount(np.concatenate([q.at for q in queries]), minlength=self.width)
        # A matrix product pays for coordinates that many queries and vectors have; lists of the others are added up.
        common = np.flatnonzero(users * lengths > COMMON * len(self.rows))
        rare = np.flatnonzero((users > 0) & (lengths > 0) & (users * lengths <= COMMON * len(self.rows)))
        place = np.full(self.width, -1)
        place[common] = np.arange(len(common))
        # The last coordinate makes a score grow as the distance falls: (|q|^2 - distance) / 2.
        asked = np.zeros((len(queries), len(common) + 1), dtype=self.weight.dtype)
        asked[:, -1] = 1
        for row, query in zip(asked, queries, strict=True):
            query.split(place, self.used)
            row[query.common] = query.common_weight
        step = max(1, SLICE_BYTES // (asked.itemsize * RUN * sum(asked.shape))) * RUN
        for first in range(0, len(self.rows), step):
            part = _Slice(self, common, rare, first, min(first + step, len(self.rows)))
            scores = asked @ part.cells
            for query, score in zip(queries, scores, strict=True):
                for at, weight in query.rare:
                    column, weights = part.lists[at]
                    score[column - first] += weight * weights
            # Runs are strided: taking the best of neighbours is several times slower.
            best = scores.reshape(len(queries), RUN, -1).max(axis=1)
            for query, score, runs, top in zip(queries, scores, best, best.max(axis=1), strict=True):
                if top >= query.floor:
                    query.take(score, runs, part, k)


class _Slice:
    """Some corpus vectors: a column for each, unfolded in the common coordinates and listed in the rare ones."""

    def __init__(self, corpus: _Coordinates, common: np.ndarray, rare: np.ndarray, first: int, last: int):
        def listed(at: int) -> tuple[np.ndarray, np.ndarray]:
            column = corpus.column[corpus.bounds[at]:corpus.bounds[at + 1]]
            begin, end = corpus.bounds[at] + np.searchsorted(column, (first, last))
            return corpus.column[begin:end], corpus.weight[begin:end]

        self.corpus, self.first = corpus, first
        self.lists = {at: listed(at) for at in rare.tolist()}
        self.cells = np.zeros((len(common) + 1, -(-(last - first) // RUN) * RUN), dtype=corpus.weight.dtype)
        for row, at in zip(self.cells, common.tolist(), strict=False):
            column, weight = listed(at)
            row[slice(last - first) if len(column) == last - first else column - first] = weight
        self.cells[-1] = -np.inf
        self.cells[-1, :last - first] = corpus.squares[first:last] / -2

    def distances(self, query: _Query, near: np.ndarray) -> np.ndarray:
        """Squared distances of a query to some columns, in double precision."""
        if query.square + self.corpus.longest < _SAFE_SQUARE:
            products = query.common_weight @ self.cells[query.common[:, None], near].astype(np.float64)
            for at, weight in query.rare:
                column, weights = self.lists[at]
                if len(column):
                    place = np.minimum(np.searchsorted(column, self.first + near), len(column) - 1)
                    products += np.where(column[place] == self.first + near, weight * weights[place].astype(np.float64), 0)
            return query.square + self.corpus.squares[self.first + near] - 2 * products
        rows, width = self.corpus.rows[self.first + near], self.corpus.width
        asked, out = np.zeros((width, 1)), np.zeros(len(near))
        asked[query.at, 0] = query.weight
        step = max(1, SLICE_BYTES // (16 * max(1, width)))
        for at in range(0, len(near), step):
            gap = self.corpus.corpus.unfolded(rows[at:at + step], width, np.float64) - asked
            out[at:at + step] = np.einsum("ij,ij->j", gap, gap)
        return out


def search_vectors(queries: Vectors, corpus: Vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Top k corpus rows for every query; the corpus is in order of its keys.

    Returns parallel arrays (query position, rank from 1, corpus position, distance).
    """
    found = [(np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0),)]
    for width in np.intersect1d(queries.width, corpus.width).tolist():
        listed, asked = corpus.by_coordinate(width), np.flatnonzero(queries.width == width)
        for some in np.split(asked, range(QUERY_SLICE, len(asked), QUERY_SLICE)):
            spans = list(zip(queries.bounds[some].tolist(), queries.bounds[some + 1].tolist(), strict=True))
            coordinates = [queries.at[a:b] for a, b in spans]
            # Queries that are multiplied together should use few coordinates between them.
            alike = sorted(range(len(some)), key=lambda q: coordinates[q][listed.used[coordinates[q]]].tolist())
            near = [np.zeros(0, dtype=np.int64)] * len(some)
            for at in range(0, len(alike), QUERIES_AT_ONCE):
                places = alike[at:at + QUERIES_AT_ONCE]
                states = [_Query(coordinates[q], queries.weight[slice(*spans[q])], listed.longest) for q in places]
                listed.search(states, k)
                for q, state in zip(places, states, strict=True):
                    near[q] = state.near
            counts = [len(rows) for rows in near]
            query, row = np.repeat(some, counts), listed.rows[np.concatenate(near)]
            rank = np.concatenate([np.arange(1, n + 1) for n in counts])
            found.append((query, rank, row, _distances(queries, query, corpus, row, width)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _distances(queries: Vectors, query: np.ndarray, corpus: Vectors, row: np.ndarray, width: int) -> np.ndarray:
    """Squared distance of each pair, as a sum of squared differences."""
    out, step = np.zeros(len(row)), max(1, SLICE_BYTES // (16 * max(1, width)))
    for at in range(0, len(row), step):
        part = slice(at, at + step)
        gap = queries.unfolded(query[part], width, np.float64)
        gap -= corpus.unfolded(row[part], width, np.float64)
        out[part] = np.einsum("ij,ij->j", gap, gap)
    return out


def folded(df: DataFrame, keys: list[str], vec: str) -> DataFrame:
    """``keys`` and the non-zero coordinates of every vector: ``_width``, ``_at`` and ``_weight``."""
    element = df.schema[vec].dataType.elementType

    def cell(x: Column, at: Column) -> Column:
        return F.struct(at.alias("at"), F.coalesce(x, F.lit(float("nan")).cast(element)).alias("weight"))

    cells = F.filter(F.transform(vec, cell), lambda c: c["weight"] != 0)
    return (df.where(F.col(vec).isNotNull()).select(*keys, F.size(vec).alias("_width"), cells.alias("_cells"))
            .select(*keys, "_width", F.col("_cells.at").alias("_at"), F.col("_cells.weight").alias("_weight")))


def result_schema(queries: DataFrame, query_id: str, corpus: DataFrame, corpus_keys: list[str]) -> StructType:
    return StructType(
        [StructField(query_id, queries.schema[query_id].dataType, False),
         StructField("rank", IntegerType(), False)]
        + [StructField(c, corpus.schema[c].dataType, True) for c in corpus_keys]
        + [StructField("distance", DoubleType(), False)]
    )


def folded_bytes(corpus: DataFrame, vec: str) -> tuple[int, int]:
    """(rows, estimated bytes of their non-zero coordinates and keys), from one aggregate."""
    used = F.size(F.filter(vec, lambda x: x != 0))
    r = corpus.where(F.col(vec).isNotNull()).agg(F.count("*").alias("n"), F.sum(used).alias("cells")).first()
    return r["n"], (r["cells"] or 0) * 12 + r["n"] * 64


#: Bytes of either side and queries of one cell of the blocked plan.  Each query is copied once per
#: corpus block and each corpus row once per query block, so large blocks move less.
BLOCK_BYTES = 128 << 20
BLOCK_QUERIES = 1 << 18


def knn_join(queries: DataFrame, corpus: DataFrame, k: int, *, query_id: str, query_vec: str,
             corpus_keys: list[str], corpus_vec: str, broadcast_bytes: int = 256 << 20,
             corpus_block_rows: int | None = None, query_block_rows: int = BLOCK_QUERIES,
             strategy: str = "auto", index: SearchIndex | None = None) -> DataFrame:
    """For each query, its k nearest corpus rows (or all, if fewer), nearest first.

    Output columns: ``query_id``, ``rank`` (from 1), the ``corpus_keys`` and
    ``distance`` (squared Euclidean, double).  Ties within 1e-9 are ordered by
    the corpus keys.  Queries with no comparable corpus vector give no rows.
    An ``index`` of the same corpus, built beforehand, saves collecting it again.
    """
    spark = queries.sparkSession
    ship_package(spark)
    schema = result_schema(queries, query_id, corpus, corpus_keys)
    if index is not None:
        return _broadcast_plan(queries, index, k, query_id, query_vec, corpus_keys, schema)
    n_corpus, size = folded_bytes(corpus, corpus_vec)
    if n_corpus == 0:
        return spark.createDataFrame([], schema)
    if strategy == "auto":
        strategy = "broadcast" if size <= broadcast_bytes else "blocked"
    if strategy == "broadcast":
        return _broadcast_plan(queries, _broadcast_corpus(corpus, corpus_keys, corpus_vec), k, query_id, query_vec,
                               corpus_keys, schema)
    n_blocks = math.ceil(n_corpus / corpus_block_rows if corpus_block_rows else size / BLOCK_BYTES)
    return _blocked_plan(queries, corpus, k, query_id, query_vec, corpus_keys, corpus_vec, schema,
                         n_blocks, query_block_rows)


#: A corpus held by every executor: its vectors, prepared for search, and its keys.
SearchIndex = Broadcast


def build_index(corpus: DataFrame, corpus_keys: list[str], corpus_vec: str,
                broadcast_bytes: int = 256 << 20) -> SearchIndex | None:
    """Send a corpus to all executors for repeated searches; None if it is empty or too large for that."""
    ship_package(corpus.sparkSession)
    n, size = folded_bytes(corpus, corpus_vec)
    return _broadcast_corpus(corpus, corpus_keys, corpus_vec) if 0 < n and size <= broadcast_bytes else None


def _in_key_order(table: pa.Table, keys: list[str]) -> pa.Table:
    return table.take(pc.sort_indices(table, [(c, "ascending") for c in keys], null_placement="at_start"))


def _broadcast_corpus(corpus: DataFrame, corpus_keys: list[str], corpus_vec: str) -> SearchIndex:
    # Size was checked by the caller against the broadcast limit.
    table = _in_key_order(folded(corpus, corpus_keys, corpus_vec).toArrow(), corpus_keys)
    return corpus.sparkSession.sparkContext.broadcast((Vectors(table), table.select(corpus_keys)))


def _hits(asked: pa.Table, vectors: Vectors, keys: pa.Table, k: int, names: list[str]) -> pa.Table:
    """The result rows of some queries; the first column of ``asked`` names them."""
    query, rank, row, distance = search_vectors(Vectors(asked), vectors, k)
    found = keys.take(pa.array(row))
    return pa.table([asked.column(0).take(pa.array(query)), pa.array(rank, pa.int32()), *found.columns, pa.array(distance)], names)


def _broadcast_plan(queries, shared: SearchIndex, k, query_id, query_vec, corpus_keys, schema) -> DataFrame:
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, keys = shared.value
        for batch in batches:
            yield from _hits(pa.Table.from_batches([batch]), vectors, keys, k, names).to_batches()

    return folded(queries, [query_id], query_vec).mapInArrow(run, schema)


def query_blocks(queries: DataFrame, vec: str, block_rows: int = BLOCK_QUERIES) -> int:
    """Into how many blocks queries are dealt, so that none holds too many rows or bytes."""
    n, size = folded_bytes(queries, vec)
    return max(1, math.ceil(n / block_rows), math.ceil(size / BLOCK_BYTES))


def _blocked_plan(queries, corpus, k, query_id, query_vec, corpus_keys, corpus_vec, schema,
                  n_cb, query_block_rows) -> DataFrame:
    names = schema.fieldNames()
    n_qb = query_blocks(queries, query_vec, query_block_rows)
    q = (folded(queries, [query_id], query_vec)
         .withColumn("_qb", F.pmod(F.xxhash64(query_id), F.lit(n_qb)).cast("int"))
         .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(n_cb - 1)))))
    c = (folded(corpus, corpus_keys, corpus_vec)
         .withColumn("_cb", F.pmod(F.xxhash64(*corpus_keys), F.lit(n_cb)).cast("int"))
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1)))))

    def cell(asked: pa.Table, block: pa.Table) -> pa.Table:
        block = _in_key_order(block, corpus_keys)
        return _hits(asked, Vectors(block), block.select(corpus_keys), k, names)

    # Block ids are ints on both sides: cogroup keys of different types would hash apart.
    partial = q.groupBy("_qb", "_cb").cogroup(c.groupBy("_qb", "_cb")).applyInArrow(cell, schema)
    if n_cb == 1:
        return partial
    w = Window.partitionBy(query_id).orderBy(
        F.round(F.col("distance") / F.lit(TIE_TOLERANCE)), *[F.col(x) for x in corpus_keys])
    return (partial.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))
