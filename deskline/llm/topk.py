"""Exact top-k inner-product search: vectors grouped by length, each group pruned by its own threshold."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.tables import stored
from deskline.workers import ship_package

#: Vectors of similar length that are pruned and multiplied together.
BUCKET_ROWS = 4096
#: Queries sent to all tasks at once: 4,096 vectors of 1,024 longs take 32 MB.  More queries take more passes.
QUERY_ROWS = 4096
#: Scores held at once: 524,288 longs take 4 MB.
SCORES = 1 << 19
#: From this cosine on, one coordinate rules out more vectors than it costs to look at.
COORDINATE_COSINE = 0.8
_NO_SCORE = np.iinfo(np.int64).min


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` for every component; null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x).cast("long")))


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products; through floating point only where no sum can be rounded."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    if largest >= 2 ** 63:
        raise OverflowError("inner products exceed 63 bits; use a smaller scale")
    return queries @ rows.T


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ranked = found.sort_values(["query", "score", "id"], ascending=[True, False, True])
    return ranked[ranked.groupby("query").cumcount() < k]


class _Queries:
    """Queries of one width with the k-th best score each has reached."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        self.floor = np.full(len(ids), _NO_SCORE)
        self.found = pd.DataFrame({"query": [], "id": [], "score": []}, dtype=np.int64)

    def search(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in one bucket of vectors, sorted from long to short."""
        lengths = np.sqrt((rows.astype(np.float64) ** 2).sum(1))
        reach = self.length * lengths[0]
        # The cosine that a vector of this bucket needs to matter to each query; rounded down.
        cosine = np.where(self.floor > 0, self.floor / np.maximum(reach, 1e-300), -1.0) * (1 - 1e-9)
        by_coordinate = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
        by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
        hits = []
        if len(by_length):
            needed = np.where(self.floor[by_length] > 0, self.floor[by_length] / np.maximum(self.length[by_length], 1e-300), 0)
            n = int((lengths >= needed.min() * (1 - 1e-9)).sum())
            step = max(1, SCORES // max(1, n))
            for at in range(0, len(by_length), step):
                hits.append(self._hits(by_length[at:at + step], ids[:n], rows[:n]))
        for q in by_coordinate:
            axis = int(np.abs(self.vectors[q]).argmax())
            share, need = self.vectors[q, axis] / self.length[q], min(1.0, cosine[q])
            slack = np.sqrt(max(0.0, (1 - need ** 2) * (1 - share ** 2))) + 1e-6
            own = rows[:, axis] / np.maximum(lengths, 1e-300) * np.sign(share)
            # A vector with at least that cosine lies within this range on the query's main axis.
            low = abs(share) * need - slack
            row = np.flatnonzero(own >= low)
            hits.append(self._hits(np.array([q]), ids[row], rows[row]))
        if sum(len(h[0]) for h in hits):
            query, found, score = (np.concatenate(x) for x in zip(*hits, strict=True))
            self.found = _best(pd.concat([self.found, pd.DataFrame({"query": query, "id": found, "score": score})]), self.k)
            full = self.found.groupby("query")["score"].agg(["size", "min"])
            full = full[full["size"] == self.k]
            self.floor[full.index] = np.maximum(self.floor[full.index], full["min"])

    def _hits(self, asked: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of the best of some vectors for each of the asked queries: few more than k each."""
        scores, floor = _products(self.vectors[asked], rows), self.floor[asked]
        other = ids != self.ids[asked, None]
        if len(ids) > self.k:
            # Among k + 1 vectors at least k are not the query's own.
            floor = np.maximum(floor, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        query, row = np.nonzero((scores >= floor[:, None]) & other)
        query, found, score = asked[query], ids[row], scores[query, row]
        if len(query) > 2 * self.k * len(asked):  # many equal scores
            best = _best(pd.DataFrame({"query": query, "id": found, "score": score}), self.k)
            query, found, score = (best[c].to_numpy() for c in ("query", "id", "score"))
        return query, found, score


def _by_width(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of equal width, each sorted from long to short."""
    for width, same in rows.groupby(rows["vector"].map(len)):
        same = same.sort_values("length", ascending=False)
        for at in range(0, len(same), BUCKET_ROWS):
            part = same.iloc[at:at + BUCKET_ROWS]
            yield width, part["id"].to_numpy(np.int64), np.stack(part["vector"].to_list()).astype(np.int64)


def _search(queries: dict[int, _Queries]):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, ids, rows in _by_width(batch):
                if width in queries:
                    queries[width].search(ids, rows)
        for q in queries.values():
            yield q.found.assign(query=q.ids[q.found["query"].to_numpy(np.int64)])

    return search


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
          k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    Components are first turned into integers, ``floor(scale * x)``, so scores
    are exact.  Returns ``query_id, rank`` (from 1), ``id_col`` and ``score``;
    ties go to the smaller id and a query with fewer candidates has fewer rows.
    Rows of the query's own id are no candidates.  Null vectors, vectors with a
    null or non-finite component, empty vectors and rows with a null id take no
    part; vectors of different widths are not compared.  Of rows that repeat an
    id, the one with the smallest vector takes part.

    Vectors are stored once in order of length.  Each pass sends a bounded block of
    queries to all tasks, together with the scores they reach among the longest
    vectors, so most buckets of short vectors are passed over or pruned.
    """
    ship_package(vectors.sparkSession)
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
                             scaled(F.col(vector_col), scale).alias("vector"))
              .where("id is not null and size(vector) > 0")
              .groupBy("id").agg(F.max("is_query").alias("is_query"), F.min("vector").alias("vector"))
              .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))
    corpus = stored(usable.repartitionByRange(F.desc("length"), "id"), "vectors-by-length")
    longest = corpus.orderBy(F.desc("length"), "id").limit(BUCKET_ROWS).select("id", "vector", "length").toPandas()

    passes, last = [], None
    while True:
        rest = corpus.where("is_query") if last is None else corpus.where(F.col("is_query") & (F.col("id") > last))
        block = rest.orderBy("id").limit(QUERY_ROWS).select("id", "vector", "length").toPandas()
        if block.empty and passes:
            break
        queries = {}
        for width, same in block.groupby(block["vector"].map(len)):
            queries[width] = _Queries(same["id"].to_numpy(np.int64), np.stack(same["vector"].to_list()).astype(np.int64), k)
        for width, ids, rows in _by_width(longest):
            if width in queries:
                queries[width].search(ids, rows)
        for q in queries.values():
            q.found = q.found.iloc[:0]  # the tasks meet these vectors again
        found = corpus.select("id", "vector", "length").mapInPandas(_search(queries), "query long, id long, score long")
        passes.append(stored(found, "top-scores"))
        if block.empty:
            break
        last = int(block["id"].iloc[-1])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.unionAll, passes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
