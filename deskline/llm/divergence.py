"""How far the word use of each source departs from that of others in its language.

The counts of terms by source form a matrix for each language, most of it zero at
scale.  Tasks hold square tiles of it as K-squared trees: a node covers a square
quadrant, splits into K by K smaller ones, and an all-zero quadrant is not split
or stored.  Two sources are compared by going down the nodes of both at once.
Where both quadrants are zero, every term has the price of an unseen term in either
source, so the quadrant costs one multiplication; only leaves with counts are
compared term by term.

All arithmetic is exact, in 64-bit integers: shares are whole billionths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.tables import stored
from deskline.workers import ship_package

#: Children along either side of a node, and the length of a leaf's side; all quadrants are powers of K.
K = 4
LEAF = K * K
TREE = LEAF * K * K
#: Sources and terms of one tile, on average.
TILE_SOURCES = 256
TILE_TERMS = 8192
#: Terms counted by a task before it hands its counts on.
HELD_TERMS = 200_000
#: Every term counts this many times more than it occurs, so that none has a share of zero.
PRIOR = 2

_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of every term by language and source, summed up within a task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def summed() -> pd.DataFrame:
        rows = [(lang, source, term.decode("utf-8", "replace"), n, in_docs[term])
                for (lang, source), (found, in_docs) in counts.items() for term, n in found.items()]
        counts.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "n_docs"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            found, in_docs = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_TO_TERMS).split()
            held -= len(found)
            found.update(terms)
            in_docs.update(set(terms))
            held += len(found)
            if held > HELD_TERMS:
                yield summed()
                held = 0
    yield summed()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs``: how often, and in how many documents, each term occurs."""
    ship_package(docs.sparkSession)
    partial = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInPandas(
        _count_terms, "lang string, source string, term string, n long, n_docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + the smoothed share of a term in whole billionths, rounded down.

    Divides by hand in steps of a thousand, which stays within 64 bits up to 9e15 words.
    """
    rest, by, quotient = count + PRIOR, total + PRIOR * n_terms, F.lit(0).cast("long")
    for _ in range(3):
        quotient = quotient * 1000 + F.call_function("div", rest * 1000, by)
        rest = (rest * 1000) % by
    return quotient + 1


def _distance(p, q):
    """What two shares of one term add to the divergence, rounded down (columns or arrays)."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


class Tile:
    """Shares of some terms in some sources, as K-squared trees side by side.

    ``unseen`` is the share of a term that a source does not have; ``row`` and
    ``column`` say where the others, ``share``, belong.  ``filled[d]`` tells which
    quadrants hold any of them, from single leaves (0) up to whole trees.
    """

    def __init__(self, unseen: np.ndarray, row: np.ndarray, column: np.ndarray, share: np.ndarray, n_columns: int):
        self.n_rows = len(unseen)
        self.unseen = np.ones(-(-len(unseen) // TREE) * TREE, np.int64)
        self.unseen[:len(unseen)] = unseen
        across = max(1, -(-n_columns // TREE)) * TREE // LEAF
        leaf = (row // LEAF) * across + column // LEAF
        stored_leaves, at = np.unique(leaf, return_inverse=True)
        tops = stored_leaves // across * LEAF
        self.leaves = np.repeat(self.unseen[tops[:, None] + np.arange(LEAF)][:, :, None], LEAF, axis=2)
        self.leaves[at, row % LEAF, column % LEAF] = share
        filled = np.zeros((len(self.unseen) // LEAF, across), bool)
        filled.flat[stored_leaves] = True
        self.leaf_at = dict(zip(stored_leaves.tolist(), range(len(stored_leaves)), strict=True))
        self.across, self.filled = across, [filled]
        while LEAF * K ** (len(self.filled) - 1) < TREE:
            below = self.filled[-1]
            self.filled.append(below.reshape(below.shape[0] // K, K, below.shape[1] // K, K).any(axis=(1, 3)))

    def leaf(self, row: int, column: int) -> np.ndarray:
        at = self.leaf_at.get(row * self.across + column)
        if at is not None:
            return self.leaves[at]
        return np.repeat(self.unseen[row * LEAF:(row + 1) * LEAF, None], LEAF, axis=1)


def tile_distances(a: Tile, b: Tile, n_columns: int) -> np.ndarray:
    """Sum of the distances over ``n_columns`` terms, for every source of ``a`` with every one of ``b``."""
    total = np.zeros((len(a.unseen), len(b.unseen)), np.int64)
    top = len(a.filled) - 1
    nodes = list(product([top], *(range(n) for n in (a.filled[top].shape[0], b.filled[top].shape[0], a.filled[top].shape[1]))))
    while nodes:
        depth, ra, rb, column = nodes.pop()
        side = LEAF * K ** depth
        width = min(side, n_columns - column * side)
        if width <= 0 or ra * side >= a.n_rows or rb * side >= b.n_rows:
            continue  # beyond the last term or source, where the tree is only filled up
        rows = np.s_[ra * side:(ra + 1) * side, rb * side:(rb + 1) * side]
        if not (a.filled[depth][ra, column] or b.filled[depth][rb, column]):
            total[rows] += width * _distance(a.unseen[rows[0], None], b.unseen[None, rows[1]])
        elif depth:
            nodes.extend(product([depth - 1], *(range(n * K, (n + 1) * K) for n in (ra, rb, column))))
        else:
            p, q = a.leaf(ra, column)[:, None, :width], b.leaf(rb, column)[None, :, :width]
            total[rows] += _distance(p, q).sum(axis=2)
    return total


def _compare_tiles(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Distances of the sources in one or two bands of sources over the terms of one tile."""
    _, low, high, _ = key
    is_head = cells["term_id"] < 0
    heads, found = cells[is_head], cells[~is_head]
    n_columns = int(heads["width"].iloc[0])
    terms, column = np.unique(found["term_id"].to_numpy(), return_inverse=True)
    # Terms in most sources come first, so that the others leave whole quadrants empty.
    order = np.argsort(np.argsort(-np.bincount(column), kind="stable"))
    column = order[column] if len(terms) else column
    tiles, names = [], []
    for band in (low, high):
        sources = heads[heads["band"] == band]
        mine = (found["band"] == band).to_numpy()
        row = pd.Index(sources["source"]).get_indexer(found["source"][mine])
        names.append(sources["source"].to_numpy(object))
        tiles.append(Tile(sources["share"].to_numpy(), row, column[mine],
                          found["share"].to_numpy()[mine], n_columns))
    total = tile_distances(*tiles, n_columns)[:len(names[0]), :len(names[1])]
    left, right = np.triu_indices(len(names[0]), 1) if low == high else map(np.ravel, np.indices(total.shape))
    return pd.DataFrame({"lang": key[0], "source": names[0][left], "item": names[1][right], "value": total[left, right]})


def _source_pairs(groups: DataFrame, cells: DataFrame, tile_sources: int, tile_terms: int) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both directions."""
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / tile_sources).alias("n_bands"),
                                       F.greatest(F.lit(1), F.ceil(F.max("n_terms") / tile_terms)).alias("n_tiles"))
    sizes = stored(sizes, "divergence-sizes")
    tile = F.pmod(F.xxhash64("term_id"), "n_tiles")
    widths = (cells.select("lang", "term_id").distinct().join(sizes, "lang").groupBy("lang", tile.alias("tile"))
              .agg(F.count("*").alias("width")))
    band = F.pmod(F.xxhash64("source"), "n_bands").alias("band")
    # Each source tells each tile the share of an unseen term, also where it has no count.
    heads = (groups.join(sizes, "lang")
             .select("lang", "source", band, "n_bands", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile"),
                     F.lit(-1).cast("long").alias("term_id"), F.coalesce("unseen", F.lit(1)).alias("share"))
             .join(widths, ["lang", "tile"], "left").withColumn("width", F.coalesce("width", F.lit(0))))
    counted = cells.join(sizes, "lang").select("lang", "source", band, "n_bands", tile.alias("tile"), "term_id", "share",
                                               F.lit(0).cast("long").alias("width"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_bands") - 1)).alias("other")
    placed = heads.select(counted.columns).unionByName(counted).select("*", other)
    pairs = (placed.withColumns({"low": F.least("band", "other"), "high": F.greatest("band", "other")})
             .groupBy("lang", "low", "high", "tile")
             .applyInPandas(_compare_tiles, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return pairs.select("lang", F.explode(both).alias("pair"), "value").select("lang", "pair.*", "value")


def audit_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, tile_sources: int = TILE_SOURCES,
                     tile_terms: int = TILE_TERMS) -> DataFrame:
    """Divergence of every source from the others of its language, and the terms behind it.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z lower-cased.
    Terms in fewer than ``min_docs`` documents of a language do not count there.  The
    share p of a term is smoothed, and two shares differ by (p - q)^2 / (p + q).

    Returns ``lang, source, part, item, value, rank``: in the part ``pair`` every other
    source with the sum over all terms; in the part ``term`` the ``top_terms`` terms
    that the source uses more than its language as a whole.  Greater values rank
    first, ties by item.

    Null texts, languages and sources count as empty.  A source without any term
    takes part, with equal shares for all; a language without terms has values of
    zero; repeated rows count as often as they occur; an empty table gives an empty
    result.  Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("lang_n"))
                  .where(F.col("n_docs") >= min_docs)
                  .select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("term_id")), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    cells = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "term_id", "n", "lang_n"), "cells")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "lang_total",
                      F.coalesce("total", F.lit(0)).alias("total"))
              .withColumn("unseen", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total"), F.col("n_terms")))))
    groups = stored(groups, "divergence-groups")
    cells = (cells.join(groups, ["lang", "source"])
             .withColumns({"share": _share(F.col("n"), F.col("total"), F.col("n_terms")),
                           "lang_share": _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))}))

    pairs = _source_pairs(groups, cells.select("lang", "source", "term_id", "share"), tile_sources, tile_terms)
    terms = cells.where("share > lang_share").select("lang", "source", F.col("term").alias("item"),
                                                     _distance(F.col("share"), F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", F.lit("pair").alias("part"), rank).select(columns)
            .unionByName(terms.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top_terms).select(columns)))
