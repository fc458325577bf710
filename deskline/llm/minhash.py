"""Near-duplicate documents by min-max hashing of their word shingles.

Every permutation of the shingles gives a signature two values, the least and the
greatest, each of which two texts share with a probability equal to their Jaccard
similarity.  So half the permutations fill a signature, and since both ends seldom
fail together, it varies less than one of as many minima.  Signatures are cut into
bands; texts that share a band are candidates.

Candidates are not spelled out as pairs.  Each is linked to one other text of its
band only, and what hangs together that way is compared on full shingle sets in
one place, or in pairs of blocks if it is large.  Shingles are compared by 64-bit
hashes; two different ones fall together with a probability of 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.components import connected_components
from deskline.llm.tables import stored
from deskline.workers import ship_package

#: Values in a band, and bands; half of them take minima, half maxima.  Of two texts at a similarity
#: of 0.8 one pair in 600,000 shares no band, at 0.9 fewer than one in 10**14.
BAND_VALUES = 6
BANDS = 44
#: Shingles in a block at most; pairs of blocks are compared by separate tasks.
BLOCK_SHINGLES = 1_000_000
#: Groups of candidates with more shingles than this are spread over tasks in proportion to their size.
TASK_SHINGLES = 4_000
_PERMUTED_AT_ONCE = 2048

_random = np.random.default_rng(7)
_FLIPS, _FACTORS = _random.integers(0, 1 << 64, (2, BANDS // 2 * BAND_VALUES, 1), np.uint64) | np.uint64(1)
_BAND_FACTORS = _random.integers(0, 1 << 64, (BANDS, BAND_VALUES), np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; one for all words if there are fewer than ``words``."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    width = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in found], np.uint64)
    n = len(found) - width + 1
    joined = np.full(n, width, np.uint64)
    for i in range(width):
        joined = (joined ^ (joined >> np.uint64(29))) * _STEP + hashes[i:i + n]
    return np.unique(joined ^ (joined >> np.uint64(32)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the min-max signature of a non-empty set."""
    low, high = np.full(len(_FLIPS), ~np.uint64(0)), np.zeros(len(_FLIPS), np.uint64)
    for at in range(0, len(shingles), _PERMUTED_AT_ONCE):
        permuted = (shingles[at:at + _PERMUTED_AT_ONCE] ^ _FLIPS) * _FACTORS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return (np.concatenate([low, high]).reshape(BANDS, BAND_VALUES) * _BAND_FACTORS).sum(axis=1)


def _with_signature(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add the size of a text's shingle set, a 128-bit digest of it, and its bands."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_shingles long, set_key binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingle_set(text, shingle_words)
            bands = band_keys(found).view(np.int64) if len(found) else []
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bands))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])

    return docs.withColumn("signed", sign(F.coalesce(F.col("body").cast("binary"), F.lit(b""))))


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link the nodes of a batch that share a band; one of them stands for all in the rows with a band."""
    for batch in batches:
        bands = np.concatenate(batch["bands"].to_numpy())
        nodes = np.repeat(batch["node"].to_numpy(), BANDS)
        order = np.lexsort((nodes, bands))
        bands, nodes = bands[order], nodes[order]
        first = np.concatenate([[True], bands[1:] != bands[:-1]])
        least = nodes[first][np.cumsum(first) - 1]
        yield pd.DataFrame({"band": bands[first], "node": nodes[first], "other": -1})
        links = pd.DataFrame({"band": 0, "node": nodes[~first], "other": least[~first]})
        yield links[links["node"] != links["other"]].drop_duplicates()


def _candidates(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all ``nodes`` with a common band, fewer than there are rows in it."""
    met = stored(nodes.mapInPandas(_meet, "band long, node long, other long"), "bands")
    before = F.lag("node").over(Window.partitionBy("band").orderBy("node"))
    return (met.where("other < 0").select(F.col("node").alias("a"), before.alias("b")).where("b is not null and a <> b")
            .unionByName(met.where("other >= 0").select(F.col("node").alias("a"), F.col("other").alias("b"))))


def set_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets with ``percent`` of their union in common, fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    own = dict(enumerate(np.split(flat, starts[1:])))
    rest, marked = np.arange(len(sets)), np.zeros(flat.max() + 1, bool)
    held = rest  # the sets that ``flat`` has, some of them reached already
    unreached = np.ones(len(sets), bool)
    reached: list[int] = []
    while len(rest):
        at = reached.pop() if reached else int(rest[0])
        unreached[at] = False
        marked[own[at]] = True
        common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own[at]] = False
        close = unreached[held] & (100 * common >= percent * (sizes[held] + sizes[at] - common))
        for other in held[close].tolist():
            yield int(nodes[at]), int(nodes[other])
            reached.append(other)
        unreached[held[close]] = False
        rest = held[unreached[held]]
        if 0 < len(rest) < len(held) / 2:
            held = rest
            flat = np.concatenate([own[i] for i in held.tolist()])
            starts = np.cumsum(sizes[held]) - sizes[held]


def _compare(shingle_words: int, percent: int):
    """Compare the texts of each group; rows arrive sorted by group and block."""
    key = ["root", "low", "high"]

    def links(group: pd.DataFrame) -> list[tuple[int, int]]:
        group = group.drop_duplicates("node")
        sets = [shingle_set(text, shingle_words) for text in group["body"]]
        return list(set_links(group["node"].to_numpy(), sets, percent)) if len(sets) > 1 else []

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            parts = [part for _, part in batch.groupby(key, sort=False)]
            found = []
            for part in parts:
                if held and (held[-1][key].iloc[0] != part[key].iloc[0]).any():
                    found += links(pd.concat(held))
                    held = []
                held.append(part)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if held:
            yield pd.DataFrame(links(pd.concat(held)), columns=["a", "b"], dtype="int64")

    return compare


def _confirmed(groups: DataFrame, texts: DataFrame, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """Links ``a, b`` among the nodes of each candidate group, confirmed on full shingle sets."""
    size = F.sum("n_shingles")
    blocks = groups.groupBy("root").agg(
        F.greatest(F.ceil(size / block_shingles), F.ceil(F.sqrt(size / TASK_SHINGLES))).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    placed = (groups.join(blocks, "root").hint("merge").join(texts, ["id_hash", "text_hash"])
              .select("root", "node", "body", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "body"))
    return (placed.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
            .mapInPandas(_compare(shingle_words, percent), "a long, b long"))


def near_duplicate_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                        min_percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets have ``min_percent`` of their union in common.

    Returns ``id_col``, ``n_shingles`` (distinct shingles), ``component_id``, the
    smallest id reachable over such links, and ``kept``, true for the row with that
    id.  Words are split at ASCII white space after lower-casing A-Z; fewer words than
    a shingle form one shingle.

    Null texts and texts without words have no shingle and are linked with nothing.
    Repeated rows are returned as often as they occur, with equal results.  A null id
    is never the smallest; a group of null ids only has a null component, and all its
    rows are kept.  An empty table gives an empty result; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    hashes = {"id_hash": F.xxhash64("id"), "text_hash": F.xxhash64("body")}
    signed = stored(_with_signature(rows, shingle_words).withColumns(hashes)
                    .select("id", "id_hash", "text_hash", "signed.*"), "min-max-signatures")
    # One row stands for all with the same set; copies of a text are told apart by their ids.
    sets = stored(signed.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min(F.struct("id_hash", "text_hash")).alias("row"), F.min("id").alias("first_id"))
                  .select("set_key", "row.*", "first_id", F.monotonically_increasing_id().alias("node")), "distinct-sets")
    standing = signed.join(sets.select("id_hash", "text_hash", "node"), ["id_hash", "text_hash"])
    candidates = connected_components(_candidates(standing.select("node", "bands")))
    groups = stored(standing.select("id_hash", "text_hash", "node", "n_shingles").distinct().join(candidates, "node"),
                    "candidate-groups")
    texts = rows.select(*[c.alias(name) for name, c in hashes.items()], F.col("body").cast("binary").alias("body"))
    linked = connected_components(_confirmed(groups, texts, shingle_words, min_percent, block_shingles))
    rooted = stored(sets.join(linked, "node", "left").select("set_key", "first_id", F.coalesce("root", "node").alias("root")),
                    "linked-sets")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(rooted.join(smallest, "root").select("set_key", "component_id"), "set-components")
    found = (signed.where("n_shingles > 0").join(components, "set_key").select("id", "n_shingles", "component_id")
             .unionByName(signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
