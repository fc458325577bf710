"""Near-duplicate documents by SimHash, searched through the anchors of a covering code.

A fingerprint has 64 bits, one per bit position of the hashes of the text's
word shingles.  Two fingerprints at most three bits apart differ in at most one
bit in one of their 32-bit halves.  Each half is therefore covered by a code of
radius one (the 31-bit Hamming code with one free bit, 2**27 anchors): a half is
sent to every anchor within radius one plus one bit, at most 17, so any two
linked fingerprints meet at an anchor and are compared there in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.llm.components import connected_components
from deskline.llm.memory import release_memory
from deskline.llm.tables import stored
from deskline.workers import ship_package

HASH_SEED = 42
#: Fingerprints of one anchor compared in one group; larger groups are cut into pairs of blocks.
BLOCK_ROWS = 8192
#: Overfull anchors whose list may be broadcast (16 bytes each); a longer list is joined by shuffle.
BROADCAST_ANCHORS = 100_000
_HASH_BLOCK = 1 << 16
#: Arrow batches of sorted anchors looked at together.
COMPARED_BATCHES = 16


def simhash64(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; 0 if it has no word."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True))
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _HASH_BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[at:at + _HASH_BLOCK]], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n).view(">u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str, shingle_words: int, out: str) -> DataFrame:
    """Add the fingerprint of ``text_col`` as a signed long named ``out``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash64(t, shingle_words) for t in texts], np.uint64).view(np.int64))
        release_memory()

    return docs.withColumn(out, fingerprint(F.col(text_col)))


#: For each non-zero Hamming syndrome, the 15 pairs of bits whose flip leads to a code word, as masks.
_TWO_FLIPS = np.array([[0] * 15] + [
    [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s] for s in range(1, 32)], np.uint64)
_CHECKS = np.array([sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)], np.uint64)


def anchors_of(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors at most two bits from each 32-bit word: indexes into ``half`` and anchors."""
    half = half.astype(np.uint64)
    syndrome = np.zeros(len(half), np.int64)
    for k, mask in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(half & mask).astype(np.int64) & 1) << k
    off_code = np.flatnonzero(syndrome)
    nearest = half.copy()
    nearest[off_code] ^= np.uint64(1) << (syndrome[off_code] - 1).astype(np.uint64)
    every = np.arange(len(half))
    two_away = half[off_code, None] ^ _TWO_FLIPS[syndrome[off_code]]
    return (np.concatenate([every, every, np.repeat(off_code, 15)]),
            np.concatenate([nearest, nearest ^ np.uint64(1 << 31), two_away.ravel()]))


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
        for part in (0, 1):
            row, anchor = anchors_of(prints >> np.uint64(32 * part) & np.uint64(0xFFFFFFFF))
            yield pd.DataFrame({"anchor": (anchor | np.uint64(part << 32)).astype(np.int64),
                                "fingerprint": prints[row].view(np.int64)})


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join everything linked within one group, fewer than the group has members."""
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), at), found
                reached.extend(found)


def _compare(max_bits: int):
    """Compare the fingerprints of each anchor; rows arrive sorted by anchor and block."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        cut = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts, ends = np.concatenate([[0], cut]), np.concatenate([cut, [len(prints)]])
        pairs = starts[ends - starts == 2]
        close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        found = [(prints[close], prints[close + 1])]
        for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
            found.extend(_forest(prints[a:b], max_bits))
        left, right = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": np.minimum(left, right), "b": np.maximum(left, right)}).drop_duplicates()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
        while gathered := list(islice(batches, COMPARED_BATCHES)):
            rows = pd.concat(gathered)
            keys = np.concatenate([keys, rows[["anchor", "low", "high"]].to_numpy(np.int64)])
            prints = np.concatenate([prints, rows["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            whole = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
            if whole:
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(prints):
            yield links(keys, prints)
        release_memory()

    return compare


def fingerprint_links(prints: DataFrame, max_bits: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Every two fingerprints that close are joined by a path of returned links,
    each itself that short; a group of n copies yields fewer than n links per
    anchor, never all its pairs.  An anchor with more than ``block_rows``
    fingerprints is compared as pairs of blocks by separate tasks.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError(f"the anchors find fingerprints at most 3 bits apart, not {max_bits}")
    at_anchor = prints.select("fingerprint").mapInPandas(_anchor_rows, "anchor long, fingerprint long")
    full = stored(at_anchor.groupBy("anchor").count().where(F.col("count") > block_rows)
                  .select("anchor", F.ceil(F.col("count") / block_rows).alias("blocks")), "full-anchors")
    n_full = full.count()
    if n_full:
        full = F.broadcast(full) if n_full <= BROADCAST_ANCHORS else full
        own = F.pmod(F.xxhash64("fingerprint"), "blocks")
        blocks = F.coalesce("blocks", F.lit(1))
        at_anchor = (at_anchor.join(full, "anchor", "left")
                     .select("anchor", "fingerprint", F.coalesce(own, F.lit(0)).alias("own"),
                             F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
                     .select("anchor", F.least("own", "other").alias("low"),
                             F.greatest("own", "other").alias("high"), "fingerprint"))
    else:
        at_anchor = at_anchor.select("anchor", F.lit(0).alias("low"), F.lit(0).alias("high"), "fingerprint")
    return (at_anchor.repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high")
            .mapInPandas(_compare(max_bits), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of near copies for every row of ``docs``.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links of at most ``max_bits`` differing bits.
    Texts are split at ASCII white space after lower-casing A-Z; fewer words than
    a shingle form one shingle; null and blank texts have fingerprint zero and are
    linked like any other.  Repeated rows are returned as often as they occur.  A
    null id is never the smallest; a group of null ids only has a null component.
    An empty table gives an empty result.
    """
    rows = with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")),
                            "body", shingle_words, "fingerprint").select("id", "fingerprint")
    rows = stored(rows, "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    member = connected_components(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = stored(first.join(member, "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "groups")
    smallest = stored(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    groups = stored(linked.join(smallest, "root").select("fingerprint", "component_id"), "group-ids")
    return (rows.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
