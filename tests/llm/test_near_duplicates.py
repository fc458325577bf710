"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deskline.llm.simhash import anchors_of, fingerprint_links, near_duplicate_groups, simhash64


def _expected(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def _roots(prints, max_bits=3):
    roots = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= max_bits and roots[a] != roots[b]:
                    roots[a] = roots[b] = min(roots[a], roots[b])
                    changed = True
    return roots


@pytest.mark.parametrize("text", [None, "", " \t\n", "one", "Two words", "Ünder ÜNDER a b c", "a b c " * 50])
def test_fingerprint_bits(text):
    assert simhash64(text, 3) == _expected(text)


def test_halves_one_bit_apart_share_an_anchor():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 32, 200, dtype=np.uint64)
    for flip in [0, *(1 << b for b in range(32))]:
        row, anchor = anchors_of(words)
        other_row, other = anchors_of(words ^ np.uint64(flip))
        for i in range(len(words)):
            assert set(anchor[row == i]) & set(other[other_row == i])


@pytest.mark.parametrize("block_rows", [8192, 7])
def test_links_connect_exactly_what_lies_within_three_bits(spark, block_rows):
    random.seed(3)
    prints = {0}
    for centre in (random.getrandbits(63) for _ in range(12)):
        prints |= {centre ^ sum(1 << b for b in random.sample(range(63), random.randint(0, 5))) for _ in range(15)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = fingerprint_links(table, 3, block_rows).collect()
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    want = _roots(sorted(prints))
    got = {p: p for p in prints}
    for _ in prints:
        for r in links:
            got[r.a] = got[r.b] = min(got[r.a], got[r.b])
    assert {frozenset(p for p in prints if got[p] == r) for r in set(got.values())} == \
        {frozenset(p for p in prints if want[p] == r) for r in set(want.values())}


def test_odd_rows_and_clashing_columns(spark):
    base = "the quick brown fox jumps over the lazy dog and runs away from every other animal " * 4
    rows = [(5, base, "x"), (3, base, "y"), (3, base, "y"), (9, None, None), (7, "", "z"), (None, "alone", "a"), (8, "tie tie tie", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect())
    texts = [(r[0] or 0, f"{_expected(r[1]):016x}") for r in rows]
    assert [g[:2] for g in got] == sorted(texts)
    assert {g[0]: g[2] for g in got} == {0: None, 3: 3, 5: 3, 7: 7, 8: 8, 9: 7}
    assert near_duplicate_groups(docs.where(F.lit(False))).count() == 0
