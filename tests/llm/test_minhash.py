"""Near-duplicate groups by min-max hashing against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskline.llm.minhash import BANDS, band_keys, near_duplicate_sets, set_links, shingle_set


def _shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _components(rows, k, percent=80):
    """Smallest id reachable for every row, by comparing all pairs."""
    sets = [_shingles(t, k) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = {x: min((rows[i][0] for i, y in enumerate(label) if x == y and rows[i][0] is not None), default=None) for x in label}
    return [(r[0], len(s), ids[x]) for r, s, x in zip(rows, sets, label, strict=True)]


def _texts(rnd, groups, size, words=60):
    """Made-up texts in groups of copies with a few words changed, some of them alike through others only."""
    vocabulary = [f"w{i}" for i in range(4000)]
    for _ in range(groups):
        text = rnd.choices(vocabulary, k=rnd.randint(3, words))
        for _ in range(size):
            yield " ".join(text)
            text = [rnd.choice(vocabulary) if rnd.random() < 0.03 else w for w in text]


@pytest.mark.parametrize("k, block_shingles", [(2, 1_000_000), (2, 150), (5, 1_000_000)])
def test_equals_comparison_of_all_pairs(spark, k, block_shingles):
    rnd = random.Random(11)
    texts = [*_texts(rnd, 25, 12), None, "", " \t\n", "one", "ONE", "one two", "tie tie tie tie", "tie  tie\ntie"]
    texts += [texts[0].upper(), texts[0], texts[0]]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, "nobody else"), (3, "same row"), (3, "same row")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, component_id string")
    got = near_duplicate_sets(docs, shingle_words=k, block_shingles=block_shingles).collect()
    empty = {i for i, t in rows if not (t or "").split()}
    want = [(i, n, i if i in empty else c) for i, n, c in _components(rows, k)]
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(want, key=repr)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicate_sets(docs.where(F.lit(False))).count() == 0


def test_links_join_all_close_sets():
    rnd = random.Random(2)
    sets = [shingle_set(t.encode(), 2) for t in _texts(rnd, 12, 20)]
    links = list(set_links(np.arange(len(sets)), sets, 80))
    assert len(links) < len(sets)
    label = list(range(len(sets)))
    for a, b in links:
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
        label = [label[a] if x == label[b] else x for x in label]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert label[i] == label[j]


def test_bands_agree_as_often_as_the_sets_do():
    rng = np.random.default_rng(4)
    shared = []
    for _ in range(300):
        x = rng.integers(0, 1 << 64, 220, np.uint64)
        a, b = np.sort(x[:200]), np.sort(x[20:])  # 180 of 220 in common
        shared.append((band_keys(a) == band_keys(b)).sum())
    assert min(shared) > 0
    assert abs(np.mean(shared) / BANDS - (180 / 220) ** 6) < 0.02
