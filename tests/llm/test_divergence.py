"""Divergence of sources against a plain count over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskline.llm.divergence import Tile, audit_divergence, tile_distances

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def _expected(rows, min_docs=10, top=10):
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    out = []

    def ranked(lang, source, part, values, limit=None):
        order = sorted(values, key=lambda x: (-x[1], x[0].encode()))
        out.extend((lang, source, part, item, value, i) for i, (item, value) in enumerate(order[:limit], 1))

    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        whole = Counter()
        for _, source in (g for g in groups if g[0] == lang):
            whole.update(counts[lang, source])

        def share(found, kept=kept):
            total = sum(found[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 2) // total for t in kept}

        shares = {s: share(counts[lang, s]) for g, s in groups if g == lang}
        q = share(whole)
        for s, p in shares.items():
            ranked(lang, s, "pair", [(o, sum((p[t] - r[t])**2 // (p[t] + r[t]) for t in kept))
                                     for o, r in shares.items() if o != s])
            ranked(lang, s, "term", [(t, (p[t] - q[t])**2 // (p[t] + q[t])) for t in kept
                                     if counts[lang, s][t] and p[t] > q[t]], top)
    return sorted(out)


def _rows(n, sources, vocabulary):
    rnd = random.Random(5)
    words = ["".join(rnd.choices(ALPHABET, k=rnd.randint(1, 6))).title() for _ in range(vocabulary)] + ["Straße", "für", "世界", "É"]
    rows = []
    for _ in range(n):
        source = rnd.randrange(sources)
        own = words[source * 7 % len(words):][:40] + words[:20]
        text = "".join(w + rnd.choice(" ,.-1\n") for w in rnd.choices(own, k=rnd.randint(0, 60)))
        rows.append((text, rnd.choice(["en", "de", None, ""]), f"s{source}"))
    return rows


@pytest.mark.parametrize("tile_sources, tile_terms", [(256, 8192), (3, 20)])
def test_equals_plain_counts(spark, tile_sources, tile_terms):
    rows = _rows(900, 9, 200) + [(None, "en", None), ("only once here", "xx", "a"), ("", "xx", "b"), ("tie tie", "yy", "a")]
    rows += [("repeated row", "en", "s1")] * 12
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = audit_divergence(docs, tile_sources=tile_sources, tile_terms=tile_terms).collect()
    assert sorted(map(tuple, got)) == _expected(rows)
    assert audit_divergence(docs.where(F.lit(False))).count() == 0


def test_trees_price_sparse_quadrants_exactly():
    rng = np.random.default_rng(1)
    n_columns, unseen = 700, rng.integers(1, 50, 300)
    dense = np.repeat(unseen[:, None], n_columns, axis=1)
    row, column = rng.integers(0, 40, 300), rng.integers(0, 90, 300)
    cells = np.unique(np.stack([row, column]), axis=1)
    share = rng.integers(50, 10**9, cells.shape[1])
    dense[cells[0], cells[1]] = share
    tile = Tile(unseen, *cells, share, n_columns)
    got = tile_distances(tile, tile, n_columns)[:300, :300]
    p, q = dense[:, None, :], dense[None, :, :]
    assert (got == ((p - q)**2 // (p + q)).sum(axis=2)).all()
    assert len(tile.leaves) < 30
