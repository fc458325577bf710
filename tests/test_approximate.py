"""Approximate jobs meet their error bounds against exact answers at sf0.01."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from deskline.plans import cleaning, knowledge
from deskline.plans.training import clean_ticket_rows


def test_approx_knn_recall_and_exact_distances(spark, sf01):
    exact = knowledge.retrieve_ticket_hits_job(spark, sf01).collect()
    approx = knowledge.approx_knn_join_job(spark, sf01).collect()
    kth = defaultdict(float)
    exact_hits = defaultdict(set)
    for r in exact:
        exact_hits[r.short_description].add((r.file_id, r.chunk_no))
        kth[r.short_description] = max(kth[r.short_description], r.distance)
    got = defaultdict(list)
    for r in approx:
        got[r.short_description].append(r)
    found = 0
    for text, hits in exact_hits.items():
        mine = got.get(text, [])
        assert mine, f"no approximate hit for {text!r}"
        keys = [(r.file_id, r.chunk_no) for r in mine]
        assert len(keys) == len(set(keys))
        ranks = sorted(mine, key=lambda r: r.rank)
        assert all(a.distance <= b.distance + 1e-9 for a, b in zip(ranks, ranks[1:]))
        # A returned chunk counts when it is an exact hit or ties the exact k-th distance.
        found += min(len(hits), sum(1 for r in mine if (r.file_id, r.chunk_no) in hits
                                    or r.distance <= kth[text] + 1e-9))
    total = sum(len(h) for h in exact_hits.values())
    assert found / total >= 0.9, found / total


def test_approx_distinct_within_bounds(spark, sf01):
    est = {r.category: (r.n_rows, r.distinct_texts)
           for r in cleaning.approx_distinct_ticket_texts(spark, sf01).collect()}
    clean = clean_ticket_rows(spark, sf01)
    exact = {r.category: (r.n, r.d) for r in clean.groupBy("category").agg(
        F.count("*").alias("n"), F.countDistinct("short_description").alias("d")).collect()}
    exact[None] = (clean.count(), clean.select("short_description").distinct().count())
    assert set(est) == set(exact)
    for cat, (n, d) in exact.items():
        n_est, d_est = est[cat]
        assert n_est == n
        assert abs(d_est - d) <= (2 if d < 40 else 0.05 * d), (cat, d, d_est)
