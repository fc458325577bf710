"""URL rules and trust, exact top-k search and shard placement."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskline.llm.sharding import lookup_table, with_shard, write_shards
from deskline.llm.topk import _Queries, top_k
from deskline.llm.url_filter import Rule, judge_pages, propagated_scores

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/"), Rule("allow", "bad.org", "/ok/")]


def test_rules_before_links(spark):
    link = '<a class="x" HREF="http://{}/p">go</a>'.format
    pages = [
        (1, "http://a.ORG/x?y", link("friend.net")), (2, "https://bad.org/x", None), (3, "https://sub.bad.org/ok/1#t", ""),
        (4, "http://friend.net/1", ""), (5, "http://spammer.net/1", link("bad.org") * 3 + link("spammer.net")),
        (6, "http://unknown.net", "<a href='/own'>own</a>"), (7, None, link("bad.org")), (8, "no address", None),
        (9, "http://notbad.org.net/", None), (9, "http://notbad.org.net/", None), (None, "x://b.org?q", "<a href=//c.net/>c</a>"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("verdict", F.lit("own column"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(table, RULES).collect()}
    assert got == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("bad.org", "/x", "bad.org/", "block"),
        3: ("sub.bad.org", "/ok/1", "bad.org/ok/", "allow"), 4: ("friend.net", "/1", None, "allow"),
        5: ("spammer.net", "/1", None, "block"), 6: ("unknown.net", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("notbad.org.net", "/", None, "allow"), None: ("b.org", "", None, "allow")}
    assert judge_pages(table, RULES).count() == len(pages)
    assert judge_pages(table.where("false"), RULES).count() == 0


def test_scores_equal_power_iteration(spark):
    random.seed(4)
    n = 9
    weight = np.array([[random.choice([0, 0, 1, 2]) for _ in range(n)] for _ in range(n)], float)
    edges = spark.createDataFrame([(str(i), str(j), float(weight[i, j])) for i in range(n) for j in range(n) if weight[i, j]],
                                  "source string, target string, weight double")
    seeds = spark.createDataFrame([("0", 0.7, 0.0), ("1", 0.3, 1.0)], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in propagated_scores(edges, seeds).collect()}
    for side, links, jump in ((0, weight, [0.7, 0.3]), (1, weight.T, [0, 1.0])):
        share = links / np.maximum(links.sum(axis=1, keepdims=True), 1e-300)
        jumps = np.array(jump + [0] * (n - 2)) * 0.15
        score = jumps
        for _ in range(300):
            score = score @ share * 0.85 + jumps
        assert np.allclose([got.get(str(i), (0, 0))[side] for i in range(n)], score / score.sum(), atol=2e-6)


def test_distrust_reaches_far_hosts_and_dead_ends_keep_both_kinds_comparable(spark):
    link = '<a href="http://{}/">go</a>'.format
    # Host h30 leads to a blocked page over thirty links; the allowed page's links end at once.
    pages = [(n, f"http://h{n}.net/", link(f"h{n - 1}.net") if n > 1 else link("bad.org")) for n in range(1, 31)]
    pages += [(90, "http://bad.org/", None), (91, "http://good.org/", link("end.net")), (92, "http://end.net/", None)]
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "good.org", "/")]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [got[n].verdict for n in range(1, 31)] == ["block"] * 30 and got[92].verdict == "allow"
    assert abs(sum(r.trust for r in got.values()) - 1) < 1e-5 and abs(sum(r.distrust for r in got.values()) - 1) < 1e-5


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)) * rng.choice([0.01, 1, 30], size=(400, 1))
    vectors[50:120] = vectors[7]
    vectors[200:230] = vectors[0] * 0.999
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, []),
           (None, [9.0] * 6), (1100, [1.0, 2.0]), (1101, [3.0, -1.0]), (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as score").repartition(4)
    got = {}
    for r in top_k(table, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(vectors * 1024).astype(np.int64)
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        assert got.pop(q) == [(n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert got == {1100: [(1, 1101, (3 * 1 - 1 * 2) * 1024 ** 2)]}
    assert top_k(table.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("copies", [False, True])
def test_first_vectors_of_a_search_take_bounded_memory(copies):
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.integers(-99, 99, (1, 8)), 3000, axis=0) if copies else rng.integers(-99, 99, (3000, 8))
    rows = rows[np.argsort(-(rows ** 2).sum(1), kind="stable")]
    ids = np.arange(3000)
    queries = _Queries(ids[:2000], rows[:2000], 10)
    tracemalloc.start()
    queries.search(ids, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All six million pairs take 144 MB as a table, before it is sorted.
    assert peak < 120e6
    for q in (0, 1, 1999):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        assert queries.found[queries.found["query"] == q]["id"].tolist() == best


def test_shards_share_slots_and_keep_most_when_one_leaves():
    names = [f"s{i}" for i in range(12)]
    table = lookup_table(names, 2503)
    sizes = Counter(table.tolist())
    assert set(sizes) == set(range(12)) and max(sizes.values()) - min(sizes.values()) <= 1
    fewer = lookup_table(names[:-1], 2503)
    moved = ((table != fewer) & (table != 11)).mean()
    assert moved < 0.15
    shuffled = lookup_table(names[::-1], 2503)
    assert [names[i] for i in table] == [names[::-1][i] for i in shuffled]
    for bad in ([], ["a", "a"], names):
        with pytest.raises(ValueError):
            lookup_table(bad, 9 if bad is names else 2503)


def test_placement_and_written_shards(spark, tmp_path):
    rows = spark.createDataFrame([(i % 40, "own") for i in range(200)] + [(None, "x"), (None, "y")], "k long, shard string")
    placed = with_shard(rows, "k", ["a", "b", "c"])
    assert placed.columns == ["k", "shard"] and placed.count() == 202
    assert placed.groupBy("k").agg(F.count_distinct("shard").alias("n")).where("n <> 1").count() == 0
    write_shards(rows.select("k"), str(tmp_path / "out"), "k", ["a", "b", "c"], files_per_shard=2)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 202
    assert with_shard(rows.where("false"), "k", ["a"]).count() == 0
