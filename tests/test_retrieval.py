"""Chunking, encoding, nearest-neighbour search, context and prompts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskline.operators import knn
from deskline.operators.chunking import chunk_documents, split_text
from deskline.operators.embedding import HashedTokenEncoder, embed
from deskline.operators.knn import Vectors, knn_join, search_vectors


def test_chunk_examples():
    assert split_text("aaa bbb ccc ddd", 10, 4) == ["aaa bbb", "bbb ccc", "ccc ddd"]
    two = ("x" * 299 + ".") + "\n\n" + ("y" * 299 + ".")
    assert [len(c) for c in split_text(two, 500, 50)] == [300, 300]
    assert [len(c) for c in split_text("z" * 1200, 500, 50)] == [500, 500, 300]
    assert split_text("", 500, 50) == [] and split_text("   \n\n ", 500, 50) == [] and split_text(None) == []


def test_chunk_long_word_inside_paragraph():
    text = "intro line\n" + "w" * 700 + " tail words here"
    chunks = split_text(text, 500, 50)
    assert all(len(c) <= 500 for c in chunks)
    assert chunks[0] == "intro line" and chunks[-1].endswith("tail words here")
    # The 700-character word is cut between characters, consecutive pieces sharing up to 50.
    assert sum(c.count("w") for c in chunks) >= 700


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab \n")), max_size=400),
       st.integers(min_value=5, max_value=60), st.integers(min_value=0, max_value=10))
def test_chunk_properties(text, size, overlap):
    chunks = split_text(text, size, overlap)
    assert all(0 < len(c) <= size for c in chunks)
    assert all(c == c.strip() for c in chunks)
    # No text is lost: every non-whitespace character occurs in the chunks at least as often.
    joined = "".join(chunks)
    for ch in set(text) - set(" \n"):
        assert joined.count(ch) >= text.count(ch)


def test_chunk_documents_rows(spark):
    docs = spark.createDataFrame([(1, "aaa bbb ccc ddd"), (2, ""), (3, None), (4, "one")],
                                 "file_id bigint, text string")
    rows = chunk_documents(docs, 10, 4).orderBy("file_id", "chunk_no").collect()
    assert [(r.file_id, r.chunk_no, r.chunk_text) for r in rows] == [
        (1, 0, "aaa bbb"), (1, 1, "bbb ccc"), (1, 2, "ccc ddd"), (4, 0, "one")]


def test_hashed_encoder():
    enc = HashedTokenEncoder()
    v = enc.encode(["ATM atm", "", "　 "], "query")
    assert v.shape == (3, 768) and v.dtype == np.float32
    assert np.isclose(np.linalg.norm(v[0]), 1.0) and np.count_nonzero(v[0]) == 1
    assert not v[1].any() and not v[2].any()


def test_encoder_holds_no_second_copy_of_its_vectors():
    texts = [f"word{i} and word{i + 1} and more" for i in range(5000)]
    tracemalloc.start()
    vectors = HashedTokenEncoder().encode(texts, "query")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * vectors.nbytes


def test_embed_column_keeps_nulls(spark):
    df = spark.createDataFrame([("a b",), (None,)], "t string")
    rows = embed(df, "t").collect()
    assert len(rows[0].embedding) == 768 and rows[1].embedding is None


def test_few_texts_are_encoded_at_once(spark):
    class CountingEncoder:
        """Gives every text the number of texts it came with."""

        name, dim = "counting", 1

        def encode(self, texts, kind):
            return np.full((len(texts), 1), len(texts), dtype=np.float32)

    texts = spark.range(2500).coalesce(1).select(F.when(F.col("id") != 7, F.col("id").cast("string")).alias("t"))
    rows = embed(texts, "t", CountingEncoder()).collect()
    assert [r.t for r in rows if r.embedding is None] == [None] and len(rows) == 2500
    assert max(r.embedding[0] for r in rows if r.embedding) <= 1000


def _brute(queries, corpus, k):
    out = []
    for qid, qv in queries:
        if qv is None:
            continue
        cand = []
        for cid, cv in corpus:
            if cv is None or len(cv) != len(qv):
                continue
            d = float(sum((float(a) - float(b)) ** 2 for a, b in zip(qv, cv)))
            cand.append((round(d / 1e-9), cid, d))
        cand.sort()
        out += [(qid, r + 1, cid, d) for r, (_, cid, d) in enumerate(cand[:k])]
    return out


def test_knn_example(spark):
    q = spark.createDataFrame([(0, [0.0, 0.0])], "query_id bigint, embedding array<float>")
    c = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])], "corpus_id bigint, embedding array<float>")
    for strategy in ("broadcast", "blocked"):
        rows = knn_join(q, c, 2, query_id="query_id", query_vec="embedding", corpus_keys=["corpus_id"],
                        corpus_vec="embedding", strategy=strategy).orderBy("rank").collect()
        assert [(r.rank, r.corpus_id, r.distance) for r in rows] == [(1, 3, 0.0), (2, 1, 1.0)]


@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_knn_equals_brute_force(spark, strategy):
    rnd = random.Random(7)

    def vec(n):
        return [round(rnd.uniform(-1, 1), 3) for _ in range(n)]

    corpus = [(i, vec(4)) for i in range(60)]
    corpus += [(100 + i, list(corpus[i][1])) for i in range(10)]          # exact copies: ties
    corpus += [(200, None), (201, vec(3))]                                  # null and other width
    queries = [(i, vec(4)) for i in range(15)] + [(50, None), (51, vec(3)), (52, list(corpus[3][1]))]
    qdf = spark.createDataFrame(queries, "query_id bigint, embedding array<float>")
    cdf = spark.createDataFrame(corpus, "corpus_id bigint, embedding array<float>")
    got = knn_join(qdf, cdf, 3, query_id="query_id", query_vec="embedding", corpus_keys=["corpus_id"],
                   corpus_vec="embedding", strategy=strategy, corpus_block_rows=16, query_block_rows=4).collect()
    # Compare against float32-rounded inputs, as stored.
    def f32(rows):
        return [(i, None if v is None else [float(np.float32(x)) for x in v]) for i, v in rows]

    want = _brute(f32(queries), f32(corpus), 3)
    assert sorted((r.query_id, r.rank, r.corpus_id) for r in got) == sorted((a, b, c) for a, b, c, _ in want)
    dist = {(r.query_id, r.rank): r.distance for r in got}
    for a, b, _, d in want:
        assert abs(dist[(a, b)] - d) < 1e-9


@pytest.mark.parametrize("scale", [1.0, 1e4])
def test_search_of_sparse_vectors_takes_bounded_memory(scale):
    rng, width, n = np.random.default_rng(3), 768, 60_000

    def vectors(rows: int, used: int) -> Vectors:
        at = [np.sort(rng.choice(200, used, replace=False)).astype(np.int32) for _ in range(rows)]
        weight = [(scale * rng.random(used)).astype(np.float32) for _ in range(rows)]
        return Vectors(pa.table({"_width": np.full(rows, width, np.int32), "_at": at, "_weight": weight}))

    asked, corpus = vectors(30, 8), vectors(n, 20)
    tracemalloc.start()
    query, rank, row, distance = search_vectors(asked, corpus, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Unfolded at once, the corpus takes 184 MB in single precision, before any copy.
    assert peak < 180e6
    dense = corpus.unfolded(np.arange(n), width)[:200].astype(np.float64)
    for i, vector in enumerate(asked.unfolded(np.arange(30), width)[:200].T.astype(np.float64)):
        exact = ((dense - vector[:, None]) ** 2).sum(axis=0)
        assert row[query == i].tolist() == np.argsort(exact, kind="stable")[:3].tolist()
        assert np.allclose(distance[query == i], np.sort(exact)[:3], rtol=1e-12)


def test_search_prepares_few_queries_at_once():
    rng, width = np.random.default_rng(1), 768

    def vectors(rows: int) -> Vectors:
        at = [np.sort(rng.choice(width, 12, replace=False)).astype(np.int32) for _ in range(rows)]
        weight = [np.full(12, 12 ** -0.5, np.float32)] * rows
        return Vectors(pa.table({"_width": np.full(rows, width, np.int32), "_at": at, "_weight": weight}))

    asked, corpus = vectors(10_000), vectors(200)
    tracemalloc.start()
    query, *_ = search_vectors(asked, corpus, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All queries prepared together take 20 MB more.
    assert peak < 67e6
    assert np.array_equal(query, np.repeat(np.arange(10_000), 2))


def test_search_unfolds_only_coordinates_that_queries_use():
    rng, width, n = np.random.default_rng(5), 768, 30_000
    at = np.sort(np.argsort(rng.random((n, width)), axis=1)[:, :12], axis=1).astype(np.int32)
    at[:, 0] = 0  # one coordinate that all have, beside eleven that few have
    weight = rng.random((n, 12)).astype(np.float32)
    weight[7, 3] = np.nan
    corpus = Vectors(pa.table({"_width": np.full(n, width, np.int32), "_at": list(at), "_weight": list(weight)}))
    asked = Vectors(pa.table({"_width": np.full(9, width, np.int32), "_at": list(at[5:14]), "_weight": list(weight[20:29])}))
    search_vectors(asked, corpus, 2)
    tracemalloc.start()
    query, _, row, _ = search_vectors(asked, corpus, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Unfolded in all coordinates, the corpus takes 92 MB.
    assert peak < 20e6
    dense = corpus.unfolded(np.arange(n), width, np.float64)
    for i, vector in enumerate(asked.unfolded(np.arange(9), width, np.float64).T):
        exact = ((dense - vector[:, None]) ** 2).sum(axis=0)
        assert row[query == i].tolist() == np.argsort(exact, kind="stable")[:2].tolist()


def test_blocks_of_dense_queries_hold_fewer_rows(spark, monkeypatch):
    monkeypatch.setattr(knn, "BLOCK_BYTES", 4000)
    one, many = ([[1.0] * used + [0.0] * (100 - used)] for used in (1, 100))
    sparse, dense = (spark.createDataFrame([tuple(v)] * 20, "v array<float>") for v in (one, many))
    assert knn.query_blocks(sparse, "v") == 1
    assert knn.query_blocks(dense, "v") == 7
