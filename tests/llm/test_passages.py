"""Passage removal against counting every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from deskline.llm.passages import remove_repeats


def _expected(texts, length=400):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def _words(n):
    return "".join(random.choice("abcdefgh ü") for _ in range(n))


def _cases():
    random.seed(5)
    shared, other = _words(900), _words(430)
    near = [shared[:k] + "#" + shared[k + 1:] for k in range(90, 900, 90)]
    return [None, "", "short", "short", shared, shared, *near, _words(70) + shared + _words(300), _words(500) + shared[200:650],
            other + other, other[3:] + _words(5), " " * 1500, "ab" * 700, "x" + " " * 401, _words(3000),
            shared[:399], _words(50) + shared[:399] + _words(50), shared[100:500]]


def test_every_removed_byte(spark):
    texts = _cases()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _expected([(t or "").encode() for t in texts])


def test_empty_table_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a" * 500), (1, "a" * 500), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 500, 500]
    assert remove_repeats(docs.where("false")).count() == 0
    with pytest.raises(ValueError, match="bytes or more"):
        remove_repeats(docs, length=50)


def test_texts_are_cut_once_where_a_filter_follows(spark):
    docs = spark.createDataFrame([(1, "a" * 500), (2, "short")], "doc_id long, text string")
    left = remove_repeats(docs).where("octet_length(kept) > 0")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc_id for r in left.collect()] == [2]
