"""Cuts against slicing of Python strings, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from deskline.llm.fill_in_middle import CutFinder, fill_in_middle, restored

TEXTS = ["", "a", "Grüße, 世界! 😀 ok", "é" * 5000, "word " * 3000, "😀" * 1025, "\n\t x"]
WORD = r"[^ \n\t]+[ \n\t]*"


@pytest.mark.parametrize("block", [4, 7, 4096])
@pytest.mark.parametrize("text", TEXTS)
def test_every_cut_between_code_points(text, block):
    finder = CutFinder(text.encode(), block_bytes=block)
    assert finder.n_units == len(text)
    for k in {0, 1, 2, len(text) // 3, len(text) - 1, len(text)} & set(range(len(text) + 1)):
        assert finder.after(k) == (len(text[:k].encode()), k)


@pytest.mark.parametrize("block", [4, 7, 4096])
@pytest.mark.parametrize("text", TEXTS)
def test_every_cut_between_words(text, block):
    finder = CutFinder(text.encode(), re.compile(WORD.encode()), block)
    starts = [m.start() for m in re.finditer(WORD, text)]
    assert finder.n_units == len(starts)
    for k in sorted({1, 2, 3, len(starts) // 2, len(starts)} & set(range(1, len(starts) + 1))):
        at = starts[k] if k < len(starts) else len(text)
        assert finder.after(k) == (len(text[:at].encode()), at)


def _expected(doc_id, text):
    """One text rearranged by plain string slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_their_way_back(spark):
    # Made-up texts; some hold a marker or the beginning of one.
    texts = [*TEXTS, None, "has <P> in it", "<M>", "<<S", "ends with <", "<S", "a<" * 50]
    rows = [(i, t, "x", i) for i, t in enumerate(texts * 12)] + [(None, "no id at all", "y", 0), (3, texts[3], "x", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n long")
    got = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    key = repr
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(((d, *_expected(d, t)) for d, t, *_ in rows), key=key)
    by_id = {d: t or "" for d, t, *_ in rows}
    assert all(r.restored == by_id[r.doc_id] for r in got)
    assert fill_in_middle(docs.where(F.lit(False))).count() == 0


def test_words_stay_whole(spark):
    docs = spark.createDataFrame([(i, "one two  three\nfour") for i in range(60)], "doc_id long, text string")
    got = fill_in_middle(docs, unit=WORD, plain_percent=0).collect()
    assert {r.n for r in got} == {4}
    ends = {len(s) for s in ("", "one ", "one two  ", "one two  three\n", "one two  three\nfour")}
    assert {r.prefix_chars for r in got} <= ends and {r.prefix_chars + r.middle_chars for r in got} <= ends
