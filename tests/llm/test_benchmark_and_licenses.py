"""Decontamination against plain window sets; licence statements in odd places."""

from __future__ import annotations

import random
import re

import pytest

from deskline.llm import decontaminate
from deskline.llm.decontaminate import contamination
from deskline.llm.license_scan import find_licenses
from deskline.llm.license_templates import TEMPLATES

_WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def _words(text):
    return _WORDS.findall((text or "").translate(_LOWER))


def _expected(docs, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = []
    for key, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        out.append((key, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


@pytest.mark.parametrize("broadcast_windows", [decontaminate.BROADCAST_WINDOWS, 0])
def test_contamination_equals_window_sets(spark, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", broadcast_windows)
    random.seed(2)
    pool = ["Éa", "b2", "the", "CAT", "x", "ñandú", "of"]
    items = [(i, " ".join(random.choice(pool) for _ in range(random.randint(0, 30)))) for i in range(12)]
    items += [(20, "single"), (21, None), (22, "..."), (3, items[3][1]), (23, "Two, words!")]
    docs = [(i, "; ".join(random.choice(pool) for _ in range(random.randint(0, 60)))) for i in range(30)]
    docs += [(40, "filler " * 30 + items[5][1] + " end" * 400), (41, "SINGLE"), (42, None), (43, ""), (44, "two words"), (44, "two words")]
    docs += [(45, "so " * 20_000 + "single")]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as items", "1 as hash"),
                        spark.createDataFrame(items, "item_id long, text string"))
    rows = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()), key=str)
    assert rows == _expected(docs, items)


def test_a_benchmark_too_large_for_its_words_or_hashes_gives_the_same_rows(spark, monkeypatch):
    # A window takes about 500 bytes with its words, and every executor holds them all.
    assert decontaminate.BROADCAST_WINDOWS * 500 <= 128 << 20
    docs = [(1, "a b c " * 9), (2, "so a so"), (2, "so a so"), (3, None), (4, "nothing here"), (5, "b c a " * 5 + "end")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c " * 5), (2, "so"), (3, "a b c " * 6)], "item_id long, text string")
    want = sorted(contamination(docs, items).collect())
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    assert sorted(contamination(docs, items).collect()) == want
    monkeypatch.setattr(decontaminate, "BROADCAST_HASHES", 0)
    assert sorted(contamination(docs, items).collect()) == want


def test_large_benchmark_gives_the_same_table(spark, sf001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    want = contamination(docs, items)
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    got = contamination(docs, items)
    assert got.dtypes == want.dtypes and want.where("n_hit > 0").count() > 0
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()


def test_empty_benchmark_and_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, none).orderBy("n_words").collect()] == \
        [(0, 0, False), (2, 0, False)]
    assert contamination(docs.where("false"), none).count() == 0


def test_licences_whole_by_paragraph_and_by_line(spark):
    mit = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 500)
    docs = [(1, mit.upper()), (2, "Some prose here.\nReleased under the MIT license\nmore prose"), (3, None), (4, ""), (5, "license"),
            (6, "intro words\n\n" + mit.replace("software", "program") + "\n\nLicensed under CC BY-NC 4.0."),
            (7, "We talked about the licence of the old software for a long time."), (7, "We talked about the licence of the old software for a long time."),
            (None, "Licensed under the Apache License, Version 2.0.")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 as dice", "'a' as license")
    got = sorted(((r.doc_id or 0, r.licenses) for r in find_licenses(table).collect()))
    assert got == [(0, ["Apache-2.0"]), (1, ["MIT"]), (2, ["MIT"]), (3, []), (4, []), (5, []), (6, ["CC-BY-NC-4.0", "MIT"]), (7, []), (7, [])]
    assert find_licenses(table.where("false")).count() == 0


def test_licences_of_several_paragraphs_and_inside_lines(spark):
    mit = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 500)
    mit = mit.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    gpl = next(text for name, text in TEMPLATES if name == "GPL-3.0" and 500 < len(text) < 1000)
    gpl = gpl.replace("version.\nThis", "version.\n\nThis").replace("details. You", "details.\n\nYou")
    assert mit.count("\n\n") == gpl.count("\n\n") == 2
    names = "Apache-2.0 GPL-2.0 GPL-3.0 MPL-2.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0".split()
    whole = {name: max((t for n, t in TEMPLATES if n == name), key=len) for name in names}
    prose = "\n\n".join(f"Paragraph {n} tells of the garden. It has {n} trees and a wall." for n in range(60))
    docs = [(1, f"Copyright (c) 2020 A. Nyone\n\n{mit}\n\n{prose}"), (2, f"{prose}\n\n{gpl}\n\n{prose}"),
            (3, "We wrote a tool. Released under the MIT License. It sorts the mail by size and date, and prints a list."), (4, prose)]
    docs += [(10 + n, f"{prose}\n\n{text}\n\n{prose}") for n, text in enumerate(whole.values())]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["GPL-3.0"], 3: ["MIT"], 4: []} | {10 + n: [name] for n, name in enumerate(whole)}


def test_scans_run_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for df in (find_licenses(docs), contamination(docs, spark.createDataFrame([(1, "a")], "item_id long, text string"))):
        assert not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString())
