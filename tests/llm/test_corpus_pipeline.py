"""The stages from raw documents to packed sequences, on repeated rows, shared ids and null ids."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, words: int = 120) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(key, text, "en", "web", len(text)) for key, text in rows], SCHEMA)


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_every_group_of_copies_outlives_passage_removal(spark, tmp_path):
    a, b, c, d, e = (_text(n) for n in range(5))
    docs = _docs(spark, [(1, a), (1, a), (1, a), (None, b), (None, b), (7, c), (3, c), (None, c), (3, c), (4, d), (4, e)])
    kept = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path))
    expected = sorted([(1, a), (None, b), (3, c), (4, d), (4, e)], key=str)
    assert _rows(kept) == expected
    assert _rows(corpus_pipeline.without_repeated_passages(spark, kept, str(tmp_path))) == expected


def test_a_passage_of_fifty_words_is_cut_wherever_it_stands(spark, tmp_path):
    passage, short, a, b = " ".join(_text(20, 90).split()[:52])[:390], _text(21, 25), _text(22), _text(23)
    docs = _docs(spark, [(1, f"{a} {passage} {short}"), (2, f"{passage} {b} {short}"), (3, passage)])
    kept = corpus_pipeline.without_repeated_passages(spark, docs, str(tmp_path))
    assert [(key, text.split()) for key, text in _rows(kept)] == [(1, f"{a} {short}".split()), (2, f"{b} {short}".split())]


def test_every_row_is_judged_by_its_own_text(spark, tmp_path):
    question, clean, other = _text(10, 20), _text(11), _text(12)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [(None, f"{question} {clean}"), (5, f"{question} {other}"), (5, clean), (None, other)])
    assert _rows(corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))) == sorted([(5, clean), (None, other)], key=str)


SENTENCES = {
    "de": "der Hund und die Katze schlafen heute nicht auf dem alten Sofa",
    "en": "the dog and the cat do not sleep on this old couch today",
    "es": "el perro y la gata no duermen hoy sobre los viejos muebles",
    "fr": "le chien et la chatte ne dorment pas sur ce vieux canapé aujourd'hui",
}


def test_text_in_four_languages_stays(spark, tmp_path):
    rows = [(n, " ".join([text] * 8), lang) for lang, text in SENTENCES.items() for n in range(5)]
    mixed = " ".join(SENTENCES.values())
    docs = spark.createDataFrame([*rows, (90, mixed, None), (91, "12 + 7", None), (92, None, "en")],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.recognised(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4, 90}


def test_without_labels_all_texts_with_letters_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words"), (2, "12 + 7"), (3, None), (4, "слово")], "doc_id long, text string")
    kept = corpus_pipeline.recognised(spark, docs.selectExpr("*", "string(null) as lang"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 4}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_sequences_hold_their_tokens(spark, tmp_path):
    pieces = corpus_pipeline.packed(spark, _docs(spark, [(1, _text(1)), (2, _text(2))]), str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {1, 2} and all(len(p.ids) == p.length > 0 for p in pieces)
