"""Language labels, token counts and packing, held against the tokenizers themselves."""

from __future__ import annotations

import os
import random
import zlib
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskline.llm.language_id import fit_tagger, identify_languages, words_of
from deskline.llm.packing import WordTokenizer, assign, pack_documents
from deskline.llm.token_counts import CountingTransducer, count_tokens

SENTENCES = {
    "en": "the ship was with them when other people thought about what should happen there".split(),
    "de": "und das Schiff war nicht mehr zu sehen weil wir über die Straße gehen mussten".split(),
    "es": "el barco no estaba en la ciudad porque ella quería una mañana más tranquila".split(),
}
TEXTS = [None, "", " ", "   ", "Hello  world\n\n\tdef f():\n        return 'x'", "a  ", "é é ﬁ İ 漢字 かな 😀 \x00", "<s> </s> <|endoftext|> <|EndOfText|>",
         "▁▁a ▁b", "don't STOP... 12.5% (yes), a.b.c; ok?!", "x" * 3000, "word " * 4000, "supercalifragilistic " * 30]


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _text(language, n):
    return " ".join(random.choice(SENTENCES[language]) for _ in range(n))


def test_words_of_mixed_text_are_labelled_apart():
    random.seed(1)
    known = [(_text(k, 60), k) for k in SENTENCES for _ in range(12)]
    tagger = fit_tagger([t for t, _ in known], [k for _, k in known])
    language, score, certainty = tagger.predict([_text("de", 30), _text("en", 30) + " " + _text("es", 10), "", "12 !", None])
    assert language == ["de", "en", "und", "und", "und"]
    assert score[0] > 0.9 and 0.6 < score[1] < 0.9 and score[2:] == [0, 0, 0]
    assert min(certainty[:2]) > 0.9 and certainty[2:] == [0, 0, 0]


def test_held_out_accuracy_and_odd_rows(spark):
    random.seed(2)
    rows = [(i, _text(k, random.randint(4, 80)), k) for i, k in enumerate(random.choice(list(SENTENCES)) for _ in range(300))]
    rows += [(900, None, "en"), (901, "", None), (902, "7 + 7", "de"), (None, _text("es", 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 3 != 0).collect()}
    tested = [r for r in rows[:300] if r[0] % 3 == 0]
    assert np.mean([got[i].lang_pred == k for i, _, k in tested]) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[None].lang_pred == "es"
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.where("false"), F.lit(True)).count() == 0


def test_transducer_counts_as_the_library_does():
    counts = CountingTransducer(_tokenizer("piece_bpe_32k.model"))
    random.seed(3)
    texts = [t for t in TEXTS if t] + ["".join(random.choice("ab eéxyz .\n▁") for _ in range(60)) for _ in range(200)]
    for text in texts:
        want = len(counts._model.encode(text))
        body = " " + text.replace("▁", " ")
        cut = random.randint(1, 9)
        blocks = [body[i:i + cut] for i in range(0, len(body), cut)]
        assert counts.total(counts.block_map(body)) == want, text
        assert counts.total(reduce(counts.compose, map(counts.block_map, blocks))) == want, text


def test_token_counts_of_a_table(spark):
    import sentencepiece

    path = _tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, "x y"), (99, "long words " * 120_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1))
    got = sorted(((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path).collect()), key=str)
    want = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in rows]
    assert got == sorted(want, key=str)
    assert count_tokens(docs.where("false"), path).count() == 0


def test_pieces_fill_sequences():
    lengths = np.random.default_rng(0).integers(1, 101, 300)
    placed = assign(lengths, 100, 0.01)
    room = np.zeros(-(-int(lengths.sum()) // 100), int)
    parts = np.zeros(300, int)
    for piece, start, length, to in placed:
        assert start == parts[piece]
        parts[piece] += length
        room[to] += length
    assert (parts == lengths).all() and room.max() <= 100 and len(room) * 100 - room.sum() < 100


def test_packed_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(50, "Two  two."), (None, "null id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit("own")).repartition(3)
    pieces = pack_documents(docs, path, capacity=64).toPandas()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = pieces[pieces.doc_id.isna() if i is None else pieces.doc_id == i].sort_values("start")
        assert [x for part in own["ids"] for x in part] == ids
        assert list(own["start"]) == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
        assert all(c == zlib.crc32(np.array(part, "<u4").tobytes()) for c, part in zip(own["ids_crc32"], own["ids"], strict=True))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    assert pack_documents(docs.where("false"), path).count() == 0


def test_words_have_the_ids_that_the_tokenizer_gives_them():
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    texts = ["ÉLÈVE größer... (x) a1b22--c 12,5% ÿß×÷ª²µ", "K Å ẞ İ Σς жук. don't'S a\xa0b c\x85d e\u0301", "a<|b <|endoftext|>X Y<|endoftext|>.", ""]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    words = WordTokenizer(path)
    assert [ids.tolist() for _ in range(2) for ids in words.encode_batch(texts)] == 2 * expected
    assert {"élève".upper().encode().lower(), b"a1b22--c", b"12,5%"} == set(words._encode_plain(
        ["élève".upper().encode().lower(), b"a1b22--c", "жук".encode(), b"<|x", b"12,5%"])[0])


@pytest.mark.parametrize("text, words", [("12 ½ Ⅷ m²", ["m"]), ("½", []), ("Ab½cd Éa", ["ab", "cd", "éa"]), ("a_b1c", ["a", "b", "c"]), (None, [])])
def test_words_consist_of_letters(text, words):
    assert words_of(text) == words
