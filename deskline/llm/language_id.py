"""Language of documents from the languages of their words, labelled by a conditional random field.

Every word gets a score for each language from its character n-grams, affixes and
a lexicon of frequent words; learned transitions say how likely neighbours differ.
Forward and backward passes over the whole text turn both into a probability per
word, so text that switches between languages is labelled word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.memory import release_memory
from deskline.workers import ship_package

UNKNOWN = "und"
ADDED = ("lang_pred", "score", "certainty")
BUCKETS = 1 << 16
#: Words per training chain and the longest run of one language in it.
CHAIN_WORDS, RUN_WORDS = 32, 24
CACHED_WORDS = 120_000
#: Texts labelled together, and new words scored together; a word has some 40 features.
BATCH_ROWS, SCORED_WORDS = 250, 4_000
_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case; fractions and Roman numerals of one character are none."""
    found = _LETTERS.findall(text.lower()) if text else []
    return found if all(map(str.isalpha, found)) else re.findall("[^ ]+", "".join(c if c.isalpha() else " " for c in " ".join(found)))


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three characters and affixes of up to three, with their word's index."""
    chars = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), sizes)
    found, owner = [], []
    value = np.zeros(len(chars), np.uint64)
    for n in range(1, 5):
        last = len(chars) - n + 1
        if last <= 0:
            break
        value = value[:last] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1:].astype(np.uint64) + np.uint64(n)
        inside = word[:last] == word[n - 1:]
        if n == 4:  # the first or last three letters only
            inside &= (chars[:last] == ord("^")) | (chars[n - 1:] == ord("$"))
        mixed = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append((mixed >> np.uint64(48))[inside].astype(np.int64))
        owner.append(word[:last][inside])
    return np.concatenate(found), np.concatenate(owner)


def _sums(rows: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum the rows of each owner."""
    return np.stack([np.bincount(owner, weights=rows[:, k], minlength=n) for k in range(rows.shape[1])], axis=1)


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


@dataclass
class WordTagger:
    """Linear-chain conditional random field over words."""

    languages: list[str]
    lexicon: dict[str, int]
    ngram_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray
    _known: dict[str, int] = field(default_factory=dict)
    _scores: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        features, owner = ngram_features(words)
        entry = np.array([self.lexicon.get(w, len(self.lexicon)) for w in words])
        return _sums(self.ngram_weights[features], owner, len(words)) + self.lexicon_weights[entry]

    def forget_words(self) -> None:
        """Free the scores kept at hand; a worker process outlives its tasks."""
        self._known, self._scores = {}, np.empty((0, len(self.languages)))

    def _look_up(self, texts: list[list[str]]) -> np.ndarray:
        """Scores of all words of all texts, one below the other."""
        if self._scores is None or len(self._known) > CACHED_WORDS:
            self.forget_words()
        new = list({w for words in texts for w in words if w not in self._known})
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            parts = [self.word_scores(new[at:at + SCORED_WORDS]) for at in range(0, len(new), SCORED_WORDS)]
            self._scores = np.concatenate([self._scores, *parts])
        return self._scores[[self._known[w] for words in texts for w in words]]

    def passes(self, scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward and backward messages for every word; ``sizes`` splits the rows into texts."""
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(self.transitions)
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")  # texts longer than t
        forward, backward = np.empty_like(emit), np.empty_like(emit)
        state = np.ones((len(sizes), emit.shape[1]))
        for t, n in enumerate(running.tolist()):
            at = first[:n] + t
            state = (state[:n] @ step if t else state[:n]) * emit[at]
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        message = np.ones((len(sizes), emit.shape[1]))
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            at = first[:n] + t
            backward[at] = message[:n]
            back = (message[:n] * emit[at]) @ step.T
            message[:n] = back / back.sum(axis=1, keepdims=True)
        return forward, backward

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """Language with the largest share of each text's words, that share, and how surely a word has some language."""
        split = [words_of(t) for t in texts]
        sizes = np.array([len(words) for words in split])
        shares, certainty = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if sizes.sum():
            owner = np.repeat(np.arange(len(texts)), sizes)
            forward, backward = self.passes(self._look_up(split), sizes)
            by_word = _normalised(forward * backward)
            shares = _sums(by_word, owner, len(texts)) / np.maximum(sizes, 1)[:, None]
            certainty = np.bincount(owner, weights=by_word.max(axis=1), minlength=len(texts)) / np.maximum(sizes, 1)
        best = shares.argmax(axis=1)
        return ([self.languages[k] if n else UNKNOWN for k, n in zip(best, sizes, strict=True)],
                np.clip(shares.max(axis=1), 0, 1).tolist(), np.clip(certainty, 0, 1).tolist())


def fit_tagger(texts: list[str], languages: list[str], rounds: int = 30, rate: float = 0.5, seed: int = 7) -> WordTagger:
    """Learn word scores and transitions from whole texts labelled with their language.

    The texts are cut into runs of up to ``RUN_WORDS`` words which are shuffled and
    strung together, so the chains hold switches to learn transitions from.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    runs = []
    for text, language in zip(texts, languages, strict=True):
        words, at = words_of(text), 0
        while at < len(words):
            n = int(rng.integers(1, RUN_WORDS + 1))
            runs.append((words[at:at + n], names.index(language)))
            at += n
    runs = [runs[i] for i in rng.permutation(len(runs))]
    stream = [w for words, _ in runs for w in words]
    labels = np.repeat([k for _, k in runs], [len(words) for words, _ in runs]).astype(np.int64)
    counts = Counter(stream)
    types = {w: i for i, w in enumerate(counts)}
    lexicon = {w: i for i, w in enumerate(w for w, n in counts.items() if n >= 5)}
    chains = len(stream) // CHAIN_WORDS
    if not chains:
        chains, used = 1, len(stream)
    else:
        used = chains * CHAIN_WORDS
    word = np.array([types[w] for w in stream[:used]], np.int64)
    truth = np.eye(len(names))[labels[:used]]
    sizes = np.full(chains, used // chains)
    features, owner = ngram_features(list(types))
    entry = np.array([lexicon.get(w, len(lexicon)) for w in types])

    k = len(names)
    tagger = WordTagger(names, lexicon, np.zeros((BUCKETS, k)), np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))
    params = [tagger.ngram_weights, tagger.lexicon_weights, tagger.transitions]
    squares = [np.full_like(p, 1e-8) for p in params]
    inside = np.arange(used - 1)[np.arange(1, used) % sizes[0] != 0]  # words with a successor in their chain
    for _ in range(rounds):
        by_type = _sums(tagger.ngram_weights[features], owner, len(types)) + tagger.lexicon_weights[entry]
        scores = by_type[word]
        forward, backward = tagger.passes(scores, sizes)
        gap = _sums(truth - _normalised(forward * backward), word, len(types))
        ahead = _normalised(backward * np.exp(scores - scores.max(axis=1, keepdims=True)))
        pair = forward[inside, :, None] * np.exp(tagger.transitions) * ahead[inside + 1, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        seen = truth[inside].T @ truth[inside + 1]
        steps = [_sums(gap[owner], features, BUCKETS), _sums(gap, entry, len(lexicon) + 1), seen - pair.sum(axis=0)]
        for p, g, s in zip(params, steps, squares, strict=True):
            g = g / used - 1e-6 * p
            s += g * g
            p += rate * g / np.sqrt(s)
    tagger.lexicon_weights[-1] = 0  # what the lexicon lacks speaks for no language
    return tagger


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, language_col: str, may_learn: Column,
                    rows_per_language: int) -> pd.DataFrame:
    """At most ``rows_per_language`` whole texts of every language, spread over the table."""
    known = docs.where(may_learn & F.col(language_col).isNotNull() & F.col(id_col).isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    keys = (known.select(F.col(language_col).alias("language"), F.col(id_col).alias("id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows_per_language)
            .select("id").distinct())
    return (known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
            .where("text is not null").join(F.broadcast(keys), "id").orderBy("id", "language", "text").toPandas())


def identify_languages(docs: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text",
                       language_col: str = "lang", rows_per_language: int = 100) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certainty`` to every row of ``docs``.

    The tagger is fitted on the driver to at most ``rows_per_language`` rows of
    every language among those that ``may_learn`` admits; the table is then labelled
    where it lies, without a shuffle.  ``score`` is the share of the text's words, from 0
    to 1, that speaks for the predicted language; ``certainty`` is the mean probability of
    each word's own likeliest language, which stays high where a text switches.  Null texts
    and texts without a letter are ``und`` with 0 for both.  When there is nothing to learn
    from, every text is ``und`` with score 0 and a null certainty.  Columns with the names of
    the added ones are replaced.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, id_col, text_col, language_col, may_learn, rows_per_language)
    sample = sample[[bool(words_of(t)) for t in sample["text"]]]
    if sample.empty:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "certainty": F.lit(None).cast("double")})
    tagger = docs.sparkSession.sparkContext.broadcast(fit_tagger(list(sample["text"]), list(sample["language"])))

    @F.pandas_udf("lang_pred string, score double, certainty double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [tagger.value.predict(list(texts.iloc[at:at + BATCH_ROWS])) for at in range(0, len(texts), BATCH_ROWS)]
            yield pd.DataFrame({name: [x for p in parts for x in p[k]] for k, name in enumerate(ADDED)})
        tagger.value.forget_words()
        release_memory()

    kept = [c for c in docs.columns if c.lower() not in ADDED]
    return docs.select(*[docs[c] for c in kept], label(docs[text_col]).alias("_label")).select(
        *[F.col(f"`{c}`") for c in kept], *[f"_label.{c}" for c in ADDED])
