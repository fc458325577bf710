"""Pack tokenized documents into training sequences of bounded length and even cost."""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import chain, count, repeat

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.llm.memory import release_memory
from deskline.workers import ship_package

#: Tokens gathered before they are packed: 256 sequences of 2,048, or a few MB.
BUFFER_TOKENS = 256 * 2048
#: Words whose ids a worker keeps at hand, and the number of earliest, so mostly frequent, ones that stay when it has more.
CACHED_WORDS, KEPT_WORDS = 300_000, 120_000
#: Texts whose words are looked up together.
ENCODED_ROWS = 256
_MARKS = frozenset((b".", b",", b";", b":", b"!", b"?"))
#: Plain words consist of Latin letters, digits and marks: runs of letters, single digits and runs of marks are encoded apart.
_LETTERS, _SIGNS = re.compile("[a-zß-öø-ÿ]+"), r"!-&(-/:-@[-`{-~"
_PLAIN = re.compile(rf"[a-zß-öø-ÿ0-9{_SIGNS}]+")
_PARTS = re.compile(rf"[^0-9{_SIGNS}]+|[0-9]|[{_SIGNS}]+")
#: The character that stands for each byte in a byte-level vocabulary: itself if it can be printed.
_others = count(256)
_SPELLING = "".join(chr(b if b in range(0x21, 0x7F) or b >= 0xA1 and b != 0xAD else next(_others)) for b in range(256))
#: A tokenizer that encodes these otherwise is given every word as it is.
_PROBES = ("plain", "élève", "größer...", "a1b22--c", "(x)", "12,5%")


class WordTokenizer:
    """Ids of texts under a tokenizer that ignores case and white space and never joins words across it.

    Each distinct word is encoded once and its ids are reused, which gives the ids of the
    whole text in a fraction of the time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self._tokenizer = Tokenizer.from_file(path)
        probes = self._tokenizer.encode_batch(list(_PROBES), add_special_tokens=False)
        self._is_plain = self._encode_plain([w.encode() for w in _PROBES])[1] == [i for e in probes for i in e.ids]
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[bytes, int] = {}
        self._start, self._size = np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def forget_rare(self) -> None:
        """Free all but the earliest words; a worker process outlives its tasks."""
        if len(self._known) <= KEPT_WORDS:
            return
        self._known = {w: n for w, n in self._known.items() if n < KEPT_WORDS}
        self._ids = self._ids[:self._start[KEPT_WORDS]].copy()
        self._start, self._size = self._start[:KEPT_WORDS].copy(), self._size[:KEPT_WORDS].copy()

    def _add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words)), strict=True))
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(sizes) - sizes])
        self._size = np.concatenate([self._size, sizes])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_plain(self, words: Collection[bytes]) -> tuple[list[bytes], list[int], np.ndarray]:
        """The plain ones among some words, which need no normalizing, their ids one after another, and how many each has."""
        text, encode = b"\n".join(words).decode("utf-8", "replace").lower(), self._tokenizer.model.tokenize
        spelled = codecs.charmap_decode(text.encode(), "strict", _SPELLING)[0].split(_SPELLING[ord("\n")])
        found, ids, ends = [], [], [0]
        for word, plain, letters in zip(words, text.split("\n"), spelled, strict=True):
            if _LETTERS.fullmatch(plain):
                ids += [t.id for t in encode(letters)]
            elif _PLAIN.fullmatch(plain) and "<|" not in plain:
                ids += [t.id for part in _PARTS.findall(letters) for t in encode(part)]
            else:
                continue
            found.append(word)
            ends.append(len(ids))
        return found, ids, np.diff(ends)

    def _encode_apart(self, words: list[bytes]) -> None:
        found = self._tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        found = [e.ids for e in found]
        self._add(words, np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64))

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; among those that are not plain, all of letters only in one go, as each ends with an end-of-word token."""
        if self._is_plain:
            found, ids, sizes = self._encode_plain(words)
            self._add(found, np.array(ids, np.uint32), sizes)
            words = words.difference(found)
        marked = [w for w in words if w[-1:] in _MARKS and w[-2:-1].isalnum()]
        parts = words.difference(marked) | {w[:-1] for w in marked} | {w[-1:] for w in marked}
        rest = [w for w in parts if w not in self._known]
        plain = [w for w in rest if w.isalpha() or not w.isascii() and w.decode("utf-8", "replace").lower().isalpha()]
        if plain:
            text = b" ".join(plain).decode("utf-8", "replace")
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(plain):
                self._add(plain, ids, np.diff(ends, prepend=0))
        apart = [w for w in rest if w not in self._known]
        if apart:
            self._encode_apart(apart)
        if marked:  # a mark after a letter or digit is a token of its own
            parts = np.array([self._known[x] for w in marked for x in (w[:-1], w[-1:])])
            self._add(marked, self._gather(parts), self._size[parts].reshape(-1, 2).sum(axis=1))

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        start, size = self._start[numbers], self._size[numbers]
        return self._ids[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self._known) > CACHED_WORDS:
            self.forget_rare()
        split = []
        for text in texts:
            data = text.encode("utf-8", "replace") if text else b""
            split.append((data if b"<|" in data else data.lower()).split())  # special strings keep their case
        words = list(chain.from_iterable(split))
        numbers = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0).tolist()
        if new:
            self._learn({words[i] for i in new})
            numbers[new] = [self._known[words[i]] for i in new]
        if not words:
            return [np.empty(0, np.uint32)] * len(texts)
        ends = np.concatenate([[0], np.cumsum(self._size[numbers])])[np.cumsum([len(x) for x in split])]
        return np.split(self._gather(numbers), ends[:-1])


@lru_cache(maxsize=1)
def _tokenizer(file_name: str) -> WordTokenizer:
    """One tokenizer per worker process, which keeps its words from task to task."""
    return WordTokenizer(SparkFiles.get(file_name))


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Place pieces in the fewest sequences: ``(piece, from, length, sequence)`` rows.

    Pieces go, longest first, to the sequence of the lowest cost so far that has
    room for them; the cost of a piece is its length plus ``quadratic`` times its
    length squared, as attention stays within a document.  A piece that fits
    nowhere whole is cut over the sequences with the most room, so that all
    padding together is less than one sequence.
    """
    bins = -(-int(lengths.sum()) // capacity)
    room = np.full(bins, capacity)
    cost = np.zeros(bins)
    placed = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = np.flatnonzero(room >= left)
            to = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            take = min(left, int(room[to]))
            placed.append((piece, start, take, to))
            room[to] -= take
            cost[to] += take + quadratic * take * take
            start, left = start + take, left - take
    return placed


def _packer(tokenizer_file: str, capacity: int, end_id: int, quadratic: float, with_ids: bool):
    def flush(buffer: list[tuple[object, np.ndarray]], first_sequence: int) -> pd.DataFrame:
        starts = [(d, at) for d, (_, ids) in enumerate(buffer) for at in range(0, len(ids), capacity)]
        lengths = np.array([min(capacity, len(buffer[d][1]) - at) for d, at in starts])
        rows, filled = [], {}
        for piece, skip, length, to in assign(lengths, capacity, quadratic):
            doc, at = starts[piece]
            key, ids = buffer[doc]
            offset = filled.get(to, 0)
            filled[to] = offset + length
            part = ids[at + skip:at + skip + length]
            rows.append((key, at + skip, length, zlib.crc32(part.astype("<u4").tobytes()), len(ids),
                         first_sequence + to, offset, part.astype(np.int32) if with_ids else None))
        packed = pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                             "offset", "ids"])
        return packed if with_ids else packed.drop(columns="ids")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        buffer, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), ENCODED_ROWS):
                rows = batch.iloc[at:at + ENCODED_ROWS]
                for key, found in zip(rows["id"], tokenizer.encode_batch(list(rows["text"])), strict=True):
                    ids = np.append(found, np.uint32(end_id))
                    buffer.append((key, ids))
                    size += len(ids)
                    if size >= BUFFER_TOKENS:
                        yield flush(buffer, sequence)
                        sequence += -(-size // capacity)
                        buffer, size = [], 0
        if buffer:
            yield flush(buffer, sequence)
        tokenizer.forget_rare()
        release_memory()

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, quadratic: float = 1 / 24_576, with_ids: bool = True) -> DataFrame:
    """Tokenize every document, append ``end_id`` and pack all ids into sequences.

    Returns a row per piece: ``id_col, start`` (ids of its document before it),
    ``length, ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens, sequence_id, offset`` (place in the sequence, from 0 without
    gaps) and, unless ``with_ids`` is off, ``ids``.  Each id of a document lies in exactly one piece.  Null and
    blank texts consist of ``end_id`` alone; repeated rows are packed as often as
    they occur; an empty table gives an empty result.

    Tokens are packed where they are read, some hundred sequences at a time, so
    no row is shuffled, and memory does not grow with the table.  ``quadratic``
    weighs attention against the rest of a layer (here, for 4,096 dimensions).
    The tokenizer file must drop white space between words; it is sent to all
    executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = rows.mapInPandas(
        _packer(os.path.basename(tokenizer_path), capacity, end_id, quadratic, with_ids),
        f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long" + ", ids array<int>" * with_ids)
    return packed.withColumnRenamed("id", id_col)
