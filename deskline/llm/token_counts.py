"""Count tokens with a tokenizer compiled to a deterministic transducer.

A piece vocabulary merged pair by pair has one valid segmentation for every
string, and whether a piece can follow another depends on these two alone.  The
last piece at each position therefore follows from the last pieces at the few
positions a piece can reach back to.  These make up a state; reading a character
leads to the next state and emits the change in the number of tokens.  States
are compiled as texts ask for them.

No piece holds a space after another character, so every word starts from the
same state.  A block of text then acts as a small map: the unfinished word it
starts with, the tokens in between, and the unfinished word it ends with.  Maps
of consecutive blocks compose in any grouping, so a text of any length is counted
block by block and its blocks by different tasks.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache, reduce

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.workers import ship_package

SPACE = "▁"
#: Characters counted as one block.
BLOCK_CHARS = 1 << 20
#: Words whose counts a task keeps at hand.
CACHED_WORDS = 400_000
#: Transducer states a task keeps before it starts afresh.
CACHED_STATES = 400_000
LONGEST_CACHED = 64

#: What a block does: its unfinished first word, the tokens after that, and its unfinished last
#: word, which is None if the whole block lies within one word.
BlockMap = tuple[str, int, str | None]
_WORDS = re.compile(r" *[^ ]+| +")


class CountingTransducer:
    """Number of tokens of words under a sentencepiece pair-merge model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._score = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self._open = {piece[:n] for piece in self._score for n in range(1, len(piece))}
        self._follows: dict[tuple[str, str], bool] = {}
        self._words: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is the text a longer piece may still reach back to, with the last piece and the
        # number of tokens (against those at the end) at each position in it.
        start = ("", ((None, 0),))
        self._states, self._numbers = [start], {start: 0}
        self._next: dict[int, int] = {}  # from state and character, packed, to state and tokens emitted

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives back exactly these two."""
        known = self._follows.get((left, right))
        if known is None:
            parts = list(left + right)
            while len(parts) > 1:
                best = max(range(len(parts) - 1),
                           key=lambda i: (self._score.get(parts[i] + parts[i + 1], float("-inf")), -i))
                if parts[best] + parts[best + 1] not in self._score:
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            known = self._follows[left, right] = parts == [left, right]
        return known

    def _compile(self, state: int, char: str) -> int:
        """Build the transition of ``state`` on ``char``: next state and tokens emitted, packed."""
        text, ends = self._states[state]
        text += char
        if char not in self._score:  # spelled in bytes; no piece reaches across it
            last, emitted = None, len(char.encode("utf-8", "replace"))
        else:
            for n in range(len(text), 0, -1):
                piece, (before, tokens) = text[-n:], ends[len(text) - n]
                if piece in self._score and (before is None or self._may_follow(before, piece)):
                    last, emitted = piece, tokens + 1
                    break
        ends = (*((piece, tokens - emitted) for piece, tokens in ends), (last, 0))
        keep = next((n for n in range(len(text), 0, -1) if text[-n:] in self._open), 0) if last else 0
        reached = (text[len(text) - keep:], ends[len(text) - keep:])
        if reached not in self._numbers:
            self._numbers[reached] = len(self._states)
            self._states.append(reached)
        found = self._next[state << 21 | ord(char)] = self._numbers[reached] << 6 | emitted + 32
        return found

    def count_word(self, word: str) -> int:
        """Tokens of one word: the spaces before it, if any, and its other characters."""
        if word.startswith("  "):  # runs of spaces merge at equal rank; the model itself settles these ties
            return len(self._model.encode(word[1:]))
        state = total = 0
        for char in word.replace(" ", SPACE):
            step = self._next.get(state << 21 | ord(char)) or self._compile(state, char)
            state = step >> 6
            total += (step & 63) - 32
        if len(self._states) > CACHED_STATES:
            self._reset()
        return total

    def count_words(self, words: list[str]) -> int:
        found = list(map(self._words.get, words))
        if None in found:
            if len(self._words) > CACHED_WORDS:
                self._words.clear()
            for i, (word, known) in enumerate(zip(words, found, strict=True)):
                if known is None:
                    found[i] = self.count_word(word)
                    if len(word) <= LONGEST_CACHED:
                        self._words[word] = found[i]
        return sum(found)

    def block_map(self, text: str) -> BlockMap:
        words = split_words(text)
        if len(words) < 2:
            return text, 0, None
        return words[0], self.count_words(words[1:-1]), words[-1]

    def compose(self, left: BlockMap, right: BlockMap) -> BlockMap:
        """The map of a block followed by another."""
        (head, n, tail), (next_head, m, next_tail) = left, right
        joint = split_words((head if tail is None else tail) + next_head) or [""]
        if tail is None:
            head, *joint = joint
            if not joint:
                return head, m, next_tail
        if next_tail is None:
            next_tail = joint.pop()
        return head, n + self.count_words(joint) + m, next_tail

    def total(self, whole: BlockMap) -> int:
        """Tokens of a text, given its map."""
        head, n, tail = whole
        return n + self.count_words([w for w in (head, tail) if w])


def split_words(text: str) -> list[str]:
    """Words with the spaces before them; spaces at the end make a word of their own."""
    return _WORDS.findall(text)


@lru_cache(maxsize=2)
def _transducer(file_name: str) -> CountingTransducer:
    """One transducer per worker process, kept from batch to batch."""
    return CountingTransducer(SparkFiles.get(file_name))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Number of tokens of every whole text under a sentencepiece pair-merge model.

    Returns ``id_col, n_bytes`` (UTF-8), ``n_tokens`` (without begin or end
    tokens) and ``over_limit``.  Null and empty texts have no tokens; special
    strings inside a text are ordinary text; repeated rows are returned as often
    as they occur; an empty table gives an empty result.  The model file is sent
    to all executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    @F.pandas_udf("head string, n long, tail string")
    def block_map(number: pd.Series, text: pd.Series) -> pd.DataFrame:
        # The model puts one space before a text.
        maps = [_transducer(name).block_map((" " if i == 0 and t else "") + t.replace(SPACE, " "))
                for i, t in zip(number, text, strict=True)]
        return pd.DataFrame(maps, columns=["head", "n", "tail"])

    @F.pandas_udf("long")
    def total(maps: pd.Series) -> pd.Series:
        counts = _transducer(name)
        return pd.Series([counts.total(reduce(counts.compose, ((m["head"], m["n"], m["tail"]) for m in row)))
                          for row in maps], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    last = F.floor((F.greatest(F.length(text), F.lit(1)) - 1) / BLOCK_CHARS).cast("int")
    blocks = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .select("id", F.xxhash64("text").alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"),
                      F.posexplode(F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(
                          text, i * BLOCK_CHARS + 1, F.lit(BLOCK_CHARS)))).alias("block", "part"))
              .withColumn("map", block_map("block", "part")))
    whole = blocks.groupBy("id", "text_hash", "n_bytes").agg(
        F.count_if(F.col("block") == 0).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.struct("block", "map.head", "map.n", "map.tail"))).alias("maps"))
    return (whole.withColumn("n_tokens", total("maps"))
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                    F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy"))
            .drop("_copy"))
