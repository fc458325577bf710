"""Rearranging texts for fill-in-the-middle training.

A text is cut twice, and the part between the cuts moves to the end, behind
markers, so that a model learns to write what belongs between a given beginning
and end.  Cuts fall between units: code points, or the matches of a pattern.

To find a cut, the bytes of a text are taken in fixed blocks.  A Fenwick tree over
the blocks holds how many units and how many code points begin in each; a
descent through it by halving steps finds the block in which a cut lies, and only
that block is looked at closely.  Beside the text itself a task holds a few
numbers for each block.  Spark cuts and joins the text at the byte offsets found.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.workers import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The orders in which a rearranged text is written: prefix or suffix first.
PREFIX_FIRST, SUFFIX_FIRST, PLAIN = "psm", "spm", "plain"
BLOCK_BYTES = 4096


class CutFinder:
    """Finds the boundary behind the k-th unit of a UTF-8 text.

    ``unit`` is a pattern over bytes whose matches, left to right, are the units;
    without it every code point is one.  What no match covers belongs to the
    unit before it.
    """

    def __init__(self, text: bytes, unit: re.Pattern | None = None, block_bytes: int = BLOCK_BYTES):
        self.text, self.unit, self.block_bytes = text, unit, block_bytes
        n_blocks = len(text) // block_bytes + 1
        characters = np.array([self._characters(b * block_bytes, (b + 1) * block_bytes).sum() for b in range(n_blocks)])
        if unit is None:
            units = characters
        else:
            units = np.zeros(n_blocks, np.int64)
            self.first_unit: dict[int, int] = {}
            for match in unit.finditer(text):
                block = match.start() // block_bytes
                self.first_unit.setdefault(block, match.start())
                units[block] += 1
        self.n_units = int(units.sum())
        self.tree = np.zeros((n_blocks + 1, 2), np.int64)
        self.tree[1:, 0], self.tree[1:, 1] = units, characters
        for node in range(1, n_blocks + 1):
            parent = node + (node & -node)
            if parent <= n_blocks:
                self.tree[parent] += self.tree[node]

    def _characters(self, begin: int, end: int) -> np.ndarray:
        """Which of these bytes begin a code point."""
        return np.frombuffer(self.text[begin:end], np.uint8) & 0xC0 != 0x80

    def after(self, k: int) -> tuple[int, int]:
        """Byte offset behind the first ``k`` units, and the code points up to there."""
        if k == 0:
            return 0, 0
        block, left, characters = 0, k, 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            ahead = block + step
            # The boundary is where unit k + 1 begins, so all blocks that begin k units or fewer lie before it.
            if ahead < len(self.tree) and self.tree[ahead, 0] <= left:
                block, left, characters = ahead, left - int(self.tree[ahead, 0]), characters + int(self.tree[ahead, 1])
            step >>= 1
        begin = block * self.block_bytes
        if begin >= len(self.text):
            return len(self.text), characters
        starts = self._characters(begin, begin + self.block_bytes)
        if self.unit is None:
            at = begin + int(np.flatnonzero(starts)[left])
        else:
            at = next(islice(self.unit.finditer(self.text, self.first_unit[block]), left, None)).start()
        return at, characters + int(starts[:at - begin].sum())


def _cuts(text: Column, low: Column, high: Column, unit: str | None) -> Column:
    """Units of a text, and the code points and bytes before either cut.

    The cuts fall behind ``low % (n + 1)`` and ``high % (n + 1)`` units, the smaller first.
    """
    ship_package()
    pattern = re.compile(unit.encode()) if unit else None

    @F.pandas_udf("n long, low_chars long, high_chars long, low_byte int, high_byte int")
    def find(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *picks in zip(texts, lows, highs, strict=True):
            finder = CutFinder(text, pattern)
            (b1, c1), (b2, c2) = (finder.after(k) for k in sorted(p % (finder.n_units + 1) for p in picks))
            rows.append((finder.n_units, c1, c2, b1, b2))
        return pd.DataFrame(rows, columns=["n", "low_chars", "high_chars", "low_byte", "high_byte"])

    return find(text, low, high)


def row_numbers(id_col: str, seed: int) -> list[Column]:
    """Four repeatable unsigned 32-bit numbers for a row: the start of the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", plain_percent: int = 10,
                   suffix_first_percent: int = 20, seed: int = 1, unit: str | None = None) -> DataFrame:
    """Rearrange every text of ``docs`` for fill-in-the-middle training.

    Returns ``id_col``, ``n`` (its units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points; null if plain) and ``output``: in the form
    ``psm`` the prefix, suffix and middle in this order, each behind its marker; in
    ``spm`` the suffix comes before the prefix; ``plain`` is the text as it was.
    Where and how a text is cut follows from ``seed`` and its id alone.

    About ``plain_percent`` of the texts stay plain; so do empty texts and those that
    hold a marker already, which could not be restored.  Null texts count as empty,
    a null id as an empty one.  Repeated rows give equal results, an empty table an
    empty one; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))
    first, second, keep, order = row_numbers(id_col, seed)
    body = F.col("body").cast("string")
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    plain = (F.octet_length("body") == 0) | marked | (keep % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cut = rows.select(id_col, "body", form.alias("form"), _cuts(F.col("body"), first, second, unit).alias("cut"))

    low, high = F.col("cut.low_byte"), F.col("cut.high_byte")
    prefix = F.concat(F.lit(PREFIX.encode()), F.substring("body", F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE.encode()), F.substring("body", low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX.encode()), F.substring("body", high + 1, F.octet_length("body") - high))
    is_plain = F.col("form") == PLAIN
    output = (F.when(is_plain, F.col("body")).when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    return cut.select(id_col, F.col("cut.n").alias("n"), "form",
                      F.when(~is_plain, F.col("cut.low_chars")).alias("prefix_chars"),
                      F.when(~is_plain, F.col("cut.high_chars") - F.col("cut.low_chars")).alias("middle_chars"),
                      output.cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form alone."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == PLAIN, output)
            .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
