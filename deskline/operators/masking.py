"""Hiding customer, card, loan and account numbers from outside services.

An identifier is a run of ASCII letters, digits and hyphens with at least four digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUNS = r"[A-Za-z0-9-]+|[^A-Za-z0-9-]+"
_FOUR_DIGITS = r"(?:[0-9][^0-9]*){4}"
_PLACEHOLDER_OR_TEXT = r"\[ID[0-9]+\]|\[|[^\[]+"


def _swapped(text: Column, pattern: str, old: Column, new: Column) -> Column:
    """``text`` with each piece that ``pattern`` cuts and ``old`` lists replaced by its partner in ``new``."""
    pieces = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0),
                         lambda piece: F.coalesce(F.try_element_at(F.map_from_arrays(old, new), piece), piece))
    return F.array_join(pieces, "")


def mask_identifiers(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``, the text with '[ID1]', '[ID2]', ... for its identifiers in order of appearance.

    Also adds the arrays ``identifiers`` and ``placeholders``, with which :func:`unmasked` turns
    them back.  Equal identifiers share a placeholder; one that the text holds already is not used.
    """
    text = F.col(text_col)
    found = F.filter(F.regexp_extract_all(text, F.lit(_RUNS), 0), lambda run: run.rlike(_FOUR_DIGITS))
    # No more numbers can be taken than the text has openings of a placeholder.
    last = F.size("identifiers") + F.size(F.split(text, r"\[ID")) - 1
    names = F.transform(F.sequence(F.lit(0), last), lambda n: F.concat(F.lit("[ID"), n.cast("string"), F.lit("]")))
    free = F.filter(names, lambda name, at: (at > 0) & ~F.contains(text, name))
    return (df.withColumn("identifiers", F.array_distinct(found))
            .withColumn("placeholders", F.slice(free, F.lit(1), F.size("identifiers")))
            .withColumn(out, _swapped(text, _RUNS, F.col("identifiers"), F.col("placeholders"))))


def unmasked(text: Column, identifiers: Column, placeholders: Column) -> Column:
    """``text`` with the placeholders turned back into identifiers."""
    return _swapped(text, _PLACEHOLDER_OR_TEXT, placeholders, identifiers)
