"""Lenient parsing of ticket creation times.

Exports write creation times in several shapes.  Each accepted shape has a
strict full-match pattern; the first that matches decides the fields, and
``try_make_timestamp`` in UTC rejects impossible calendar dates (such as
2025-02-30) by returning null.  Anything else, day-count serials included,
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskline.functions.numbers import trim_ws

_Y = "([0-9]{4})"
_MO = "([0-9]{2})"
_D = "([0-9]{2})"
_H = "([01][0-9]|2[0-3])"
_MI = "([0-5][0-9])"
_S = "([0-5][0-9])"

# Accepted shapes, in the order they are tried, with the group positions of
# year, month, day, hour, minute and second (0 means "not present").
TIMESTAMP_SHAPES = [
    ("yyyy-MM-dd HH:mm:ss", f"^{_Y}-{_MO}-{_D} {_H}:{_MI}:{_S}$", (1, 2, 3, 4, 5, 6)),
    ("yyyy-MM-dd'T'HH:mm:ss", f"^{_Y}-{_MO}-{_D}T{_H}:{_MI}:{_S}$", (1, 2, 3, 4, 5, 6)),
    ("yyyy-MM-dd", f"^{_Y}-{_MO}-{_D}$", (1, 2, 3, 0, 0, 0)),
    ("MM/dd/yyyy HH:mm", f"^{_MO}/{_D}/{_Y} {_H}:{_MI}$", (3, 1, 2, 4, 5, 0)),
]


def _from_shape(t: Column, pattern: str, groups: tuple[int, ...]) -> Column:
    def part(i: int) -> Column:
        if i == 0:
            return F.lit(0)
        return F.regexp_extract(t, pattern, i).cast("int")

    y, mo, d, h, mi, s = (part(i) for i in groups)
    ts = F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(t.rlike(pattern), ts)


def parse_created(c: Column) -> Column:
    """Trimmed creation text as a UTC timestamp by the first matching shape, else null."""
    t = trim_ws(c)
    out = None
    for _, pattern, groups in reversed(TIMESTAMP_SHAPES):
        cand = _from_shape(t, pattern, groups)
        out = cand if out is None else F.when(t.rlike(pattern), cand).otherwise(out)
    return out
