"""Column expressions that read numbers out of raw ticket text.

All of them stay inside Spark's generated code: a regex guard decides what
counts as a number, then ``try_cast`` does the conversion.  The guard is
needed because Spark's own cast also accepts forms such as ``5d``, ``nan``
and ``inf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed around values before they are read: space, tab, line
# feed, vertical tab, form feed and carriage return.
TRIM_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN = -2147483648
INT_MAX = 2147483647


def trim_ws(c: Column) -> Column:
    """Strip surrounding whitespace (ASCII whitespace, not only spaces)."""
    return F.regexp_replace(c, f"^{TRIM_CLASS}+|{TRIM_CLASS}+$", "")


def parse_number(c: Column) -> Column:
    """Trimmed text that is a plain decimal or exponent number, as a double; else null."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_count(c: Column) -> Column:
    """A number truncated toward zero, null when unreadable or outside the int range."""
    d = parse_number(c)
    return F.when((d > F.lit(INT_MIN - 1.0)) & (d < F.lit(INT_MAX + 1.0)), d.cast("int"))


def strip_money(c: Column) -> Column:
    """Remove every ``$`` and ``,`` wherever they stand."""
    return F.translate(c, "$,", "")


def parse_money(c: Column) -> Column:
    """Money text as dollars, null when unreadable."""
    return parse_number(strip_money(c))


def clean_currency(c: Column) -> Column:
    """Money text as dollars, 0.0 when unreadable, empty or missing."""
    return F.coalesce(parse_money(c), F.lit(0.0))


def is_blank(c: Column) -> Column:
    """Non-null text that is empty once trimmed."""
    return c.isNotNull() & (trim_ws(c) == F.lit(""))
