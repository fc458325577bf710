"""Turning raw ticket rows into typed clean tickets.

Every step is a narrow projection built from Spark SQL expressions, so the
whole chain runs in one whole-stage-codegen span with no shuffle and no
Python, and filters on the result still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.functions.numbers import clean_currency, parse_count, parse_money, parse_number
from deskline.functions.timestamps import parse_created
from deskline.schema import CLEAN_TICKET_SCHEMA, TICKET_FIELDS

UNKNOWN = "Unknown"


class MissingFieldsError(ValueError):
    """Raised before any row is read when ticket fields are absent."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing ticket fields: " + ", ".join(missing))


def require_fields(df: DataFrame, fields: Iterable[str] = TICKET_FIELDS) -> None:
    present = set(df.columns)
    missing = [f for f in fields if f not in present]
    if missing:
        raise MissingFieldsError(missing)


def conform_tickets(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Bind rows to the 18-field ticket layout by exact column name.

    Column order and extra columns in the input do not matter; ``keep`` names
    extra columns to carry after the 18 fields.  Missing fields fail the job
    before any row is read, naming all of them.
    """
    keep = list(keep)
    require_fields(df, TICKET_FIELDS + keep)
    return df.select(*[F.col(f"`{f}`") for f in TICKET_FIELDS + keep])


def parse_timestamps(df: DataFrame, column: str = "sys_created_on", out: str | None = None) -> DataFrame:
    """Parse raw creation times; unreadable or impossible ones become null."""
    return df.withColumn(out or column, parse_created(F.col(column).cast("string")))


def cast_measures(df: DataFrame) -> DataFrame:
    """Read the three measures from text, leaving failures null for the fill step."""
    return df.withColumns(
        {
            "resolution_time_hours": parse_number(F.col("resolution_time_hours").cast("string")),
            "affected_customers": parse_count(F.col("affected_customers").cast("string")),
            "financial_impact": parse_money(F.col("financial_impact").cast("string")),
        }
    )


def _fill_expr(name: str, dtype: str) -> Column:
    c = F.col(name)
    if dtype == "string":
        return F.coalesce(c, F.lit(UNKNOWN))
    if dtype == "double":
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
    if dtype == "int":
        return F.coalesce(c, F.lit(0))
    return c


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill by type: text gets 'Unknown', doubles 0.0 (also NaN), ints 0; times stay null."""
    types = dict(df.dtypes)
    return df.withColumns({f: _fill_expr(f, types[f]) for f in TICKET_FIELDS if f in types})


def clean_tickets(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw ticket rows to the typed 18-field clean layout, one row per input row.

    Text keeps its exact value (null becomes 'Unknown'); creation time is
    parsed by shape; money loses '$' and ','; unreadable measures become 0.
    """
    keep = list(keep)
    conformed = conform_tickets(df, keep)
    typed = conformed.withColumns(
        {
            "sys_created_on": parse_created(F.col("sys_created_on").cast("string")),
            "resolution_time_hours": F.coalesce(
                parse_number(F.col("resolution_time_hours").cast("string")), F.lit(0.0)
            ),
            "affected_customers": F.coalesce(
                parse_count(F.col("affected_customers").cast("string")), F.lit(0)
            ),
            "financial_impact": clean_currency(F.col("financial_impact").cast("string")),
        }
    )
    text = {f: F.coalesce(F.col(f).cast("string"), F.lit(UNKNOWN)) for f in TICKET_FIELDS
            if CLEAN_TICKET_SCHEMA[f].dataType.simpleString() == "string"}
    return typed.withColumns(text).select(
        *[F.col(f).cast(CLEAN_TICKET_SCHEMA[f].dataType).alias(f) for f in TICKET_FIELDS], *keep
    )
