"""Data-quality checks on raw ticket rows, before cleaning hides the problems.

Every check is an expression over one row, so the report is a single
aggregation pass (partial sums per task, one tiny shuffle) and the
quarantine is a filter plus a deduplication of the faulty rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.functions.numbers import parse_count, parse_money, parse_number, trim_ws
from deskline.functions.timestamps import parse_created
from deskline.schema import FIELD_DOMAINS, TICKET_FIELDS

# Fields whose blank value is allowed (they are empty while a ticket is open).
BLANK_ALLOWED = ["close_code", "close_notes", "resolution_time_hours", "service_offering",
                 "subcategory", "assigned_to"]
# Fields that must be present.
REQUIRED = ["sys_created_on", "contact_type", "category", "impact", "urgency", "regulatory_risk", "priority"]

_READERS = {
    "sys_created_on": parse_created,
    "resolution_time_hours": parse_number,
    "affected_customers": parse_count,
    "financial_impact": parse_money,
}


def _raw(name: str) -> Column:
    return F.col(name).cast("string")


def _trimmed(name: str) -> Column:
    return F.col(f"__t_{name}")


def with_trimmed(df: DataFrame, fields: list[str] = TICKET_FIELDS) -> DataFrame:
    """Add each field's trimmed text once, so later checks do not trim again."""
    return df.withColumns({f"__t_{f}": trim_ws(_raw(f)) for f in fields})


def null_check(name: str) -> Column:
    return _raw(name).isNull()


def blank_check(name: str) -> Column:
    return _raw(name).isNotNull() & (_trimmed(name) == F.lit(""))


def bad_check(name: str) -> Column:
    """Non-blank values that cleaning cannot read (times and measures only)."""
    reader = _READERS.get(name)
    if reader is None:
        return F.lit(False)
    return _raw(name).isNotNull() & (_trimmed(name) != F.lit("")) & reader(_raw(name)).isNull()


def off_list_check(name: str) -> Column:
    """Non-blank values outside the field's domain (exact match)."""
    domain = FIELD_DOMAINS.get(name)
    if domain is None:
        return F.lit(False)
    c = _raw(name)
    return c.isNotNull() & (_trimmed(name) != F.lit("")) & ~c.isin(list(domain))


_CHECKS = (("null", null_check), ("blank", blank_check), ("bad", bad_check), ("off", off_list_check))


def quality_report(df: DataFrame) -> DataFrame:
    """One row per ticket field: n_rows, n_null, n_blank, n_bad, n_off_list.

    Flags are computed in one projection (each field trimmed once), then
    summed in one aggregation: partial sums per task, one tiny shuffle.
    """
    flags = with_trimmed(df).select(
        *[check(f).cast("int").alias(f"{f}__{kind}") for f in TICKET_FIELDS for kind, check in _CHECKS])
    wide = flags.agg(F.count("*").alias("n_rows"), *[F.sum(c).alias(c) for c in flags.columns])
    rows = [F.struct(F.lit(f).alias("field"),
                     F.col(f"{f}__null").alias("n_null"), F.col(f"{f}__blank").alias("n_blank"),
                     F.col(f"{f}__bad").alias("n_bad"), F.col(f"{f}__off").alias("n_off_list"))
            for f in TICKET_FIELDS]
    long = wide.select("n_rows", F.explode(F.array(*rows)).alias("r"))
    return long.select(
        F.col("r.field").alias("field"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        *[F.coalesce(F.col(f"r.{c}"), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_null", "n_blank", "n_bad", "n_off_list")],
    )


def fault_check(name: str) -> Column:
    blank = blank_check(name) if name not in BLANK_ALLOWED else F.lit(False)
    missing = null_check(name) if name in REQUIRED else F.lit(False)
    return blank | bad_check(name) | off_list_check(name) | missing


def problems(fields: list[str] = TICKET_FIELDS) -> Column:
    """Names of the faulty fields of a row, in table order (needs :func:`with_trimmed` first)."""
    return F.filter(F.array(*[F.when(fault_check(f), F.lit(f)) for f in fields]), lambda x: x.isNotNull())


def quarantine(df: DataFrame) -> DataFrame:
    """Faulty rows, once per (source_file, sheet_row), with their faulty fields."""
    flagged = with_trimmed(df).withColumn("problems", problems()).filter(F.size("problems") > 0)
    return (flagged.dropDuplicates(["source_file", "sheet_row"])
            .select("source_file", "sheet_row", "number", "problems"))
