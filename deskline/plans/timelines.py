"""Jobs that follow tickets through time: their versions, and the outages behind floods of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline import storage
from deskline.functions.text import WORD_PATTERN
from deskline.operators.history import merge_history
from deskline.operators.incidents import fold_incidents
from deskline.plans.cleaning import cleaned_with_lineage, current_tickets


def ticket_version_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every version of every ticket and when it was valid, so that reports can use what was known on any day."""
    target = target or storage.output_path(spark, "ticket-history", tables_dir)
    return merge_history(spark, cleaned_with_lineage(spark, tables_dir), target)


def alert_storm_incidents(spark: SparkSession, tables_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Current tickets folded into incidents: same text, each raised soon after the one before."""
    tickets = current_tickets(spark, tables_dir, ["short_description", "sys_created_on", "state"])
    described = F.col("short_description").rlike(WORD_PATTERN) & (F.col("short_description") != "Unknown")
    return fold_incidents(tickets.where(described & F.col("sys_created_on").isNotNull()), gap_minutes)
