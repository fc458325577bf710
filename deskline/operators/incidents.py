"""Folding floods of tickets with the same text into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States, in lower case, of tickets that nobody works on any more.
FINISHED_STATES = ["resolved", "closed", "canceled"]


def fold_incidents(tickets: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """One row per run of tickets with equal ``short_description``, each created at most the gap after the one before.

    Returns short_description, started_at, ended_at, first_number, n_tickets and n_open.
    Tickets without creation time or description must be left out before.

    One monitor may raise a large share of all tickets with one text.  Tickets are therefore
    counted per text and time slot first.  A slot is as long as the gap, so that all
    tickets in it belong together, and only slots are put in order.
    """
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")
    gap = F.lit(gap_minutes * 60_000_000)
    created = F.unix_micros("sys_created_on")
    is_open = F.coalesce(~F.lower(F.trim("state")).isin(FINISHED_STATES), F.lit(True))
    slots = (tickets.groupBy("short_description", (created - F.pmod(created, gap)).alias("slot"))
             .agg(F.min(F.struct("sys_created_on", "number")).alias("first"), F.max("sys_created_on").alias("ended_at"),
                  F.count("*").alias("n_tickets"), F.count_if(is_open).alias("n_open")))
    in_order = Window.partitionBy("short_description").orderBy("slot")
    pause = F.unix_micros("first.sys_created_on") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (slots.withColumn("starts", F.coalesce(pause > gap, F.lit(True)))
            .withColumn("incident", F.count_if("starts").over(in_order))
            .groupBy("short_description", "incident")
            .agg(F.min("first").alias("first"), F.max("ended_at").alias("ended_at"),
                 F.sum("n_tickets").alias("n_tickets"), F.sum("n_open").alias("n_open"))
            .select("short_description", F.col("first.sys_created_on").alias("started_at"), "ended_at",
                    F.col("first.number").alias("first_number"), "n_tickets", "n_open"))
