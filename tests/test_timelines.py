"""Ticket versions, incidents, knowledge gaps and masked answers."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from deskline.operators.history import merge_history
from deskline.operators.incidents import fold_incidents
from deskline.operators.masking import mask_identifiers, unmasked
from deskline.plans import cleaning, timelines, timelines_sql, triage
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_and_incidents_match_reference_sql(spark, data_root, folder, tmp_path):
    path = os.path.join(data_root, folder)
    con = duck_for(path)
    history = timelines.ticket_version_history(spark, path, str(tmp_path / "history"))
    assert_same_rows(history, con.execute(timelines_sql.TICKET_VERSION_HISTORY_SQL).df())
    assert_same_rows(timelines.alert_storm_incidents(spark, path),
                     con.execute(timelines_sql.ALERT_STORM_INCIDENTS_SQL).df())


def test_history_does_not_depend_on_the_order_of_loads(spark, sf001, tmp_path):
    rows = cleaning.cleaned_with_lineage(spark, sf001).persist()
    at_once = merge_history(spark, rows, str(tmp_path / "once"), 4).toPandas()
    # Late loads are merged first and last, those between them afterwards.
    part = F.pmod(F.xxhash64("loaded_at"), F.lit(3))
    for n in (2, 0, 1):
        step = merge_history(spark, rows.where(part == n), str(tmp_path / "steps"), 4)
    columns = list(at_once.columns)
    assert rows_of(step.toPandas(), columns) == rows_of(at_once, columns)
    files = sorted(glob.glob(str(tmp_path / "steps" / "*" / "*.parquet")))
    merge_history(spark, rows.where(part == 0), str(tmp_path / "steps"), 4)
    assert sorted(glob.glob(str(tmp_path / "steps" / "*" / "*.parquet"))) == files
    current = cleaning.current_tickets(spark, sf001).drop("loaded_at").toPandas()
    assert rows_of(at_once[at_once.valid_to.isna()], list(current.columns)) == rows_of(current, list(current.columns))
    rows.unpersist()


def test_late_load_splits_a_version(spark, sf001, tmp_path):
    row = cleaning.cleaned_with_lineage(spark, sf001).limit(1)
    # Loads made up for the test: the state changes on the second day and returns on the third.
    def load(day, state):
        return row.withColumn("loaded_at", F.lit(dt.datetime(2025, 1, day))).withColumn("state", F.lit(state))
    target = str(tmp_path / "history")
    assert merge_history(spark, load(1, "New").union(load(3, "New")), target).count() == 1
    got = merge_history(spark, load(2, "On Hold"), target).orderBy("version_no").collect()
    assert [(r.state, r.changed_fields, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        ("New", [], 1, 2), ("On Hold", ["state"], 2, 3), ("New", ["state"], 3, None)]


def test_incident_ends_after_a_pause_longer_than_the_gap(spark):
    times = ["10:00", "10:50", "11:50", "12:51"]
    tickets = spark.createDataFrame([("down", f"2025-01-01 {t}", f"INC{n}", " closed" if n == 1 else "New")
                                     for n, t in enumerate(times)], "short_description string, t string, number string, state string")
    got = fold_incidents(tickets.withColumn("sys_created_on", F.col("t").cast("timestamp"))).orderBy("started_at").collect()
    assert [(r.first_number, r.n_tickets, r.n_open) for r in got] == [("INC0", 3, 2), ("INC3", 1, 1)]
    with pytest.raises(ValueError):
        fold_incidents(tickets, 0)


def test_knowledge_gaps_equal_a_count_ticket_by_ticket(spark, sf001):
    context = {r.short_description: set(r.context.lower().split()) for r in triage.build_context_job(spark, sf001).collect()}
    shares = defaultdict(list)
    for r in cleaning.current_tickets(spark, sf001).collect():
        said = set(r.short_description.lower().split())
        shares[r.category].append(len(said & context[r.short_description]) / len(said) if said else None)
    got = {r.category: r for r in triage.knowledge_gaps_by_category(spark, sf001).collect()}
    assert set(got) == set(shares)
    for category, all_shares in shares.items():
        known = [s for s in all_shares if s is not None]
        assert (got[category].n_tickets, got[category].n_uncovered) == (len(all_shares), known.count(0))
        assert got[category].mean_coverage == (pytest.approx(sum(known) / len(known)) if known else None)


# Customer, loan and card numbers here are made up for the test.
@pytest.mark.parametrize("text, masked", [
    ("loan LN-461285, card 4821, loan LN-461285", "loan [ID1], card [ID2], loan [ID1]"),
    ("fee 1,234.50 (v3.14)", "fee 1,234.50 (v3.14)"),
    ("see [ID1] and [ID3]: 12345 1234 ab1234", "see [ID1] and [ID3]: [ID2] [ID4] [ID5]"),
    ("[ID2] [ID2] 1234\n99999", "[ID2] [ID2] [ID1]\n[ID3]"),
    ("ünï1234ü [[1234]]", "ünï[ID1]ü [[[ID1]]]"),
    ("", ""), (None, None),
])
def test_identifiers_are_masked_and_turned_back(spark, text, masked):
    df = mask_identifiers(spark.createDataFrame([(text,)], "t string"), "t", "m")
    row = df.select("m", unmasked(F.col("m"), F.col("identifiers"), F.col("placeholders")).alias("back")).first()
    assert (row.m, row.back) == (masked, text)
