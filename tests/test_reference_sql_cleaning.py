"""Cleaning and intake jobs agree with their reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from deskline.plans import cleaning, cleaning_sql as sql, triage
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "clean_currency": (cleaning.clean_currency_job, sql.CLEAN_CURRENCY_SQL),
    "parse_timestamps": (cleaning.parse_timestamps_job, sql.PARSE_TIMESTAMPS_SQL),
    "cast_measures": (cleaning.cast_measures_job, sql.CAST_MEASURES_SQL),
    "fill_missing": (cleaning.fill_missing_job, sql.FILL_MISSING_SQL),
    "conform_tickets": (cleaning.conform_tickets_job, sql.CONFORM_TICKETS_SQL),
    "clean_tickets": (cleaning.clean_tickets_job, sql.CLEAN_TICKETS_SQL),
    "pick_tickets": (cleaning.pick_tickets, sql.PICK_TICKETS_SQL),
    "split_train_test": (cleaning.split_train_test_job, sql.SPLIT_TRAIN_TEST_SQL),
    "dedupe_ticket_texts": (cleaning.dedupe_ticket_texts, sql.DEDUPE_TICKET_TEXTS_SQL),
    "ticket_quality_report": (cleaning.ticket_quality_report, sql.TICKET_QUALITY_REPORT_SQL),
    "quarantine_bad_tickets": (cleaning.quarantine_bad_tickets, sql.QUARANTINE_BAD_TICKETS_SQL),
    "upsert_clean_tickets": (cleaning.upsert_clean_tickets, sql.UPSERT_CLEAN_TICKETS_SQL),
    "dedupe_intake_submissions": (triage.dedupe_intake_submissions, sql.DEDUPE_INTAKE_SUBMISSIONS_SQL),
    "validate_intake": (triage.validate_intake, sql.VALIDATE_INTAKE_SQL),
    "intake_violation_counts": (triage.intake_violation_counts, sql.INTAKE_VIOLATION_COUNTS_SQL),
    "complete_intake": (triage.complete_intake, sql.COMPLETE_INTAKE_SQL),
    "resolution_hours_by_priority": (cleaning.resolution_hours_by_priority, sql.RESOLUTION_HOURS_BY_PRIORITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf01, duck01):
    job, query = CASES[name]
    assert_same_rows(job(spark, sf01), duck01.execute(query).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(name, spark, data_root):
    """The same on the small tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    job, query = CASES[name]
    assert_same_rows(job(spark, odd), duck_for(odd).execute(query).df())
