"""The model in service, live priority counts and past resolutions, against plain recomputation."""

from __future__ import annotations

import datetime
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Row

from deskline import storage
from deskline.operators.embedding import HashedTokenEncoder
from deskline.operators.model import ForestSettings
from deskline.plans import service, training, triage
from deskline.plans.cleaning import current_tickets

SMALL = ForestSettings(num_trees=3, max_depth=4, feature_subset_strategy="onethird")


def test_without_earlier_tickets_only_the_candidate_stands(spark, sf001):
    start = datetime.datetime(2000, 1, 1, tzinfo=datetime.UTC)
    [only] = service.promote_priority_model(spark, sf001, cutoff=start, settings=SMALL).collect()
    assert only.model == "candidate" and only.in_service


def test_candidate_needs_the_greater_score():
    def measured(n, f1):
        return Row(n_scored=n, weighted_f1=f1)

    assert service.candidate_wins(None, measured(0, None))
    assert service.candidate_wins(measured(5, 0.4), measured(5, 0.5))
    assert not service.candidate_wins(measured(5, 0.5), measured(5, 0.5))
    assert not service.candidate_wins(measured(0, None), measured(0, None))


def test_register_changes_only_for_another_model(spark, sf001):
    model = training.priority_model(spark, sf001, SMALL)
    home = storage.new_run_path(spark, "service-test")
    assert service.model_in_service(spark, home) is None
    for made_from in ("a", "a", "b"):
        service.put_in_service(spark, model, home, made_from)
    register = spark.read.parquet(f"{home}/register").orderBy("version").collect()
    assert [(r.version, r.made_from) for r in register] == [(1, "a"), (2, "b")]
    assert service.model_in_service(spark, home, SMALL).labels == model.labels


def _resolutions(tickets, k=2):
    """Every open description against every solved ticket."""
    rows = [t for t in tickets if t[2] and t[2].strip() and t[2] != "Unknown"]
    state = {t[0]: t[1].strip().lower() for t in rows}
    solved = [t for t in rows if state[t[0]] in ("resolved", "closed") and t[3].strip() and t[3] != "Unknown"]
    encode = HashedTokenEncoder(dtype=np.float64).encode
    out = []
    for text in {t[2] for t in rows if state[t[0]] not in ("resolved", "closed", "canceled")}:
        near = []
        for number, _, other, notes, loaded in solved:
            a, b = encode([text, other])
            distance = float(((a - b) ** 2).sum())
            near.append((round(distance, 9), -loaded.timestamp(), number, notes, distance))
        out += [(text, rank, *hit[2:]) for rank, hit in enumerate(sorted(near)[:k], 1)]
    return sorted(out)


def _same_hits(got, expected):
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in expected], abs=1e-9)


def test_past_resolutions_equal_brute_force(spark):
    # Tickets made up for this test.
    day = [datetime.datetime(2026, 1, d, tzinfo=datetime.UTC) for d in range(1, 10)]
    tickets = [
        ("T1", "Resolved", "card reader offline", "restarted the reader", day[0]),
        ("T2", " closed ", "Offline card READER", "replaced the cable", day[3]),
        ("T3", "Closed", "card reader offline", "asked the vendor", day[3]),
        ("T4", "Closed", "card reader offline", "  ", day[8]),
        ("T5", "Resolved", "printer jam", "cleared the tray", day[1]),
        ("T6", "Resolved", "Unknown", "nothing found", day[1]),
        ("T7", "Closed", "printer out of paper", "Unknown", day[1]),
        ("T8", "New", "card reader offline", "", day[2]),
        ("T9", "In Progress", "printer jam again", "", day[2]),
        ("U1", "On Hold", "vault door stuck", "", day[2]),
        ("U2", "Canceled", "coffee machine broken", "", day[2]),
        ("U3", "New", "  ", "", day[2]),
        ("U4", "New", "card reader offline", "", day[5]),
    ]
    frame = spark.createDataFrame(tickets, "number string, state string, short_description string, close_notes string, "
                                           "loaded_at timestamp")
    got = sorted(map(tuple, triage.past_resolutions(frame).collect()))
    _same_hits(got, _resolutions(tickets))
    assert [r[2] for r in got if r[0] == "card reader offline"] == ["T2", "T3"]
    assert triage.past_resolutions(frame.where("number like 'U%'")).count() == 0


def test_past_resolutions_of_landed_tickets(spark, sf001):
    used = ["state", "short_description", "close_notes"]
    tickets = [tuple(r) for r in current_tickets(spark, sf001, used).select("number", *used, "loaded_at").collect()]
    _same_hits(sorted(map(tuple, triage.suggest_past_resolutions(spark, sf001).collect())), _resolutions(tickets))
