"""Reports on arrival times, service levels and unanswered tickets."""

from __future__ import annotations

import math
from collections import defaultdict

from deskline.plans import cleaning, training, triage
from deskline.sources import tables


def test_arrival_lags_are_lags_that_occur(spark, sf001):
    days = defaultdict(list)
    for r in triage.dedupe_intake_submissions(spark, sf001).selectExpr(
            "cast(to_date(submitted_at) as string) day",
            "(unix_micros(received_at) - unix_micros(submitted_at)) / 3600000000D lag").collect():
        days[r.day].append(r.lag)
    got = triage.intake_arrival_lag_report(spark, sf001).collect()
    assert len(got) == len(days)
    for r in got:
        lags = sorted(days[str(r.day)])
        at = [lags[math.ceil(len(lags) * p / 100) - 1] for p in (50, 95, 99)]
        assert [r.p50_hours, r.p95_hours, r.p99_hours, r.max_hours] == [*at, lags[-1]] and r.n_submissions == len(lags)


def test_service_levels_count_every_ticket(spark, sf001):
    rows = training.priority_model(spark, sf001).transform(cleaning.current_tickets(spark, sf001)).collect()
    got = {r.predicted_priority: r for r in triage.triage_by_priority_sla(spark, sf001, {"Low": 48.0, "Never": 1.0}).collect()}
    assert set(got) == {r.predicted_priority for r in rows} | {"Low", "Never"}
    for name, r in got.items():
        hours = [t.resolution_time_hours for t in rows if t.predicted_priority == name]
        limit = {"Low": 48.0, "Never": 1.0}.get(name)
        over = None if limit is None else sum(h > limit for h in hours)
        assert (r.sla_hours, r.n_tickets, r.n_timed, r.n_over) == (limit, len(hours), sum(h > 0 for h in hours), over)


def test_only_open_tickets_without_an_answer_are_triaged(spark, sf001):
    answered = {r.number for r in tables.agent_replies(spark, sf001).collect()
                if r.error is None and (r.response or "").strip() and "[Simulated Response]" not in r.response}
    want = {r.number: r.short_description for r in cleaning.current_tickets(spark, sf001).collect()
            if r.state.strip().lower() not in ("resolved", "closed", "canceled") and r.number not in answered}
    got = triage.triage_unanswered_tickets(spark, sf001).collect()
    assert {r.number: r.short_description for r in got} == want and len(got) == len(want)
    assert all((r.response is None) != (r.error is None) for r in got)
