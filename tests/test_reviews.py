"""Reviews of the priority model and of retrieval, against plain recomputation."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from deskline.operators.model import ForestSettings, fit_priority_model
from deskline.plans import cleaning, knowledge, reviews, reviews_sql, training, triage
from deskline.sources.documents import documents_from_folder, documents_from_listing
from tests.compare import assert_same_rows
from tests.conftest import duck_for

SMALL = ForestSettings(num_trees=3, max_depth=3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_report_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = reviews.intake_drift_report(spark, path)
    assert_same_rows(got, duck_for(path).execute(reviews_sql.INTAKE_DRIFT_REPORT_SQL).df())
    for r in got.groupBy("field").agg(F.sum("train_share"), F.sum("intake_share")).collect():
        assert r[1] == pytest.approx(1) and r[2] == pytest.approx(1)


def test_drift_without_submissions(spark, sf001):
    train, _ = training.train_test(spark, sf001)
    got = reviews.value_shares(train, train.where(F.lit(False)), ["impact"]).collect()
    assert got and all(r.n_intake == 0 and r.intake_share is None and r.train_share > 0 for r in got)


def _quarter(t: datetime.datetime) -> datetime.date:
    return datetime.date(t.year, (t.month - 1) // 3 * 3 + 1, 1)


def test_backtest_knows_earlier_tickets_only(spark, sf001, tmp_path):
    before = {r.quarter_start: r for r in reviews.backtest_priority_model(spark, sf001, SMALL).collect()}
    tickets = [(_quarter(r.sys_created_on), r.priority) for r in cleaning.current_tickets(spark, sf001).collect() if r.sys_created_on]
    quarters = sorted({q for q, _ in tickets})
    assert sorted(before) == quarters[1:]
    for q, r in before.items():
        past, now = [p for d, p in tickets if d < q], [p for d, p in tickets if d == q and p in {p for d, p in tickets if d < q}]
        top = min(set(past), key=lambda p: (-past.count(p), p))
        assert (r.n_train, r.n_test, r.baseline_accuracy) == (len(past), len(now), pytest.approx(now.count(top) / len(now)))
    # Tickets of the last quarters are given other priorities, made up for the test: nothing before may change.
    changed = quarters[-2]
    late = F.substring("sys_created_on", 1, 10) >= str(changed)
    raw = spark.read.parquet(f"{sf001}/tickets.parquet")
    raw.withColumn("priority", F.when(late, "Z").otherwise(F.col("priority"))).write.parquet(f"{tmp_path}/tickets.parquet")
    after = {r.quarter_start: r for r in reviews.backtest_priority_model(spark, str(tmp_path), SMALL).collect()}
    assert [after[q] for q in quarters[1:-2]] == [before[q] for q in quarters[1:-2]]
    assert after[changed].n_train == before[changed].n_train and after[changed].n_test < before[changed].n_test


def test_field_influence_equals_scoring_field_by_field(spark, sf01):
    train, test = training.train_test(spark, sf01)
    model = fit_priority_model(train, ForestSettings(num_trees=5, feature_subset_strategy="onethird"))
    test = test.cache()
    got = {r.field: r for r in reviews.field_influence(model, test).collect()}
    assert len(got) == 9
    plain = training.score_test(model, test)
    accuracy = plain.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    for field, blank in {"impact": "Unknown", "short_description": "Unknown", "financial_impact": 0.0, "affected_customers": 0}.items():
        without = test.withColumn(field, F.lit(blank).cast(test.schema[field].dataType))
        want = training.score_test(model, without).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        r = got[field]
        assert (r.accuracy, r.accuracy_without) == (pytest.approx(accuracy), pytest.approx(want))
        assert r.n_scored == plain.count() and r.n_changed == plain.where(F.col(field) != F.lit(blank)).count()
    none = reviews.field_influence(model, test.where(F.lit(False))).collect()
    assert len(none) == 9 and all((r.n_scored, r.n_changed, r.accuracy, r.accuracy_without) == (0, 0, None, None) for r in none)


def test_agreement_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {e: rng.normal(size=(30, w)) for e, w in (("old", 3), ("new", 5))}
    stored = [(e, i % 9, i, v[i].tolist()) for e, v in vectors.items() for i in range(20)]
    asked = [(e, f"text {i}", v[i].tolist()) for e, v in vectors.items() for i in range(20, 30)]
    tops = {f"text {i}": i % 9 for i in range(20, 29)}  # one text has no hit at all
    got = knowledge.hit_agreement(
        spark.createDataFrame(asked, "encoder string, short_description string, embedding array<double>"),
        spark.createDataFrame(stored, "encoder string, file_id long, chunk_no int, embedding array<double>"),
        spark.createDataFrame(list(tops.items()), "short_description string, file_id long")).collect()
    for r in got:
        v = vectors[r.encoder]
        near = {f"text {i}": {j % 9 for j in np.argsort(((v[:20] - v[i]) ** 2).sum(1))[:2]} for i in range(20, 30)}
        n = sum(tops.get(text) in files for text, files in near.items())
        assert (r.n_texts, r.n_agree, r.share) == (10, n, n / 10)
    assert len(got) == 2


def test_replies_are_scored_against_the_context_of_their_ticket(spark, sf001):
    contexts = {r.short_description: r.context for r in triage.build_context_job(spark, sf001).collect()}
    asked = {r.number: contexts[r.short_description] for r in cleaning.current_tickets(spark, sf001).collect()}
    replies = {r.reply_id: r for r in spark.read.parquet(f"{sf001}/agent_replies.parquet").collect()}
    got = triage.score_reply_grounding(spark, sf001).collect()
    assert sorted(r.reply_id for r in got) == sorted(replies)
    for r in got:
        said = set((replies[r.reply_id].response or "").lower().split())
        known = r.number in asked and said
        assert r.grounding == (pytest.approx(len(said & set(asked[r.number].lower().split())) / len(said)) if known else None)


def test_folder_index_has_the_rows_of_the_listing(spark, tmp_path):
    # Made-up files: hidden, underscored, escaped-looking and oddly named ones.
    files = {"a.md": "# A\r\n\r\nText", "_b.md": "under", "x/_y/ü %20#?.md": "Q: x\nA: y", ".h.md": "no", "x/.z/c.md": "no", "c.MD": "no",
             "x/d.md.bak": "no", "empty.md": "", "x/deep/er/e.md": "word " * 300}
    for name, text in files.items():
        path = tmp_path / "kb" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    listing = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(files.items())], "file_id long, path string, content string")
    folder = f"file://{tmp_path}/kb"
    docs = documents_from_folder(spark, folder).select("path", "text")
    assert sorted(docs.collect()) == sorted(documents_from_listing(listing).select("path", "text").collect())
    index = knowledge.index_markdown_folder(spark, folder)
    assert {r.path for r in index.collect()} == {"a.md", "_b.md", "x/_y/ü %20#?.md", "x/deep/er/e.md"}
    (tmp_path / "kb" / "a.md").write_text("changed")
    assert [r.chunk_text for r in knowledge.index_markdown_folder(spark, folder).where("path = 'a.md'").collect()] == ["changed"]


def test_priorities_are_audited_by_models_that_never_saw_them(spark, sf001, tmp_path):
    audit = {r.number: r for r in reviews.audit_ticket_priorities(spark, sf001, SMALL).collect()}
    assert set(audit) == {r.number for r in cleaning.current_tickets(spark, sf001, []).collect()}
    for r in audit.values():
        assert r.suspect == (r.predicted_priority != r.priority) and 0 <= r.p_recorded <= 1
        assert r.suspect or r.p_recorded >= 1 / len({x.priority for x in audit.values()})
    # Priorities of one fold are changed, made up for the test: its own predictions must stay.
    fold = [n for n, r in audit.items() if r.fold == 3]
    raw = spark.read.parquet(f"{sf001}/tickets.parquet")
    changed = F.when(F.col("number").isin(fold), "Z").otherwise(F.col("priority"))
    raw.withColumn("priority", changed).write.parquet(f"{tmp_path}/tickets.parquet")
    again = {r.number: r for r in reviews.audit_ticket_priorities(spark, str(tmp_path), SMALL).collect()}
    assert all(again[n].predicted_priority == audit[n].predicted_priority for n in fold)
    assert all(again[n].suspect and again[n].p_recorded == 0 for n in fold)
