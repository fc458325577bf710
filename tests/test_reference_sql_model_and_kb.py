"""Label, feature, knowledge-base and reply jobs agree with their reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from deskline.plans import knowledge, knowledge_sql, training, training_sql, triage, triage_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "index_label": (training.index_label_job, training_sql.INDEX_LABEL_SQL),
    "index_categories": (training.index_categories_job, training_sql.INDEX_CATEGORIES_SQL),
    "decode_priority": (training.decode_priority_job, training_sql.DECODE_PRIORITY_SQL),
    "priority_class_balance": (training.priority_class_balance, training_sql.PRIORITY_CLASS_BALANCE_SQL),
    "majority_class_baseline": (training.majority_class_baseline, training_sql.MAJORITY_CLASS_BASELINE_SQL),
    "accuracy": (training.accuracy_job, training_sql.ACCURACY_SQL),
    "weighted_f1": (training.weighted_f1_job, training_sql.WEIGHTED_F1_SQL),
    "tokenize": (training.tokenize_job, training_sql.TOKENIZE_SQL),
    "assemble_features": (training.assemble_features_job, training_sql.ASSEMBLE_FEATURES_SQL),
    "read_documents": (knowledge.read_documents, knowledge_sql.READ_DOCUMENTS_SQL),
    "duplicate_documents": (knowledge.duplicate_documents_job, knowledge_sql.DUPLICATE_DOCUMENTS_SQL),
    "read_vector_table": (knowledge.read_vector_table_job, knowledge_sql.READ_VECTOR_TABLE_SQL),
    "index_staleness_report": (knowledge.index_staleness_report_job, knowledge_sql.INDEX_STALENESS_REPORT_SQL),
    "knn_join": (knowledge.knn_join_job, knowledge_sql.KNN_JOIN_SQL),
    "score_faithfulness": (triage.score_faithfulness, triage_sql.SCORE_FAITHFULNESS_SQL),
    "faithfulness_by_category": (triage.faithfulness_by_category, triage_sql.FAITHFULNESS_BY_CATEGORY_SQL),
    "reply_outcomes_by_model": (triage.reply_outcomes_by_model, triage_sql.REPLY_OUTCOMES_BY_MODEL_SQL),
    "cache_responses": (triage.cache_responses, triage_sql.CACHE_RESPONSES_SQL),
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
