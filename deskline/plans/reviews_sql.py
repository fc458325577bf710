"""Reference SQL (DuckDB dialect) for the jobs that review the priority model."""

from __future__ import annotations

from deskline.plans.cleaning_sql import CLEAN_TICKETS_CTE, DISTINCT_SUBMISSIONS_CTE, SPLIT_EXPR, VALIDATED_CTE
from deskline.schema import CATEGORICAL_FEATURES


def _values(table: str) -> str:
    return " UNION ALL ".join(f"SELECT '{f}' AS field, {f} AS value FROM {table}" for f in CATEGORICAL_FEATURES)


INTAKE_DRIFT_REPORT_SQL = f"""
WITH {CLEAN_TICKETS_CTE}, {DISTINCT_SUBMISSIONS_CTE}, {VALIDATED_CTE},
train AS (SELECT * FROM clean WHERE {SPLIT_EXPR} = 'train'),
valid AS (SELECT * FROM checked WHERE len(violations) = 0),
t AS (SELECT field, value, count(*) AS n FROM ({_values("train")}) GROUP BY ALL),
i AS (SELECT field, value, count(*) AS n FROM ({_values("valid")}) GROUP BY ALL)
SELECT field, value, coalesce(t.n, 0) AS n_train, coalesce(i.n, 0) AS n_intake,
       coalesce(t.n, 0) / nullif((SELECT count(*) FROM train), 0) AS train_share,
       coalesce(i.n, 0) / nullif((SELECT count(*) FROM valid), 0) AS intake_share
FROM t FULL JOIN i USING (field, value)
"""
