"""Reference SQL (DuckDB dialect) for the label, feature and class-balance jobs.

Class orders follow the rule the Spark jobs use: distinct values among
training rows by descending row count, ties by ascending value.  Predictions
in the accuracy and F1 checks are the stand-ins the jobs use (the class named
by the row's impact value), so the results are exact.
"""

from __future__ import annotations

from deskline.plans.cleaning_sql import CLEAN_TICKETS_CTE, SPLIT_EXPR
from deskline.schema import CATEGORICAL_FEATURES

SPLIT_CTE = f"{CLEAN_TICKETS_CTE},\ns AS (SELECT *, {SPLIT_EXPR} AS split FROM clean)"


def _order_cte(col: str, name: str) -> str:
    return (f"{name} AS (SELECT {col} AS v, row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS i "
            f"FROM s WHERE split = 'train' GROUP BY {col})")


LABEL_ORDER_CTE = f"{SPLIT_CTE},\n{_order_cte('priority', 'ord')}"

INDEX_LABEL_SQL = f"""
WITH {LABEL_ORDER_CTE}
SELECT s.number, s.priority, CAST(ord.i AS DOUBLE) AS label FROM s JOIN ord ON s.priority = ord.v
"""

_CAT_ORDERS = ",\n".join(_order_cte(c, f"o_{c}") for c in CATEGORICAL_FEATURES)
_CAT_SELECT = ", ".join(
    f"CAST(coalesce(o_{c}.i, (SELECT count(*) FROM o_{c})) AS DOUBLE) AS {c}_idx" for c in CATEGORICAL_FEATURES)
_CAT_JOINS = " ".join(f"LEFT JOIN o_{c} ON s.{c} = o_{c}.v" for c in CATEGORICAL_FEATURES)

INDEX_CATEGORIES_SQL = f"""
WITH {SPLIT_CTE},
{_CAT_ORDERS}
SELECT s.number, {_CAT_SELECT} FROM s {_CAT_JOINS}
"""

DECODE_PRIORITY_SQL = f"""
WITH {LABEL_ORDER_CTE}
SELECT v AS priority, CAST(i AS DOUBLE) AS label, v AS decoded FROM ord
"""

PRIORITY_CLASS_BALANCE_SQL = f"""
WITH {SPLIT_CTE}
SELECT priority, split, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM s GROUP BY priority, split
"""

MAJORITY_CLASS_BASELINE_SQL = f"""
WITH {LABEL_ORDER_CTE},
t AS (SELECT s.priority, count(*) AS n FROM s JOIN ord ON s.priority = ord.v WHERE split = 'test' GROUP BY s.priority)
SELECT (SELECT v FROM ord WHERE i = 0) AS majority_priority,
       coalesce(sum(n), 0) AS n_scored,
       sum(n) FILTER (WHERE priority = (SELECT v FROM ord WHERE i = 0)) / sum(n) AS baseline_accuracy,
       max(n) / sum(n) AS best_test_share
FROM t
"""

_STAND_IN_CTE = f"""{LABEL_ORDER_CTE},
scored AS (
  SELECT o1.i AS label, coalesce(o2.i, (SELECT count(*) FROM ord)) AS prediction
  FROM s JOIN ord o1 ON s.priority = o1.v LEFT JOIN ord o2 ON s.impact = o2.v
  WHERE s.split = 'test'
),
conf AS (SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction),
cls AS (SELECT label AS c FROM conf UNION SELECT prediction FROM conf),
per AS (
  SELECT c,
         coalesce((SELECT sum(n) FROM conf WHERE label = c), 0) AS t,
         coalesce((SELECT sum(n) FROM conf WHERE prediction = c), 0) AS p,
         coalesce((SELECT sum(n) FROM conf WHERE label = c AND prediction = c), 0) AS tp
  FROM cls
)"""

ACCURACY_SQL = f"""
WITH {_STAND_IN_CTE}
SELECT (SELECT count(*) FROM scored) AS n_scored,
       CASE WHEN (SELECT count(*) FROM scored) > 0
            THEN (SELECT sum(tp) FROM per) / (SELECT count(*) FROM scored) END AS accuracy
"""

WEIGHTED_F1_SQL = f"""
WITH {_STAND_IN_CTE}
SELECT (SELECT count(*) FROM scored) AS n_scored,
       CASE WHEN (SELECT count(*) FROM scored) > 0
            THEN (SELECT sum(CASE WHEN t + p > 0 THEN 2.0 * tp / (t + p) ELSE 0.0 END * t) FROM per)
                 / (SELECT count(*) FROM scored) END AS weighted_f1
"""

_ASCII_WS = r"[ \t\n\x0B\f\r]"

# Tokens as the model's tokenizer cuts them: lower-case, split at each ASCII
# whitespace character, trailing empty tokens dropped, '' gives [''].
TOKENS_CTE = f"""texts AS (SELECT DISTINCT short_description FROM clean),
parts AS (SELECT short_description, string_split_regex(lower(short_description), '{_ASCII_WS}') AS p FROM texts),
tokens AS (
  SELECT short_description,
         CASE WHEN short_description = '' THEN ['']
              ELSE list_slice(p, 1, len(p) - coalesce(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true),
                                                      len(p) + 1) + 1) END AS words
  FROM parts
)"""

TOKENIZE_SQL = f"""
WITH {CLEAN_TICKETS_CTE},
{TOKENS_CTE}
SELECT short_description, words FROM tokens
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {SPLIT_CTE},
{_CAT_ORDERS},
{TOKENS_CTE}
SELECT s.number, 1008 AS width, CAST(len(tokens.words) AS DOUBLE) AS n_terms, {_CAT_SELECT},
       s.resolution_time_hours, CAST(s.affected_customers AS DOUBLE) AS affected_customers, s.financial_impact
FROM s JOIN tokens ON s.short_description = tokens.short_description {_CAT_JOINS}
"""
