"""Reference SQL (DuckDB dialect) for the logged-reply jobs."""

from __future__ import annotations

from deskline.plans.cleaning_sql import CLEAN_TICKETS_WITH_LINEAGE_CTE

# Word characters: anything but Python's str.split() whitespace.
_WORD = (r"[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
         r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

CURRENT_TICKETS_CTE = f"""{CLEAN_TICKETS_WITH_LINEAGE_CTE},
cur AS (
  SELECT * FROM clean_l
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY loaded_at DESC, source_file DESC, sheet_row DESC) = 1
)"""

SCORED_REPLIES_CTE = f"""{CURRENT_TICKETS_CTE},
w AS (
  SELECT r.reply_id, r.number, r.model, r.response, cur.category,
         list_distinct(regexp_extract_all(lower(coalesce(cur.short_description, '')), '{_WORD}')) AS qw,
         list_distinct(regexp_extract_all(lower(r.response), '{_WORD}')) AS rw
  FROM agent_replies r LEFT JOIN cur ON r.number = cur.number
),
scored AS (
  SELECT reply_id, number, model, category,
         CASE WHEN response IS NULL THEN NULL
              WHEN contains(response, 'I do not know') OR contains(response, '[Simulated Response]') THEN 1.0
              ELSE least(1.0, len(list_intersect(qw, rw)) / greatest(len(qw), 1) + 0.5) END AS faithfulness
  FROM w
)"""

SCORE_FAITHFULNESS_SQL = f"WITH {SCORED_REPLIES_CTE}\nSELECT reply_id, number, faithfulness FROM scored"

FAITHFULNESS_BY_CATEGORY_SQL = f"""
WITH {SCORED_REPLIES_CTE}
SELECT coalesce(category, 'Unknown') AS category, model, count(*) AS n_scored, avg(faithfulness) AS mean_faithfulness
FROM scored WHERE faithfulness IS NOT NULL GROUP BY ALL
"""

REPLY_OUTCOMES_BY_MODEL_SQL = """
SELECT model, count(*) AS n_calls, count(error) AS n_errors,
       count(*) FILTER (WHERE response = '') AS n_empty,
       count(*) FILTER (WHERE contains(lower(response), 'i do not know')) AS n_abstain,
       count(DISTINCT prompt_hash) AS n_prompts,
       count(error) / count(*) AS error_rate,
       avg(latency_ms) AS mean_latency_ms
FROM agent_replies GROUP BY model
"""

CACHE_RESPONSES_SQL = """
SELECT prompt_hash, reply_id, model, response, generated_at FROM agent_replies
WHERE error IS NULL AND response IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prompt_hash ORDER BY generated_at, reply_id) = 1
"""
