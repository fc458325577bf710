"""Reference SQL (DuckDB dialect) for the jobs that follow tickets through time."""

from __future__ import annotations

from deskline.plans.cleaning_sql import CLEAN_TICKETS_WITH_LINEAGE_CTE
from deskline.plans.triage_sql import CURRENT_TICKETS_CTE
from deskline.schema import TICKET_FIELDS

_CHANGED = ", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in TICKET_FIELDS)

TICKET_VERSION_HISTORY_SQL = f"""
WITH {CLEAN_TICKETS_WITH_LINEAGE_CTE},
loads AS (
  SELECT * FROM clean_l
  QUALIFY row_number() OVER (PARTITION BY number, loaded_at ORDER BY source_file DESC, sheet_row DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS load_no, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
  FROM loads WINDOW w AS (PARTITION BY number ORDER BY loaded_at)
)
SELECT number, (row_number() OVER w)::INT AS version_no, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       CASE WHEN load_no = 1 THEN [] ELSE changed END AS changed_fields, {", ".join(TICKET_FIELDS[1:])}
FROM compared WHERE load_no = 1 OR len(changed) > 0
WINDOW w AS (PARTITION BY number ORDER BY loaded_at)
"""

ALERT_STORM_INCIDENTS_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
marked AS (
  SELECT *, coalesce(sys_created_on - lag(sys_created_on) OVER w > INTERVAL 60 MINUTE, TRUE) AS starts
  FROM cur WHERE sys_created_on IS NOT NULL AND trim(short_description) NOT IN ('', 'Unknown')
  WINDOW w AS (PARTITION BY short_description ORDER BY sys_created_on, number)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY short_description ORDER BY sys_created_on, number) AS incident
  FROM marked
)
SELECT short_description, min(sys_created_on) AS started_at, max(sys_created_on) AS ended_at,
       arg_min(number, (sys_created_on, number)) AS first_number, count(*) AS n_tickets,
       count(*) FILTER (WHERE lower(trim(state)) NOT IN ('resolved', 'closed', 'canceled')) AS n_open
FROM numbered GROUP BY short_description, incident
"""
