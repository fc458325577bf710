"""Reference SQL (DuckDB dialect) for the cleaning and intake jobs.

Each constant states in plain SQL what the matching Spark job returns, over
the landed tables registered as views under their own names.  Tests run both
and compare; the Spark jobs never use these strings.
"""

from __future__ import annotations

from deskline.schema import FIELD_DOMAINS, TICKET_FIELDS

_WS = r"[ \t\n\x0B\f\r]"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS_SHAPES = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", "%Y-%m-%d %H:%M:%S"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", "%Y-%m-%dT%H:%M:%S"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]$", "%m/%d/%Y %H:%M"),
]


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_matches({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _count(x: str) -> str:
    d = _num(x)
    return f"(CASE WHEN {d} > -2147483649.0 AND {d} < 2147483648.0 THEN CAST(trunc({d}) AS INTEGER) END)"


def _money(x: str) -> str:
    return _num(f"replace(replace({x}, '$', ''), ',', '')")


def _ts(x: str) -> str:
    t = _trim(x)
    arms = " ".join(f"WHEN regexp_matches({t}, '{p}') THEN try_strptime({t}, '{f}')" for p, f in _TS_SHAPES)
    return f"(CASE {arms} END)"


def _blank(x: str) -> str:
    return f"({x} IS NOT NULL AND {_trim(x)} = '')"


def _in(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


_CLEAN_COLS = ",\n    ".join(
    f"{_ts(f)} AS {f}" if f == "sys_created_on"
    else f"coalesce({_num(f)}, 0.0) AS {f}" if f == "resolution_time_hours"
    else f"coalesce({_count(f)}, 0) AS {f}" if f == "affected_customers"
    else f"coalesce({_money(f)}, 0.0) AS {f}" if f == "financial_impact"
    else f"coalesce({f}, 'Unknown') AS {f}"
    for f in TICKET_FIELDS
)

# Clean tickets as a common table expression named ``clean``.
CLEAN_TICKETS_CTE = f"clean AS (\n  SELECT\n    {_CLEAN_COLS}\n  FROM tickets\n)"

CLEAN_TICKETS_WITH_LINEAGE_CTE = (
    f"clean_l AS (\n  SELECT\n    {_CLEAN_COLS},\n    loaded_at, source_file, sheet_row\n  FROM tickets\n)"
)

# Train/test side of a ticket number (seed 42, 80/20).
SPLIT_EXPR = "CASE WHEN ('0x' || substr(md5('42:' || number), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END"

CLEAN_TICKETS_SQL = f"WITH {CLEAN_TICKETS_CTE}\nSELECT * FROM clean"

FILL_MISSING_SQL = CLEAN_TICKETS_SQL

CLEAN_CURRENCY_SQL = f"""
SELECT financial_impact, coalesce({_money('financial_impact')}, 0.0) AS amount
FROM (SELECT DISTINCT financial_impact FROM tickets)
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT sys_created_on, {_ts('sys_created_on')} AS created
FROM (SELECT DISTINCT sys_created_on FROM tickets)
"""

CAST_MEASURES_SQL = f"""
SELECT number,
       {_num('resolution_time_hours')} AS resolution_time_hours,
       {_count('affected_customers')} AS affected_customers,
       {_money('financial_impact')} AS financial_impact
FROM tickets
"""

CONFORM_TICKETS_SQL = "SELECT " + ", ".join(TICKET_FIELDS) + " FROM tickets"

PICK_TICKETS_SQL = f"""
WITH {CLEAN_TICKETS_CTE}
SELECT number, contact_type, category, short_description, regulatory_risk
FROM clean WHERE contact_type = 'ATM Alert'
ORDER BY {", ".join(f + " ASC NULLS FIRST" for f in TICKET_FIELDS)}
LIMIT 1
"""

SPLIT_TRAIN_TEST_SQL = f"""
WITH {CLEAN_TICKETS_CTE}
SELECT number, {SPLIT_EXPR} AS split FROM (SELECT DISTINCT number FROM clean)
"""

DEDUPE_TICKET_TEXTS_SQL = f"""
WITH {CLEAN_TICKETS_CTE}
SELECT short_description, count(*) AS n_rows, count(DISTINCT number) AS n_numbers
FROM clean GROUP BY short_description
"""

_READ_SQL = {
    "sys_created_on": _ts,
    "resolution_time_hours": _num,
    "affected_customers": _count,
    "financial_impact": _money,
}


def _bad(f: str) -> str:
    if f not in _READ_SQL:
        return "FALSE"
    return f"({f} IS NOT NULL AND NOT {_blank(f)} AND {_READ_SQL[f](f)} IS NULL)"


def _off(f: str) -> str:
    if f not in FIELD_DOMAINS:
        return "FALSE"
    return f"({f} IS NOT NULL AND NOT {_blank(f)} AND {f} NOT IN {_in(FIELD_DOMAINS[f])})"


TICKET_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {_blank(f)}) AS n_blank, "
    f"count(*) FILTER (WHERE {_bad(f)}) AS n_bad, "
    f"count(*) FILTER (WHERE {_off(f)}) AS n_off_list FROM tickets"
    for f in TICKET_FIELDS
)

_BLANK_OK = ["close_code", "close_notes", "resolution_time_hours", "service_offering", "subcategory", "assigned_to"]
_REQUIRED = ["sys_created_on", "contact_type", "category", "impact", "urgency", "regulatory_risk", "priority"]


def _fault(f: str) -> str:
    parts = [_bad(f), _off(f)]
    if f not in _BLANK_OK:
        parts.append(_blank(f))
    if f in _REQUIRED:
        parts.append(f"{f} IS NULL")
    return "(" + " OR ".join(parts) + ")"


QUARANTINE_BAD_TICKETS_SQL = f"""
SELECT DISTINCT source_file, sheet_row, number, problems FROM (
  SELECT source_file, sheet_row, number,
         list_filter([{", ".join(f"CASE WHEN {_fault(f)} THEN '{f}' END" for f in TICKET_FIELDS)}],
                     lambda x: x IS NOT NULL) AS problems
  FROM tickets
) WHERE len(problems) > 0
"""

UPSERT_CLEAN_TICKETS_SQL = f"""
WITH {CLEAN_TICKETS_WITH_LINEAGE_CTE}
SELECT {", ".join(TICKET_FIELDS)}, loaded_at
FROM clean_l
QUALIFY row_number() OVER (PARTITION BY number ORDER BY loaded_at DESC, source_file DESC, sheet_row DESC) = 1
"""

# --- intake ----------------------------------------------------------------

_INTAKE_DOMAINS = {f: FIELD_DOMAINS[f] for f in ["contact_type", "category", "impact", "urgency", "regulatory_risk"]}
_CHECKS = [(f, f"coalesce({f} IN {_in(v)}, FALSE)") for f, v in _INTAKE_DOMAINS.items()] + [
    ("affected_customers", "coalesce(affected_customers BETWEEN 0 AND 1000000, FALSE)"),
    ("financial_impact", "coalesce(NOT isnan(financial_impact) AND financial_impact BETWEEN 0 AND 100000000, FALSE)"),
    ("short_description", "coalesce(length(short_description) >= 1, FALSE)"),
]

DISTINCT_SUBMISSIONS_CTE = (
    "subs AS (SELECT * FROM intake_events "
    "QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at) = 1)"
)

VALIDATED_CTE = (
    "checked AS (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN NOT {ok} THEN '{f}' END" for f, ok in _CHECKS)
    + "], lambda x: x IS NOT NULL) AS violations FROM subs)"
)

DEDUPE_INTAKE_SUBMISSIONS_SQL = f"WITH {DISTINCT_SUBMISSIONS_CTE}\nSELECT * FROM subs"

VALIDATE_INTAKE_SQL = f"""
WITH {DISTINCT_SUBMISSIONS_CTE}, {VALIDATED_CTE}
SELECT submission_id, len(violations) = 0 AS valid, violations FROM checked
"""

INTAKE_VIOLATION_COUNTS_SQL = f"""
WITH {DISTINCT_SUBMISSIONS_CTE}, {VALIDATED_CTE}
""" + "\nUNION ALL\n".join(
    [f"SELECT '{f}' AS field, count(*) FILTER (WHERE list_contains(violations, '{f}')) AS n_failed, "
     f"count(*) AS n_submissions FROM checked" for f, _ in _CHECKS]
    + ["SELECT 'any' AS field, count(*) FILTER (WHERE len(violations) > 0) AS n_failed, "
       "count(*) AS n_submissions FROM checked"]
)

COMPLETE_INTAKE_SQL = f"""
WITH {DISTINCT_SUBMISSIONS_CTE}
SELECT submission_id, number, submitted_at AS sys_created_on, contact_type, CAST(NULL AS VARCHAR) AS priority,
       short_description, category AS service_offering, 'New' AS state, 'N/A' AS close_code,
       'N/A' AS close_notes, 'System' AS assigned_to, category, 'Subcat' AS subcategory, impact, urgency,
       0.0 AS resolution_time_hours,
       CASE WHEN affected_customers BETWEEN -2147483648 AND 2147483647
            THEN CAST(affected_customers AS INTEGER) END AS affected_customers,
       financial_impact, regulatory_risk
FROM subs
"""

RESOLUTION_HOURS_BY_PRIORITY_SQL = f"""
WITH {CLEAN_TICKETS_WITH_LINEAGE_CTE},
cur AS (
  SELECT * FROM clean_l
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY loaded_at DESC, source_file DESC, sheet_row DESC) = 1
)
SELECT priority, count(*) AS n_closed, avg(resolution_time_hours) AS mean_hours,
       max(resolution_time_hours) AS max_hours,
       count(*) FILTER (WHERE resolution_time_hours > 24) AS n_over_24h
FROM cur WHERE state IN ('Resolved', 'Closed') GROUP BY priority
"""
