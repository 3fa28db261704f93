"""DuckDB reference queries for the recipient jobs."""

from slicepost.plans.common_sql import (
    ACTIVE_CTE,
    PARSED_FILTERS_CTES,
    RECIPIENT_COLUMNS,
)
from slicepost.sources.tables import EDITABLE_COLUMNS

RECIPIENT_LIST = f"""
WITH {PARSED_FILTERS_CTES}
SELECT rank() OVER (ORDER BY recipient_id) AS position, {RECIPIENT_COLUMNS}, filters_parsed
FROM parsed
"""

ACTIVE_RECIPIENTS = f"""
WITH {ACTIVE_CTE}
SELECT rank() OVER (ORDER BY region, recipient_name, recipient_id) AS run_position,
    * EXCLUDE (filters, updated_at)
FROM active
"""

RECIPIENT_LOOKUP = """
SELECT recipient_id, requests, size IS NOT NULL AS found, coalesce(size, 0) AS config_rows,
    is_active
FROM (SELECT recipient_id, count(DISTINCT request_id) AS requests FROM recipient_requests
    WHERE recipient_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT recipient_id, count(*) AS size, bool_or(is_active) AS is_active
    FROM recipient_config GROUP BY ALL) USING (recipient_id)
"""

RECIPIENT_STATS = """
SELECT count(*) AS total, sum(is_active::INT)::BIGINT AS active,
    count(DISTINCT report_type) AS report_types, count(DISTINCT region) AS regions
FROM recipient_config
"""

NEXT_RECIPIENT_ID = (
    "SELECT coalesce(max(recipient_id), 0) + 1 AS next_id FROM recipient_config"
)

PARSE_FILTERS = f"""
WITH {PARSED_FILTERS_CTES} SELECT recipient_id, filters, filters_parsed, filters_valid FROM parsed
"""

_REQUEST_QUEUE_CTES = f"""
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS step
    FROM (SELECT DISTINCT * FROM recipient_requests)
),
filled AS (
    SELECT * REPLACE (
        coalesce(nullif(q.filter_column, ''), 'region') AS filter_column,
        coalesce(q.filter_value, '') AS filter_value,
        CASE WHEN filters NOT IN ('', '[]') THEN filters
            WHEN coalesce(q.filter_column, 'region') != '' AND q.filter_value != ''
            THEN to_json([{{
                'column': coalesce(q.filter_column, 'region'),
                'operator': '=',
                'value': q.filter_value
            }}])::VARCHAR ELSE '[]' END AS filters,
        coalesce(is_active, false) AS is_active
    ), requested_at AS updated_at
    FROM queue q WHERE action = 'create'
),
created AS (
    SELECT * REPLACE (({NEXT_RECIPIENT_ID}) - 1 + row_number() OVER (ORDER BY step) AS recipient_id)
    FROM filled WHERE recipient_name || email || company || region || report_type || format NOTNULL
)"""

DEFAULT_FILTERS = f"""
WITH {_REQUEST_QUEUE_CTES} SELECT request_id, filter_column, filter_value, filters FROM filled
"""

ADD_RECIPIENTS = f"""
WITH {_REQUEST_QUEUE_CTES} SELECT * FROM recipient_config UNION ALL SELECT {RECIPIENT_COLUMNS} FROM created
"""

_LAST_NON_NULL_COLUMNS = ", ".join(
    f"arg_max({name}, step) FILTER ({name} IS NOT NULL) AS {name}"
    for name in EDITABLE_COLUMNS
)
_PATCHED_COLUMNS = ", ".join(
    f"coalesce(u.{name}, c.{name}) AS {name}" for name in EDITABLE_COLUMNS
)
_CHANGED_CONDITION = " OR ".join(
    f"coalesce(u.{name}, c.{name}) IS DISTINCT FROM c.{name}"
    for name in EDITABLE_COLUMNS
)

PATCH_RECIPIENTS = f"""
WITH {_REQUEST_QUEUE_CTES}
SELECT recipient_id, {_PATCHED_COLUMNS}, updated_at, {_CHANGED_CONDITION} AS changed
FROM recipient_config c
LEFT JOIN (SELECT recipient_id, {_LAST_NON_NULL_COLUMNS} FROM queue WHERE action = 'update' GROUP BY 1) u
    USING (recipient_id)
"""

DELETE_RECIPIENTS = """
SELECT * FROM recipient_config
ANTI JOIN (SELECT recipient_id FROM recipient_requests WHERE action = 'delete') USING (recipient_id)
"""

TOGGLE_RECIPIENTS = """
SELECT * REPLACE (is_active != (toggles % 2 = 1) AS is_active)
FROM (
    SELECT *, (SELECT count(DISTINCT request_id) FROM recipient_requests r
        WHERE action = 'toggle' AND r.recipient_id = c.recipient_id) AS toggles
    FROM recipient_config c
)
"""

SET_ALL_ACTIVE = """
SELECT c.* EXCLUDE (wanted) REPLACE (wanted AS is_active), wanted != c.is_active AS changed
FROM (
    SELECT *, coalesce((
        SELECT r.is_active FROM recipient_requests r
        WHERE action = 'bulk_toggle' AND r.is_active IS NOT NULL
        ORDER BY requested_at DESC, request_id DESC LIMIT 1), is_active) AS wanted
    FROM recipient_config
) c
"""


def replay_ctes(initial_rows_query: str) -> str:
    """Build CTEs that apply requests in order. ``replay`` holds each row's state after each one.

    ``initial_rows_query`` must return the config columns and the ``step`` at which each row was
    created. Only later requests apply to that row.
    """
    updated_text_columns = ", ".join(
        f"CASE WHEN e.action = 'update' THEN coalesce(e.{name}, r.{name}) ELSE r.{name} END"
        for name in EDITABLE_COLUMNS
        if name != "is_active"
    )
    return f"""
{_REQUEST_QUEUE_CTES},
starts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({initial_rows_query})),
turns AS MATERIALIZED (
    SELECT row_no, row_number() OVER (PARTITION BY row_no ORDER BY q.step) AS turn, q.*
    FROM starts s JOIN queue q ON q.step > s.step AND (
        (q.action = 'bulk_toggle' AND q.is_active IS NOT NULL)
        OR (q.action IN ('update', 'toggle', 'delete') AND q.recipient_id = s.recipient_id))
),
replay AS (
    SELECT row_no, 0::BIGINT AS turn, NULL::TIMESTAMPTZ AS requested_at, false AS is_deleted,
        {RECIPIENT_COLUMNS}
    FROM starts
    UNION ALL
    SELECT r.row_no, e.turn, e.requested_at, e.action = 'delete', r.recipient_id, {updated_text_columns},
        CASE WHEN e.action = 'toggle' THEN NOT r.is_active
            ELSE coalesce(e.is_active, r.is_active) END,
        r.updated_at
    FROM replay r JOIN turns e ON e.row_no = r.row_no AND e.turn = r.turn + 1
    WHERE NOT r.is_deleted
),
survivors AS (
    SELECT {RECIPIENT_COLUMNS} FROM replay
    QUALIFY turn = max(turn) OVER (PARTITION BY row_no) AND NOT is_deleted
)"""


_EXISTING_AND_CREATED_ROWS = f"""SELECT *, 0 AS step FROM recipient_config
    UNION ALL SELECT {RECIPIENT_COLUMNS}, step FROM created"""

APPLY_RECIPIENT_REQUESTS = f"""
WITH RECURSIVE {replay_ctes(_EXISTING_AND_CREATED_ROWS)} SELECT * EXCLUDE (filters) FROM survivors
"""

_FIRST_ROW_PER_RECIPIENT = """SELECT *, 0 AS step FROM recipient_config QUALIFY row_number() OVER (
    PARTITION BY recipient_id ORDER BY email, filter_value NULLS FIRST, format, is_active) = 1"""

RECIPIENT_VERSIONS = f"""
WITH RECURSIVE {replay_ctes(_FIRST_ROW_PER_RECIPIENT)},
changes AS (
    SELECT *, to_json([email, filter_value, format, is_active::VARCHAR]) AS state FROM replay
    QUALIFY is_deleted OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY row_no ORDER BY turn)
)
SELECT recipient_id, (row_number() OVER life)::INT AS version, email, filter_value, format,
    is_active, requested_at AS valid_from, lead(requested_at) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY row_no ORDER BY turn) QUALIFY NOT is_deleted
"""
