"""DuckDB SQL equivalents of `holdfast.queries.log`, run against views named after the tables."""

from holdfast.schema import LOG_COLUMNS

_COLUMNS = ", ".join(LOG_COLUMNS)

PAID_USERS = """
SELECT DISTINCT user_id FROM activity_log
WHERE user_id IS NOT NULL AND registration IS NOT NULL AND level = 'paid'
"""

_OPERATING_SYSTEM = """
CASE WHEN contains(user_agent, 'Mac') THEN 'Mac'
     WHEN contains(user_agent, 'Windows') THEN 'Windows'
     WHEN contains(user_agent, 'Linux') THEN 'Linux'
     ELSE 'Other' END
"""

CLEAN_COLUMNS = f"""
user_id, session_id, item_in_session, ts, registration, page, status, song,
CASE WHEN length IS NULL OR isnan(length) THEN 0 ELSE length END AS length,
level, coalesce(gender, 'Missing') AS gender, {_OPERATING_SYSTEM} AS user_agent
"""

CLEAN_EVENTS = f"""
SELECT {CLEAN_COLUMNS} FROM activity_log
WHERE registration IS NOT NULL AND user_id IN ({PAID_USERS})
"""

CLEANING_AUDIT = f"""
WITH judged AS (
    SELECT *, CASE WHEN registration IS NULL THEN 'no_registration'
                   WHEN user_id IS NULL THEN 'no_user'
                   WHEN user_id NOT IN ({PAID_USERS}) THEN 'never_paid'
                   ELSE 'kept' END AS fate
    FROM activity_log
)
SELECT outcome, count(fate) AS row_count, count(DISTINCT user_id) AS users,
       count(fate) FILTER (gender IS NULL) AS missing_gender,
       count(fate) FILTER (length IS NULL OR isnan(length)) AS missing_length
FROM unnest(['no_registration', 'no_user', 'never_paid', 'kept']) AS outcomes(outcome)
LEFT JOIN judged ON fate = outcome
GROUP BY outcome
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS nulls,
       count(DISTINCT {name}) AS distinct_values,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count({name}) AS n FROM activity_log GROUP BY {name})) AS top_value_rows
FROM activity_log
""" for name in LOG_COLUMNS)

EXACT_CARDINALITIES = " UNION ALL ".join(f"""
SELECT coalesce(day, 'all') AS period, '{name}' AS column_name, count({name}) AS non_nulls,
       count(DISTINCT {name}) AS distinct_values
FROM (SELECT *, coalesce(strftime(epoch_ms(ts), '%Y-%m-%d'), 'undated') AS day FROM activity_log)
GROUP BY ROLLUP (day)
""" for name in LOG_COLUMNS)

USER_AGENT_OS_COUNTS = f"""
SELECT user_agent, {_OPERATING_SYSTEM} AS os, count(*) AS events
FROM (SELECT coalesce(user_agent, '') AS user_agent FROM activity_log)
GROUP BY user_agent
"""

ANOMALOUS_SESSIONS = f"""
SELECT session_id, sum(copies)::BIGINT AS events,
       count(DISTINCT nullif(user_id, '')) AS users,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       coalesce(max(position) - (count(DISTINCT position) - 1), 0) AS missing_items
FROM (
    SELECT {_COLUMNS}, count(*) AS copies,
           CASE WHEN item_in_session >= 0 THEN item_in_session END AS position
    FROM activity_log WHERE session_id IS NOT NULL GROUP BY {_COLUMNS}
)
GROUP BY session_id
HAVING users > 1 OR repeated_rows > 0 OR missing_items > 0
"""

UNSEEN_CATEGORIES = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {name}::VARCHAR AS category, count(*) AS events,
       count(DISTINCT session_id) AS sessions, min(delivery_no) AS first_delivery
FROM activity_feed ANTI JOIN activity_log USING ({name})
WHERE {name} IS NOT NULL
GROUP BY {name}
""" for name in ("page", "status", "level", "gender"))

MERGED_LOG = f"""
SELECT {_COLUMNS}, NULL::INTEGER AS delivery_no FROM activity_log
UNION ALL
SELECT {_COLUMNS}, min(delivery_no) FROM activity_feed AS feed
WHERE NOT EXISTS (
    SELECT 1 FROM activity_log AS log
    WHERE {" AND ".join(f"log.{name} IS NOT DISTINCT FROM feed.{name}" for name in LOG_COLUMNS)}
)
GROUP BY {_COLUMNS}
"""

_JSON_OBJECTS = """
SELECT *, CASE WHEN json_valid(line_text) THEN
              CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END END AS doc
FROM (SELECT * REPLACE (ltrim(line_text, chr(65279)) AS line_text) FROM activity_lines)
"""

_INTEGER_FIELDS_VALID = " AND ".join(
    f"""(coalesce(json_type(doc, '{field}'), 'NULL') = 'NULL'
         OR json_type(doc, '{field}') IN ('BIGINT', 'UBIGINT')
            AND try_cast(doc ->> '{field}' AS BIGINT) IS NOT NULL)"""
    for field in ("sessionId", "itemInSession", "ts", "registration", "status")
)

_VALIDATED_LINES = f"""
SELECT *, trim(line_text, ' ' || chr(9)) = '' AS blank,
       doc IS NOT NULL AND {_INTEGER_FIELDS_VALID}
       AND coalesce(json_type(doc, 'length'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
           AS good
FROM ({_JSON_OBJECTS})
"""

PARSED_LINES = f"""
SELECT doc ->> 'userId' AS user_id, (doc ->> 'sessionId')::BIGINT AS session_id,
       (doc ->> 'itemInSession')::BIGINT AS item_in_session, (doc ->> 'ts')::BIGINT AS ts,
       (doc ->> 'registration')::BIGINT AS registration, doc ->> 'page' AS page,
       (doc ->> 'status')::BIGINT AS status, doc ->> 'song' AS song,
       (doc ->> 'length')::DOUBLE AS length, doc ->> 'level' AS level, doc ->> 'gender' AS gender,
       doc ->> 'userAgent' AS user_agent, doc ->> 'auth' AS auth, doc ->> 'firstName' AS first_name,
       doc ->> 'lastName' AS last_name, doc ->> 'method' AS method, doc ->> 'artist' AS artist,
       doc ->> 'location' AS location
FROM (SELECT CASE WHEN good THEN doc END AS doc FROM ({_VALIDATED_LINES}) WHERE good)
"""

FILE_AUDIT = f"""
SELECT file_name, count(*) AS total_lines, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT blank AND NOT good) AS bad_lines, count(*) FILTER (good) AS loaded_rows,
       count(*) FILTER (good AND ts IS NULL) AS undated_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, CASE WHEN good THEN (doc ->> 'ts')::BIGINT END AS ts FROM ({_VALIDATED_LINES}))
GROUP BY file_name
"""

INFERRED_FIELDS = f"""
WITH fields AS (
    SELECT key AS field_name,
           CASE WHEN type = 'NULL' THEN NULL
                WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
                WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
                ELSE 'number' END AS sort
    FROM ({_JSON_OBJECTS}) AS objects, json_each(objects.doc)
)
SELECT field_name,
       CASE WHEN count(DISTINCT sort) = 1 THEN min(sort)
            WHEN bool_and(sort IN ('integer', 'number')) THEN 'number'
            ELSE 'string' END AS kind,
       count(*) AS objects, count(*) - count(sort) AS nulls
FROM fields GROUP BY field_name
"""

LOG_AND_FEED = f"""
SELECT {_COLUMNS} FROM activity_log UNION ALL SELECT {_COLUMNS} FROM activity_feed
"""


def substitute_activity_log(events_sql: str, query: str) -> str:
    """Wrap `query` so that it reads from `events_sql` instead of the `activity_log` view."""
    return f"WITH activity_log AS MATERIALIZED ({events_sql}) SELECT * FROM ({query})"
