"""DuckDB SQL equivalents of `holdfast.queries.sessions`, run on views named after the tables."""

from holdfast.queries.log_sql import (
    CLEAN_EVENTS,
    LOG_AND_FEED,
    PARSED_LINES,
    substitute_activity_log,
)
from holdfast.schema import FEATURE_PAGES, KNOWN_PAGES

_EVENTS = (
    f"SELECT * FROM ({CLEAN_EVENTS}) WHERE session_id IS NOT NULL AND ts IS NOT NULL"
)

_TIMELINE_WINDOW = "PARTITION BY user_id ORDER BY start, session_id"

_PAGE_COUNTS = ", ".join(
    f"count(*) FILTER (page = '{page}') AS page_{page.lower().replace(' ', '_')}"
    for page in KNOWN_PAGES
)
_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (status = {status}) AS status_{status}"
    for status in (200, 307, 404)
)


def _rollup_sql(group_keys: str) -> str:
    return f"""
SELECT session_id, opening.user_id, opening.gender, opening.level, opening.user_agent,
       opening.registration, opening.ts, item_in_session, length, number_of_songs, confirmations
FROM (
    SELECT session_id, max(item_in_session) AS item_in_session, sum(length) AS length,
           count(song) AS number_of_songs,
           count(*) FILTER (page = 'Cancellation Confirmation') AS confirmations,
           first(e ORDER BY ts, e.item_in_session NULLS FIRST, user_id, registration,
                 level NULLS FIRST, gender, user_agent) AS opening
    FROM ({_EVENTS}) AS e GROUP BY {group_keys}
)
"""


SESSION_ROLLUP = f"SELECT * EXCLUDE (confirmations) FROM ({_rollup_sql('session_id')})"

ROLLUP_PER_USER = (
    f"SELECT * EXCLUDE (confirmations) FROM ({_rollup_sql('user_id, session_id')})"
)

_SESSIONS = f"""
SELECT *, coalesce(start - lag(start) OVER timeline, 0) / 60 AS activity_recency,
       row_number() OVER timeline AS position,
       (max(confirmations) OVER (timeline ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) > 0)::INTEGER
           AS churn,
       epoch_ms(start * 1000) AS activity_date,
       epoch_ms(floor(registration / 1000)::BIGINT * 1000) AS registration_date,
       (activity_date::DATE - registration_date::DATE)::INTEGER AS tenure
FROM (SELECT *, floor(ts / 1000)::BIGINT AS start FROM ({_rollup_sql("session_id")}))
WINDOW timeline AS ({_TIMELINE_WINDOW})
"""

PAGE_COUNTS = f"SELECT session_id, {_PAGE_COUNTS} FROM ({_EVENTS}) GROUP BY session_id"

STATUS_COUNTS = (
    f"SELECT session_id, {_STATUS_COUNTS} FROM ({_EVENTS}) GROUP BY session_id"
)

USER_SESSION_STATS = f"""
SELECT user_id, count(*) AS total_sessions, avg(length) AS avg_session_length,
       avg(number_of_songs) AS avg_songs_per_session
FROM ({SESSION_ROLLUP}) GROUP BY user_id
"""

SESSION_DEVIATIONS = f"""
SELECT session_id, user_id, length, number_of_songs,
       length - avg_session_length AS deviation_from_avg_length,
       number_of_songs - avg_songs_per_session AS deviation_from_avg_songs,
       CASE WHEN avg_session_length = 0 THEN 0 ELSE length / avg_session_length END
           AS normalized_length
FROM ({SESSION_ROLLUP}) JOIN ({USER_SESSION_STATS}) USING (user_id)
"""

TENURE_AND_RECENCY = f"""
SELECT session_id, user_id, registration_date, activity_date, tenure, activity_recency
FROM ({_SESSIONS})
"""

INTERVAL_STATS = f"""
SELECT user_id, count(gap) AS gaps, avg(gap) AS avg_session_interval,
       stddev_samp(gap) AS stddev_session_interval
FROM (SELECT user_id, nullif(activity_recency, 0) AS gap FROM ({_SESSIONS}))
GROUP BY user_id
"""

IMPUTED_INTERVAL_STATS = f"""
WITH returning_sessions AS (
    SELECT * FROM ({_SESSIONS}) QUALIFY count(*) OVER (PARTITION BY user_id) > 1
), fallback AS (
    SELECT coalesce(avg(activity_recency), 0) AS mean FROM returning_sessions
)
SELECT user_id, coalesce(own.avg_session_interval, (FROM fallback)) AS avg_session_interval,
       coalesce(own.stddev_session_interval, 0) AS stddev_session_interval,
       gaps = 0 AS imputed, (FROM fallback) AS global_avg_interval
FROM ({INTERVAL_STATS}) AS own
"""

POINT_IN_TIME_FEATURES = f"""
SELECT session_id, user_id, count(*) OVER so_far AS sessions_so_far,
       avg(length) OVER so_far AS avg_session_length,
       avg(number_of_songs) OVER so_far AS avg_songs_per_session,
       avg(nullif(activity_recency, 0)) OVER so_far AS avg_session_interval,
       stddev_samp(nullif(activity_recency, 0)) OVER so_far AS stddev_session_interval
FROM ({_SESSIONS})
WINDOW so_far AS ({_TIMELINE_WINDOW})
"""

SESSION_FEATURES = f"""
SELECT s.session_id, s.user_id, gender, level, user_agent, item_in_session, s.length,
       s.number_of_songs, avg_session_length, total_sessions, avg_songs_per_session,
       deviation_from_avg_length, deviation_from_avg_songs,
       pages.* EXCLUDE (session_id, page_cancel), statuses.* EXCLUDE (session_id),
       registration_date, activity_date, tenure, activity_recency, avg_session_interval,
       stddev_session_interval, normalized_length
FROM ({_SESSIONS}) AS s
JOIN ({USER_SESSION_STATS}) USING (user_id)
JOIN ({IMPUTED_INTERVAL_STATS}) USING (user_id)
JOIN ({SESSION_DEVIATIONS}) USING (session_id)
JOIN ({PAGE_COUNTS}) AS pages USING (session_id)
JOIN ({STATUS_COUNTS}) AS statuses USING (session_id)
"""

LOOKAHEAD_LABELS = (
    f"SELECT session_id, user_id, confirmations, churn FROM ({_SESSIONS})"
)

LABELS_AND_RECENCY = (
    f"SELECT session_id, user_id, activity_recency, churn FROM ({_SESSIONS})"
)

TRAILING_LABELS = f"""
SELECT session_id, user_id, confirmations,
       bool_or(confirmations = 1) OVER ({_TIMELINE_WINDOW} ROWS 3 PRECEDING)::INTEGER AS churn
FROM ({_SESSIONS})
"""

LABELLED_SESSIONS = f"""
SELECT features.* EXCLUDE (page_cancellation_confirmation), churn
FROM ({SESSION_FEATURES}) AS features JOIN ({LOOKAHEAD_LABELS}) USING (session_id)
"""

LABELLED_SESSIONS_FROM_LINES = substitute_activity_log(PARSED_LINES, LABELLED_SESSIONS)

CURRENT_SESSIONS = substitute_activity_log(
    LOG_AND_FEED,
    f"SELECT s.*, churn FROM ({SESSION_ROLLUP}) AS s JOIN ({LOOKAHEAD_LABELS}) USING (session_id)",
)

USER_CHURN_STATUS = f"""
SELECT user_id, max(churn) AS churned, count(*) AS sessions, sum(churn)::BIGINT AS churn_sessions
FROM ({_SESSIONS}) GROUP BY user_id
"""

CLASS_BALANCE_BY_HORIZON = " UNION ALL ".join(f"""
SELECT {horizon} AS horizon, count(*) AS sessions, count(*) FILTER (ahead > 0) AS churn_sessions,
       churn_sessions / nullif(sessions, 0) AS churn_share,
       2 * (1 - churn_share) * (1 - churn_share) / (2 - churn_share) AS baseline_f1
FROM (
    SELECT sum(confirmations) OVER ({_TIMELINE_WINDOW} ROWS BETWEEN CURRENT ROW AND {horizon} FOLLOWING)
        AS ahead
    FROM ({_SESSIONS})
)
""" for horizon in range(6))

LEAKAGE_AUDIT = f"""
SELECT hidden_events, count(*) AS sessions, count(*) FILTER (cancels) AS cancelling_sessions,
       cancelling_sessions / sessions AS cancelling_share
FROM (
    SELECT count(*) FILTER (status IN (200, 307, 404))
               - count(*) FILTER (page IN {FEATURE_PAGES}) AS hidden_events,
           bool_or(page = 'Cancellation Confirmation') AS cancels
    FROM ({_EVENTS}) GROUP BY session_id
)
GROUP BY hidden_events
"""

CHURN_RATE_BY_SEGMENT = f"""
SELECT grouping(u.gender, u.level, u.user_agent)::INTEGER AS rolled_up,
       coalesce(u.gender, 'all') AS gender, coalesce(u.level, 'all') AS level,
       coalesce(u.user_agent, 'all') AS user_agent, count(*) AS users,
       sum(churned)::BIGINT AS churned_users, avg(churned) AS churn_rate
FROM (
    SELECT gender, coalesce(level, 'Missing') AS level, user_agent, churned
    FROM ({_SESSIONS}) JOIN ({USER_CHURN_STATUS}) USING (user_id)
    WHERE position = 1
) AS u
GROUP BY CUBE (u.gender, u.level, u.user_agent)
HAVING count(*) > 0
"""

ENGAGEMENT_BEFORE_CANCELLATION = f"""
WITH staged AS (
    SELECT session_id,
           CASE WHEN confirmations > 0 THEN 0
                WHEN lead(confirmations, 1) OVER timeline > 0 THEN 1
                WHEN lead(confirmations, 2) OVER timeline > 0 THEN 2
                WHEN lead(confirmations, 3) OVER timeline > 0 THEN 3
                ELSE -1 END AS sessions_left
    FROM ({_SESSIONS}) WINDOW timeline AS ({_TIMELINE_WINDOW})
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY sessions_left) AS sessions FROM staged
)
SELECT sessions_left, page, sessions, count(*) AS events,
       count(DISTINCT session_id) AS sessions_with_page, count(*) / sessions AS events_per_session
FROM sized JOIN ({_EVENTS}) USING (session_id)
WHERE page IS NOT NULL
GROUP BY sessions_left, page, sessions
"""

USER_FOLDS = f"""
SELECT user_id, churned, CASE WHEN turn * 5 <= stratum * 4 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN side = 'train' THEN ((turn - 1) % 3)::INTEGER END AS fold
FROM (
    SELECT *, count(*) OVER (PARTITION BY churned) AS stratum,
           row_number() OVER (PARTITION BY churned ORDER BY md5('42:' || user_id), user_id) AS turn
    FROM ({USER_CHURN_STATUS})
)
"""

USER_SPLITS = f"SELECT user_id, churned, side FROM ({USER_FOLDS})"

SESSION_SPLITS = f"""
SELECT session_id, user_id, churn, side, fold
FROM ({LOOKAHEAD_LABELS}) JOIN ({USER_FOLDS}) USING (user_id)
"""

CV_ROUND_ASSIGNMENTS = f"""
SELECT cv_round, session_id, user_id, churn,
       CASE WHEN side = 'test' THEN 'held_out' WHEN fold = cv_round THEN 'validate' ELSE 'fit' END
           AS used_for
FROM (SELECT *, unnest([0, 1, 2]) AS cv_round FROM ({SESSION_SPLITS}))
"""

CONSTANT_BASELINE = f"""
SELECT count(*) AS test_sessions, count(*) FILTER (churn = 1) AS churn_sessions,
       CASE WHEN count(DISTINCT churn) = 2 THEN 0.5::DOUBLE END AS auc,
       2 * avg(1 - churn) * avg(1 - churn) / (1 + avg(1 - churn)) AS weighted_f1
FROM ({SESSION_SPLITS}) WHERE side = 'test'
"""

SURVIVAL_CURVE = f"""
WITH sessions AS MATERIALIZED ({_SESSIONS}), spells AS (
    SELECT first - registered AS entry_day, cancellation IS NOT NULL AS cancels,
           coalesce(cancellation, (SELECT max(activity_date)::DATE FROM sessions)) - registered
               AS exit_day
    FROM (
        SELECT arg_min(registration_date, position)::DATE AS registered,
               min(activity_date)::DATE AS first,
               (min(activity_date) FILTER (confirmations > 0))::DATE AS cancellation
        FROM sessions GROUP BY user_id
    ) WHERE entry_day >= 0
), days AS (
    SELECT exit_day::INTEGER AS tenure_day, count(*) FILTER (cancels) AS cancelled,
           count(*) FILTER (NOT cancels) AS censored
    FROM spells GROUP BY exit_day
)
SELECT tenure_day, count(*) AS at_risk, cancelled, censored,
       product(1 - cancelled / count(*)) OVER (ORDER BY tenure_day) AS survival
FROM days JOIN spells ON tenure_day BETWEEN entry_day AND exit_day
GROUP BY tenure_day, cancelled, censored
"""

PAGE_TRANSITIONS = f"""
SELECT from_page, to_page, count(*) AS moves, count(*) FILTER (from_status = 307) AS redirects,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (churn = 1) AS churn_sessions,
       churn_sessions / sessions AS churn_rate
FROM (
    SELECT session_id, lag(to_page) OVER visit AS from_page, to_page,
           lag(status) OVER visit AS from_status
    FROM (SELECT *, coalesce(page, 'Missing') AS to_page FROM ({_EVENTS}))
    WINDOW visit AS (PARTITION BY session_id
                     ORDER BY ts, item_in_session NULLS FIRST, to_page, status NULLS FIRST)
) JOIN ({LOOKAHEAD_LABELS}) USING (session_id)
WHERE from_page IS NOT NULL
GROUP BY from_page, to_page
"""
