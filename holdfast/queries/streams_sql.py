"""DuckDB SQL batch equivalents of the final results of `holdfast.queries.streams`."""

from holdfast.queries.log_sql import (
    CLEAN_COLUMNS,
    LOG_AND_FEED,
    PAID_USERS,
    PARSED_LINES,
    substitute_activity_log,
)
from holdfast.queries.scores_sql import OUTCOMES, confusion_counts_sql
from holdfast.queries.sessions_sql import LABELS_AND_RECENCY

DEDUPLICATED_EVENTS = f"SELECT DISTINCT * FROM ({PARSED_LINES})"

CLEAN_FEED = f"""
SELECT {CLEAN_COLUMNS}, delivery_no FROM activity_feed
WHERE registration IS NOT NULL AND user_id IN ({substitute_activity_log(LOG_AND_FEED, PAID_USERS)})
"""

SESSION_TOTALS = """
SELECT session_id, first(user_id ORDER BY ts, feed.item_in_session NULLS FIRST, user_id) AS user_id,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       max(item_in_session) AS item_in_session,
       coalesce(sum(length) FILTER (NOT isnan(length)), 0) AS length,
       count(song) AS number_of_songs,
       count(*) FILTER (page = 'Cancellation Confirmation') AS confirmations,
       count(*) FILTER (level = 'paid') > 0 AS paid
FROM activity_feed AS feed
WHERE user_id IS NOT NULL AND registration IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY session_id
"""

FEED_LABELS = substitute_activity_log("FROM activity_feed", LABELS_AND_RECENCY)

DAILY_CONFUSION = f"""
SELECT model_name, activity_date::DATE AS activity_day, {confusion_counts_sql("score > 0.5")},
       5 * tp - 10 * fp AS short_term_benefit
FROM ({OUTCOMES}) GROUP BY model_name, activity_day
"""
