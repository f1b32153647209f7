"""DuckDB SQL equivalents of `holdfast.queries.vectors`, run on views named after the tables."""

from holdfast.models.encoding import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from holdfast.queries.log_sql import LOG_AND_FEED, substitute_activity_log
from holdfast.queries.sessions_sql import (
    LABELLED_SESSIONS,
    SESSION_FEATURES,
    SESSION_ROLLUP,
    SESSION_SPLITS,
)

_NUMERIC_FEATURE_ARRAY = (
    f"[{', '.join(f'coalesce({name}, 0)::DOUBLE' for name in NUMERIC_FEATURES)}]"
)

_FEATURES_WITH_FEED = f"""
SELECT *, session_id NOT IN (SELECT session_id FROM activity_log WHERE session_id IS NOT NULL)
    AS is_new
FROM ({substitute_activity_log(LOG_AND_FEED, SESSION_FEATURES)})
"""

CATEGORY_INDEX = f"""
SELECT column_name, coalesce(value, 'Missing') AS category, count(*) AS sessions,
       (row_number() OVER (PARTITION BY column_name ORDER BY sessions DESC, category) - 1)::INTEGER
           AS category_index
FROM (
    SELECT unnest(['gender', 'level', 'user_agent']) AS column_name,
           unnest([gender, level, user_agent]) AS value
    FROM ({SESSION_ROLLUP})
)
GROUP BY column_name, category
"""

FEATURE_SLOTS = f"""
SELECT (row_number() OVER (ORDER BY part, place) - 1)::INTEGER AS slot, feature
FROM (
    SELECT '' AS part, generate_subscripts(names, 1) AS place, unnest(names) AS feature
    FROM (SELECT {list(NUMERIC_FEATURES)} AS names)
    UNION ALL
    SELECT column_name, category_index, column_name || '=' || category FROM ({CATEGORY_INDEX})
)
"""


def _one_hot_sql(column: str) -> str:
    return f"""list_transform(
    (SELECT coalesce(list(category ORDER BY category_index), []) FROM categories
     WHERE column_name = '{column}'),
    lambda category: (category = coalesce({column}, 'Missing'))::DOUBLE)"""


def _encode_sql(sessions_query: str) -> str:
    """Build SQL that adds one-hot vectors for the log's categories and the full feature vector."""
    return f"""
WITH categories AS ({CATEGORY_INDEX})
SELECT *, {_NUMERIC_FEATURE_ARRAY} || gender_vec || level_vec || user_agent_vec AS features
FROM (
    SELECT *, {", ".join(f"{_one_hot_sql(name)} AS {name}_vec" for name in CATEGORICAL_FEATURES)}
    FROM ({sessions_query})
)
"""


def _standardize_sql(input_table: str, fit_table: str) -> str:
    """Build SQL that standardizes `features` in `input_table` with statistics from `fit_table`."""
    slots = "session_id, generate_subscripts(features, 1) AS slot, unnest(features) AS value"
    return f"""
SELECT session_id,
       list(CASE WHEN varies THEN (value - mean) / deviation ELSE 0 END ORDER BY slot) AS features
FROM (SELECT {slots} FROM {input_table})
LEFT JOIN (
    SELECT slot, avg(value) AS mean, stddev_samp(value) AS deviation,
           min(value) < max(value) AS varies
    FROM (SELECT {slots} FROM {fit_table}) GROUP BY slot
) USING (slot)
GROUP BY session_id
"""


def _unpivot_sql(sessions_query: str) -> str:
    names = list(NUMERIC_FEATURES)
    return f"SELECT *, unnest({names}) AS feature, unnest({_NUMERIC_FEATURE_ARRAY}) AS value FROM ({sessions_query})"


ONE_HOT_VECTORS = f"""
SELECT session_id, gender_vec, level_vec, user_agent_vec FROM ({_encode_sql(SESSION_FEATURES)})
"""

FEATURE_VECTORS = f"SELECT session_id, features FROM ({_encode_sql(SESSION_FEATURES)})"

TRAINING_EXAMPLES = (
    f"SELECT * FROM ({SESSION_SPLITS}) JOIN ({FEATURE_VECTORS}) USING (session_id)"
)

STANDARDIZED_VECTORS = f"""
WITH examples AS ({TRAINING_EXAMPLES}), training AS (FROM examples WHERE side = 'train')
SELECT session_id, user_id, side, scaled.features
FROM examples JOIN ({_standardize_sql("examples", "training")}) AS scaled USING (session_id)
"""

PREPARED_NEW_SESSIONS = f"""
WITH learned AS ({FEATURE_VECTORS}),
     arrived AS (FROM ({_encode_sql(_FEATURES_WITH_FEED)}) WHERE is_new)
SELECT session_id, scaled.features,
       (3 - coalesce(list_sum(gender_vec || level_vec || user_agent_vec), 0))::INTEGER AS unseen
FROM arrived JOIN ({_standardize_sql("arrived", "learned")}) AS scaled USING (session_id)
"""

CLASS_SUMMARY = f"""
SELECT feature, avg(value) FILTER (churn = 1) AS mean_churn,
       avg(value) FILTER (churn = 0) AS mean_retained, stddev_samp(value) AS std_dev,
       CASE WHEN min(value) < max(value) AND min(churn) < max(churn) THEN corr(value, churn) END
           AS label_correlation
FROM unnest({list(NUMERIC_FEATURES)}) AS names(feature)
LEFT JOIN ({_unpivot_sql(LABELLED_SESSIONS)}) USING (feature)
GROUP BY feature
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (SELECT session_id, feature, value FROM ({_unpivot_sql(SESSION_FEATURES)})),
     names AS (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)
SELECT x.feature AS feature_a, y.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM names AS x JOIN names AS y ON x.feature < y.feature
LEFT JOIN cells AS a ON a.feature = x.feature
LEFT JOIN cells AS b ON b.feature = y.feature AND b.session_id = a.session_id
GROUP BY x.feature, y.feature
"""

FEATURE_DRIFT = f"""
SELECT feature, avg(old) AS old_mean, stddev_samp(old) AS old_std_dev,
       avg(value) FILTER (is_new) AS new_mean,
       CASE WHEN min(old) < max(old) THEN (new_mean - old_mean) / old_std_dev END AS mean_shift
FROM unnest({list(NUMERIC_FEATURES)}) AS names(feature)
LEFT JOIN (
    SELECT *, CASE WHEN NOT is_new THEN value END AS old FROM ({_unpivot_sql(_FEATURES_WITH_FEED)})
) USING (feature)
GROUP BY feature
"""
