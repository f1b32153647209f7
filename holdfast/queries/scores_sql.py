"""DuckDB SQL equivalents of `holdfast.queries.scores`, run against views named after the tables."""

_SCORED = """
SELECT *, CASE WHEN probability[2] BETWEEN 0 AND 1 THEN probability[2] END AS score
FROM scored_sessions
"""

OUTCOMES = f"SELECT * FROM ({_SCORED}) WHERE churn IN (0, 1) AND score IS NOT NULL"

_BENEFITS = """
5 * tp - 10 * fp AS short_term_benefit, 180 / pow(1.05, 1 / 12) * tp - 10 * fp AS ltv_benefit
"""


def confusion_counts_sql(predicate: str) -> str:
    """Build the four confusion count aggregates, predicting churn where `predicate` is true."""
    return f"""
count(*) FILTER ({predicate} AND churn = 1) AS tp, count(*) FILTER ({predicate} AND churn = 0) AS fp,
count(*) FILTER (NOT {predicate} AND churn = 0) AS tn,
count(*) FILTER (NOT {predicate} AND churn = 1) AS fn
"""


def _auc_sql(source_sql: str, keys: str) -> str:
    """Build the AUC query using the rank-sum formula, assigning tied scores their mean rank."""
    return f"""
SELECT {keys}, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
       (sum(mean_rank * churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM ({source_sql}) WINDOW rising AS (PARTITION BY {keys} ORDER BY score)
)
GROUP BY {keys}
"""


def _roc_points_sql(source_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, score AS threshold,
       (sum(ones) OVER falling)::BIGINT AS tp, (sum(zeros) OVER falling)::BIGINT AS fp,
       (sum(ones) OVER whole)::BIGINT AS positives, (sum(zeros) OVER whole)::BIGINT AS negatives,
       score IN (min(score) OVER whole, max(score) OVER whole)
           OR ones <> lead(ones) OVER falling OR zeros <> lead(zeros) OVER falling AS candidate
FROM (
    SELECT {keys}, score, sum(churn) AS ones, sum(1 - churn) AS zeros
    FROM ({source_sql}) GROUP BY {keys}, score
)
WINDOW whole AS (PARTITION BY {keys}), falling AS (PARTITION BY {keys} ORDER BY score DESC)
"""


def _recall_thresholds_sql(source_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, target_pct, threshold, tp, fp, negatives - fp AS tn, positives - tp AS fn
FROM (SELECT *, unnest([60, 70, 80, 90, 100]) AS target_pct FROM ({_roc_points_sql(source_sql, keys)}))
WHERE candidate AND positives > 0 AND 100 * tp >= target_pct * positives
QUALIFY threshold = max(threshold) OVER (PARTITION BY {keys}, target_pct)
"""


def _class_metrics_sql(counts_sql: str) -> str:
    return f"""
SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
       coalesce(hits / nullif(support, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
           AS f1_score
FROM (
    SELECT *, unnest(['0', '1']) AS entry, unnest([tn, tp]) AS hits,
           unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
    FROM ({counts_sql})
)
"""


def _weighted_metrics_sql(keys: str) -> str:
    counts_sql = f"SELECT {keys}, {confusion_counts_sql('score > 0.5')} FROM ({OUTCOMES}) GROUP BY {keys}"
    return f"""
SELECT {keys}, sum(support)::BIGINT AS sessions,
       weighted_avg(precision_score, support) AS weighted_precision,
       weighted_avg(recall_score, support) AS weighted_recall,
       weighted_avg(f1_score, support) AS weighted_f1
FROM ({_class_metrics_sql(counts_sql)}) GROUP BY {keys}
"""


_MODEL_ROC_POINTS = _roc_points_sql(OUTCOMES, "model_name")
_MODEL_THRESHOLDS = _recall_thresholds_sql(OUTCOMES, "model_name")

SCORES_AND_PREDICTIONS = f"""
SELECT session_id, model_name, score, (score > 0.5)::INTEGER AS prediction FROM ({_SCORED})
"""

CONFUSION_MATRIX = f"""
SELECT model_name, unnest([0, 1]) AS churn, unnest([tn, fn]) AS predicted_0,
       unnest([fp, tp]) AS predicted_1
FROM (SELECT model_name, {confusion_counts_sql("score > 0.5")} FROM ({OUTCOMES}) GROUP BY model_name)
"""

WEIGHTED_METRICS = _weighted_metrics_sql("model_name")

ROC_CURVE = f"""
SELECT model_name, threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
       fp / nullif(negatives, 0) AS fpr, candidate
FROM (
    {_MODEL_ROC_POINTS}
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0, positives, negatives, true FROM ({_MODEL_ROC_POINTS})
)
"""

ROC_AUC = _auc_sql(OUTCOMES, "model_name")

MODEL_RANKING = f"""
SELECT model_name, count(*) AS folds, avg(auc) AS mean_auc, stddev_pop(auc) AS sd_auc,
       avg(weighted_f1) AS mean_f1, stddev_pop(weighted_f1) AS sd_f1,
       row_number() OVER (ORDER BY round(mean_auc, 13) DESC NULLS LAST, model_name) = 1 AS best
FROM ({_auc_sql(OUTCOMES, "model_name, fold")})
JOIN ({_weighted_metrics_sql("model_name, fold")}) USING (model_name, fold)
GROUP BY model_name
"""

_SEGMENT_KEYS = "model_name, week_start, level"
_SEGMENTED = f"""
SELECT model_name, date_trunc('week', activity_date)::DATE AS week_start,
       coalesce(level, 'Missing') AS level, churn, score
FROM ({OUTCOMES})
"""

SEGMENT_METRICS = f"""
SELECT {_SEGMENT_KEYS}, tp, fp, tn, fn, auc
FROM (SELECT {_SEGMENT_KEYS}, {confusion_counts_sql("score > 0.5")} FROM ({_SEGMENTED}) GROUP BY {_SEGMENT_KEYS})
JOIN ({_auc_sql(_SEGMENTED, _SEGMENT_KEYS)}) USING ({_SEGMENT_KEYS})
"""

RECALL_THRESHOLDS = f"""
SELECT model_name, target_pct, threshold, tp / (tp + fn) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM ({_MODEL_THRESHOLDS})
"""

_PREDICTIONS = ", ".join(
    f"(score >= cutoffs[{target}])::INTEGER AS predicted_{target}"
    for target in (60, 70, 80, 90, 100)
)

TARGET_PREDICTIONS = f"""
SELECT session_id, model_name, churn, score, {_PREDICTIONS}
FROM ({_SCORED}) LEFT JOIN (
    SELECT model_name, map_from_entries(list((target_pct, threshold))) AS cutoffs
    FROM ({_MODEL_THRESHOLDS}) GROUP BY model_name
) USING (model_name)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS ({_class_metrics_sql(_MODEL_THRESHOLDS)})
SELECT model_name, target_pct, entry, precision_score, recall_score, f1_score, support FROM classes
UNION ALL
SELECT model_name, target_pct, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support),
       sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name, target_pct
UNION ALL
SELECT model_name, target_pct, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM classes GROUP BY model_name, target_pct
UNION ALL
SELECT model_name, target_pct, 'weighted avg', weighted_avg(precision_score, support),
       weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model_name, target_pct
"""

CAMPAIGN_REVENUE = f"""
SELECT model_name, target_pct, tp + fp AS offers, 10 * offers AS offer_spend,
       5 * offers + 15 * tn AS revenue, 15 * (tn + fp) AS no_action_revenue,
       revenue - no_action_revenue AS gain
FROM ({_MODEL_THRESHOLDS})
"""

_UNNEST_OFFERS = (
    "unnest((SELECT list(terms) FROM offer_terms AS terms), recursive := true)"
)

_OFFER_BENEFITS = """
tp * (monthly_price::BIGINT - retention_cost) - fp * retention_cost AS short_term_benefit,
CASE WHEN annual_rate > -1
     THEN tp * monthly_price::DOUBLE * lifetime_months / pow(1 + annual_rate, 1 / 12)
          - fp * retention_cost END AS ltv_benefit
"""

OFFER_BENEFITS_BY_TARGET = f"""
SELECT model_name, offer_id, target_pct, threshold, tp, fp, {_OFFER_BENEFITS}
FROM (SELECT *, {_UNNEST_OFFERS} FROM ({_MODEL_THRESHOLDS}))
"""

BEST_THRESHOLDS = f"""
SELECT model_name, offer_id, threshold, tp, fp, {_OFFER_BENEFITS}
FROM (SELECT *, {_UNNEST_OFFERS} FROM ({ROC_CURVE}))
QUALIFY row_number() OVER (
    PARTITION BY model_name, offer_id ORDER BY short_term_benefit DESC, tp + fp
) = 1
"""

_OUT_OF_FOLD_OUTCOMES = f"""
SELECT own.model_name, own.fold, other.churn, other.score
FROM (SELECT DISTINCT model_name, fold FROM ({OUTCOMES})) AS own
JOIN ({OUTCOMES}) AS other ON other.model_name = own.model_name AND other.fold <> own.fold
"""

HELD_OUT_BENEFITS = f"""
SELECT *, {_BENEFITS}
FROM (
    SELECT model_name, fold, target_pct, threshold, {confusion_counts_sql("score >= threshold")}
    FROM ({OUTCOMES})
    JOIN ({_recall_thresholds_sql(_OUT_OF_FOLD_OUTCOMES, "model_name, fold")}) USING (model_name, fold)
    GROUP BY model_name, fold, target_pct, threshold
)
"""

_USER_OUTCOMES = f"""
SELECT model_name, max(score) AS score, max(churn) AS churn
FROM ({OUTCOMES}) GROUP BY model_name, user_id
"""

USER_CAMPAIGN = f"SELECT *, {_BENEFITS} FROM ({_recall_thresholds_sql(_USER_OUTCOMES, 'model_name')})"

OFFER_LIST = f"""
SELECT model_name, user_id, session_id, score, threshold
FROM (
    SELECT * FROM ({_SCORED}) WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, user_id ORDER BY activity_date DESC, session_id DESC, score DESC
    ) = 1
) JOIN ({_MODEL_THRESHOLDS}) USING (model_name)
WHERE target_pct = 60 AND score >= threshold
"""

RETENTION_REPORT = f"""
SELECT model_name, target_pct, auc, threshold, tp, fp, tn, fn, precision_score AS churn_precision,
       recall_score AS churn_recall, f1_score AS churn_f1, {_BENEFITS}
FROM ({_class_metrics_sql(_MODEL_THRESHOLDS)}) JOIN ({ROC_AUC}) USING (model_name)
WHERE entry = '1'
"""
