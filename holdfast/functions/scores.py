"""Convert classifier output to churn scores and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import get, when

DEFAULT_CUTOFF = 0.5


def churn_score(probability: Column) -> Column:
    """Extract P(churn) from a [retained, churn] array; null if missing or outside [0, 1]."""
    return valid_score_or_null(get(probability, 1))


def valid_score_or_null(score: Column) -> Column:
    """Return the score if it is in [0, 1], otherwise null."""
    return when(score.between(0.0, 1.0), score)


def predict(score: Column, cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Return 1 if `score` is strictly above `cutoff` (as in MLlib), 0 if not, and null if null."""
    return (score > cutoff).cast("int")
