"""Kaplan-Meier survival analysis of paying users, by days since registration.

The data is left-truncated: most users registered before the log begins, so each user enters the
risk set on the day they are first observed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    min_by,
    struct,
    when,
)

from holdfast.functions.times import epoch_seconds, utc_date
from holdfast.operators.counters import CONFIRMATION_COUNT_COLUMN
from holdfast.plans.ordered import GroupOrder, RunningSum
from holdfast.plans.scratch import materialize

_TENURE_DAY_ORDER = GroupOrder(keys=["curve"], order=["tenure_day"])


def user_survival_intervals(sessions: DataFrame) -> DataFrame:
    """Return each user's `entry_day` and `exit_day` since registration, and a `cancelled` flag.

    A user exits at their first cancellation, or is censored on the last session date in the
    dataset. Users whose first session precedes their registration date are excluded.
    """
    ts = col("ts")
    users = materialize(
        sessions.groupBy("user_id").agg(
            min_by("registration", struct(epoch_seconds(ts), "session_id")).alias(
                "registered"
            ),
            F.min(utc_date(ts)).alias("first"),
            F.max(utc_date(ts)).alias("last"),
            F.min(when(col(CONFIRMATION_COUNT_COLUMN) > 0, utc_date(ts))).alias(
                "cancellation"
            ),
        )
    )

    def to_tenure_day(date: Column) -> Column:
        return datediff(date, utc_date(col("registered")))

    return users.select(
        "user_id",
        to_tenure_day(col("first")).alias("entry_day"),
        to_tenure_day(
            coalesce("cancellation", users.agg(F.max("last")).scalar())
        ).alias("exit_day"),
        col("cancellation").isNotNull().alias("cancelled"),
    ).where(col("entry_day") >= 0)


def survival_curve(intervals: DataFrame) -> DataFrame:
    """Compute at-risk and exit counts and the `survival` estimate per `tenure_day` with exits."""
    entries_and_exits = intervals.selectExpr(
        "stack(2, entry_day, boolean(NULL), exit_day, cancelled) AS (tenure_day, cancels)"
    )
    daily_counts = entries_and_exits.groupBy("tenure_day").agg(
        count_if(col("cancels").isNull()).alias("entered"),
        count_if("cancels").alias("cancelled"),
        count_if(~col("cancels")).alias("censored"),
        lit(0).alias("curve"),
    )
    exits = col("cancelled") + col("censored")
    running_counts = _TENURE_DAY_ORDER.scan(
        _TENURE_DAY_ORDER.split(materialize(daily_counts)),
        staying=RunningSum(col("entered") - exits),
    )
    hazard = col("cancelled") / col("at_risk")
    curve = _TENURE_DAY_ORDER.scan(
        running_counts.withColumn("at_risk", col("staying") + exits),
        log_survival=RunningSum(log1p(-hazard)),
        wipeouts=RunningSum((hazard == 1).cast("int")),
    )
    survival = when(col("wipeouts") > 0, 0.0).otherwise(exp("log_survival"))
    return curve.where(exits > 0).select(
        "tenure_day", "at_risk", "cancelled", "censored", survival.alias("survival")
    )
