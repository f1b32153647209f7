"""Deterministic, stratified train/test splits that keep all of a user's sessions together."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, md5, when

from holdfast.plans.joins import skew_safe_join
from holdfast.plans.ordered import GroupOrder, RunningSum, GroupSum
from holdfast.plans.scratch import materialize_unless_tiny

TRAIN, TEST = "train", "test"

_STRATIFIED_SHUFFLE_ORDER = GroupOrder(keys=["churned"], order=["draw", "user_id"])


@dataclass(frozen=True)
class SplitConfig:
    """The fraction of users to train on, the number of cross-validation folds and the seed."""

    train_fraction: float = 0.8
    folds: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.train_fraction <= 1:
            raise ValueError(
                f"train_fraction must lie in [0, 1], got {self.train_fraction}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, got {self.folds}"
            )


DEFAULT_SPLIT = SplitConfig()


def split_users(users: DataFrame, config: SplitConfig = DEFAULT_SPLIT) -> DataFrame:
    """Assign each (`user_id`, `churned`) row a train/test `side`, and training rows a `fold`.

    Each stratum is sorted by a seeded hash of the user ID. The first `train_fraction` of its rows,
    rounded down, form the training set and are assigned to folds round-robin. Split sizes are
    therefore exact, and the result does not depend on how the data is stored or partitioned.
    """
    hashed = materialize_unless_tiny(users.select("user_id", "churned")).withColumn(
        "draw", md5(concat(lit(f"{config.seed}:"), "user_id"))
    )
    ranked = _STRATIFIED_SHUFFLE_ORDER.scan(
        _STRATIFIED_SHUFFLE_ORDER.split(hashed),
        turn=RunningSum(lit(1)),
        stratum_size=GroupSum(lit(1)),
    )
    is_train = col("turn") <= col("stratum_size") * Decimal(str(config.train_fraction))
    return ranked.select(
        "user_id",
        "churned",
        when(is_train, TRAIN).otherwise(TEST).alias("side"),
        when(is_train, (col("turn") - 1) % config.folds).cast("int").alias("fold"),
    )


def with_split_assignment(sessions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each user's `side` and `fold` from `split_users` onto their sessions."""
    return skew_safe_join(
        sessions, assignments.select("user_id", "side", "fold"), ["user_id"]
    )


def held_out(scored: DataFrame) -> DataFrame:
    """Return the held-out test rows, or all rows if there is no `side` column."""
    return scored.where(col("side") == TEST) if "side" in scored.columns else scored


def with_validation_rounds(
    sessions: DataFrame, num_folds: int = DEFAULT_SPLIT.folds
) -> DataFrame:
    """Replicate each session per `cv_round`, with its role in that round in `used_for`.

    Expects the output of `with_split_assignment`.
    """
    role = (
        when(col("side") == TEST, "held_out")
        .when(col("fold") == col("cv_round"), "validate")
        .otherwise("fit")
    )
    replicated = sessions.withColumn("cv_round", explode(lit(list(range(num_folds)))))
    return replicated.withColumn("used_for", role)
