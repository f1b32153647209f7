"""Training examples: labelled session features and the layout used to vectorize them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from holdfast.models.encoding import FeatureLayout
from holdfast.operators.counters import FEATURE_COUNTERS, Counters
from holdfast.operators.labels import (
    DEFAULT_HORIZON,
    user_cancellations,
    with_features_and_churn,
)
from holdfast.operators.sessions import rollup_with_discovered_counters, rollup_sessions
from holdfast.operators.splits import (
    DEFAULT_SPLIT,
    SplitConfig,
    split_users,
    with_split_assignment,
)
from holdfast.operators.timelines import order_user_sessions
from holdfast.plans.concurrency import run_concurrently
from holdfast.plans.scratch import materialize

# Columns retained with the feature vector. `side` and `fold` exist only if users were split.
EXAMPLE_COLUMNS = ("session_id", "user_id", "churn", "side", "fold")


@dataclass(frozen=True)
class Examples:
    """A labelled feature table with its vector layout and row count."""

    sessions: DataFrame
    layout: FeatureLayout
    size: int

    def without(self, features: Sequence[str]) -> "Examples":
        """Return a copy whose layout excludes the given numeric features."""
        return replace(self, layout=self.layout.without(features))

    def vectors(self, *extra_columns: str) -> DataFrame:
        """Select any `EXAMPLE_COLUMNS` and `extra_columns` present, then unscaled `features`."""
        columns = [
            name
            for name in (*EXAMPLE_COLUMNS, *extra_columns)
            if name in self.sessions.columns
        ]
        indexed = self.layout.with_indexes(self.sessions)
        return indexed.select(*columns, self.layout.vector().alias("features"))


def build_examples(
    events: DataFrame,
    split: SplitConfig | None = DEFAULT_SPLIT,
    horizon: int = DEFAULT_HORIZON,
    discover: bool = False,
) -> Examples:
    """Build training examples from a raw activity log.

    Each example gets its user's train/test assignment and fold unless `split` is None. With
    `discover`, every page and status in the sessions becomes a feature, not just those declared.
    """
    if not discover:
        return build_examples_from_sessions(
            rollup_sessions(events, FEATURE_COUNTERS), split, horizon
        )
    sessions, counters = rollup_with_discovered_counters(events)
    counters = counters.with_label()
    return build_examples_from_sessions(
        counters.unpack(sessions), split, horizon, counters
    )


def build_examples_from_sessions(
    sessions: DataFrame,
    split: SplitConfig | None = DEFAULT_SPLIT,
    horizon: int = DEFAULT_HORIZON,
    counters: Counters = FEATURE_COUNTERS,
) -> Examples:
    """Build examples from sessions already aggregated with `counters`. See `build_examples`."""
    materialized = materialize(sessions)

    def label_sessions() -> DataFrame:
        labelled = with_features_and_churn(order_user_sessions(materialized), horizon)
        if split is None:
            return labelled
        return with_split_assignment(
            labelled, split_users(user_cancellations(materialized), split)
        )

    steps = (
        label_sessions,
        lambda: FeatureLayout.learn(materialized, counters),
        materialized.count,
    )
    return Examples(*run_concurrently(sessions.sparkSession, *steps))
