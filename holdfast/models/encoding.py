"""Encode session features as vectors with named slots."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
)

from holdfast.operators.counters import (
    CONFIRMATION_COUNT_COLUMN,
    FEATURE_COUNTERS,
    Counters,
)
from holdfast.operators.feature_stats import to_double_array
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.ordered import GroupOrder, RunningSum
from holdfast.plans.scratch import materialize, materialize_unless_tiny
from holdfast.plans.sizing import create_local_df
from holdfast.schema import MISSING


def numeric_features(counters: Counters) -> tuple[str, ...]:
    """Return the numeric feature names in vector order, excluding the label's source counter."""
    return (
        "item_in_session",
        "length",
        "number_of_songs",
        "avg_session_length",
        "total_sessions",
        "avg_songs_per_session",
        "deviation_from_avg_length",
        "deviation_from_avg_songs",
        *(name for name in counters.columns if name != CONFIRMATION_COUNT_COLUMN),
        "tenure",
        "activity_recency",
        "avg_session_interval",
        "stddev_session_interval",
        "normalized_length",
    )


NUMERIC_FEATURES = numeric_features(FEATURE_COUNTERS)
PAGE_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name in FEATURE_COUNTERS.pages
)
STATUS_FEATURES = tuple(FEATURE_COUNTERS.statuses)

# Columns that are one-hot encoded and appended after the numeric features.
CATEGORICAL_FEATURES = ("gender", "level", "user_agent")

_SLOTS_SCHEMA = (
    "slot int, feature string, column_name string, category string, category_index int, "
    "counts string"
)


def category_counts(
    sessions: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Count `sessions` per `column_name` and `category`, treating nulls as 'Missing'."""
    return (
        sessions.select(*columns)
        .fillna(MISSING)
        .unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("sessions"))
    )


def index_categories(
    sessions: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Index each column's categories from 0 by descending frequency, then by code point."""
    by_frequency = GroupOrder(keys=["column_name"], order=["rarity", "category"])
    counts = materialize_unless_tiny(category_counts(sessions, columns))
    ranked = by_frequency.scan(
        by_frequency.split(counts.withColumn("rarity", -col("sessions"))),
        rank=RunningSum(lit(1)),
    )
    return ranked.select(
        *counts.columns, (col("rank") - 1).cast("int").alias("category_index")
    )


@dataclass(frozen=True)
class FeatureLayout:
    """A feature vector layout: `numeric` columns followed by one-hot vectors sized by `widths`.

    `categories` is the output of `index_categories`, kept as a DataFrame to support any
    cardinality. `counters` maps numeric columns to the pages and statuses they count.
    """

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    widths: Mapping[str, int] = field(default_factory=dict)
    categories: DataFrame | None = field(default=None, compare=False)
    counters: Counters = field(default=FEATURE_COUNTERS, compare=False)

    @classmethod
    def learn(
        cls, sessions: DataFrame, counters: Counters = FEATURE_COUNTERS
    ) -> "FeatureLayout":
        """Fit a layout to the categories in `sessions`, which were aggregated with `counters`."""
        categories = materialize(index_categories(sessions))
        return cls(
            numeric_features(counters),
            _category_vector_sizes(categories),
            categories,
            counters,
        )

    @classmethod
    def from_slots(cls, slots: DataFrame) -> "FeatureLayout":
        """Reconstruct a layout from a saved `slot_table`."""
        is_numeric = col("category_index").isNull()
        numeric = sorted(slots.where(is_numeric).collect(), key=lambda row: row.slot)
        counters = Counters(
            {row.feature: row.category for row in numeric if row.counts == "page"},
            {
                r.feature: r.category and int(r.category)
                for r in numeric
                if r.counts == "status"
            },
        )
        categories = slots.where(~is_numeric)
        return cls(
            tuple(row.feature for row in numeric),
            _category_vector_sizes(categories),
            categories,
            counters,
        )

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return len(self.numeric) + sum(self.widths.values())

    @cached_property
    def names(self) -> list[str]:
        """The feature names in vector order, such as 'tenure' and 'user_agent=Mac'."""
        if not self.widths:
            return list(self.numeric)
        slots = self.slot_table(self.categories.sparkSession).select("slot", "feature")
        return [name for _, name in sorted(slots.collect())]

    def slot_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per vector `slot`, with its `feature` name and source `column_name`.

        One-hot slots include their `category` and `category_index`. For counter slots, `counts`
        is 'page' or 'status' and `category` is the value being counted.
        """
        counter_metadata = {
            name: (page, None, "page") for name, page in self.counters.pages.items()
        }
        for name, status in self.counters.statuses.items():
            counter_metadata[name] = (
                None if status is None else str(status),
                None,
                "status",
            )
        rows = [
            (i, n, n, *counter_metadata.get(n, [None] * 3))
            for i, n in enumerate(self.numeric)
        ]
        slots = create_local_df(spark, rows, _SLOTS_SCHEMA)
        offset = len(self.numeric)
        for column, width in self.widths.items():
            one_hot_slots = self._categories_of(column).select(
                col("category_index") + offset,
                concat_ws("=", "column_name", "category"),
                *("column_name", "category", "category_index", lit(None)),
            )
            slots = slots.union(one_hot_slots)
            offset = offset + width
        return slots

    def without(self, features: Sequence[str]) -> "FeatureLayout":
        """Return a copy of the layout excluding the given numeric features."""
        return replace(
            self, numeric=tuple(name for name in self.numeric if name not in features)
        )

    def with_indexes(self, sessions: DataFrame) -> DataFrame:
        """Add the category index columns required by `one_hot`, `vector` and `unseen`."""
        for column in self.widths:
            join_key = f"{column}_category"
            lookup = self._categories_of(column).select(
                col("category").alias(join_key),
                col("category_index").alias(f"{column}_index"),
            )
            keyed = sessions.withColumn(join_key, coalesce(column, lit(MISSING)))
            sessions = skew_safe_join(keyed, lookup, [join_key], "left").drop(join_key)
        return sessions

    def one_hot(self, column: str) -> Column:
        """One-hot encode a column. Unseen categories are encoded as all zeros."""
        index = self._index(column)
        width = self.widths.get(column, 0)
        zero = lit(0.0)
        parts = (
            array_repeat(zero, index),
            lit([1.0]),
            array_repeat(zero, width - 1 - index),
        )
        return coalesce(concat(*parts), array_repeat(zero, width))

    def vector(self) -> Column:
        """Assemble the unscaled features into an array of doubles, filling numeric nulls with 0."""
        return concat(to_double_array(self.numeric), *map(self.one_hot, self.widths))

    def unseen(self, columns: Sequence[str] = CATEGORICAL_FEATURES) -> Column:
        """Count how many of `columns` contain a category not seen during fitting."""
        return sum((self._index(name).isNull().cast("int") for name in columns), lit(0))

    def _categories_of(self, column: str) -> DataFrame:
        return self.categories.where(col("column_name") == column)

    def _index(self, column: str) -> Column:
        return (
            col(f"{column}_index") if column in self.widths else lit(None).cast("int")
        )


def _category_vector_sizes(categories: DataFrame) -> dict[str, int]:
    sizes = dict(categories.groupBy("column_name").count().collect())
    return {column: sizes[column] for column in CATEGORICAL_FEATURES if column in sizes}


# Features available while a session is still in progress.
LIVE_LAYOUT = FeatureLayout(numeric=("length", "number_of_songs", *PAGE_FEATURES))
