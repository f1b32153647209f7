"""Train a classifier on standardized feature vectors, score sessions, and save or load models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from holdfast.filesystem import unique_name
from holdfast.functions.scores import predict
from holdfast.models.encoding import FeatureLayout
from holdfast.models.examples import Examples
from holdfast.operators.splits import TEST, TRAIN
from holdfast.plans.scratch import checkpoint_partitions
from holdfast.plans.sizing import create_local_df
from holdfast.stores.table import StoredTable

# The column of MLlib vectors before scaling. Classifiers read the scaled `features` and `label`.
UNSCALED_COLUMN = "unscaled"

# Each training iteration runs a job over all partitions, so the partition count scales with the
# data: use small partitions until a modest cluster is saturated, then switch to larger ones.
SMALL_PARTITION_ROWS = 64_000
LARGE_PARTITION_ROWS = 1_000_000
MAX_SMALL_PARTITIONS = 256


@dataclass(frozen=True)
class SessionModel:
    """A fitted model: the categorical encoding, the scaler and an optional classifier."""

    layout: FeatureLayout
    pipeline: PipelineModel

    @property
    def classifier(self) -> Model:
        return self.pipeline.stages[-1]

    def with_vectors(self, sessions: DataFrame) -> DataFrame:
        """Add the `UNSCALED_COLUMN` vectors to a feature table if not already present."""
        if UNSCALED_COLUMN in sessions.columns:
            return sessions
        indexed = self.layout.with_indexes(sessions)
        return indexed.withColumn(
            UNSCALED_COLUMN, array_to_vector(self.layout.vector())
        )

    def transform(self, sessions: DataFrame) -> DataFrame:
        """Run the pipeline on a feature table, or on the vectors of a `TrainingSet`."""
        return self.pipeline.transform(self.with_vectors(sessions))

    def standardize(self, sessions: DataFrame) -> DataFrame:
        """Add `features`, an array of z-scores using the training mean and standard deviation."""
        return self.transform(sessions).withColumn(
            "features", vector_to_array("features")
        )

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add the churn probability as `score`, and the `prediction` at the default threshold."""
        score = extract_churn_score("probability")
        return self.transform(sessions).select(
            *sessions.columns, score.alias("score"), predict(score).alias("prediction")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version at `path`. It becomes visible to `load` only once fully written."""
        pipeline_dir = unique_name("pipeline")
        self.pipeline.write().session(spark).save(f"{path}/{pipeline_dir}")
        slots = self.layout.slot_table(spark).withColumn("pipeline", lit(pipeline_dir))
        StoredTable(spark, f"{path}/slots").replace(slots.coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SessionModel":
        """Load the latest version saved at `path`."""
        slots = StoredTable(spark, f"{path}/slots").read()
        pipeline = (
            PipelineModel.read().session(spark).load(f"{path}/{slots.first().pipeline}")
        )
        return cls(FeatureLayout.from_slots(slots), pipeline)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized examples in MLlib input format: `UNSCALED_COLUMN` vectors and a `label`."""

    frame: DataFrame
    layout: FeatureLayout
    size: int
    """The number of examples. A filtered subset keeps the size of its parent set."""

    @classmethod
    def of(cls, examples: Examples) -> "TrainingSet":
        """Checkpoint the examples with deterministic partitioning and row order.

        Tree models sample per partition, so this is required for reproducible training.
        """
        vectors = examples.vectors("activity_date", "level")
        num_partitions = _training_partitions(examples.size)
        sorted_df = vectors.repartition(
            num_partitions, "session_id"
        ).sortWithinPartitions("session_id")
        return cls(
            checkpoint_partitions(_to_mllib_input(sorted_df)),
            examples.layout,
            examples.size,
        )

    @property
    def train(self) -> "TrainingSet":
        return self.where(col("side") == TRAIN)

    @property
    def test(self) -> "TrainingSet":
        return self.where(col("side") == TEST)

    def where(self, condition: Column) -> "TrainingSet":
        return replace(self, frame=self.frame.where(condition))

    def without(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy with the given numeric features removed from the vectors."""
        indices = [
            index
            for index, name in enumerate(self.layout.names)
            if name not in features
        ]
        slicer = VectorSlicer(
            inputCol="all_slots", outputCol=UNSCALED_COLUMN, indices=indices
        )
        sliced = slicer.transform(
            self.frame.withColumnRenamed(UNSCALED_COLUMN, "all_slots")
        )
        return TrainingSet(
            sliced.drop("all_slots"), self.layout.without(features), self.size
        )

    def has_both_classes(self) -> bool:
        return self.frame.select("churn").distinct().count() == 2

    def or_blank(self) -> "TrainingSet":
        """Return this set, or one all-zero example if it is empty, as MLlib cannot fit empty data.

        A model fitted on this placeholder scales every feature to 0 and never predicts churn.
        """
        if not self.frame.isEmpty():
            return self
        rows = [(0, [0.0] * self.layout.width)]
        vectors = create_local_df(
            self.frame.sparkSession, rows, "churn int, features array<double>"
        )
        return replace(self, frame=_to_mllib_input(vectors))

    def fit(self, classifier: Estimator | None = None) -> SessionModel:
        """Fit the standard scaler, then fit `classifier`, if given, on the scaled features."""
        stages = (
            [standard_scaler()]
            if classifier is None
            else [standard_scaler(), classifier]
        )
        return SessionModel(
            self.layout, Pipeline(stages=stages).fit(self.or_blank().frame)
        )


def standard_scaler() -> StandardScaler:
    """Create a z-score scaler using the sample standard deviation. Constant features become 0."""
    return StandardScaler(
        inputCol=UNSCALED_COLUMN, outputCol="features", withMean=True, withStd=True
    )


def extract_churn_score(probability_col: str) -> Column:
    """Extract the churn probability from an MLlib vector, or 0 if training had no churn labels."""
    return coalesce(get(vector_to_array(probability_col), 1), lit(0.0))


def _to_mllib_input(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        *(name for name in vectors.columns if name != "features"),
        array_to_vector("features").alias(UNSCALED_COLUMN),
        col("churn").cast("double").alias("label"),
    )


def _training_partitions(num_rows: int) -> int:
    num_small_partitions = min(
        math.ceil(num_rows / SMALL_PARTITION_ROWS), MAX_SMALL_PARTITIONS
    )
    return max(1, num_small_partitions, math.ceil(num_rows / LARGE_PARTITION_ROWS))
