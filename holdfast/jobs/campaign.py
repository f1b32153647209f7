"""End-to-end campaign study that estimates a retention offer's value from raw activity files."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.functions.money import Offer
from holdfast.functions.rates import CONFUSION_COLUMNS
from holdfast.jobs.model_selection import select_model
from holdfast.jobs.retention import write_retention_report
from holdfast.models.classifiers import DEFAULT_GRID, LogisticSetting
from holdfast.models.examples import build_examples
from holdfast.models.training import TrainingSet
from holdfast.operators.labels import DEFAULT_HORIZON
from holdfast.operators.retention import DEFAULT_OFFER
from holdfast.operators.roc import RECALL_TARGETS
from holdfast.operators.splits import DEFAULT_SPLIT, TEST, SplitConfig
from holdfast.plans.scratch import frees_scratch
from holdfast.sources.json_lines import read_activity


@frees_scratch
def run_campaign_study(
    spark: SparkSession,
    files: str,
    output: str,
    offer: Offer = DEFAULT_OFFER,
    targets: Sequence[int] = RECALL_TARGETS,
    grid: Sequence[LogisticSetting] = DEFAULT_GRID,
    split: SplitConfig = DEFAULT_SPLIT,
    horizon: int = DEFAULT_HORIZON,
    left_out: Sequence[str] = (),
    discover: bool = False,
) -> DataFrame:
    """Train on the JSON-lines activity under `files` and evaluate `offer` on the test split.

    Publishes all outputs of `select_model` and `write_retention_report`. Returns one row per
    recall target, or no rows if either the training or test split has no churn examples.
    """
    log = read_activity(spark, files)
    examples = TrainingSet.of(
        build_examples(log, split, horizon, discover).without(left_out)
    )
    final = select_model(examples, output, grid, split.folds)

    outcomes = final.tables["scores"].where(col("side") == TEST)
    if examples.train.frame.where(col("churn") == 1).isEmpty():
        outcomes = outcomes.where(lit(False))
    param_columns = [
        lit(value).alias(name) for name, value in asdict(final.tuning.best).items()
    ]
    return write_retention_report(outcomes, output, offer, targets).select(
        "target_pct",
        *param_columns,
        "auc",
        "threshold",
        *CONFUSION_COLUMNS,
        "short_term_benefit",
        "ltv_benefit"
    )
