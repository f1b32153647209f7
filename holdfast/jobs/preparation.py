"""Build the stored tables that models are trained on."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.outputs import publish
from holdfast.models.examples import build_examples
from holdfast.operators.labels import DEFAULT_HORIZON, build_labelled_sessions
from holdfast.operators.splits import DEFAULT_SPLIT, SplitConfig
from holdfast.plans.scratch import frees_scratch
from holdfast.sources.json_lines import read_activity


@frees_scratch
def write_labelled_sessions(
    spark: SparkSession, input_dir: str, output: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Build and write `labelled_sessions` from the JSON-lines activity under `input_dir`."""
    sessions = build_labelled_sessions(read_activity(spark, input_dir), horizon)
    return publish(spark, output, {"labelled_sessions": sessions})["labelled_sessions"]


@frees_scratch
def write_training_examples(
    log: DataFrame,
    output: str,
    split: SplitConfig = DEFAULT_SPLIT,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Build and write `examples` from the log, with the feature vector's slot names in `slots`."""
    spark = log.sparkSession
    examples = build_examples(log, split, horizon)
    tables = {
        "examples": examples.vectors(),
        "slots": examples.layout.slot_table(spark),
    }
    return publish(spark, output, tables)["examples"]
