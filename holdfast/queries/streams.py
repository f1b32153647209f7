"""Queries that replay a table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.scoring import train_live_model
from holdfast.plans.scratch import new_scratch_path
from holdfast.sources.tables import (
    activity_feed,
    activity_lines,
    activity_log,
    scored_sessions,
)
from holdfast.stores.sessions import SessionStore
from holdfast.streaming import totals
from holdfast.streaming.cleaning import EventCleaningStream
from holdfast.streaming.ingest import DistinctIngest
from holdfast.streaming.labels import start_label_stream
from holdfast.streaming.replay import (
    stream_config_for_files,
    replay_table,
    restore_archived_files,
)


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw activity files and return the deduplicated events."""
    files = restore_archived_files(activity_lines(spark, data_dir))
    ingest = DistinctIngest(spark, new_scratch_path(spark, "ingest"))
    ingest.start(files, stream_config_for_files(spark, files)).awaitTermination()
    return ingest.read()


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned feed events of users with paid activity in the log or the feed."""
    events, stream_config = replay_table(activity_feed(spark, data_dir))
    cleaner = EventCleaningStream(
        spark, new_scratch_path(spark, "clean-events"), events.schema
    )
    cleaner.start(
        events, stream_config, history=activity_log(spark, data_dir)
    ).awaitTermination()
    return cleaner.read()


def stream_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals of each session in the feed."""
    events, stream_config = replay_table(activity_feed(spark, data_dir))
    table = totals.build_session_totals(
        events, new_scratch_path(spark, "session-totals")
    )
    table.start(stream_config).awaitTermination()
    return table.read()


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current churn label and recency of each paid user's session in the feed."""
    events, stream_config = replay_table(activity_feed(spark, data_dir))
    store = SessionStore(spark, new_scratch_path(spark, "session-store"))
    start_label_stream(events, store, stream_config).awaitTermination()
    return store.read().select("session_id", "user_id", "activity_recency", "churn")


def stream_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest churn score of each feed session, using a model trained on the log."""
    output_path = new_scratch_path(spark, "session-scores")
    model = train_live_model(activity_log(spark, data_dir), f"{output_path}/model")
    events, stream_config = replay_table(activity_feed(spark, data_dir))
    table = totals.build_session_scores(events, model, output_path)
    table.start(stream_config).awaitTermination()
    return table.read()


def stream_confusion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily confusion matrix and short-term benefit."""
    scored, stream_config = replay_table(scored_sessions(spark, data_dir))
    table = totals.build_daily_confusion_matrix(
        scored, new_scratch_path(spark, "daily-confusion")
    )
    table.start(stream_config).awaitTermination()
    return table.read()
