"""Run the jobs from the command line: `python -m holdfast <job> ...`, or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.money import Offer
from holdfast.jobs import (
    campaign,
    deliveries,
    model_selection,
    preparation,
    refresh,
    retention,
    scoring,
)
from holdfast.models.classifiers import (
    CLASSIFIERS,
    ELASTIC_NETS,
    MAX_ITERS,
    REG_PARAMS,
    LogisticSetting,
    logistic_grid,
)
from holdfast.models.diagnostics import ABLATIONS
from holdfast.models.examples import build_examples
from holdfast.models.training import SessionModel, TrainingSet
from holdfast.operators.labels import DEFAULT_HORIZON
from holdfast.operators.retention import RECOMMENDED_RECALL_TARGET
from holdfast.operators.roc import RECALL_TARGETS, filter_valid_outcomes, with_score
from holdfast.operators.splits import DEFAULT_SPLIT, SplitConfig, held_out
from holdfast.plans.scratch import scratch_scope
from holdfast.schema import LOG_SCHEMA
from holdfast.sources.tables import FEED_SCHEMA, SCORED_SCHEMA
from holdfast.stores.sessions import SessionStore
from holdfast.stores.table import read_table
from holdfast.streaming import totals
from holdfast.streaming.cleaning import EventCleaningStream
from holdfast.streaming.ingest import AuditedIngest, DistinctIngest
from holdfast.streaming.labels import start_label_stream
from holdfast.streaming.runner import StreamConfig, create_file_stream_reader

Args = argparse.Namespace
Job = Callable[[SparkSession, Args], DataFrame | None]


def _dataclass_options(config_cls: type) -> dict[str, dict]:
    """Build one CLI option per dataclass field, using the field's default."""
    return {
        f.name: {"type": type(f.default), "default": f.default}
        for f in fields(config_cls)
    }


# Option groups shared by jobs. Each option maps to its `add_argument` keyword arguments.
_OPTION_GROUPS = {
    "files": {
        "files": {"required": True, "help": "folder of JSON-lines activity files"}
    },
    "log": {"log": {"required": True, "help": "Parquet activity log"}},
    "feed": {"feed": {"required": True, "help": "Parquet actions with a delivery_no"}},
    "scores": {"scores": {"required": True, "help": "Parquet scored sessions"}},
    "held_out": {
        "held_out": {"help": "scores with outcomes to set thresholds on, else --scores"}
    },
    "model": {"model": {"required": True, "help": "folder of a saved model"}},
    "history": {"history": {"help": "Parquet log whose payers count from the start"}},
    "horizon": {"horizon": {"type": int, "default": DEFAULT_HORIZON}},
    "target": {"target": {"type": int, "default": RECOMMENDED_RECALL_TARGET}},
    "targets": {"targets": {"type": int, "nargs": "+", "default": RECALL_TARGETS}},
    "classifier": {"classifier": {"choices": list(CLASSIFIERS), "default": "logistic"}},
    "features": {
        "features": {"choices": list(ABLATIONS), "default": "all"},
        "discover": {
            "action": "store_true",
            "help": "count every page and status that occurs",
        },
    },
    "folds": {"folds": {"type": int, "default": DEFAULT_SPLIT.folds}},
    "grid": {
        "reg_params": {"type": float, "nargs": "+", "default": REG_PARAMS},
        "elastic_nets": {"type": float, "nargs": "+", "default": ELASTIC_NETS},
        "max_iters": {"type": int, "nargs": "+", "default": MAX_ITERS},
    },
    "split": _dataclass_options(SplitConfig),
    "offer": _dataclass_options(Offer),
    "pace": {
        "interval": {
            "help": "such as '1 minute'; without it the job stops once it has caught up"
        },
        "files_per_batch": {"type": int},
        "state_partitions": {"type": int},
    },
}

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *option_groups: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, option_groups
        return job

    return register


@_register_job(
    "study", "files", "offer", "targets", "split", "horizon", "features", "grid"
)
def _run_study(spark: SparkSession, args: Args) -> DataFrame:
    """Estimate the value of a retention offer from raw activity files."""
    return campaign.run_campaign_study(
        spark,
        args.files,
        args.output,
        offer=_settings_from_args(Offer, args),
        targets=args.targets,
        split=_settings_from_args(SplitConfig, args),
        horizon=args.horizon,
        left_out=ABLATIONS[args.features],
        grid=_grid_from_args(args),
        discover=args.discover,
    )


@_register_job("ingest", "files", "pace")
def _ingest(spark: SparkSession, args: Args) -> DataFrame:
    """Ingest new activity files by day and audit every input line."""
    ingest = AuditedIngest(spark, args.output)
    ingest.start(args.files, _settings_from_args(StreamConfig, args)).awaitTermination()
    return ingest.report()


@_register_job("merge-feed", "log", "feed")
def _merge_feed(spark: SparkSession, args: Args) -> None:
    """Merge daily deliveries into the stored log, deduplicating redelivered rows."""
    deliveries.merge_feed(_read_log(spark, args), _read_feed(spark, args), args.output)


@_register_job("label", "files", "horizon")
def _label(spark: SparkSession, args: Args) -> None:
    """Build labelled sessions from raw activity files."""
    preparation.write_labelled_sessions(spark, args.files, args.output, args.horizon)


@_register_job("update-sessions", "log", "feed", "horizon")
def _update_sessions(spark: SparkSession, args: Args) -> None:
    """Incrementally update labelled sessions from daily deliveries."""
    deliveries.update_sessions(
        _read_log(spark, args), _read_feed(spark, args), args.output, args.horizon
    )


@_register_job("examples", "log", "split", "horizon")
def _build_examples(spark: SparkSession, args: Args) -> None:
    """Build training examples from the log."""
    split = _settings_from_args(SplitConfig, args)
    preparation.write_training_examples(
        _read_log(spark, args), args.output, split, args.horizon
    )


@_register_job("select-model", "log", "split", "horizon", "features", "grid")
def _select_model(spark: SparkSession, args: Args) -> DataFrame:
    """Compare classifiers, tune logistic regression and test the best hyperparameters."""
    examples = _build_training_set(spark, args)
    final = model_selection.select_model(
        examples, args.output, _grid_from_args(args), args.folds
    )
    return final.tables["summary"]


@_register_job("held-out", "log", "split", "horizon", "features", "grid")
def _score_held_out(spark: SparkSession, args: Args) -> None:
    """Write and evaluate each model's scores for held-out users."""
    examples = _build_training_set(spark, args)
    model_selection.write_held_out_scores(
        examples, args.output, _grid_from_args(args), args.folds
    )


@_register_job("train", "log", "classifier", "horizon", "features", "folds")
def _train(spark: SparkSession, args: Args) -> None:
    """Fit a classifier on the whole log and save it, with held-out scores unless --folds is 0."""
    scoring.train_model(
        _read_log(spark, args),
        args.output,
        CLASSIFIERS[args.classifier](),
        left_out=ABLATIONS[args.features],
        horizon=args.horizon,
        discover=args.discover,
        folds=args.folds,
    )


@_register_job("refresh", "log", "feed", "split", "horizon")
def _refresh(spark: SparkSession, args: Args) -> DataFrame:
    """Retrain with a feed's deliveries and promote the new model only if it performs better."""
    log = _read_log(spark, args)
    feed = _read_feed(spark, args)
    return refresh.refresh_model(
        log, feed, args.output, _settings_from_args(SplitConfig, args), args.horizon
    )


@_register_job("train-live", "log", "horizon")
def _train_live(spark: SparkSession, args: Args) -> None:
    """Fit and save a model for in-progress sessions."""
    scoring.train_live_model(_read_log(spark, args), args.output, args.horizon)


@_register_job("score", "log", "feed", "model")
def _score(spark: SparkSession, args: Args) -> None:
    """Score the new sessions of a feed with a saved model."""
    scoring.write_new_scores(
        _read_log(spark, args), _read_feed(spark, args), args.model, args.output
    )


@_register_job("report", "scores", "offer", "targets")
def _report(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate held-out scored sessions and estimate the value of a retention offer."""
    outcomes = filter_valid_outcomes(
        with_score(held_out(read_table(spark, args.scores)))
    )
    offer = _settings_from_args(Offer, args)
    return retention.write_retention_report(outcomes, args.output, offer, args.targets)


@_register_job("offers", "scores", "held_out", "target")
def _list_offers(spark: SparkSession, args: Args) -> None:
    """List the users who should get the offer."""
    labelled_scores = read_table(spark, args.held_out or args.scores)
    retention.write_offer_list(
        read_table(spark, args.scores), args.output, args.target, labelled_scores
    )


@_register_job("new-offers", "log", "feed", "target", "grid")
def _list_new_offers(spark: SparkSession, args: Args) -> None:
    """Tune a model on the log, and list the users of new sessions who should get the offer."""
    log = _read_log(spark, args)
    feed = _read_feed(spark, args)
    scoring.offer_to_new_sessions(
        log, feed, args.output, args.target, _grid_from_args(args)
    )


@_register_job("stream-ingest", "files", "pace")
def _stream_ingest(spark: SparkSession, args: Args) -> None:
    """Ingest activity files as they arrive, deduplicating redelivered events."""
    DistinctIngest(spark, args.output).start(
        args.files, _settings_from_args(StreamConfig, args)
    ).awaitTermination()


@_register_job("stream-clean", "log", "history", "pace")
def _stream_clean(spark: SparkSession, args: Args) -> None:
    """Clean and store paying users' events as they arrive."""
    events, stream_config = _read_parquet_stream(spark, args, args.log, LOG_SCHEMA)
    history = read_table(spark, args.history) if args.history else None
    EventCleaningStream(spark, args.output).start(
        events, stream_config, history
    ).awaitTermination()


@_register_job("stream-sessions", "log", "pace")
def _stream_sessions(spark: SparkSession, args: Args) -> None:
    """Maintain running totals for every session."""
    events, stream_config = _read_parquet_stream(spark, args, args.log, LOG_SCHEMA)
    totals.build_session_totals(events, args.output).start(
        stream_config
    ).awaitTermination()


@_register_job("stream-labels", "log", "horizon", "pace")
def _stream_labels(spark: SparkSession, args: Args) -> None:
    """Update churn labels and recency as events arrive."""
    events, stream_config = _read_parquet_stream(spark, args, args.log, LOG_SCHEMA)
    start_label_stream(
        events, SessionStore(spark, args.output, args.horizon), stream_config
    ).awaitTermination()


@_register_job("stream-scores", "log", "model", "pace")
def _stream_scores(spark: SparkSession, args: Args) -> None:
    """Maintain a score for every live session, using a model saved by train-live."""
    events, stream_config = _read_parquet_stream(spark, args, args.log, LOG_SCHEMA)
    model = SessionModel.load(spark, args.model)
    totals.build_session_scores(events, model, args.output).start(
        stream_config
    ).awaitTermination()


@_register_job("stream-confusion", "scores", "offer", "pace")
def _stream_confusion(spark: SparkSession, args: Args) -> None:
    """Maintain each model's daily confusion counts and benefit."""
    scores, stream_config = _read_parquet_stream(
        spark, args, args.scores, SCORED_SCHEMA
    )
    offer = _settings_from_args(Offer, args)
    totals.build_daily_confusion_matrix(scores, args.output, offer).start(
        stream_config
    ).awaitTermination()


def _settings_from_args(config_cls: type, args: Args):
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _grid_from_args(args: Args) -> tuple[LogisticSetting, ...]:
    return logistic_grid(args.reg_params, args.elastic_nets, args.max_iters)


def _build_training_set(spark: SparkSession, args: Args) -> TrainingSet:
    split = _settings_from_args(SplitConfig, args)
    examples = build_examples(
        _read_log(spark, args), split, args.horizon, args.discover
    )
    return TrainingSet.of(examples.without(ABLATIONS[args.features]))


def _read_log(spark: SparkSession, args: Args) -> DataFrame:
    return read_table(spark, args.log).select(LOG_SCHEMA.fieldNames())


def _read_feed(spark: SparkSession, args: Args) -> DataFrame:
    return read_table(spark, args.feed).select(FEED_SCHEMA.fieldNames())


def _read_parquet_stream(
    spark: SparkSession, args: Args, path: str, schema: StructType | str
) -> tuple[DataFrame, StreamConfig]:
    stream_config = _settings_from_args(StreamConfig, args)
    return (
        create_file_stream_reader(spark, stream_config).schema(schema).parquet(path),
        stream_config,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Subscription churn analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, (job, groups) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for group in groups:
            for option, kwargs in _OPTION_GROUPS[group].items():
                help_kwargs = (
                    {"help": "default: %(default)s"} if "default" in kwargs else {}
                )
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **kwargs, **help_kwargs
                )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's results"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"holdfast {args.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    with scratch_scope(spark):
        if (summary := args.job(spark, args)) is not None:
            summary.show(100, truncate=False)
