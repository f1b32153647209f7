"""Every job runs through the CLI, including on the output of upstream jobs."""

from pathlib import Path

import numpy as np
import pytest

from holdfast import cli
from holdfast.models.training import SessionModel
from holdfast.operators.counters import page_column_name
from holdfast.plans.scratch import new_scratch_path
from holdfast.plans.sizing import create_local_df
from holdfast.sources.tables import SCORED_SCHEMA
from holdfast.stores.table import read_table
from tests import brute_force
from tests.builders import (
    action,
    cancellation,
    make_feed_df,
    json_line,
    make_log_df,
    make_messy_scores,
    make_synthetic_churn_actions,
)
from tests.compare import assert_same_rows, collect_records, table

SINGLE_POINT_GRID = {"reg_params": 0.01, "elastic_nets": 0, "max_iters": 20, "folds": 2}
UNDECLARED_PAGE = "Share Song"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> dict[str, Path]:
    """Write a log and a feed whose churn signal is an undeclared page, and return their paths."""
    input_dir = tmp_path_factory.mktemp("inputs")
    log_rows, feed_rows = (
        [
            row | {"page": row["page"].replace("Thumbs Down", UNDECLARED_PAGE)}
            for row in rows
        ]
        for rows in (
            make_synthetic_churn_actions(range(150), seed=1),
            make_synthetic_churn_actions(range(150, 190), seed=2),
        )
    )
    make_log_df(spark, log_rows).write.parquet(f"{input_dir}/log")
    make_feed_df(spark, feed_rows).write.parquet(f"{input_dir}/feed")
    (input_dir / "log.json").write_text("\n".join(map(json_line, log_rows)))
    return {"log": input_dir / "log", "feed": input_dir / "feed"}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a job runner that checks for leaked scratch files and returns the output path."""
    monkeypatch.setattr(
        "holdfast.jobs.model_selection.standard_classifiers", quick_rivals
    )
    scratch_dir = Path(new_scratch_path(spark, "any")).parent

    def run_job(name: str, *flags: str, **options) -> Path:
        existing_files = set(scratch_dir.rglob("part-*"))
        option_args = [
            f"--{key.replace('_', '-')}={value}" for key, value in options.items()
        ]
        cli.main([name, *flags, *option_args, f"--output={tmp_path / name}"])
        assert set(scratch_dir.rglob("part-*")) <= existing_files
        return tmp_path / name

    return run_job


def quick_rivals() -> dict:
    return {"forest": cli.CLASSIFIERS["forest"]().setNumTrees(2)}


def read_stored_rows(spark, path: Path, *columns: str) -> list[tuple]:
    return table(read_table(spark, str(path)), *columns)


def compute_churner_fraction(user_rows: list[tuple]) -> float:
    return np.mean(
        [int(user_id.removeprefix("u")) % 3 == 0 for user_id, *_ in user_rows]
    )


def test_select_model_then_report_matches_study(spark, run, inputs):
    selection_dir = run(
        "select-model", "--discover", log=inputs["log"], **SINGLE_POINT_GRID
    )
    top_feature = read_stored_rows(
        spark, selection_dir / "feature_importance", "importance_rank", "feature"
    )[0]
    assert top_feature == (1, page_column_name(UNDECLARED_PAGE))

    campaign_df = read_table(
        spark, f"{run('report', scores=selection_dir / 'scores')}/campaign"
    )
    test_df = read_table(spark, f"{selection_dir}/scores").where("side = 'test'")
    auc = brute_force.auc(*np.array(table(test_df, "churn", "score")).T)
    assert table(campaign_df, "auc") == [(pytest.approx(auc),)] * 5 and auc > 0.7
    study_dir = run(
        "study", "--discover", files=f"{inputs['log']}.json", **SINGLE_POINT_GRID
    )
    assert_same_rows(read_table(spark, f"{study_dir}/campaign"), campaign_df)


def test_trained_model_scores_feed_and_offers_use_held_out_threshold(
    spark, run, inputs
):
    model_dir = run(
        "train", "--discover", log=inputs["log"], classifier="forest", folds=2
    )
    assert (
        UNDECLARED_PAGE
        in SessionModel.load(spark, str(model_dir)).layout.counters.pages.values()
    )
    scores_path = run("score", **inputs, model=model_dir) / "scores"
    with pytest.raises(ValueError, match="known outcomes"):
        run("offers", scores=scores_path)
    offers_dir = run(
        "offers", scores=scores_path, held_out=model_dir / "held_out_scores"
    )
    offer_rows = read_stored_rows(
        spark, offers_dir / "offer_list", "user_id", "model_name", "threshold"
    )
    ((model_name, threshold),) = {row[1:] for row in offer_rows}
    labels, held_out_scores = np.array(
        read_stored_rows(spark, model_dir / "held_out_scores", "churn", "score")
    ).T
    assert model_name == "forest" and compute_churner_fraction(offer_rows) > 0.6
    assert np.mean(held_out_scores[labels == 1] >= threshold) == pytest.approx(
        0.6, abs=0.1
    )


def test_held_out_new_offers_and_refresh_jobs(spark, run, inputs):
    report_dir = run("held-out", log=inputs["log"], **SINGLE_POINT_GRID)
    assert set(read_stored_rows(spark, report_dir / "campaign", "model_name")) == {
        ("final",),
        ("forest",),
    }

    offers_dir = run(
        "new-offers", **inputs, reg_params=0.01, elastic_nets=0, max_iters=5
    )
    decisions = read_stored_rows(
        spark, offers_dir / "offer_decisions", "user_id", "offered"
    )
    assert read_stored_rows(spark, offers_dir / "offer_list", "user_id") == [
        (u,) for u, offered in decisions if offered
    ]

    refresh_dir = run("refresh", **inputs)
    # The feed has no sessions from held-out users, so the retrained model cannot be validated.
    comparison = read_stored_rows(
        spark, refresh_dir / "comparison", "candidate", "auc", "serving"
    )
    assert comparison == [("current", None, True), ("retrained", None, False)]
    serving_model, current_model = (
        SessionModel.load(spark, f"{refresh_dir}/{n}") for n in ("model", "current")
    )
    assert (
        serving_model.classifier.coefficients == current_model.classifier.coefficients
    )


def test_incremental_and_streaming_jobs_update_tables(spark, run, tmp_path):
    events = [action("a", 1), action("b", 2, level="free")]
    late_event = cancellation("a", 3, 60)
    (input_dir := tmp_path / "files").mkdir()
    (input_dir / "day.json").write_text("\n".join(map(json_line, events * 2)))
    make_feed_df(spark, [late_event, events[0]]).write.parquet(
        feed_path := f"{tmp_path}/feed"
    )

    log_path = run("ingest", files=input_dir) / "events"
    assert (
        len(
            read_stored_rows(
                spark, run("stream-ingest", files=input_dir) / "events", "session_id"
            )
        )
        == 2
    )
    assert (
        len(
            read_stored_rows(
                spark, run("merge-feed", log=log_path, feed=feed_path), "session_id"
            )
        )
        == 5
    )
    for labelled_dir in (
        run("update-sessions", log=log_path, feed=feed_path),
        run("stream-labels", log=feed_path),
    ):
        assert read_stored_rows(
            spark, labelled_dir / "sessions", "session_id", "churn"
        ) == [(1, 1), (3, 1)]
    cleaned_dir = run("stream-clean", log=feed_path, history=log_path)
    assert read_stored_rows(spark, cleaned_dir / "events", "session_id") == [(1,), (3,)]
    totals_dir = run("stream-sessions", log=feed_path, state_partitions=1)
    assert read_stored_rows(
        spark, totals_dir / "table", "session_id", "confirmations"
    ) == [(1, 0), (3, 1)]
    scores_dir = run(
        "stream-scores",
        log=feed_path,
        model=run("train-live", log=log_path),
        state_partitions=1,
    )
    assert read_stored_rows(spark, scores_dir / "table", "session_id", "score") == [
        (1, 0),
        (3, 0),
    ]

    rows = [
        [*row.values()][:-2] + [1, [0.0, 1.0]] for row in make_messy_scores(5, seed=0)
    ]
    create_local_df(spark, rows, SCORED_SCHEMA).write.parquet(f"{tmp_path}/scored")
    confusion_dir = run(
        "stream-confusion", scores=tmp_path / "scored", state_partitions=1
    )
    assert (
        sum(
            row["tp"]
            for row in collect_records(read_table(spark, f"{confusion_dir}/table"))
        )
        == 5
    )
