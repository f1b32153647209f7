"""The end-to-end jobs write what they promise, and the command line reaches them."""

from threading import Barrier

import numpy as np
import pytest

from holdfast import cli
from holdfast.jobs import scoring
from holdfast.jobs.campaign import run_campaign_study
from holdfast.jobs.retention import write_predictions
from holdfast.models.classifiers import logistic_grid
from holdfast.models.encoding import LIVE_LAYOUT
from holdfast.models.training import SessionModel
from holdfast.operators.labels import build_labelled_sessions
from holdfast.operators.splits import SplitConfig
from holdfast.queries import log_sql, sessions_sql, streams, vectors_sql
from holdfast.sources.json_lines import read_activity
from holdfast.sources.tables import activity_lines, scored_sessions
from holdfast.stores.table import read_table
from holdfast.streaming.replay import restore_archived_files
from tests import brute_force
from tests.builders import action, cancellation, make_feed_df, json_line, make_log_df
from tests.compare import assert_same_rows, collect_records, run_sql, table


def test_the_campaign_study_is_consistent_from_files_to_money(
    spark, data_root, tmp_path
):
    files = restore_archived_files(activity_lines(spark, str(data_root / "sf0.01")))
    output = str(tmp_path)
    grid = logistic_grid(reg_params=[5.0, 0.01], elastic_nets=[0.5], max_iters=[30])
    campaign = collect_records(
        run_campaign_study(spark, files, output, grid=grid).orderBy("target_pct")
    )

    def stored(name):
        return read_table(spark, f"{output}/{name}")

    assert table(stored("summary"), "stage", "candidate", "chosen") == [
        ("baseline", "constant", False),
        *(("compare", name, False) for name in ("boosted", "forest", "logistic")),
        ("final", "best", False),
        *(("tune", "grid_0", False), ("tune", "grid_1", True)),
    ]
    assert stored("fold_metrics").count() == 5 * 3
    assert stored("class_metrics").count() == 5 * 5

    labels, scores = np.array(
        table(stored("scores").where("side = 'test'"), "churn", "score")
    ).T
    assert (
        table(stored("row_counts"), "rows_before", "rows_after")
        == [(len(labels),) * 2] * 5
    )
    assert [row["target_pct"] for row in campaign] == [60, 70, 80, 90, 100]
    for row in campaign:
        offered = labels[scores >= row["threshold"]]
        assert (row["reg_param"], row["elastic_net"], row["max_iter"]) == (
            0.01,
            0.5,
            30,
        )
        assert (
            row["auc"] == pytest.approx(brute_force.auc(labels, scores))
            and row["auc"] > 0.7
        )
        assert (row["tp"], row["fp"]) == (offered.sum(), len(offered) - offered.sum())
        assert 100 * row["tp"] >= row["target_pct"] * labels.sum()

    cells = np.bincount((2 * labels + (scores > 0.5)).astype(int), minlength=4).reshape(
        2, 2
    )
    precision = cells.diagonal() / np.maximum(cells.sum(axis=0), 1) @ cells.sum(axis=1)
    for name in ("test", "cutoff"):
        confusion = table(
            stored(f"{name}_confusion"), "churn", "predicted_0", "predicted_1"
        )
        assert confusion == [(0, *cells[0]), (1, *cells[1])]
        (rates,) = table(
            stored(f"{name}_metrics"), "weighted_precision", "weighted_recall"
        )
        assert rates == pytest.approx(
            (precision / len(labels), cells.trace() / len(labels))
        )

    model = SessionModel.load(spark, f"{output}/model")
    rescored = model.score(build_labelled_sessions(read_activity(spark, files)))
    columns = ("session_id", "score")
    assert_same_rows(rescored.select(*columns), stored("scores").select(*columns))
    assert table(stored("feature_importance"), "feature") == sorted(
        zip(model.layout.names)
    )


@pytest.mark.parametrize(
    "train_fraction", [0.5, 1.0], ids=["none to learn", "none to catch"]
)
def test_nothing_is_priced_if_a_side_lacks_churn(
    spark, tmp_path, monkeypatch, train_fraction
):
    monkeypatch.setattr("holdfast.jobs.model_selection.standard_classifiers", dict)
    actions = [cancellation("leaver", 0), *(action(f"u{n}", n, n) for n in range(1, 9))]
    (files := tmp_path / "day.json").write_text("\n".join(map(json_line, actions)))
    choices = {
        "grid": logistic_grid([0], [0], [1]),
        "split": SplitConfig(train_fraction, folds=2),
    }
    assert (
        run_campaign_study(spark, str(files), f"{tmp_path}/out", **choices).collect()
        == []
    )


def test_live_scores_match_a_brute_force_fit_on_the_log(spark, data_root):
    folder = str(data_root / "sf0.01")
    everyone_pays = "SELECT * REPLACE ('paid' AS level) FROM activity_feed"
    live = run_sql(
        folder,
        log_sql.substitute_activity_log(everyone_pays, sessions_sql.SESSION_FEATURES),
    )
    past = run_sql(folder, sessions_sql.LABELLED_SESSIONS)
    train, test = (
        np.array([[row[name] for name in LIVE_LAYOUT.names] for row in rows])
        for rows in (past, live)
    )
    expected = brute_force.fit_predict_logistic(
        train, np.array([row["churn"] for row in past]), test
    )
    scores = dict(
        table(streams.stream_session_scores(spark, folder), "session_id", "score")
    )
    assert [scores.pop(row["session_id"]) for row in live] == pytest.approx(
        expected, abs=0.01
    )
    assert not scores


def test_thresholding_reports_the_rows_before_and_after(spark, messy_dir, tmp_path):
    scored = scored_sessions(spark, messy_dir)
    write_predictions(scored, str(tmp_path))
    counts = read_table(spark, f"{tmp_path}/prediction_counts")
    assert table(counts, "rows_before", "rows_after") == [(scored.count(),) * 2]


def test_labelling_files_twice_leaves_the_same_table(spark, tmp_path):
    actions = [action("a", 1), action("a", 2, 60), cancellation("a", 3, 120)]
    (tmp_path / "day.json").write_text("\n".join(map(json_line, actions)))
    files = str(tmp_path / "day.json")
    output = str(tmp_path / "output")
    for _ in range(2):
        cli.main(["label", "--files", files, "--horizon", "1", "--output", output])
        labelled = read_table(spark, f"{output}/labelled_sessions")
        assert table(labelled, "session_id", "churn") == [(1, 0), (2, 1), (3, 1)]


def test_examples_are_stored_with_the_names_of_their_slots(spark, messy_dir, tmp_path):
    log = f"{messy_dir}/activity_log.parquet"
    output = str(tmp_path)
    cli.main(["examples", "--log", log, "--folds", "2", "--output", output])
    examples = read_table(spark, f"{output}/examples")
    names = [
        name
        for _, name in table(read_table(spark, f"{output}/slots"), "slot", "feature")
    ]
    assert_same_rows(
        [{"slot": slot, "feature": name} for slot, name in enumerate(names)],
        run_sql(messy_dir, vectors_sql.FEATURE_SLOTS),
    )
    assert table(examples.select("fold").distinct(), "fold") == [(None,), (0,), (1,)]

    vectors = dict(table(examples, "session_id", "features"))
    for session in run_sql(messy_dir, sessions_sql.SESSION_FEATURES):
        slots = dict(zip(names, vectors[session["session_id"]], strict=True))
        assert slots["tenure"] == session["tenure"]
        assert slots[f"user_agent={session['user_agent']}"] == 1


def test_the_report_command_prices_the_given_offer(spark, messy_dir, tmp_path, capsys):
    scores = f"{messy_dir}/scored_sessions.parquet"
    output = str(tmp_path)
    terms = ["--retention-cost", "0", "--monthly-price", "1", "--targets", "50"]
    cli.main(["report", "--scores", scores, *terms, "--output", output])
    assert "short_term_benefit" in capsys.readouterr().out
    campaign = collect_records(read_table(spark, f"{output}/campaign"))
    assert {row["target_pct"] for row in campaign} == {50}
    assert all(row["short_term_benefit"] == row["tp"] for row in campaign)


def test_new_sessions_get_their_features_while_the_model_is_tuned(
    spark, tmp_path, monkeypatch
):
    both_running = Barrier(2, timeout=20)

    def in_company(step):
        def run(*args):
            both_running.wait()
            return step(*args)

        return run

    for name in ("train_final_model", "new_session_features"):
        monkeypatch.setattr(scoring, name, in_company(getattr(scoring, name)))
    rows = [
        (cancellation if user % 2 else action)(str(user), user) for user in range(20)
    ]
    log = make_log_df(spark, rows)
    feed = make_feed_df(spark, [action("0", 0, 5), action("2", 99, 500)])
    grid = logistic_grid(reg_params=[0.1], elastic_nets=[0], max_iters=[2])
    decisions = scoring.offer_to_new_sessions(log, feed, str(tmp_path), grid=grid)
    assert table(decisions, "user_id", "session_id") == [("2", 99)]
