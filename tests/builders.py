"""Test data builders. All rows and lines, including the malformed ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.sizing import create_local_df
from holdfast.schema import (
    CONFIRMATION_PAGE,
    FEATURE_PAGES,
    KNOWN_PAGES,
    LOG_COLUMNS,
    LOG_SCHEMA,
)
from holdfast.sources.json_lines import json_field_name
from holdfast.sources.tables import FEED_SCHEMA, LINES_SCHEMA

TABLES = (
    "activity_log",
    "activity_feed",
    "activity_lines",
    "scored_sessions",
    "offer_terms",
)

BASE_TIMESTAMP_MS = 1_704_067_200_000
SECOND, DAY = 1_000, 86_400_000

# Two strings constructed so that their xxHash64 values collide under most seeds.
COLLIDING_USER_AGENTS = (
    "j{5~}~~}xxxxxxxxxxxxxxxxxxxxxxxx~~~~~n~~xxxxxxxxxxxxxxxxxxxxxxxx",
    "~}~^!SK~xxxxxxxxxxxxxxxxxxxxxxxx~~~~8~>gxxxxxxxxxxxxxxxxxxxxxxxx",
)


def action(
    user: str | None, session: int | None, offset_seconds: float = 0, **overrides
) -> dict:
    """Build an event `offset_seconds` into 2024, by default a paid, registered user's home page view."""
    defaults = {
        "user_id": user,
        "session_id": session,
        "item_in_session": 0,
        "ts": BASE_TIMESTAMP_MS + round(offset_seconds * SECOND),
        "registration": BASE_TIMESTAMP_MS - 10 * DAY,
        "page": "Home",
        "status": 200,
        "level": "paid",
    }
    return dict.fromkeys(LOG_COLUMNS) | defaults | overrides


def cancellation(
    user: str, session: int, offset_seconds: float = 0, **overrides
) -> dict:
    return action(user, session, offset_seconds, page=CONFIRMATION_PAGE, **overrides)


def make_log_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return create_local_df(
        spark, [[row[name] for name in LOG_COLUMNS] for row in events], LOG_SCHEMA
    )


def make_feed_df(spark: SparkSession, *deliveries: list[dict]) -> DataFrame:
    rows = [
        [*(row[name] for name in LOG_COLUMNS), delivery_number]
        for delivery_number, events in enumerate(deliveries, start=1)
        for row in events
    ]
    return create_local_df(spark, rows, FEED_SCHEMA)


def json_line(row: dict) -> str:
    return json.dumps(
        {
            json_field_name(name): value
            for name, value in row.items()
            if value is not None
        }
    )


def make_outcomes_df(
    spark: SparkSession, churned_scores: list[float], retained_scores: list[float]
) -> DataFrame:
    rows = [("m", 1, score) for score in churned_scores] + [
        ("m", 0, score) for score in retained_scores
    ]
    return create_local_df(spark, rows, "model_name string, churn int, score double")


def make_messy_actions(count: int, seed: int, sessions: int = 160) -> list[dict]:
    """Generate events with duplicates, ties and edge cases, skewed so one user has about a third."""
    choice = random.Random(seed).choice
    users = [None, "", "～", "\U0001f3b5", *"abcdefghijklmnop", *["hot"] * 10]
    pages = [None, "Home ", "home", "Log`in.1", *KNOWN_PAGES, *["NextSong"] * 20]
    offsets_ms = [-1_500, -1, 0, 999, 1_000, 60_000, *range(DAY - 1, 30 * DAY, DAY)]
    rows = [
        action(
            user := choice(users),
            choice([None, -1, 2**62, *range(sessions)]),
            item_in_session=choice([None, -3, 0, 0, 1, 2, 63, 64, 2**20, 2**40]),
            ts=choice(
                [None, -1_001, *(BASE_TIMESTAMP_MS + offset for offset in offsets_ms)]
            ),
            registration=choice(
                [
                    None,
                    -1,
                    BASE_TIMESTAMP_MS - 1,
                    BASE_TIMESTAMP_MS - DAY,
                    BASE_TIMESTAMP_MS + 40 * DAY,
                ]
            ),
            page=choice(pages),
            status=choice([None, 200, 200, 307, 404, 500, -1]),
            song=choice([None, "", 'a "b"\nc']),
            length=choice([None, float("nan"), -1.0, 0.0, 0.25, 200.5, 9_000.0]),
            level=choice([None, "", "free", "Paid" if user in ("a", "b") else "paid"]),
            gender=choice([None, "F", "M", "", "all"]),
            user_agent=choice(
                [None, "", "mac", "Windows on a Machine", "Linux; Windows", "Linux"]
            ),
        )
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def make_synthetic_churn_actions(users: range, seed: int) -> list[dict]:
    """Generate a month of events. Every third user churns after four sessions with extra thumbs down."""
    rng = random.Random(seed)
    rows = []
    for user in users:
        session_starts = sorted(
            rng.sample(range(29 * DAY // SECOND), rng.randint(5, 10))
        )
        user_fields = {
            "gender": rng.choice("FM"),
            "user_agent": rng.choice(["Mac", "Linux", None]),
        }
        for session_index, start in enumerate(session_starts):
            sessions_left = (
                len(session_starts) - 1 - session_index
                if user % 3 == 0
                else len(session_starts)
            )
            pages = rng.choices(
                [*FEATURE_PAGES, *["NextSong"] * 17], k=rng.randint(2, 9)
            )
            pages += ["Thumbs Down"] * rng.choice(
                [0, 1, 2, 3] if sessions_left < 4 else [0, 0, 0, 1]
            )
            pages += [CONFIRMATION_PAGE] * (sessions_left == 0)
            for item, page in enumerate(pages):
                song_fields = (
                    {"song": "x", "length": rng.randint(60, 300)}
                    if page == "NextSong"
                    else {}
                )
                fields = {
                    "item_in_session": item,
                    "page": page,
                    **user_fields,
                    **song_fields,
                }
                rows.append(
                    action(
                        f"u{user}",
                        1_000 + 10 * user + session_index,
                        start + item,
                        **fields,
                    )
                )
    return rows


def make_messy_scores(count: int, seed: int) -> list[dict]:
    choice = random.Random(seed).choice
    scores = [0.0, -0.0, 0.5, 1.0, *(step / 40 for step in range(40))]
    invalid_probabilities = [
        None,
        [],
        [1.0],
        [0.5, None],
        [0.0, float("nan")],
        [0.0, 1.5],
        [1.0, -0.1],
    ]
    rows = []
    for _ in range(count):
        model = choice(
            ["wide", "wide", "wide", "", "only churn", "no churn", "one fold"]
        )
        rows.append(
            {
                "session_id": choice(range(50)),
                "user_id": choice(["hot", "hot", "hot", "", *"abcdef"]),
                "model_name": model,
                "fold": 7 if model == "one fold" else choice(range(4)),
                "activity_date": datetime(2024, 1, 1)
                + timedelta(hours=choice(range(-1, 400, 24))),
                "level": choice([None, "Missing", "paid", "paid "]),
                "churn": {"only churn": 1, "no churn": 0}.get(
                    model, choice([None, 0, 0, 1, 2])
                ),
                "probability": choice(
                    [*invalid_probabilities, *([0.0, score, 9.0] for score in scores)]
                ),
            }
        )
    return rows


def make_messy_lines(seed: int) -> list[dict]:
    choice = random.Random(seed).choice
    valid_lines = [
        json_line(row | {"length": 1.5}) for row in make_messy_actions(150, seed)
    ]
    edge_case_lines = [
        "",
        " \t",
        "{}",
        "null",
        "[{}]",
        '{"ts": 1} x',
        "{}{}",
        '{"ts": 1.0}',
        '{"ts": "1"}',
    ]
    file_names = [
        "",
        "007",
        "a b+c%2F=é.json",
        "sub/dir.json",
        "_hidden",
        "???>>>" + "音" * 83,
    ]
    return [
        {"line_id": -line_number, "file_name": choice(file_names), "line_text": text}
        for line_number, text in enumerate(
            [*valid_lines, *edge_case_lines, valid_lines[0][:-1], "\ufeff{}"], start=1
        )
    ]


def write_messy_tables(source: Path, target: Path) -> None:
    log_events = make_messy_actions(600, seed=1)
    feed_events = make_messy_actions(200, seed=2, sessions=220) + log_events[-20:]
    extra_rows = {
        "activity_log": log_events,
        "activity_feed": [
            row | {"delivery_no": i % 3} for i, row in enumerate(feed_events)
        ],
        "activity_lines": make_messy_lines(seed=3),
        "scored_sessions": make_messy_scores(500, seed=4),
        "offer_terms": [
            dict(
                offer_id=-1,
                monthly_price=5,
                retention_cost=-2,
                lifetime_months=0,
                annual_rate=-1,
            )
        ],
    }
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), target / f"{name}.parquet"
        )


def write_synthetic_churn_tables(spark: SparkSession, target: Path) -> None:
    """Write churn tables. The feed has returning users, and new users with an unseen gender and page."""
    log_events = make_synthetic_churn_actions(range(200), seed=1) + make_messy_actions(
        60, seed=2, sessions=20
    )
    new_user_events = [
        row | {"gender": "X", "page": row["page"].replace("About", "Share Song")}
        for row in make_synthetic_churn_actions(range(200, 230), seed=3)
    ]
    returning_user_events = [
        row | {"session_id": row["session_id"] + 10_000, "ts": row["ts"] + 30 * DAY}
        for row in make_synthetic_churn_actions(range(60), seed=5)
    ]
    feed_df = make_feed_df(
        spark,
        new_user_events + returning_user_events,
        make_messy_actions(20, seed=4, sessions=30),
    )
    lines = [
        (n, "log.json", json_line(row).replace("NaN", "0"))
        for n, row in enumerate(log_events)
    ]
    make_log_df(spark, log_events).write.parquet(f"{target}/activity_log.parquet")
    feed_df.write.parquet(f"{target}/activity_feed.parquet")
    create_local_df(spark, lines, LINES_SCHEMA).write.parquet(
        f"{target}/activity_lines.parquet"
    )


def write_empty_tables(source: Path, target: Path) -> None:
    for name in TABLES:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
