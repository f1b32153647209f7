"""JSON Lines validation matches a strict JSON parser. The malformed lines are synthetic."""

import gzip
import json
import random

import pytest

from holdfast.plans.sizing import create_local_df
from holdfast.sources import json_lines
from holdfast.sources.json_lines import BAD, BLANK, GOOD
from tests.builders import action, json_line
from tests.compare import get_physical_plan, table

INTEGER_FIELDS = ("sessionId", "itemInSession", "ts", "registration", "status")

EDGE_CASE_LINES = [
    *(
        "",
        " \t ",
        "\u00a0",
        "{}",
        ' {"ts" : -0 } \t',
        "null",
        "7",
        '"text"',
        "[]",
        '[{"ts":1}]',
    ),
    *(
        '{"ts":1} x',
        '{"ts":1}{"ts":2}',
        '{"ts":1},{"ts":2}',
        '{"ts":1}]}',
        '{},{"_seal":"0"}]}',
    ),
    *(
        '{"ts":1,}',
        "{'ts':1}",
        "{ts:1}",
        '{"ts":01}',
        '{"ts":+1}',
        '{"ts":1}//',
        "\ufeff{}",
    ),
    *(
        '{"ts":1.0}',
        '{"ts":1e3}',
        '{"ts":"1"}',
        '{"ts":""}',
        '{"ts":true}',
        '{"ts":[1]}',
    ),
    *(
        '{"ts":9223372036854775807}',
        '{"ts":9223372036854775808}',
        '{"ts":-9223372036854775808}',
    ),
    *(
        '{"length":NaN}',
        '{"length":"NaN"}',
        '{"length":"1"}',
        '{"length":1e2}',
        '{"other":NaN}',
    ),
    *('{"other":"\\q"}', '{"other":"a\tb"}', '{"TS":"x"}', '{"other":{"ts":"x"}}'),
    *('{"_seal":[],"items":1,"unreadable":"x"}', '{"userId":{"a":[1]}}'),
    *('{"deep":' + "[" * 1_200 + "]" * 1_200 + "}", '{"long":' + "9" * 1_200 + "}"),
]


def classify_line_strictly(line: str) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    line = line.lstrip("\ufeff")
    if not line.strip(" \t"):
        return BLANK
    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return BAD
    if not isinstance(value, dict) or type(value.get("length")) not in (
        type(None),
        int,
        float,
    ):
        return BAD
    numbers = [value[name] for name in INTEGER_FIELDS if value.get(name) is not None]
    return (
        GOOD if all(type(n) is int and -(2**63) <= n < 2**63 for n in numbers) else BAD
    )


def make_mutated_lines(count: int) -> list[str]:
    rng = random.Random(0)
    line = json_line(action("u", 1, song='a "b" \\ é', length=2.5))
    positions = (rng.randrange(len(line) + 1) for _ in range(count))
    return [
        line[:i] + rng.choice('{}[]",:\\ .e-0x') + line[i + rng.randrange(3) :]
        for i in positions
    ]


def make_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines), "line_id int, line_text string")


def test_validation_matches_strict_parser(spark):
    lines = EDGE_CASE_LINES + make_mutated_lines(3_000)
    parsed_df = json_lines.parse_and_validate_lines(make_lines_df(spark, lines))
    expected = [
        (line_id, line, classify_line_strictly(line))
        for line_id, line in enumerate(lines)
    ]
    assert table(parsed_df, "line_id", "line_text", "verdict") == expected


def test_string_columns_accept_any_json_value(spark):
    line = '{"userId":12, "song":"\\u00e9\\n\\ud83c\\udfb5", "page":[1, true], "UserAgent":"x"}'
    valid_df = json_lines.select_valid_rows(
        json_lines.parse_and_validate_lines(make_lines_df(spark, [line]))
    )
    assert table(valid_df, "user_id", "song", "page", "user_agent") == [
        ("12", "é\n\U0001f3b5", "[1,true]", None)
    ]


def test_reads_nested_and_compressed_files_with_file_names(spark, tmp_path):
    (tmp_path / "week 1").mkdir()
    (tmp_path / "week 1" / "a b+c.json").write_bytes(b'{"ts":1}\r\noops\r\n')
    (tmp_path / "d.json.gz").write_bytes(gzip.compress(b'{"ts":2}'))
    parsed_df = json_lines.parse_and_validate_lines(
        json_lines.read_lines(spark, str(tmp_path))
    )
    assert table(parsed_df, "file_name", "verdict", "ts") == [
        ("d.json.gz", GOOD, 2),
        ("week 1/a b+c.json", BAD, None),
        ("week 1/a b+c.json", GOOD, 1),
    ]


def test_string_columns_preserve_numeric_literals_verbatim(spark):
    values = ["12345678901234567890.25", "1e400", "1e3", "1.50", "-0", "false"]
    values += ['[1.50,{"1.0":-2E+0},"3.0","\'"]', '{"userId":1e3,"a":"\\"1.0\'\\""}']
    other_fields = (
        '"other": {"userId": 9.0}, "song": "\'2.50\'", "length": 2.50, "ts": 7'
    )
    lines = [f'{{"user\\u0049d" : {value}, {other_fields}}}' for value in values]
    parsed_df = json_lines.parse_and_validate_lines(make_lines_df(spark, lines))
    expected = [
        (line_id, value, "'2.50'", 2.5, 7) for line_id, value in enumerate(values)
    ]
    assert table(parsed_df, "line_id", "user_id", "song", "length", "ts") == expected


def test_leading_byte_order_mark_is_ignored_on_every_line(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(
        '\ufeff{"ts":1}\n\ufeff{"ts":2}\n\ufeff\n'.encode()
    )
    parsed_df = json_lines.parse_and_validate_lines(
        json_lines.read_lines(spark, str(tmp_path))
    )
    assert table(parsed_df, "ts", "verdict") == [(None, BLANK), (1, GOOD), (2, GOOD)]


def test_file_names_are_relative_and_replay_preserves_long_names(spark, tmp_path):
    def read_file_names(path):
        return [
            name
            for name, in table(json_lines.read_lines(spark, str(path)), "file_name")
        ]

    names = ["a/events.json", "b/events.json", "b/" + "x" * 255]
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("{}")
    json_lines.write_lines(
        json_lines.read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/replayed"
    )
    assert (
        read_file_names(f"{tmp_path}/in/")
        == read_file_names(tmp_path / "replayed")
        == names
    )
    assert read_file_names(tmp_path / "in/*/events.json") == names[:2]
    assert read_file_names(tmp_path / "in/a/events.json") == ["events.json"]


def test_filter_on_parsed_columns_does_not_reparse_json(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    log_df = json_lines.read_activity(spark, str(tmp_path))
    plan = get_physical_plan(log_df.where("level = 'paid' AND ts > 0"))
    # Every line is parsed once; only the few with numeric literals to preserve are parsed again.
    assert (plan.count("from_json"), plan.count("THEN from_json")) == (2, 1)


@pytest.mark.parametrize(
    "values, kind",
    [
        (["1", "-" + "9" * 5_000], "integer"),
        (["1", "1.0"], "number"),
        (["1e3", "1e999"], "number"),
        (["1", '"1"'], "string"),
        (['"true"', '"{}"', '"\\\\"', '""'], "string"),
        (["true", "false"], "boolean"),
        (['["a\\"b"]', "[]"], "array"),
        (['{"inner":1}'], "object"),
        (["[]", "{}"], "string"),
        ([], "string"),
    ],
)
def test_infers_field_type_from_all_values(spark, values, kind):
    lines = [f'{{"\\u0061 \\"":{value}}}' for value in [*values, "null"]] + [
        '{"cut":',
        "[1]",
    ]
    fields_df = json_lines.infer_fields(make_lines_df(spark, lines))
    assert table(fields_df, *fields_df.columns) == [('a "', kind, len(values) + 1, 1)]


def test_duplicate_keys_are_counted_once_per_object(spark):
    fields_df = json_lines.infer_fields(
        make_lines_df(spark, ['{"a":1,"A":2,"a":3,"":4}'])
    )
    assert table(fields_df, "field_name", "objects") == [("", 1), ("A", 1), ("a", 1)]
