"""Test strict CSV and JSON parsing against a pure-Python reference. The malformed lines are synthetic test data."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import by_hand
from tests.odd_tables import CSV_FILES, JSON_FILES
from tests.support import assert_rows
from tierhouse.functions.csv_fields import is_blank, split_fields
from tierhouse.functions.json_members import parse_json_object
from tierhouse.operators.inference import infer_csv_types, infer_json_types
from tierhouse.operators.records import RECORD, with_csv_record
from tierhouse.plans.employees import EMPLOYEE_SCHEMA
from tierhouse.plans.events import EVENT_SCHEMA

JSON_VALUES = [
    *(None, True, False, 0, -1, 2**63 - 1, 2**63, 1.0, 1.5, 1e300),
    *("", "7", "true", "NaN", "Infinity", '{"a":1}', "é\n\\"),
    *(
        [],
        ["a", None, 1, ["b"]],
        {},
        {"os": "web", "build": 4},
        {"os": 1, "build": 4.0},
        {"os": {"build": 1}},
    ),
]


def parse_lines(frame, lines, parse_fn) -> dict:
    df = frame([(line,) for line in lines], "line string").select(
        "line", parse_fn(F.col("line")).alias("value")
    )
    return {row.line: row.asDict(recursive=True)["value"] for row in df.collect()}


def parse_csv_records(frame, lines, schema) -> dict:
    df = with_csv_record(
        frame([(line,) for line in lines], "line string"), "line", schema
    )
    return {row.line: row.asDict(recursive=True)[RECORD] for row in df.collect()}


@pytest.mark.parametrize("delimiter", [",", "|"])
def test_split_fields_matches_strict_csv_parser(frame, delimiter):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices(f'a {delimiter}{delimiter}""\\é', k=rng.randrange(9)))
        for _ in range(4000)
    }
    actual = parse_lines(frame, lines, lambda line: split_fields(line, delimiter))
    assert actual == {line: by_hand.parse_csv_line(line, delimiter) for line in lines}


def test_split_fields_handles_very_long_quoted_field(frame):
    text = 'a,"' * 100_000
    line = '"' + text.replace('"', '""') + '",b'
    assert parse_lines(frame, [line], split_fields) == {line: [text, "b"]}


def test_csv_record_is_null_unless_all_fields_match_schema(frame):
    def build_expected_record(line: str) -> dict | None:
        fields = by_hand.parse_csv_line(line) or []
        if len(fields) != 5 or not all(
            by_hand.is_integer(fields[i] or "0", bits) for i, bits in ((0, 64), (3, 32))
        ):
            return None
        raw_values = dict(zip(schema.names, fields))
        return raw_values | {
            name: raw_values[name] and int(raw_values[name])
            for name in ("id", "salary")
        }

    schema = StructType.fromDDL(EMPLOYEE_SCHEMA)
    lines = [line for file_lines in CSV_FILES.values() for line in file_lines]
    assert parse_csv_records(frame, lines, schema) == {
        line: build_expected_record(line) for line in lines
    }


def test_csv_parses_decimal_double_date_and_boolean_types(frame):
    schema = StructType.fromDDL(
        "price decimal(5,2), share double, day date, ok boolean"
    )
    cases = {
        "1.5,-.5e1,2024-02-29,true": {
            "price": Decimal("1.50"),
            "share": -5.0,
            "day": date(2024, 2, 29),
            "ok": True,
        },
        ",,,": dict.fromkeys(schema.names),
        **dict.fromkeys(["1000,,,", ",NaN,,", ",1d,,", ",,2024-2-1,", ",,,perhaps"]),
    }
    assert parse_csv_records(frame, cases, schema) == cases


def test_only_spaces_and_tabs_are_blank(frame):
    cases = {"": True, " \t ": True, "\f": False, " ": False, " x": False}
    assert parse_lines(frame, cases, is_blank) == cases


def expected_event(line: str) -> dict | None:
    def keep_if_type(value: object, *json_types: str) -> object:
        return (
            value
            if value is not None and by_hand.json_kind(value) in json_types
            else None
        )

    if (fields := by_hand.json_object(line)) is None:
        return None
    duration = keep_if_type(fields.get("duration_ms"), "bigint", "double")
    device = keep_if_type(fields.get("device"), "struct")
    tags = keep_if_type(fields.get("tags"), "array")
    if device is not None:
        device = {
            "os": keep_if_type(device.get("os"), "string"),
            "build": keep_if_type(device.get("build"), "bigint"),
        }
    return {
        **{
            name: keep_if_type(fields.get(name), "bigint")
            for name in ("event_id", "user_id")
        },
        **{
            name: keep_if_type(fields.get(name), "string")
            for name in ("event_type", "occurred_at", "detail")
        },
        "duration_ms": None if duration is None else float(duration),
        "device": device,
        "tags": tags and [keep_if_type(tag, "string") for tag in tags],
        "consent": keep_if_type(fields.get("consent"), "boolean"),
    }


def test_json_fields_with_mismatched_types_are_null(frame):
    schema = StructType.fromDDL(EVENT_SCHEMA)
    rng = random.Random(2)
    single_field = [
        json.dumps({name: value}) for name in schema.names for value in JSON_VALUES
    ]
    multi_field = [
        json.dumps({n: rng.choice(JSON_VALUES) for n in rng.sample(schema.names, 4)})
        for _ in range(500)
    ]
    truncated = [
        line[: rng.randrange(len(line))] + rng.choice(["", "}", "]}", '"}', ",{}"])
        for line in multi_field
    ]
    trailing_text = [
        f"{{}}{suffix}"
        for suffix in (" ", "x", ",{}", "]}", ',{"__end_of_text":1}]}', "//", "\x00")
    ]
    edge_cases = [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{a:1}",
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"corrupt":"x"}',
    ]
    duplicate_keys = [
        '{"event_id":1,"event_id":2}',
        '{"other":{"a":1,"a":2},"event_id":"x"}',
    ]
    lines = (
        single_field
        + multi_field
        + truncated
        + trailing_text
        + edge_cases
        + duplicate_keys
        + JSON_FILES["B.json"]
        + JSON_FILES["b.json"]
    )
    actual = parse_lines(frame, lines, lambda line: parse_json_object(line, schema))
    assert {
        line: value for line, value in actual.items() if value != expected_event(line)
    } == {}


def test_parse_json_object_accepts_any_well_formed_object(frame):
    schema = StructType.fromDDL(
        "event_id bigint, event_type string, duration_ms double, device struct<os: string>"
    )
    cases = {
        '{"event_id":1,"event_type":"7","device":{"os":"a","os":"b"}}': [
            1,
            "7",
            None,
            {"os": "b"},
        ],
        '{"event_id":1,"event_type":"x","device":{"os":"a","os":"b"}}': [
            1,
            "x",
            None,
            {"os": "b"},
        ],
        '{"event_id":4,"__end_of_text":"x"}': [4, None, None, None],
        '{"event_id":"4","__end_of_text":{"a":1,"a":[]},"event_id":5}': [
            5,
            None,
            None,
            None,
        ],
        '{"event_type":1e999,"duration_ms":1e999,"device":{"os":-1e999}}': [
            None,
            None,
            float("inf"),
            {"os": None},
        ],
        '{"event_type":"Infinity","event_id":1,"event_id":null}': [
            None,
            "Infinity",
            None,
            None,
        ],
        '{"event_type":"1: \\"true\\" \\\\","event_id":-0,"device":0}': [
            0,
            '1: "true" \\',
            None,
            None,
        ],
    }
    actual = parse_lines(frame, cases, lambda line: parse_json_object(line, schema))
    assert actual == {
        line: dict(zip(schema.names, values)) for line, values in cases.items()
    }


def test_variant_field_preserves_any_json_value(frame):
    values = ["1.5", "true", '"1: \\"x"', '{"a:":[1,"2:",null,false]}']
    schema = StructType.fromDDL("v variant")
    actual = parse_lines(
        frame,
        [f'{{"v":{v}}}' for v in values],
        lambda line: F.to_json(parse_json_object(line, schema)),
    )
    assert list(actual.values()) == list(actual)


def test_json_parses_date_timestamp_decimal_int_and_map_types(frame):
    schema = StructType.fromDDL(
        "day date, at timestamp_ntz, price decimal(5,2), n int, counts map<string, bigint>"
    )
    valid = '{"day":"2024-02-29","at":"2024-03-10T03:30:00+01:00","price":1.5,"n":7,"counts":{"a":1,"b":"2"}}'
    values = [
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
        Decimal("1.50"),
        7,
        {"a": 1, "b": None},
    ]
    invalid = (
        '{"day":20240229,"at":"2024-03-10","price":"1.5","n":2147483648,"counts":[1]}'
    )
    cases = {
        valid: dict(zip(schema.names, values)),
        invalid: dict.fromkeys(schema.names),
        "[]": None,
        None: None,
    }
    assert (
        parse_lines(frame, cases, lambda line: parse_json_object(line, schema)) == cases
    )


def test_infer_json_types_uses_all_values_at_any_depth(frame):
    lines = [
        *JSON_FILES["B.json"],
        *JSON_FILES["b.json"],
        *['{"a":{"b":{"c":{"whole":1,"fraction":1}}}}'] * 50,
        '{"a":{"b":{"c":{"whole":2,"fraction":1.0,"d":{"":[{"inside":1}]}}}}}',
        '{"a":{"b":null,"nothing":null,"empty":{}}}',
        '{"only_beside_a_repeat":true,"twice":{"inner":"x","inner":1}}',
        '{"only_in_a_cut_line":1',
    ]
    expected = by_hand.json_types(
        fields for fields in map(by_hand.json_object, lines) if fields
    )
    assert expected["a.b.c.fraction"] == "double" and "mixed.hidden" not in expected
    assert_rows(
        infer_json_types(frame([(line,) for line in lines], "line_text string")),
        expected.items(),
    )


def test_infer_csv_types_selects_narrowest_compatible_type(frame):
    columns = {
        "int": ["-2147483648", "+7", ""],
        "bigint": ["1", "2147483648", '"3"'],
        "double": ["9223372036854775808", "1.", "-.5E-3"],
        "date": ["2024-02-29", '""', "2024-03-01"],
        "string": ["1", "2024-02-29", "2"],
    }
    data_lines = [",".join(values) for values in zip(*columns.values())]
    lines = [
        ("a", 7, "1,1,1,1,1"),
        *(("a", 8 + n, text) for n, text in enumerate(data_lines)),
        ("a", 20, "x,x"),
    ]
    lines.append(("header only", 1, "1,1,1,1,1"))
    result_df = infer_csv_types(
        frame(lines, "file_name string, line_no bigint, line_text string"),
        list(columns),
    )
    expected_file_a = [
        ("a", dtype, dtype, 2 if dtype in ("int", "date") else 3) for dtype in columns
    ]
    assert_rows(
        result_df,
        expected_file_a + [("header only", dtype, "string", 0) for dtype in columns],
    )
