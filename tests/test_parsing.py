"""Tests for JSON Lines parsing and schema auditing. All malformed lines are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.parsing import IS_OBJECT_COL, parse_lines, parse_objects
from millrace.operators.schema_audit import (
    check_required_fields,
    check_schema,
    infer_field_types,
    schema_drift,
)
from millrace.sources.jsonl import read_json_inferred, read_json_typed
from tests.support import (
    utc_timestamp,
    to_multiset,
    customer,
    day,
    event,
    make_df,
    get_executed_plan,
    write_json_lines,
)

SINGLE_FIELD_SCHEMA = "id string"

INVALID_JSON_OBJECTS = [
    *(
        "",
        "  ",
        "null",
        "7",
        '"id"',
        "[]",
        '[{"id": "a"}]',
        "{'id': 'a'}",
        '{"id": NaN}',
        '{"id": "a",}',
    ),
    *(
        '{"id": "a"',
        '{"id": "a", "cut": [1',
        '{"id": "a"} x',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"},{"id": "b"}',
    ),
    *(
        '{"id": "a"}]',
        '{"id": "a"}]}',
        '{"id": "a"}],"closed":true}',
        '{"id": "a"}],"other":[1',
    ),
    *(
        '{"id": "a"}}',
        '{"id": "a"}}}',
        '{"id": "a"},"b":{}',
        '{"id": "a"},"b":null}}',
        '{"id": "a"}},"b":{"c":1',
    ),
]


def lines(spark, *raw_lines):
    return make_df(spark, "raw_line string", *[(line,) for line in raw_lines])


def test_line_must_be_exactly_one_json_object(spark):
    parsed_df = parse_lines(
        lines(spark, *INVALID_JSON_OBJECTS), StructType.fromDDL(SINGLE_FIELD_SCHEMA)
    )
    assert to_multiset(
        parsed_df.select("raw_line", "id", IS_OBJECT_COL)
    ) == to_multiset((line, None, False) for line in INVALID_JSON_OBJECTS)


def test_string_fields_accept_any_value_and_names_match_exactly(spark):
    expected = {
        ' {"id": " a "}\t': " a ",
        r'{"id": "é\n"}': "é\n",
        '{"id": "a", "id": "b"}': "b",
        '{"id": "a", "id": null}': None,
        '{"id": 91}': "91",
        '{"id": false}': "false",
        '{"id": ""}': "",
        '{"ID": "a", "nested": {"id": "b"}}': None,
        "{}": None,
    }
    parsed_df = parse_objects(
        lines(spark, *expected),
        StructType.fromDDL(SINGLE_FIELD_SCHEMA),
        keep=["raw_line"],
    )
    assert to_multiset(parsed_df) == to_multiset(expected.items())


def test_unparseable_timestamp_does_not_affect_other_fields(spark):
    epoch_seconds = int(utc_timestamp(22).timestamp())
    valid_cases = [
        (epoch_seconds, utc_timestamp(22), False),
        ("2026-09-22", utc_timestamp(22), False),
        (None, None, False),
    ]
    invalid_cases = [
        (raw_value, None, True)
        for raw_value in (
            str(epoch_seconds),
            epoch_seconds + 0.0,
            10**30,
            True,
            "",
            [],
            {},
        )
    ]
    expected = {
        json.dumps(customer("C1", raw_value)): (parsed_value, flagged)
        for raw_value, parsed_value, flagged in valid_cases + invalid_cases
    }
    parsed_df = parse_lines(lines(spark, *expected), CUSTOMERS.schema)
    actual_df = parsed_df.select(
        "raw_line", "name", "updated_at", "unreadable.updated_at"
    )
    assert to_multiset(actual_df) == to_multiset(
        (line, "Ann", *outcome) for line, outcome in expected.items()
    )


def test_alias_is_used_only_when_field_is_missing(spark):
    lines_df = lines(spark, '{"key": "a"}', '{"key": "b", "id": "c"}')
    parsed_df = parse_lines(
        lines_df, StructType.fromDDL(SINGLE_FIELD_SCHEMA), aliases={"key": "id"}
    )
    assert to_multiset(parsed_df.select("id")) == to_multiset([("a",), ("c",)])


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    df = read_json_typed(
        spark, write_json_lines(tmp_path / "a.json", event("e1")), EVENTS.schema
    )
    assert get_executed_plan(df.dropna()).count("from_json") == 1


def test_typed_read_keeps_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    path = write_json_lines(
        tmp_path / "a.json", {"id": "a", "extra": 1}, "{oops", " \t", ""
    )
    assert to_multiset(
        read_json_typed(spark, path, StructType.fromDDL(SINGLE_FIELD_SCHEMA))
    ) == to_multiset([("a",), (None,)])


def test_inferred_read_preserves_all_fields(spark, tmp_path):
    write_json_lines(
        tmp_path / "a.json", {"id": 1, "size": 1, "a.b": [1]}, '{"lost": 1'
    )
    write_json_lines(
        tmp_path / "more" / "b.json",
        {"id": 2, "size": 2.5, "Size": "big", "context": {"app": "web"}},
    )
    df = read_json_inferred(spark, str(tmp_path), text_fields=["id", "absent"])
    assert df.columns == ["id", "Size", "a.b", "context", "size_"]
    assert to_multiset(df) == to_multiset(
        [("1", None, [1], None, 1.0), ("2", "big", None, ("web",), 2.5)]
    )


@pytest.mark.parametrize("content", [[], ["{oops"]])
def test_input_without_records_has_no_columns(spark, tmp_path, content):
    assert (
        read_json_inferred(
            spark, write_json_lines(tmp_path / "a.json", *content)
        ).columns
        == []
    )


def test_field_types_are_inferred_from_json_literals(spark):
    lines_df = lines(
        spark,
        '{"whole": 123456789012345678901234567890, "real": 1.0, "mixed": 1, "quoted": "5", "void": null, "again": 1}',
        r'{"whole": -0, "real": 2, "mixed": true, "quoted": "\\\"{", "again": "x", "again": 2, "power": 1e3}',
        '{"list": [], "nested": {"list": 1}, "flag": false, "Flag": null}',
        '{"ignored": 1',
    )
    assert to_multiset(infer_field_types(lines_df)) == to_multiset(
        [
            *[(name, "integer", 2, 0) for name in ("whole", "again")],
            *[(name, "string", 2, 0) for name in ("mixed", "quoted")],
            *[(name, "string", 1, 1) for name in ("void", "Flag")],
            ("real", "number", 2, 0),
            ("power", "number", 1, 0),
            ("list", "array", 1, 0),
            ("nested", "object", 1, 0),
            ("flag", "boolean", 1, 0),
        ]
    )


def test_type_inference_handles_very_long_values(spark):
    line = json.dumps({"detail": 'a "quoted" word\n' * 50_000, "after": 1})
    assert to_multiset(infer_field_types(lines(spark, line))) == to_multiset(
        [("detail", "string", 1, 0), ("after", "integer", 1, 0)]
    )


def test_schema_drift_compares_with_previous_batch_even_if_it_has_no_valid_records(
    spark,
):
    rows = [
        (day(1), '{"a": 1, "b": 1}'),
        (day(3), '{"a": 1.5, "b": ""}'),
        (day(4), "{oops"),
        (day(9), '{"a": 1}'),
    ]
    assert to_multiset(
        schema_drift(make_df(spark, "day date, raw_line string", *rows), "day")
    ) == to_multiset(
        [
            (day(3), "b", "number", day(1), "vanished", 1),
            (day(3), "b", "string", day(1), "appeared", 1),
            (day(4), "a", "number", day(3), "vanished", 1),
            (day(4), "b", "string", day(3), "vanished", 1),
            (day(9), "a", "number", day(4), "appeared", 1),
        ]
    )


def test_explicit_null_field_counts_as_present(spark):
    rows = [
        ("full", '{"a": null}'),
        ("full", '{"b": 1}'),
        ("short", '{"A": 1, "b": 1}'),
        ("broken", '{"a": 1'),
    ]
    report_df = check_required_fields(
        make_df(spark, "file string, raw_line string", *rows), ["b", "a"], by=["file"]
    )
    assert to_multiset(report_df) == to_multiset(
        [("full", 2, "", True), ("short", 1, "a", False), ("broken", 0, "a,b", False)]
    )


def test_schema_check_flags_type_mismatches(spark):
    lines_df = lines(
        spark,
        '{"text": "", "number": 1, "time": 5}',
        '{"text": 1, "number": "1", "time": "5"}',
        "{}",
    )
    report_df = check_schema(
        lines_df,
        StructType.fromDDL("text string, number int, time timestamp, unsent string"),
        by=[],
    )
    assert to_multiset(report_df) == to_multiset(
        [
            *((name, 2, 1, False) for name in ("text", "number", "time")),
            ("unsent", 0, 0, True),
        ]
    )
