"""Fuzz tests comparing JSON and timestamp parsing in Spark and Python on randomly corrupted input."""

import json
import re
from collections import Counter
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS
from millrace.functions.times import as_utc, parse_iso_timestamp
from millrace.operators.parsing import IS_OBJECT_COL, parse_lines
from millrace.operators.schema_audit import count_field_kinds
from tests.support import to_multiset, make_df

VALID_JSON_LINES = [
    '{"name":"Ann","updated_at":1790000000,"tags":["a",{"b":[]}],"size":-1.5e3,"flag":true,"name":"Bo"}',
    r'{ "email" : null , "name" : "q\"\\\u00e9{" , "updated_at" : "2026-09-22" , "nested" : { "name" : 0 } }',
    '{"updated_at":{"a":1,"b":2},"name":12}',
]
VALID_TIMESTAMPS = [
    "2024-02-29",
    "2026-10-31 23:59:59",
    "2026-09-01T00:10:20.123456Z",
    "2026-12-30T19:00:50.5-03:30",
]

JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    dict: "object",
    list: "array",
    bool: "boolean",
    int: "integer",
}


def generate_corrupted_strings(originals, alphabet, count):
    """Return `count` distinct strings made by randomly replacing, inserting or deleting characters, or truncating."""
    rng, variants = Random(0), set()
    while len(variants) < count:
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.choice([0, 1, 1, 1, 2, 999]) :]
            )
        variants.add(text)
    return sorted(variants)


def json_object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def lines():
    return generate_corrupted_strings(VALID_JSON_LINES, "{}[]\",:\\ \t01a.-'/", 20_000)


def test_json_parsing_matches_python(spark, lines):
    parsed_df = parse_lines(
        make_df(spark, "raw_line string", *zip(lines)), CUSTOMERS.schema
    )
    actual_by_line = {
        line: (is_object, name)
        for line, is_object, name in to_multiset(
            parsed_df.select("raw_line", IS_OBJECT_COL, "name")
        )
    }
    for line in lines:
        record = json_object(line)
        name = record.get("name") if record else None
        assert actual_by_line[line][0] == (record is not None), line
        assert actual_by_line[line][1] == name or not isinstance(name, str | None), line


def test_field_type_counts_match_python(spark, lines):
    fields = [
        field
        for record in map(json_object, lines)
        if record
        for field in record.items()
    ]
    expected = Counter(
        (name, JSON_TYPE_NAMES.get(type(value), "fraction")) for name, value in fields
    )
    counts_df = count_field_kinds(make_df(spark, "raw_line string", *zip(lines)))
    assert to_multiset(counts_df) == to_multiset(
        (*field, count) for field, count in expected.items()
    )


def test_timestamp_parsing_matches_python(spark):
    def parse_with_python(text):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
            text,
        ):
            return None
        try:
            return as_utc(datetime.fromisoformat(text))
        except ValueError:
            return None

    timestamp_strings = generate_corrupted_strings(
        VALID_TIMESTAMPS, "0123456789-+:. TZ", 10_000
    )
    parsed_df = make_df(spark, "text string", *zip(timestamp_strings)).select(
        "text", parse_iso_timestamp(F.col("text"))
    )
    assert to_multiset(parsed_df) == to_multiset(
        (text, parse_with_python(text)) for text in timestamp_strings
    )
