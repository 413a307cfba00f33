"""Tests that jobs using schema inference derive the schema from accepted lines only. All customers are synthetic."""

import json
from pathlib import Path

import pytest

from millrace.errors import MissingColumnsError
from millrace.operators.inference import infer_schema
from millrace.operators.parsing import parse_objects
from millrace.plans.contacts import ContactLoad, snapshot_customer_files
from millrace.plans.events import EventLoad, refine_event_files
from millrace.plans.runs import LoadPaths
from millrace.sources.versioned import VersionedTable, read_table
from tests.support import (
    CUSTOMER_SCHEMA,
    NOW,
    utc_timestamp,
    to_multiset,
    customer,
    day,
    event,
    make_df,
    write_json_lines,
)


def refine_events(spark, paths, file):
    return refine_event_files(spark, file, paths.refined, day(22), NOW)


def snapshot_customers(spark, paths, file):
    return snapshot_customer_files(spark, file, paths.refined, NOW)


def load_events(spark, paths, _):
    EventLoad(spark, paths, NOW).run(day(22))
    return read_table(spark, paths.curated).join(
        read_table(spark, paths.staging).select("event_id", "x"), "event_id"
    )


def load_contacts(spark, paths, _):
    ContactLoad(spark, paths, NOW).run(day(22))
    extra_fields_df = read_table(spark, paths.staging).select("customer_id", "x")
    return read_table(spark, paths.curated).join(extra_fields_df, "customer_id")


PARAMETRIZE_JOBS = pytest.mark.parametrize(
    ("job", "record", "key", "field"),
    [
        (refine_events, event, "event_id", "event_type"),
        (load_events, event, "event_id", "event_type"),
        (snapshot_customers, customer, "customer_id", "email"),
        (load_contacts, customer, "customer_id", "email"),
    ],
)


@pytest.fixture
def paths(tmp_path):
    return LoadPaths.under(str(tmp_path))


def deliver(paths, *lines):
    write_json_lines(Path(paths.landing, "2026-09-22", "_SUCCESS"))
    return write_json_lines(Path(paths.landing, "2026-09-22", "customers.json"), *lines)


def to_json_with_extra_fields(record, extra_fields_json):
    return f"{json.dumps(record)[:-1]}, {extra_fields_json}}}"


@PARAMETRIZE_JOBS
def test_duplicate_json_key_uses_last_value(spark, paths, job, record, key, field):
    input_path = deliver(
        paths,
        to_json_with_extra_fields(record("top"), f'"{field}": "last"'),
        to_json_with_extra_fields(
            record("nested", **{field: "only"}), '"x": {"n": 1, "n": 2}'
        ),
        '[{"y": 1, "y": 2}]',
    )
    assert to_multiset(
        job(spark, paths, input_path).select(key, field, "x.n")
    ) == to_multiset([("top", "last", None), ("nested", "only", 2)])


@PARAMETRIZE_JOBS
def test_empty_object_is_preserved_as_string(spark, paths, job, record, key, field):
    input_path = deliver(paths, record("a", x={}, **{field: {}}))
    assert to_multiset(
        job(spark, paths, input_path).select(key, field, "x")
    ) == to_multiset([("a", "{}", "{}")])


@PARAMETRIZE_JOBS
def test_dropped_lines_do_not_satisfy_required_field_check(
    spark, paths, job, record, key, field
):
    existing_row = ("a", "Known", "known@example.test", "SE", utc_timestamp(1))
    curated = VersionedTable(spark, paths.curated)
    curated.overwrite(make_df(spark, CUSTOMER_SCHEMA, existing_row))
    incomplete_record = {
        name: value for name, value in record("a").items() if name != field
    }
    with pytest.raises(MissingColumnsError, match=field):
        job(
            spark,
            paths,
            deliver(
                paths,
                incomplete_record,
                f'[{{"{field}": "a"}}]',
                f'{{"{field}": "a"}} junk',
            ),
        )
    assert to_multiset(curated.read()) == to_multiset([existing_row])
    assert not Path(paths.refined).exists()


def test_infers_narrowest_lossless_types(spark):
    raw_lines = [
        f'{{"flag": true, "mixed": 1, "rows": [{{"n": 1}}], "vast": {10**40}, "deep": [[[[[1]]]]], "void": null}}',
        '{"flag": null, "mixed": {"a": 1}, "rows": [{"n": 0.5, "s": "1"}, null], "vast": 1, "deep": []}',
    ]
    lines_df = make_df(spark, "raw_line string", *zip(raw_lines))
    parsed_df = parse_objects(lines_df, infer_schema(lines_df))
    assert dict(parsed_df.dtypes) == {
        "deep": "array<array<array<string>>>",
        "flag": "boolean",
        "mixed": "string",
        "rows": "array<struct<n:double,s:string>>",
        "vast": "string",
        "void": "string",
    }
    assert to_multiset(parsed_df) == to_multiset(
        [
            ([[["[[1]]"]]], True, "1", [(1.0, None)], str(10**40), None),
            ([], None, '{"a":1}', [(0.5, "1"), None], "1", None),
        ]
    )
