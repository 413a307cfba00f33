"""Synthetic dataset sampled from small pools of edge-case values to produce many ties, nulls and duplicates."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NOW, utc_timestamp, day

MICROSECOND = timedelta(microseconds=1)

CUSTOMER_IDS = [
    None,
    "",
    " ",
    "\t",
    " C1",
    "C1 ",
    "c1",
    "null",
    "\U0001f600",
    "～",
    *(f"C{n}" for n in range(40)),
]
EVENT_IDS = [None, "", " ", " ev-1", "EV-1", *(f"ev-{n}" for n in range(120))]
EVENT_TYPES = ["click", "click", "Click", "", " view", "view", "\U0001f600", "～"]
NAMES = [None, "", "  ", " Ann ", "Ann", "Åsa", " Bo", 'a "b"\n', "x" * 300]
EMAILS = [
    None,
    "",
    " ",
    "ÉVA@example.test ",
    "éva@example.test",
    *(f"U{n}@example.test" for n in range(400)),
]
COUNTRIES = [
    None,
    "",
    " ",
    "us",
    " US",
    "01",
    "N/A",
    "a=b%41",
    "日本",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
    "..",
]
PAST_TIMESTAMPS = [
    None,
    utc_timestamp(1),
    utc_timestamp(2) - MICROSECOND,
    utc_timestamp(10, 12),
    utc_timestamp(25),
    utc_timestamp(26),
    NOW,
    datetime(1500, 3, 1, tzinfo=UTC),
]
PAST_TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2026",
    "1790000004321",
    "2026-02-30",
    "2026-09-01T24:00:00Z",
    "2026-09-01",
    "2026-09-01 23:59:59.999999",
    "2026-09-02T01:00:00+05:30",
    "2026-09-01T19:30:00Z",
    "1969-12-31T20:00:00.5-03:00",
    "2026-09-28T02:00:00Z",
]
MALFORMED_LINES = [
    *("", " \t", "{", "{}", "null", "5", '"text"'),
    *('[{"event_id": "in-array"}]', '{"event_id": "a"} {}', "{'a': 1}"),
]
FILE_NAMES = [
    "events-0000.json",
    "events-0001.json",
    "Events-0002.json",
    "_hidden",
    "a b+c%20:é/d",
    "",
]

# Errors that fail the quality gate for a whole batch occur only on this day, so that the other days get published.
BAD_DAY = day(3)
DAYS = [day(1), day(2), BAD_DAY, day(7), day(15), day(21), date(2026, 10, 2)]

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
DAY = pa.date32()
EVENT_STRING_FIELDS = {"event_id": TEXT, "customer_id": TEXT, "event_type": TEXT}
CUSTOMER_FIELDS = {
    "customer_id": TEXT,
    "name": TEXT,
    "email": TEXT,
    "country": TEXT,
    "updated_at": TIME,
}
LINE_FIELDS = {
    "line_id": pa.int64(),
    "batch_date": DAY,
    "file_name": TEXT,
    "raw_line": TEXT,
}
CONTEXT_TYPE = pa.struct({"channel": TEXT, "app_version": TEXT})


def write(data_dir: Path, rows: int, seed: int = 0) -> str:
    """Write all tables as Parquet, with about ``rows`` rows per feed table, and return the directory path."""
    rng = Random(seed)
    tables = {
        **_generate_event_tables(rng, rows),
        **_generate_customer_tables(rng, rows),
        **_build_static_tables(),
    }
    for name, (columns, records) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, record)) for record in records], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _random_json_line(rng: Random, fields: dict) -> str:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_LINES)
    extra_fields = {
        "Customer_ID": "other",
        "a.b`c": 1,
        "size": rng.choice([1, 2.0, None]),
    }
    extra_fields |= {
        "mixed": rng.choice([7, ""]),
        "nested": {"k": [1], "K": "x"},
        "tags": [],
        "flag": True,
    }
    payload = {
        name: value
        for name, value in fields.items()
        if rng.random() < 0.97 or name == "event_type"
    }
    payload |= (
        dict(rng.sample(sorted(extra_fields.items()), 1)) if rng.random() < 0.2 else {}
    )
    if rng.random() < 0.05:
        payload["customer_id"] = rng.choice([91, False])
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _generate_event_tables(rng: Random, rows: int) -> dict:
    choice = rng.choice

    def generate_events(timestamps: list, future_timestamp: object) -> list[tuple]:
        events = []
        for batch_date in rng.choices(DAYS, k=rows):
            type_pool, timestamp_pool = (
                ([None, *EVENT_TYPES], [future_timestamp, *timestamps])
                if batch_date == BAD_DAY
                else (EVENT_TYPES, timestamps)
            )
            events.append(
                (
                    choice(EVENT_IDS),
                    choice(CUSTOMER_IDS),
                    choice(type_pool),
                    choice(timestamp_pool),
                    batch_date,
                )
            )
        return events + events[: rows // 10]

    future_timestamp_str = "2026-09-28T02:00:00.000001Z"
    contexts = [
        None,
        {"channel": None, "app_version": ""},
        {"channel": "web", "app_version": "1"},
    ]
    raw_rows = [
        (
            *fields,
            choice([None, 1.5, float("nan")]),
            choice(contexts),
            choice(NAMES),
            batch_date,
        )
        for *fields, batch_date in generate_events(
            PAST_TIMESTAMP_STRINGS, future_timestamp_str
        )
    ]
    lines = [
        (
            line_id,
            batch_date,
            choice(FILE_NAMES),
            _random_json_line(
                rng, dict(zip([*EVENT_STRING_FIELDS, "event_timestamp"], fields))
            ),
        )
        for line_id, (*fields, batch_date) in enumerate(
            generate_events(PAST_TIMESTAMP_STRINGS, future_timestamp_str)
        )
        if batch_date <= day(15)
    ]
    staging_rows = [
        (*fields, NOW) for fields in generate_events(PAST_TIMESTAMPS, NOW + MICROSECOND)
    ]
    curated_by_id = {
        row[0]: row
        for row in generate_events(PAST_TIMESTAMPS, NOW + MICROSECOND)[: rows // 4]
        if row[0] is not None
    }
    typed_columns = {**EVENT_STRING_FIELDS, "event_timestamp": TIME}
    extra_columns = {"amount": pa.float64(), "context": CONTEXT_TYPE, "detail": TEXT}
    return {
        "raw_events": (
            {
                **EVENT_STRING_FIELDS,
                "event_timestamp": TEXT,
                **extra_columns,
                "batch_date": DAY,
            },
            raw_rows,
        ),
        "event_lines": (LINE_FIELDS, lines),
        "staging_events": (
            {**typed_columns, "batch_date": DAY, "processed_at": TIME},
            staging_rows,
        ),
        "curated_events": (typed_columns, curated_by_id.values()),
    }


def _generate_customer_tables(rng: Random, rows: int) -> dict:
    choice = rng.choice

    def generate_customers(timestamps: list) -> list[tuple]:
        email_pools = [EMAILS[:3], EMAILS, EMAILS[:40]]
        return [
            (
                choice(CUSTOMER_IDS),
                choice(NAMES),
                choice(choice(email_pools)),
                choice(COUNTRIES),
                choice(timestamps),
            )
            for _ in range(rows)
        ]

    raw_rows = [
        (seq, *fields, choice(DAYS))
        for seq, fields in enumerate(generate_customers(PAST_TIMESTAMPS))
    ]
    file_names = ["customers.json"] * 5 + ["customers.json.tmp"]
    lines = [
        (
            line_id,
            choice(DAYS[:2]),
            choice(file_names),
            _random_json_line(rng, dict(zip(CUSTOMER_FIELDS, fields))),
        )
        for line_id, fields in enumerate(
            generate_customers(
                [*PAST_TIMESTAMP_STRINGS, 1790000000, -1, 1790000000.0, True]
            )
        )
    ]
    if rows:
        lines += [
            (-1, day(7), "customers.json", " "),
            (-2, day(15), "customers.json", '{"customerId": "C1"}'),
        ]
    ingested_rows = [
        (*fields, choice(DAYS), NOW) for fields in generate_customers(PAST_TIMESTAMPS)
    ]
    valid_by_key = {
        (row[0], row[5]): row
        for row in ingested_rows
        if row[0] is not None and row[5] != BAD_DAY
    }
    staging_rows = [
        *valid_by_key.values(),
        *(row for row in ingested_rows if row[5] == BAD_DAY),
    ]
    curated_by_id = {
        fields[0]: fields
        for fields in generate_customers(PAST_TIMESTAMPS)[: rows // 10]
        if fields[0] is not None
    }
    return {
        "raw_customers": (
            {"seq": pa.int64(), **CUSTOMER_FIELDS, "batch_date": DAY},
            raw_rows,
        ),
        "customer_lines": (LINE_FIELDS, lines),
        "staging_customers": (
            {**CUSTOMER_FIELDS, "ingestion_date": DAY, "processed_at": TIME},
            staging_rows,
        ),
        "curated_customers": (CUSTOMER_FIELDS, curated_by_id.values()),
    }


def _build_static_tables() -> dict:
    landing_files = [
        ("events", day(1), "_SUCCESS", utc_timestamp(2, 4), None),
        ("events", day(1), "events-0000.json", utc_timestamp(2), None),
        ("events", day(1), "events-0009.json", utc_timestamp(2), None),
        ("events", day(2), "_SUCCESS", utc_timestamp(3, 4) + MICROSECOND, 0),
        ("events", BAD_DAY, "_SUCCESS", utc_timestamp(4), 5),
        ("events", day(7), "_success", utc_timestamp(8), None),
        ("events", day(15), "_SUCCESS", utc_timestamp(16), None),
        ("customers", day(7), "_SUCCESS", utc_timestamp(8), None),
        ("customers", day(1), "customers.json", utc_timestamp(2, 2, 30), 1),
        ("customers", day(2), "customers.json", utc_timestamp(3, 2, 31), None),
    ]
    rules = [
        ("staging_events", "event_id", "not_null", None, None),
        ("staging_events", "event_id", "not_null", 3, 100),
        ("staging_events", "event_timestamp", "unique", None, 0),
        ("staging_events", "event_type", "allowed", None, 80),
        ("staging_events", "event_type", "max_length", 1, 50),
        ("staging_events", "event_type", "max_length", None, 50),
        ("staging_events", "batch_date", "allowed", None, 0),
        ("staging_events", "Event_ID", "not_null", None, 0),
        ("staging_customers", "name", "allowed", None, -1),
        ("staging_customers", "email", "unique", None, 2**31 - 1),
        ("staging_customers", "country", "max_length", -1, 0),
        ("staging_customers", "country", "NOT_NULL", None, 0),
        ("raw_events", "event_id", "not_null", None, 0),
    ]
    allowed_values = [
        ("event_type", "click", 0.3),
        ("event_type", "view", float("nan")),
        ("event_type", "", 1.5),
        ("event_type", "unused", 0.05),
        ("country", "us", None),
        ("Country", "01", 0.5),
    ]
    file_columns = {
        "feed": TEXT,
        "batch_date": DAY,
        "file_name": TEXT,
        "landed_at": TIME,
        "expected_files": pa.int32(),
    }
    rule_columns = {"table_name": TEXT, "column_name": TEXT, "rule_kind": TEXT}
    return {
        "landing_files": (
            {"object_path": TEXT, **file_columns},
            [(str(n), *row) for n, row in enumerate(landing_files)],
        ),
        "quality_rules": (
            {
                "rule_id": pa.int64(),
                **rule_columns,
                "max_length": pa.int32(),
                "max_percent": pa.int32(),
            },
            [(rule_id, *rule) for rule_id, rule in enumerate(rules)],
        ),
        "allowed_values": (
            {"field_name": TEXT, "allowed_value": TEXT, "expected_share": pa.float64()},
            allowed_values,
        ),
        "key_accounts": (
            {"customer_id": TEXT, "tier": TEXT, "account_team": TEXT},
            [("C1", "gold", None), ("", None, "north"), ("nobody", "gold", "south")],
        ),
    }
