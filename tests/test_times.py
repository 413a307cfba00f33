"""Tests for strict timestamp parsing and UTC date handling, run with a non-UTC session time zone."""

from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from millrace.functions.times import (
    as_utc,
    day_start,
    epoch_to_timestamp,
    parse_iso_timestamp,
    utc_day,
)
from millrace.operators.periods import (
    build_date_spine,
    data_interval,
    days_to_reprocess,
    filter_interval,
    find_days_with_late_data,
)
from tests.support import utc_timestamp, to_multiset, day, make_df

VALID_TIMESTAMPS = {
    "2026-09-01": utc_timestamp(1),
    "2026-09-01 10:20:30": utc_timestamp(1, 10, 20, 30),
    "2026-09-01T10:20:30.5Z": utc_timestamp(1, 10, 20, 30, 500_000),
    "2026-09-01T23:59:59.999999": utc_timestamp(1, 23, 59, 59, 999_999),
    "2026-09-02T01:00:00+05:30": utc_timestamp(1, 19, 30),
    "2026-09-01 22:00:00.25-03:00": utc_timestamp(2, 1, 0, 0, 250_000),
    "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
    # This time falls in a daylight saving gap in the session time zone.
    "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
}
INVALID_TIMESTAMPS = [
    *(None, "", "now", "2026", "2026-09", "1790000000000", "01/09/2026 10:20"),
    *(
        "2026-02-29",
        "2026-13-01",
        "2026-09-01T24:00:00Z",
        "2026-09-01T10:60:00",
        "2026-09-01\n",
        "２０２６-09-01",
    ),
]


def test_parses_iso_timestamps_and_returns_null_for_invalid_input(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    df = make_df(spark, "text string", *[(text,) for text in expected])
    assert to_multiset(
        df.select("text", parse_iso_timestamp(F.col("text")))
    ) == to_multiset(expected.items())


def test_out_of_range_epoch_seconds_are_null(spark):
    expected = {
        0: datetime(1970, 1, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        1_790_000_000_000: None,
        2**62: None,
    }
    df = make_df(spark, "seconds bigint", *[(seconds,) for seconds in expected])
    assert to_multiset(
        df.select("seconds", epoch_to_timestamp(F.col("seconds")))
    ) == to_multiset(expected.items())


def test_day_boundaries_are_midnight_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    timestamps_df = make_df(
        spark,
        "time timestamp",
        (utc_timestamp(2),),
        (utc_timestamp(1, 23, 59, 59, 999_999),),
        (before_epoch,),
        (None,),
    )
    dates_df = timestamps_df.select(utc_day(F.col("time")).alias("day"))
    expected = [
        (day(2), utc_timestamp(2)),
        (day(1), utc_timestamp(1)),
        (date(1969, 12, 31), datetime(1969, 12, 31)),
        (None, None),
    ]
    assert to_multiset(dates_df.select("day", day_start(F.col("day")))) == to_multiset(
        expected
    )


def test_naive_datetime_is_treated_as_utc():
    assert as_utc(datetime(2026, 9, 1, 2)) == utc_timestamp(1, 2)
    assert as_utc(
        datetime(2026, 9, 1, 4, tzinfo=timezone(timedelta(hours=2)))
    ) == utc_timestamp(1, 2)


def test_consecutive_intervals_have_no_gaps_or_overlaps(spark):
    end_of_day = utc_timestamp(1, 23, 59, 59, 999_999)
    df = make_df(
        spark,
        "time timestamp",
        (utc_timestamp(1),),
        (end_of_day,),
        (utc_timestamp(2),),
        (utc_timestamp(2),),
        (None,),
    )
    assert to_multiset(
        filter_interval(df, "time", *data_interval(day(1)))
    ) == to_multiset([(utc_timestamp(1),), (end_of_day,)])
    assert to_multiset(
        filter_interval(df, "time", *data_interval(day(2)))
    ) == to_multiset([(utc_timestamp(2),), (utc_timestamp(2),)])


def test_bounded_reprocessing_range_includes_days_without_rows(spark):
    batches_df = build_date_spine(spark, [day(1), day(4), day(9)], "batch_date")
    assert days_to_reprocess(batches_df, "batch_date", day(3), day(5)) == [
        day(3),
        day(4),
        day(5),
    ]
    assert days_to_reprocess(batches_df, "batch_date", day(3), None) == [day(4), day(9)]
    assert (
        days_to_reprocess(
            build_date_spine(spark, [], "batch_date"), "batch_date", None, None
        )
        == []
    )


def test_reports_only_days_with_late_arriving_data(spark):
    rows = [
        (utc_timestamp(1), day(1)),
        (utc_timestamp(1), day(3)),
        (utc_timestamp(1), day(3)),
        (utc_timestamp(1), day(6)),
        (utc_timestamp(5), day(4)),
        (None, day(9)),
    ]
    late_days_df = find_days_with_late_data(
        make_df(spark, "time timestamp, batch date", *rows), "time", "batch"
    )
    assert to_multiset(late_days_df) == to_multiset([(day(1), 4, 3, 2, day(6), 5)])
