"""Tests that estimates meet their error bounds, samples are unbiased, and baselines match or beat naive models."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.feeds import EVENTS
from millrace.operators.baselines import forecast_hourly_volume
from millrace.operators.sampling import sample_per_group
from millrace.operators.sketches import approx_frequent_keys
from millrace.queries import estimates
from millrace.sources.dataset import TABLE_SCHEMAS
from tests.support import make_arrow_table, utc_timestamp, to_multiset, day, make_df


@pytest.fixture(params=["larger_data", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    batches = group_by_key(
        read_table_rows(data_dir, "raw_events", "batch_date", "event_id", "customer_id")
    )
    report = sorted(estimates.approx_distinct_keys(spark, data_dir).collect())
    assert {row.batch_date: row.row_count for row in report} == {
        batch_date: len(rows) for batch_date, rows in batches.items()
    }
    for index, column in enumerate(["event_ids", "customer_ids"]):
        cumulative_ids = set()
        for row in report:
            batch_ids = {ids[index] for ids in batches[row.batch_date]} - {None}
            cumulative_ids |= batch_ids
            assert row[column] == pytest.approx(len(batch_ids), rel=0.05)
            assert row[f"{column}_to_date"] == pytest.approx(
                len(cumulative_ids), rel=0.05
            )


def assert_frequency_estimates(report, exact_counts):
    total = exact_counts.total()
    estimated_counts = {key: count for key, count, _ in report}
    assert all(row.total_rows == total for row in report)
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= 0.005 * total >= abs(exact_counts[key] - count)
        for key, count in estimated_counts.items()
    )


def test_heavy_hitters_include_frequent_customers_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts = Counter(
        key
        for (key,) in read_table_rows(data_dir, "raw_events", "customer_id")
        if key is not None
    )
    assert_frequency_estimates(
        estimates.approx_heavy_customers(spark, data_dir).collect(), exact_counts
    )


@pytest.mark.parametrize("partitions", [1, 100])
def test_detects_heavy_hitter_at_threshold_among_many_rare_keys(spark, partitions):
    row_id = F.col("id")
    key = (
        F.when(row_id < 2_000, "first")
        .when(row_id >= 199_001, "too light")
        .otherwise(row_id.cast("string"))
    )
    report_df = approx_frequent_keys(
        spark.range(200_000, numPartitions=partitions).select(key.alias("key")),
        "key",
        0.01,
    )
    exact_counts = Counter(
        {
            "first": 2_000,
            "too light": 999,
            **dict.fromkeys(map(str, range(2_000, 199_001)), 1),
        }
    )
    assert_frequency_estimates(report_df.collect(), exact_counts)


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    rows = read_table_rows(
        data_dir, "staging_events", "batch_date", "processed_at", "event_timestamp"
    )
    batches = group_by_key(
        (batch_date, (processed_at - event_time).total_seconds())
        for batch_date, processed_at, event_time in rows
        if event_time
    )
    report = estimates.approx_lag_quantiles(spark, data_dir).collect()
    assert sorted(row.batch_date for row in report) == sorted(batches)
    for row in report:
        lags = sorted(lag for (lag,) in batches[row.batch_date])
        assert (row.timed_rows, row.max_lag) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            lower_rank, upper_rank = (
                bisect_fn(lags, row[f"p{percentile}_lag"]) / len(lags)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.005 <= percentile / 100 <= upper_rank + 0.005
            )


def test_published_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    published_ids = {
        key for (key,) in read_table_rows(data_dir, "curated_events", "event_id")
    }
    batches_by_id = group_by_key(
        read_table_rows(data_dir, "staging_events", "event_id", "batch_date")
    )
    first_batch_by_id = {
        key: min(batches)[0]
        for key, batches in batches_by_id.items()
        if key is not None
    }
    results = list(
        to_multiset(estimates.approx_published_screen(spark, data_dir)).elements()
    )
    assert to_multiset(row[:2] for row in results) == to_multiset(
        first_batch_by_id.items()
    )
    assert all(flagged for key, _, flagged in results if key in published_ids)
    unpublished_flags = [
        flagged for key, _, flagged in results if key not in published_ids
    ]
    assert sum(unpublished_flags) <= 0.01 * len(unpublished_flags) + 10


def test_sample_contains_rejected_rows_from_every_group(spark, data_dir):
    rejected_by_group = defaultdict(Counter)
    for batch_date, *values in read_table_rows(
        data_dir, "raw_events", "batch_date", *EVENTS.fields
    ):
        null_fields = [
            name
            for name, value in zip(EVENTS.fields, values)
            if value is None and name != "event_type"
        ]
        if null_fields:
            rejected_by_group[batch_date, f"null_{null_fields[0]}"][tuple(values)] += 1
    samples_by_group = group_by_key(
        (row[:2], *row[2:])
        for row in estimates.rejected_events_sample(spark, data_dir).collect()
    )
    assert samples_by_group.keys() == rejected_by_group.keys()
    for group, rows in samples_by_group.items():
        group_size = rejected_by_group[group].total()
        assert sorted(row[:2] for row in rows) == [
            [i + 1, group_size] for i in range(min(5, group_size))
        ]
        assert Counter(tuple(row[2:]) for row in rows) <= rejected_by_group[group]


def test_sampling_is_uniform_with_duplicate_rows(spark):
    value = F.greatest(F.col("id") % 20, F.lit(9))
    df = spark.range(1_000_000).select(
        F.floor(F.col("id") / 20).alias("trial"), value.alias("value")
    )
    sample_counts = dict(
        sample_per_group(df, ["trial"], size=3).groupBy("value").count().collect()
    )
    assert sample_counts.pop(9) == pytest.approx(75_000, rel=0.01)
    assert list(sample_counts.values()) == pytest.approx([7_500] * 10, rel=0.04)


def test_sample_depends_only_on_data_and_seed(spark):
    df = spark.range(1_000).select(
        (F.col("id") % 10).alias("trial"), (F.col("id") % 70).alias("value")
    )
    sample_df = sample_per_group(df, ["trial"], size=3)
    assert to_multiset(
        sample_per_group(df.repartition(3), ["trial"], size=3)
    ) == to_multiset(sample_df)
    assert to_multiset(sample_per_group(df, ["trial"], size=3, seed=1)) != to_multiset(
        sample_df
    )


def test_forecast_error_is_at_most_ten_percent_above_hourly_mean_baseline(
    spark, data_dir
):
    timestamps = read_table_rows(data_dir, "staging_events", "event_timestamp")
    hourly_counts = Counter(
        timestamp.replace(minute=0, second=0, microsecond=0)
        for (timestamp,) in timestamps
        if timestamp
    )
    hourly_means = [
        mean(
            hourly_counts[utc_timestamp(day_of_month, hour)]
            for day_of_month in range(1, 22)
        )
        for hour in range(24)
    ]
    forecast_rows = sorted(
        to_multiset(estimates.expected_hourly_volume(spark, data_dir)).elements()
    )
    assert [row[:2] for row in forecast_rows] == [
        (utc_timestamp(*day_hour), hourly_counts[utc_timestamp(*day_hour)])
        for day_hour in product(range(22, 28), range(24))
    ]
    assert all(
        expected >= 0 and too_low == (actual < expected / 2)
        for _, actual, expected, too_low in forecast_rows
    )
    forecast_error = sum(
        abs(actual - expected) for _, actual, expected, _ in forecast_rows
    )
    assert forecast_error <= 1.1 * sum(
        abs(actual - hourly_means[hour_start.hour])
        for hour_start, actual, _, _ in forecast_rows
    )


def test_forecast_learns_weekend_seasonality_from_training_data_only(spark):
    def typical_volume(day_of_month, hour):
        return (1 if day(day_of_month).weekday() >= 5 else 3) * (2 if hour >= 12 else 1)

    training_rows = [
        (utc_timestamp(*day_hour),)
        for day_hour in product(range(1, 22), range(24))
        for _ in range(typical_volume(*day_hour))
    ]
    df = make_df(
        spark, "time timestamp", *training_rows, *[(utc_timestamp(22, 5),)] * 500
    )
    forecast_df = forecast_hourly_volume(df, "time", day(1), day(22), day(27)).drop(
        "actual_rows"
    )
    assert to_multiset(forecast_df) == to_multiset(
        (utc_timestamp(*day_hour), float(typical_volume(*day_hour)))
        for day_hour in product(range(22, 28), range(24))
    )


def test_anomalous_batches_are_flagged_with_top_feature(spark, tmp_path):
    def make_batch(
        batch_day,
        base_size=400,
        event_type="view",
        customer_id="C1",
        event_time=None,
        distinct_ids=400,
    ):
        shared_values = (
            event_time or utc_timestamp(batch_day, 12),
            day(batch_day),
            utc_timestamp(batch_day + 1, 2),
        )
        return [
            (
                f"e{i % distinct_ids}",
                customer_id,
                event_type if i % 2 else "click",
                *shared_values,
            )
            for i in range(base_size - batch_day)
        ]

    anomalies = {
        3: ("row_count", make_batch(3, base_size=100)),
        7: ("mix_distance", make_batch(7, event_type="error")),
        9: ("null_customer_id_rate", make_batch(9, customer_id=None)),
        11: ("late_rate", make_batch(11, event_time=utc_timestamp(1))),
        15: ("duplicate_rate", make_batch(15, distinct_ids=300)),
    }
    rows = [
        row
        for batch_day in range(1, 29)
        for row in (
            anomalies[batch_day][1] if batch_day in anomalies else make_batch(batch_day)
        )
    ]
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["staging_events"], rows),
        tmp_path / "staging_events.parquet",
    )
    scores = estimates.batch_anomaly_scores(spark, str(tmp_path)).collect()
    assert len(scores) == 28
    detected = {
        row.batch_date.day: row.top_feature for row in scores if row.is_anomalous
    }
    assert detected == {
        batch_day: feature for batch_day, (feature, _) in anomalies.items()
    }


def test_every_batch_gets_a_finite_score(spark, data_dir):
    scores = estimates.batch_anomaly_scores(spark, data_dir).collect()
    assert to_multiset((row.batch_date,) for row in scores) == to_multiset(
        set(read_table_rows(data_dir, "staging_events", "batch_date"))
    )
    assert all(0 <= row.anomaly_score < float("inf") for row in scores)
