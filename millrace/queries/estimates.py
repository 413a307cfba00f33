"""Low-cost approximate aggregates, samples and learned baselines for monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import EVENTS
from millrace.functions.columns import any_of, first_match
from millrace.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from millrace.operators.baselines import (
    compute_batch_features,
    forecast_hourly_volume,
    score_batches,
)
from millrace.operators.sampling import sample_per_group
from millrace.operators.sketches import (
    approx_cumulative_distinct,
    approx_frequent_keys,
    approx_quantiles_by_group,
    check_key_membership,
)
from millrace.plans.quarantine import REASON, required_event_field_rules
from millrace.queries.defaults import FIRST_DAY, LAST_DAY
from millrace.sources.dataset import Dataset


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of events and customers, for cheap duplicate monitoring."""
    key_columns = {"event_ids": "event_id", "customer_ids": "customer_id"}
    return approx_cumulative_distinct(
        Dataset(spark, data_dir)["raw_events"], key_columns, "batch_date"
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find customer IDs frequent enough to skew a join, with approximate row counts, without shuffling the IDs."""
    return approx_frequent_keys(
        Dataset(spark, data_dir)["raw_events"], "customer_id", min_share
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch quantiles of the lag between event time and processing time, in seconds."""
    lag_seconds = (
        micros_between(F.col("event_timestamp"), F.col("processed_at"))
        / MICROS_PER_SECOND
    )
    lag_df = Dataset(spark, data_dir)["staging_events"].withColumn("lag", lag_seconds)
    quantiles = approx_quantiles_by_group(
        lag_df, "lag", "batch_date", percents=(50, 95, 99), rank_error=0.0005
    )
    return quantiles.withColumnRenamed("count", "timed_rows")


def approx_published_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a replay, flag staged events that may already be published. There are no false negatives."""
    dataset = Dataset(spark, data_dir)
    membership_df = check_key_membership(
        dataset["staging_events"], dataset["curated_events"], EVENTS.key, "batch_date"
    )
    return membership_df.toDF(EVENTS.key, "first_batch", "maybe_published")


def rejected_events_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a small, reproducible random sample of rejected raw events per day and reason, for investigation."""
    rejection_rules = required_event_field_rules()
    rejected_df = Dataset(spark, data_dir)["raw_events"].filter(
        any_of(rejection_rules.values())
    )
    labeled_df = rejected_df.select(
        "batch_date", first_match(rejection_rules).alias(REASON), *EVENTS.fields
    )
    sample_df = sample_per_group(labeled_df, ["batch_date", REASON], size, seed)
    rejected_rows = F.col("group_rows").alias("rejected_rows")
    return sample_df.select(
        "batch_date", REASON, "sample_number", rejected_rows, *EVENTS.fields
    )


def expected_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = FIRST_DAY,
    predict_from: date = date(2026, 9, 22),
    last: date = LAST_DAY,
) -> DataFrame:
    """Fit a baseline of hourly event volume, then flag later hours with less than half the expected volume."""
    staged = Dataset(spark, data_dir)["staging_events"]
    forecast_df = forecast_hourly_volume(
        staged, "event_timestamp", learn_from, predict_from, last
    )
    return forecast_df.withColumn(
        "too_low", F.col("actual_rows") < F.col("expected_rows") / 2
    )


def batch_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each staged batch for anomalies against a learned baseline, and report where it deviates."""
    event_time = F.col("event_timestamp")
    flags = {f"null_{name}_rate": F.col(name).isNull() for name in EVENTS.fields}
    flags |= {
        "late_rate": utc_day(event_time) < F.col("batch_date"),
        "future_rate": event_time > F.col("processed_at"),
    }
    features = compute_batch_features(
        Dataset(spark, data_dir)["staging_events"],
        "batch_date",
        EVENTS.key,
        "event_type",
        flags,
    )
    return score_batches(features, "batch_date", threshold)
