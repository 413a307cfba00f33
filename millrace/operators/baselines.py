"""Historical baselines for detecting anomalies that static rules miss.

Rows are first aggregated to a few metrics per hour or per batch. The window functions run over those aggregates, so
window size depends on the date range rather than the data volume.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import total
from millrace.functions.times import SECONDS_PER_HOUR, is_weekend, utc_day
from millrace.operators.frames import union_all
from millrace.operators.periods import data_interval, filter_interval

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY

# Apply the weekend adjustment only if it reduces the holdout error below this fraction of the unadjusted error.
_REQUIRED_GAIN = 0.9

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Lower bound on the relative spread of daily volume, since a short history can understate its variance.
_MIN_VOLUME_SPREAD = 0.05


def forecast_hourly_volume(
    df: DataFrame,
    time_col: str,
    train_start: date,
    forecast_start: date,
    end_date: date,
) -> DataFrame:
    """Return ``hour_start, actual_rows, expected_rows`` per UTC hour from ``forecast_start`` through ``end_date``.

    The model is trained only on dates in ``[train_start, forecast_start)``. It predicts the hour-of-day mean, scaled
    by a weekday/weekend factor if that clearly reduces the leave-one-week-out cross-validation error.
    """
    hour = F.col("hour")
    is_training = F.col("hour") < (forecast_start - train_start).days * _HOURS_PER_DAY
    hourly_df = _hourly_counts(df, time_col, train_start, end_date).withColumns(
        {
            "known": F.when(is_training, F.col("actual_rows")),
            "hour_of_day": hour % _HOURS_PER_DAY,
            "week": F.floor(hour / _HOURS_PER_WEEK),
            "weekend": is_weekend(utc_day(F.col("hour_start"))),
        }
    )
    unscaled_error, scaled_error = (
        F.sum(F.abs(F.col("known") - F.col("held_out")[model])).over(
            Window.partitionBy()
        )
        for model in ("plain", "scaled")
    )
    use_scaled = scaled_error < _REQUIRED_GAIN * unscaled_error
    return (
        hourly_df.withColumns(
            {"held_out": _predictions(without_own_week=True), "fitted": _predictions()}
        )
        .withColumn(
            "expected_rows",
            F.when(use_scaled, F.col("fitted.scaled")).otherwise(F.col("fitted.plain")),
        )
        .filter(~is_training)
        .select("hour_start", "actual_rows", "expected_rows")
    )


def _hourly_counts(
    df: DataFrame, time_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return ``hour`` (zero-based), ``hour_start`` and ``actual_rows`` for each hour in range, including empty ones."""
    start = data_interval(start_date)[0]
    end = data_interval(end_date)[1]
    start_epoch = int(start.timestamp())
    hour = F.floor((F.unix_seconds(time_col) - start_epoch) / SECONDS_PER_HOUR).alias(
        "hour"
    )
    counts = filter_interval(df, time_col, start, end).groupBy(hour).count()
    hour_spine = df.sparkSession.range(
        (end - start).days * _HOURS_PER_DAY, numPartitions=1
    ).toDF("hour")
    return (
        union_all([counts, hour_spine])
        .groupBy("hour")
        .agg(total("count").alias("actual_rows"))
        .withColumn(
            "hour_start",
            F.timestamp_seconds(start_epoch + F.col("hour") * SECONDS_PER_HOUR),
        )
    )


def _predictions(without_own_week: bool = False) -> Column:
    """Build ``plain`` and ``scaled`` predictions from the training hours, optionally holding out the row's week."""

    def training_mean(*partition_cols: str) -> Column:
        full_window = Window.partitionBy(*partition_cols)
        week_window = Window.partitionBy(*partition_cols, "week")
        total_rows, sample_count = (
            (
                agg.over(full_window) - agg.over(week_window)
                if without_own_week
                else agg.over(full_window)
            )
            for agg in (F.sum("known"), F.count("known"))
        )
        return F.try_divide(total_rows, sample_count)

    hourly_mean = training_mean("hour_of_day")
    day_type_factor = F.coalesce(
        F.try_divide(training_mean("weekend"), training_mean()), F.lit(1.0)
    )
    return F.struct(
        hourly_mean.alias("plain"), (hourly_mean * day_type_factor).alias("scaled")
    )


def compute_batch_features(
    df: DataFrame,
    date_col: str,
    key: str,
    category_col: str,
    flags: Mapping[str, Column],
) -> DataFrame:
    """Compute the daily ``row_count``, the rate of each flag in ``flags``, ``duplicate_rate`` and ``mix_distance``.

    ``mix_distance`` is the total variation distance from the average daily category distribution: the fraction of rows
    that would have to change category to match it.
    """
    row_count = F.sum("rows")
    rates = (
        df.groupBy(date_col, key)
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        )
        .groupBy(date_col)
        .agg(
            row_count.alias("row_count"),
            *[(F.sum(name) / row_count).alias(name) for name in flags],
            (total(F.col("rows") - 1, F.col(key).isNotNull()) / row_count).alias(
                "duplicate_rate"
            ),
        )
    )
    category_counts = (
        df.filter(F.col(date_col).isNotNull()).groupBy(date_col, category_col).count()
    )
    daily_totals = category_counts.groupBy(date_col).agg(
        F.sum("count").alias("day_rows")
    )
    share = F.col("count") / F.col("day_rows")
    mean_share = (
        F.sum(share).over(Window.partitionBy(category_col))
        / daily_totals.select(F.count("day_rows")).scalar()
    )
    mix_distances = (
        category_counts.join(daily_totals, date_col)
        .withColumn("excess", F.greatest(share - mean_share, F.lit(0.0)))
        .groupBy(date_col)
        .agg(F.round(F.sum("excess"), 12).alias("mix_distance"))
    )
    return rates.join(mix_distances, date_col)


def score_batches(features: DataFrame, date_col: str, threshold: float) -> DataFrame:
    """Add ``anomaly_score``, ``top_feature`` and ``is_anomalous`` to the output of ``compute_batch_features``.

    Each feature gets a robust z-score (median/MAD), which tolerates a minority of outlier days. Rates are one-sided, so
    only high values count. Volume is two-sided, with separate weekday and weekend baselines. The spread is floored at
    the batch's sampling noise. The batch score is the maximum feature score.
    """
    row_count = F.col("row_count")
    value = F.col("value")
    sampling_noise = 1 / F.sqrt(row_count)

    def build_feature(
        name: str, stabilised_value: Column, peer_group: Column, min_spread: Column
    ) -> Column:
        fields = {
            "feature": F.lit(name),
            "value": stabilised_value,
            "peers": peer_group,
            "floor": min_spread,
        }
        return F.struct(
            *[expr.alias(field_name) for field_name, expr in fields.items()]
        )

    # These variance-stabilising transforms give every feature a standard error of about 1 / sqrt(row_count).
    feature_structs = [
        build_feature(
            "row_count",
            F.log(row_count),
            is_weekend(F.col(date_col)),
            sampling_noise + _MIN_VOLUME_SPREAD,
        )
    ]
    feature_structs += [
        build_feature(name, 2 * F.asin(F.sqrt(name)), F.lit(True), sampling_noise)
        for name in features.columns
        if name not in (date_col, "row_count")
    ]
    peer_window = Window.partitionBy("feature", "peers")
    deviation = F.col("deviation")
    spread = F.greatest(
        _MAD_TO_SIGMA * F.median(F.abs(deviation)).over(peer_window), "floor"
    )
    scored_deviation = F.when(
        F.col("feature") == "row_count", F.abs(deviation)
    ).otherwise(F.greatest(deviation, F.lit(0.0)))
    top_feature = F.max(F.struct("score", "feature"))
    return (
        features.select("*", F.inline(F.array(*feature_structs)))
        .withColumn("deviation", value - F.median(value).over(peer_window))
        .withColumn("score", scored_deviation / spread)
        .groupBy(*features.columns)
        .agg(
            top_feature["score"].alias("anomaly_score"),
            top_feature["feature"].alias("top_feature"),
        )
        .withColumn("is_anomalous", F.col("anomaly_score") > threshold)
    )
