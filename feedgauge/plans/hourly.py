"""Exploratory analysis of hourly active users (`hau`) before modelling.

`posts` is the hourly count of feed rows with a non-null `post_id`. Both measures are 0 for hours
without rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedgauge.functions.accuracy import accuracy_metrics
from feedgauge.functions.periods import HOURS_PER_DAY, date_of
from feedgauge.functions.smoothing import Prior
from feedgauge.operators import series
from feedgauge.operators.forecasting import build_forecast_horizon
from feedgauge.operators.series import (
    EXPANDING,
    MEASURES,
    ROLLING,
    HOURS_PER_WEEK,
    Timeline,
)
from feedgauge.plans.defaults import HISTORY_END, HISTORY_START, HOLDOUT_START
from feedgauge.sources.logs import read_feed


def hourly_activity(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    holdout_start: date = HOLDOUT_START,
    horizon: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Build the modelling table: hours labelled train or test, plus future hours with null measures."""
    timeline = Timeline(first_day, last_day)
    hourly_df = series.explode_series(
        hourly_series(spark, source, timeline), timeline, horizon
    )
    segment = (
        when(col("step") >= timeline.hours, "future")
        .when(col("step") >= timeline.step_of(holdout_start), "test")
        .otherwise("train")
    )
    return hourly_df.select("hour_time", segment.alias("segment"), *MEASURES)


def hourly_heatmap(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Pivot HAU to one row per day and one column per hour to show daily seasonality."""
    timeline = Timeline(first_day, last_day)
    hourly_df = series.explode_series(hourly_series(spark, source, timeline), timeline)
    hour_cols = (
        F.max(when(col("step") % HOURS_PER_DAY == hour, col("hau"))).alias(
            f"h{hour:02}"
        )
        for hour in range(HOURS_PER_DAY)
    )
    return hourly_df.groupBy(date_of("hour_time").alias("event_date")).agg(*hour_cols)


def hau_posts_correlation(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Correlate `hau` with `posts` over non-empty hours to assess `posts` as a regressor."""
    feed = read_timeline_feed(spark, source, Timeline(first_day, last_day))
    return series.compute_correlation(series.compute_hourly_counts(feed))


def posts_coefficients(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    holdout_start: date = HOLDOUT_START,
    prior_mean: float = Prior.mean,
    prior_deviation: float = Prior.deviation,
) -> DataFrame:
    """Estimate additional active users per post action after removing shared daily seasonality.

    Returns one row each for the OLS, ridge, non-negative and lasso fits, all trained on the hours
    before `holdout_start`. The non-negative fit is shrunk towards `prior_mean`.
    """
    timeline = Timeline(first_day, holdout_start - timedelta(days=1))
    hourly_df = series.explode_series(hourly_series(spark, source, timeline), timeline)
    return series.estimate_posts_effect(hourly_df, Prior(prior_mean, prior_deviation))


def backtest_fold_scheme(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Return the train/test boundaries, means and error scale of each expanding and rolling fold.

    `error_scale` is the mean squared difference between consecutive training hours.
    """
    timeline = Timeline(first_day, last_day)
    history = hourly_series(spark, source, timeline)
    folds = series.build_folds(history, timeline, horizon, (EXPANDING, ROLLING))
    return series.describe_folds(folds, timeline)


def seasonal_naive_backtest(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Compute six error metrics per fold for the baseline that repeats the last training day."""
    timeline = Timeline(first_day, last_day)
    folds = series.build_folds(
        hourly_series(spark, source, timeline), timeline, horizon
    )
    naive_predictions = build_forecast_horizon(folds, timeline).withColumnRenamed(
        "naive", "prediction"
    )
    return naive_predictions.groupBy("fold").agg(*accuracy_metrics())


def read_timeline_feed(
    spark: SparkSession, source: str, timeline: Timeline
) -> DataFrame:
    """Read the feed rows in the timeline's date range."""
    return read_feed(spark, source, timeline.first_day, timeline.last_day)


def hourly_series(spark: SparkSession, source: str, timeline: Timeline) -> DataFrame:
    """Read the feed and build its overall `hau` and `posts` time series."""
    return series.build_series(
        series.compute_hourly_counts(read_timeline_feed(spark, source, timeline)),
        timeline,
    )
