"""Aggregate the six monitored metrics into 15-minute buckets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lit, row_number

from feedgauge.functions.anomaly import WEEKLY_LAGS
from feedgauge.functions.metrics import ctr, sum_columns
from feedgauge.functions.periods import (
    bucket_end,
    bucket_start,
    date_of,
    is_late_arrival,
)
from feedgauge.operators.events import union_app_events, event_counts

FEED_METRICS = ("active_users_feed", "views", "likes", "ctr")
METRICS = (*FEED_METRICS, "active_users_messages", "sent_messages")
COUNTS = tuple(name for name in METRICS if name != "ctr")


def bucketed_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, add the bucket start `ts`, and flag rows arriving after it closed."""
    bucket_columns = {"ts": bucket_start("time"), "is_late": is_late_arrival()}
    return union_app_events(feed, messages).withColumns(bucket_columns)


def aggregate_buckets(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-bucket metrics from `bucketed_events`; counts are 0 for a log with no rows.

    Shuffling by bucket and user avoids skew from both high-traffic buckets and heavy users.
    """
    users = events.groupBy(*by, "ts", "user_id").agg(*event_counts())
    totals = users.groupBy(*by, "ts").agg(
        count_if(col("feed_rows") > 0).alias("active_users_feed"),
        count_if(col("sent_messages") > 0).alias("active_users_messages"),
        *sum_columns("views", "likes", "sent_messages"),
    )
    return totals.withColumn("ctr", ctr()).select(*by, "ts", *METRICS)


def filter_monitored(buckets: DataFrame) -> DataFrame:
    """Keep the buckets eligible for anomaly detection: those with rows in both logs."""
    return buckets.filter((col("active_users_feed") > 0) & (col("sent_messages") > 0))


def monitored_buckets(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics from `bucketed_events` for the buckets that pass `filter_monitored`."""
    return filter_monitored(aggregate_buckets(events, by))


def unpivot_metrics(
    buckets: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per bucket and `metric`, with its `current_value`."""
    as_doubles = buckets.withColumns(
        {name: col(name).cast("double") for name in metrics}
    )
    return as_doubles.unpivot([*by, "ts"], list(metrics), "metric", "current_value")


def weeks_late() -> Column:
    """Count the checks a row arrived too late for: its own bucket's and those at weekly lags."""
    cutoffs = (bucket_end() + lit(timedelta(days=lag)) for lag in (0, *WEEKLY_LAGS))
    return sum((col("arrived_at") >= cutoff).cast("int") for cutoff in cutoffs)


def user_counts(
    events: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Count `bucketed_events` per bucket, user and log. Counts are additive across batches.

    `also` lists additional aggregates to compute in the same pass.
    """
    late_rows = count_if("is_late").alias("late_rows")
    counts = events.groupBy("ts", "user_id", "in_feed", *by).agg(
        *event_counts(), late_rows, *also
    )
    return counts.withColumn("event_date", date_of("ts")).drop("feed_rows")


def with_active_user_counts(users: DataFrame) -> DataFrame:
    """Add active-user counts to `user_counts`, using `is_first` to count a user once per bucket."""
    logs = {
        "active_users_feed": col("in_feed"),
        "active_users_messages": ~col("in_feed"),
    }
    return users.withColumns(
        {n: (col("is_first") & log).cast("long") for n, log in logs.items()}
    )


def gains_by_lateness(users: DataFrame) -> DataFrame:
    """Compute the `COUNTS` deltas per bucket and `weeks_late`, relative to earlier arrivals."""
    arrival_window = Window.partitionBy("ts", "user_id", "in_feed").orderBy(
        "weeks_late"
    )
    flagged = users.withColumn("is_first", row_number().over(arrival_window) == 1)
    return (
        with_active_user_counts(flagged)
        .groupBy("ts", "weeks_late")
        .agg(*sum_columns(*COUNTS))
    )
