"""Sessionize user events by inactivity gap and measure session concurrency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    minute,
)

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.periods import hour_start, seconds_between
from feedgauge.functions.rows import explode_records


def build_activity_spans(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate `union_app_events` output into per-user spans too short to contain a session gap.

    Spans never cross an hour boundary. The time range bounds spans per user at any event volume.
    """
    with_hour = events.withColumn("hour_time", hour_start("time"))
    return with_hour.groupBy(
        "user_id", "hour_time", floor(minute("time") / gap_minutes)
    ).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        bool_or("in_feed").alias("reads"),
        bool_or(~col("in_feed")).alias("writes"),
    )


def sessionize(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's spans into sessions; `is_mixed` flags those with feed and message events."""
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    idle_time = col("first_time") - lag("last_time").over(user_window)
    flagged = spans.withColumn("opens", idle_time > lit(timedelta(minutes=gap_minutes)))
    with_session_id = flagged.withColumn("session", count_if("opens").over(user_window))
    sessions = with_session_id.groupBy("user_id", "session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        (bool_or("reads") & bool_or("writes")).alias("is_mixed"),
    )
    return sessions.drop("session")


def compute_hourly_load(sessions: DataFrame, hours: DataFrame) -> DataFrame:
    """Summarise sessions started and peak concurrent sessions for each `hour_time` in `hours`."""
    duration_seconds = seconds_between(col("first_time"), col("last_time"))
    hourly_starts = sessions.withColumn("hour_time", hour_start("first_time")).groupBy(
        "hour_time"
    )
    hourly_starts = hourly_starts.agg(
        count("*").alias("sessions"),
        count_if("is_mixed").alias("mixed_sessions"),
        avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )
    joined = hours.join(hourly_starts, "hour_time", "left").join(
        _compute_concurrency_deltas(sessions), "hour_time", "left"
    )
    joined = joined.fillna(0, ["sessions", "mixed_sessions", "rise", "change"])
    # The unpartitioned window is safe: it has one row per hour regardless of traffic.
    open_at_start = F.sum("change").over(Window.orderBy("hour_time")) - col("change")
    return joined.withColumn("peak_open", open_at_start + col("rise")).drop(
        "rise", "change"
    )


def _compute_concurrency_deltas(sessions: DataFrame) -> DataFrame:
    """Compute the peak increase (`rise`) and net `change` in open sessions from each hour's start."""
    boundary_events = explode_records(
        {"time": col(name), "opened": int(is_start), "closed": int(not is_start)}
        for name, is_start in (("first_time", True), ("last_time", False))
    )
    boundary_counts = (
        sessions.select(boundary_events)
        .groupBy("time")
        .agg(*sum_columns("opened", "closed"))
    )
    delta = col("opened") - col("closed")
    # End times are inclusive: a session still counts as open at `last_time`.
    running_delta = F.sum(delta).over(
        Window.partitionBy("hour_time").orderBy("time")
    ) + col("closed")
    running_totals = boundary_counts.withColumn(
        "hour_time", hour_start("time")
    ).withColumn("level", running_delta)
    aggs = (F.max("level").alias("rise"), F.sum(delta).alias("change"))
    return running_totals.groupBy("hour_time").agg(*aggs)
