"""Data quality checks for the logs: duplicate and invalid rows, arrival delays and gaps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lead,
    lit,
    percentile_approx,
    when,
)

from feedgauge.functions.metrics import is_like, is_view, sum_columns
from feedgauge.functions.periods import (
    BUCKET,
    bucket_end,
    bucket_start,
    date_of,
    hours_after,
    is_late_arrival,
    seconds_between,
)
from feedgauge.functions.rows import explode_records
from feedgauge.operators.events import event_counts, log_name
from feedgauge.operators.runs import assign_run_ids
from feedgauge.sources.schemas import FEED, MESSAGES

# Hours from the start of an event date to its load at 23:00 on the following day.
NIGHTLY_LOAD_HOURS = 47
DELAY_PERCENTILES = (50, 95, 99)
# The relative rank error of a delay percentile is about 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 2_500


def audit_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, late and early rows per log and day."""
    feed_checks = {
        "missing_target": isnull("post_id"),
        "unknown_action": ~(is_view() | is_like()),
        "missing_profile": isnull("age") | isnull("gender") | isnull("os"),
    }
    message_checks = dict.fromkeys(feed_checks, lit(False))
    message_checks["missing_target"] = isnull("receiver_id")
    return _audit_log(FEED, feed, feed_checks).union(
        _audit_log(MESSAGES, messages, message_checks)
    )


def compute_arrival_delays(events: DataFrame) -> DataFrame:
    """Estimate delay percentiles in seconds per log and day, using mergeable quantile sketches."""
    delay = seconds_between(col("time"), col("arrived_at"))
    quantiles = [percent / 100 for percent in DELAY_PERCENTILES]
    daily_stats = (
        events.withColumns({"is_late": is_late_arrival(), "delay": delay})
        .groupBy(log_name(), "event_date")
        .agg(
            count("*").alias("row_count"),
            count_if("is_late").alias("missed_bucket_rows"),
            F.max("delay").alias("max_delay"),
            percentile_approx("delay", quantiles, DELAY_ACCURACY).alias("delays"),
        )
    )
    percentile_columns = {
        f"p{percent}_delay": col("delays")[i]
        for i, percent in enumerate(DELAY_PERCENTILES)
    }
    return daily_stats.withColumns(percentile_columns).drop("delays")


def find_data_gaps(events: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive 15-minute buckets in which one or both logs have no rows."""
    buckets = (
        events.withColumn("ts", bucket_start("time")).groupBy("ts").agg(*event_counts())
    )
    # With one row per bucket, this unpartitioned window grows with the time range, not the traffic.
    next_ts = lead("ts").over(Window.orderBy("ts"))
    gap_kind = when(col("feed_rows") == 0, "feed_silent").when(
        col("sent_messages") == 0, "messages_silent"
    )
    rows = col("feed_rows") + col("sent_messages")
    intervals = buckets.withColumn("next_ts", next_ts).select(
        explode_records(
            [
                {
                    "gap_kind": gap_kind,
                    "start": col("ts"),
                    "end": bucket_end(),
                    "rows": rows,
                },
                {
                    "gap_kind": "both_silent",
                    "start": bucket_end(),
                    "end": col("next_ts"),
                    "rows": 0,
                },
            ]
        )
    )
    gaps = intervals.filter(col("gap_kind").isNotNull() & (col("end") > col("start")))
    num_buckets = seconds_between(F.min("start"), F.max("end")) / BUCKET.total_seconds()
    return (
        assign_run_ids(gaps, ["gap_kind"], col("start"), col("end"))
        .groupBy("gap_kind", "run")
        .agg(
            F.min("start").alias("gap_start"),
            F.max("end").alias("gap_end"),
            num_buckets.cast("long").alias("buckets"),
            F.sum("rows").alias("unmonitored_rows"),
        )
        .select("gap_start", "gap_end", "gap_kind", "buckets", "unmonitored_rows")
    )


def _audit_log(name: str, log: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    dedup_keys = log.drop("arrived_at", "event_date").columns
    load_time = hours_after(col("event_date"), lit(NIGHTLY_LOAD_HOURS))
    distinct_rows = log.groupBy(*dedup_keys).agg(
        count("*").alias("copies"),
        count_if(col("arrived_at") > load_time).alias("late_rows"),
        count_if(col("arrived_at") < col("time")).alias("early_rows"),
    )
    copies = col("copies")
    by_day = distinct_rows.groupBy(
        lit(name).alias("log_name"), date_of("time").alias("event_date")
    )
    return by_day.agg(
        F.sum(copies).alias("row_count"),
        F.sum(copies - 1).alias("repeated_rows"),
        *(
            F.sum(copies * failed.cast("long")).alias(check)
            for check, failed in checks.items()
        ),
        *sum_columns("late_rows", "early_rows"),
    )
