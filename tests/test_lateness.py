"""Streams with bounded lateness count exactly the on-time rows and evict expired window state."""

import os
from datetime import date, datetime, timedelta
from itertools import batched
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from feedgauge import streaming
from feedgauge.sources.outbox import Outbox
from feedgauge.streaming import live_sql, monitoring_sql
from feedgauge.streaming.runner import STATE_SETTINGS
from tests.support import (
    make_feed_action,
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    message,
    make_user_actions,
    generate_edge_case_tables,
)

WATERMARK_DELAY_MINUTES = 5


@pytest.fixture(scope="module")
def arrivals():
    """Return both edge-case logs in arrival order, including an event with years of clock skew."""
    tables = generate_edge_case_tables()
    tables["feed_actions"].append(
        make_feed_action(1, "2031-01-01", arrived="2025-01-04")
    )
    log_names = ("feed_actions", "message_actions")
    return {
        name: sorted(tables[name], key=itemgetter("arrived_at")) for name in log_names
    }


@pytest.fixture(scope="module")
def in_three_files(arrivals, tmp_path_factory):
    source = tmp_path_factory.mktemp("arrivals")
    batches_per_log = (batched(rows, len(rows) // 3 + 1) for rows in arrivals.values())
    for batches in zip(*batches_per_log):
        # Backdate existing files: streams read in mtime order, and mtime may have one-second resolution.
        for file in source.glob("*/*.parquet"):
            os.utime(file, (file.stat().st_mtime - 60,) * 2)
        append_rows(source, **dict(zip(arrivals, batches)))
    return str(source)


def filter_on_time_rows(arrivals, window_duration):
    """Return the rows that arrive before their window's end plus the watermark delay.

    Windows are aligned to datetime.min, so weekly windows start on a Monday.
    """

    def is_on_time(row):
        window_end = (
            row["time"]
            - (row["time"] - datetime.min) % window_duration
            + window_duration
        )
        return row["arrived_at"] < window_end + timedelta(
            minutes=WATERMARK_DELAY_MINUTES
        )

    return {name: list(filter(is_on_time, rows)) for name, rows in arrivals.items()}


def get_dropped_row_counts(spark, output_dir, stream_name):
    counts_df = spark.read.parquet(f"{output_dir}/{stream_name}_left_out")
    return dict(counts_df.select("event_date", "left_out_rows").collect())


def get_min_state_key(spark, output_dir, stream_name, key_field, operator=0):
    session = spark.newSession()
    for setting, value in STATE_SETTINGS.items():
        session.conf.set(setting, value)
    state_df = session.read.load(
        f"{output_dir}/_checkpoint/{stream_name}", "statestore", operatorId=operator
    )
    return state_df.selectExpr(f"string(min(key.{key_field}))").first()[0]


def test_buckets_close_exactly_once_across_batches_and_restart(
    spark, in_three_files, out, monkeypatch
):
    def inject_failure(*_):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(Outbox, "queue", inject_failure)
        streaming.closed_bucket_alert_stream(
            spark, in_three_files, out, files_per_batch=1
        )

    alerts_df = streaming.closed_bucket_alert_stream(
        spark, in_three_files, out, files_per_batch=1
    )
    assert not alerts_df.isEmpty()
    assert_matches_sql(alerts_df, in_three_files, monitoring_sql.CLOSED_BUCKET_ALERTS)
    closed_buckets_df = spark.read.parquet(f"{out}/closed_buckets").select("ts")
    assert closed_buckets_df.count() == closed_buckets_df.distinct().count()
    month_partitions = [
        file.parent for file in list_data_files(f"{out}/closed_buckets")
    ]
    assert len(month_partitions) == len(set(month_partitions))
    # Stateful operators are numbered from the sink, so the one holding user state has ID 1.
    assert (
        get_min_state_key(spark, out, "closed_buckets", "ts.start", operator=1)
        > "2025-04-07"
    )


def test_allowed_lateness_is_measured_from_bucket_end(spark, logs, out):
    def make_views(count, event_time, arrived_at=None):
        return make_user_actions(
            1,
            f"2025-03-{event_time}",
            count,
            0,
            arrived=arrived_at and f"2025-03-{arrived_at}",
        )

    feed = [
        *make_views(10, "07 19:01"),
        *make_views(10, "07 19:16"),
        *make_views(1, "14 20:00"),
    ]
    # All ten views count, even those arriving six minutes late, just before the cutoff, or a day early.
    feed += make_views(3, "14 19:01") + make_views(5, "14 19:01", "14 19:07")
    feed += make_views(1, "14 19:01", "14 19:19:59") + make_views(
        1, "14 19:01", "13 12:00"
    )
    feed += make_views(6, "14 19:16") + make_views(4, "14 19:16", "14 19:35")
    messages = [
        message(1, 2, event_time) for event_time in {row["time"] for row in feed}
    ]
    source = logs(feed_actions=feed, message_actions=messages)
    alerts = streaming.closed_bucket_alert_stream(spark, source, out).collect()
    assert [row[:4] for row in alerts] == [
        (datetime(2025, 3, 14, 19, 15), "views", 6, 10)
    ]
    assert get_dropped_row_counts(spark, out, "closed_buckets") == {
        date(2025, 3, 14): 4
    }


def test_weekly_stream_drops_rows_beyond_allowed_lateness(
    spark, arrivals, in_three_files, logs, out
):
    flow_df = streaming.weekly_audience_stream(
        spark,
        in_three_files,
        out,
        files_per_batch=1,
        wait_minutes=WATERMARK_DELAY_MINUTES,
    )
    on_time_rows = filter_on_time_rows(arrivals, timedelta(weeks=1))
    assert_matches_sql(flow_df, logs(**on_time_rows), live_sql.WEEKLY_STATUS_COUNTS)
    late_row_count = len(arrivals["feed_actions"]) - len(on_time_rows["feed_actions"])
    assert (
        sum(get_dropped_row_counts(spark, out, "weekly_audiences").values())
        == late_row_count
        > 0
    )


def test_expired_hours_are_evicted_from_state_but_kept_in_output(
    spark, arrivals, in_three_files, logs, out
):
    hourly_df = streaming.active_users_stream_approx(
        spark,
        in_three_files,
        out,
        files_per_batch=1,
        wait_minutes=WATERMARK_DELAY_MINUTES,
    )
    on_time_rows = filter_on_time_rows(arrivals, timedelta(hours=1))
    assert_rows_equal(
        hourly_df, streaming.active_users_stream_approx(spark, logs(**on_time_rows))
    )
    late_row_count = sum(
        len(rows) - len(on_time_rows[name]) for name, rows in arrivals.items()
    )
    assert (
        sum(get_dropped_row_counts(spark, out, "hourly_users").values())
        == late_row_count
        > 0
    )
    assert get_min_state_key(spark, out, "hourly_users", "hour_time") > "2025-04-08"
