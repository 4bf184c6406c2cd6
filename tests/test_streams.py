"""Streams reach the batch result whatever the batches, and wherever they are stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedgauge import streaming
from feedgauge.plans import slices_sql
from feedgauge.sources.outbox import OUTBOX_TABLE
from feedgauge.sources.tables import Table
from feedgauge.streaming import live_sql, loading_sql, monitoring_sql
from feedgauge.streaming.monitoring import CHECK_STATE_FILE
from feedgauge.streaming.runner import STATE_SETTINGS
from tests.support import (
    make_feed_action,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    make_experiment,
    message,
    make_user_actions,
    generate_edge_case_tables,
)

EXACT_STREAMS = {
    streaming.bucket_metrics_stream: monitoring_sql.BUCKET_HISTORY,
    streaming.anomaly_alert_stream: monitoring_sql.ON_TIME_ALERTS,
    streaming.weekly_audience_stream: live_sql.WEEKLY_STATUS_COUNTS,
    streaming.experiment_monitor_stream: live_sql.ARM_TOTALS,
    streaming.daily_slices_stream: slices_sql.DAILY_SLICES,
    streaming.message_export_stream: loading_sql.PARSED_MESSAGE_EXPORT,
}


@pytest.fixture
def in_three_files(logs):
    """The unruly tables in no order of time or arrival, with copies of a row in different files."""
    tables = generate_edge_case_tables()
    experiments = tables.pop("experiments")
    for part in range(3):
        logs(**{name: rows[part::3] for name, rows in tables.items()})
    return logs(experiments=experiments)


@pytest.mark.parametrize("job", EXACT_STREAMS, ids=lambda job: job.__name__)
def test_a_stop_midway_loses_and_doubles_nothing(
    spark, in_three_files, out, monkeypatch, job
):
    def then_stop_in_second_batch(write):
        def interrupted(table, rows):
            write(table, rows)
            if any(Path(out).glob("_checkpoint/*/offsets/1")):
                raise InterruptedError("stopped by the test")

        return interrupted

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        for name in ("replace", "append"):
            patch.setattr(Table, name, then_stop_in_second_batch(getattr(Table, name)))
        job(spark, in_three_files, out, files_per_batch=1)

    resumed = job(spark, in_three_files, out, files_per_batch=1)
    assert_matches_sql(resumed, in_three_files, EXACT_STREAMS[job])
    assert_matches_sql(
        job(spark, in_three_files, out), in_three_files, EXACT_STREAMS[job]
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_streams_can_share_an_output_folder(spark, unruly, out):
    for job in (streaming.bucket_metrics_stream, streaming.daily_slices_stream):
        assert_matches_sql(job(spark, unruly, out), unruly, EXACT_STREAMS[job])


def test_a_batch_that_changes_nothing_leaves_the_table_alone(spark, logs, out):
    listed = [make_experiment(1, "2025-03-01", "2025-03-31")]
    source = logs(feed_actions=[make_feed_action(1, "2025-03-03")], experiments=listed)
    streaming.experiment_monitor_stream(spark, source, out)
    files = list_data_files(f"{out}/experiment_arms")
    streaming.experiment_monitor_stream(
        spark, logs(feed_actions=[make_feed_action(2, "2025-04-01")]), out
    )
    assert list_data_files(f"{out}/experiment_arms") == files
    logs(feed_actions=[make_feed_action(1, "2025-03-04")])
    (arm,) = streaming.experiment_monitor_stream(spark, source, out).collect()
    assert (arm.users, arm.views) == (1, 2)


def test_hourly_estimates_do_not_depend_on_batches(spark, in_three_files):
    stepwise = streaming.active_users_stream_approx(
        spark, in_three_files, files_per_batch=1
    )
    assert_rows_equal(
        stepwise, streaming.active_users_stream_approx(spark, in_three_files)
    )


def test_a_late_visit_takes_back_gone_and_new(spark, logs, out):
    def statuses(*days):
        source = logs(feed_actions=[make_feed_action(1, day) for day in days])
        rows = (
            streaming.weekly_audience_stream(spark, source, out)
            .orderBy("this_week")
            .collect()
        )
        return [(row.status, row.count_users) for row in rows]

    assert statuses("2025-03-03", "2025-03-17") == [
        ("new", 1),
        ("gone", -1),
        ("new", 1),
    ]
    assert statuses("2025-03-16 23:59:59") == [
        ("new", 1),
        ("retained", 1),
        ("retained", 1),
    ]


def make_bucket_rows(moment, views):
    return {
        "feed_actions": make_user_actions(1, moment, views, 0),
        "message_actions": [message(1, 2, moment)],
    }


def outbox(spark, out):
    queued = spark.read.schema(OUTBOX_TABLE.schema).parquet(f"{out}/outbox").collect()
    return sorted(
        (row.ts.day, row.topic, row.current_value, row.baseline) for row in queued
    )


@pytest.mark.parametrize("year", [2025, 2431])
@pytest.mark.parametrize("more_views, alerts", [(8, []), (3, [(21, "alert", 5, 10)])])
def test_a_run_split_inside_a_bucket_ends_like_one_run(
    spark, logs, out, year, more_views, alerts
):
    logs(**make_bucket_rows(f"{year}-03-14 19:20", 10))
    streaming.anomaly_alert_stream(
        spark, logs(**make_bucket_rows(f"{year}-03-21 19:20", 2)), f"{out}/split"
    )
    assert outbox(spark, f"{out}/split") == [(21, "provisional_alert", 2, 10)]

    logs(feed_actions=make_user_actions(1, f"{year}-03-21 19:28", more_views, 0))
    source = logs(**make_bucket_rows(f"{year}-03-21 19:35", 1))
    for run in ("split", "whole"):
        streaming.anomaly_alert_stream(spark, source, f"{out}/{run}")
        assert outbox(spark, f"{out}/{run}") == alerts


def test_history_counts_as_it_had_arrived_whenever_it_is_delivered(spark, logs, out):
    logs(**make_bucket_rows("2025-03-07 19:20", 10))
    logs(**make_bucket_rows("2025-03-21 19:20", 10))
    assert streaming.anomaly_alert_stream(
        spark, logs(**make_bucket_rows("2025-03-22", 1)), out
    ).isEmpty()
    # The week between turns up last. Its late rows arrive just before and at the next one's end.
    logs(
        feed_actions=make_user_actions(
            1, "2025-03-14 19:20", 4, 0, arrived="2025-03-21 19:29:59"
        )
    )
    logs(
        feed_actions=make_user_actions(
            1, "2025-03-14 19:20", 99, 0, arrived="2025-03-21 19:30:00"
        )
    )
    streaming.anomaly_alert_stream(
        spark, logs(**make_bucket_rows("2025-03-14 19:20", 30)), out
    )
    assert outbox(spark, out) == [(14, "alert", 30, 10), (21, "alert", 10, 22)]


def test_a_running_stream_alerts_once_both_logs_have_moved_on(spark, logs, out):
    def wait_until_closed(bucket_start):
        deadline = time.monotonic() + 120
        note = Path(out, "alert_history", CHECK_STATE_FILE)
        while not (note.exists() and bucket_start in note.read_text()):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    logs(**make_bucket_rows("2025-03-28 19:20", 10))
    source = logs(**make_bucket_rows("2025-04-04 19:20", 2))
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            streaming.anomaly_alert_stream, spark, source, out, "1 second"
        )
        try:
            wait_until_closed("2025-04-04 19:00")
            assert outbox(spark, out) == []
            logs(feed_actions=make_user_actions(1, "2025-04-04 19:29", 3, 0))
            logs(**make_bucket_rows("2025-04-04 19:35", 1))
            wait_until_closed("2025-04-04 19:15")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    (alert,) = spark.read.parquet(f"{out}/outbox").collect()
    assert (alert.metric, alert.current_value, alert.baseline) == ("views", 5, 10)
    assert "50.00%" in alert.message
