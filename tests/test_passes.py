"""Tests that incremental jobs minimize log scans and still handle edge-case rows."""

import pytest
from pyspark.sql.functions import udf

from feedgauge import streaming
from feedgauge.plans import slices_sql
from feedgauge.sources import logs as readers
from feedgauge.streaming import monitoring_sql
from tests.support import (
    make_feed_action,
    assert_matches_sql,
    to_datetime,
    index_by_key,
    message,
    generate_edge_case_tables,
)


@pytest.fixture
def passes(spark, monkeypatch):
    """Return a callable that reports the number of passes over the edge-case logs so far."""
    tables = generate_edge_case_tables()
    original_declared = readers._declared
    rows_read = spark.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    count_row_udf = udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        readers,
        "_declared",
        lambda *args: original_declared(*args).filter(count_row_udf()),
    )
    return lambda: rows_read.value / len(
        tables["feed_actions"] + tables["message_actions"]
    )


def test_alert_stream_reads_each_row_once(spark, unruly, passes):
    alerts_df = streaming.anomaly_alert_stream(spark, unruly)
    assert_matches_sql(alerts_df, unruly, monitoring_sql.ON_TIME_ALERTS)
    assert passes() == 1


def test_alert_history_tracks_counts_and_latest_arrivals_for_edge_case_rows(
    spark, logs, out
):
    event_time = "2025-03-07 19:20"
    feed = [
        *[make_feed_action(1, event_time)] * 2,
        make_feed_action(1, event_time, None, "2025-03-07 19:29"),
        make_feed_action(None, event_time, "like", "2025-03-07 19:10"),
        make_feed_action(1, event_time, arrived="2025-03-08"),
        make_feed_action(2, event_time, arrived_at=None),
    ]
    source = logs(feed_actions=feed, message_actions=[message(1, None, event_time)] * 2)
    streaming.anomaly_alert_stream(spark, source, out)
    # This row changes no counts, but it advances the feed's latest arrival time.
    logs(feed_actions=[make_feed_action(1, event_time, "", "2025-03-09")])
    streaming.anomaly_alert_stream(spark, source, out)

    history = index_by_key(
        spark.read.parquet(f"{out}/alert_history").drop("ts", "month"), "weeks_late"
    )
    assert {
        weeks_late: list(row.values())[1:] for weeks_late, row in history.items()
    } == {
        0: [2, 2, 1, 1, 2, 0, to_datetime("2025-03-07 19:29"), to_datetime(event_time)],
        1: [0, 1, 0, 0, 0, 1, to_datetime("2025-03-09"), None],
        None: [1, 1, 0, 0, 0, 0, None, None],
    }


def test_slice_stream_reads_each_row_once(spark, unruly, passes):
    slices_df = streaming.daily_slices_stream(spark, unruly)
    assert_matches_sql(slices_df, unruly, slices_sql.DAILY_SLICES)
    assert passes() == 1


def test_message_with_null_receiver_is_not_treated_as_null_profile(spark, logs, out):
    def append_and_collect_totals(**tables):
        slices_df = streaming.daily_slices_stream(spark, logs(**tables), out)
        return [tuple(row)[1:] for row in slices_df.collect()]

    day = "2025-03-07"
    null_profile = dict.fromkeys(["age", "gender", "os"])
    feed = [
        make_feed_action(user_id, day, action, **null_profile)
        for user_id in (1, 2, None)
        for action in ("view", None)
    ]
    message_pairs = [(1, None), (1, None), (3, None), (3, 1), (3, 1), (3, 2), (None, 1)]
    # User 2 only receives messages and user 3 has no profile, so only messages to user 1 count.
    initial_totals = append_and_collect_totals(
        feed_actions=feed,
        message_actions=[message(*pair, day) for pair in message_pairs],
    )
    assert initial_totals == [("gender", "male", 3, 0, 0, 0, 2, 3)]
    updated_totals = append_and_collect_totals(
        feed_actions=feed, message_actions=[message(2, None, day), message(3, 1, day)]
    )
    assert updated_totals == [("gender", "male", 6, 0, 0, 0, 3, 5)]


def test_feed_and_messages_do_not_match_on_null_event_date(spark, logs):
    source = logs(
        feed_actions=[make_feed_action(1, None)], message_actions=[message(1, 2, None)]
    )
    slices_df = streaming.daily_slices_stream(spark, source).filter("dimension = 'os'")
    assert slices_df.collect() == [(None, "os", "iOS", 1, 0, 0, 0, 0, 0)]
