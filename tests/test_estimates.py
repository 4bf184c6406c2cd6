"""Approximate results stay within their error bounds, including in sketch estimation mode."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedgauge import plans, streaming
from feedgauge.operators import sketches
from feedgauge.plans.audience_sql import WEEKLY_FLOW
from feedgauge.plans.slices_sql import SLICED_FEED
from tests.support import (
    make_feed_action,
    list_data_files,
    index_by_key,
    to_records,
    sql,
)

PERIOD_SLICE_KEY = ("grain", "period_start", "dimension", "dimension_value")
COMBINED_LOGS_SQL = """
    SELECT 'feed_actions' AS log_name, user_id, time, arrived_at FROM feed_actions
    UNION ALL SELECT 'message_actions', user_id, time, arrived_at FROM message_actions"""


def assert_user_counts_close(estimated, exact, *key_columns):
    estimated = index_by_key(estimated, *key_columns)
    exact = index_by_key(exact, *key_columns)
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        expected_users = pytest.approx(row["active_users"], rel=0.05, abs=2)
        assert estimated[key] == {**row, "active_users": expected_users}


def test_rollup_estimates_every_period_and_slice(spark, source):
    exact_query = f"""
        SELECT grain, date_trunc(grain, time)::DATE AS period_start, dimension, dimension_value,
            count(DISTINCT user_id) AS active_users
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({SLICED_FEED}))
        GROUP BY ALL"""
    estimated_df = plans.active_users_rollup_approx(spark, source)
    assert_user_counts_close(estimated_df, sql(source, exact_query), *PERIOD_SLICE_KEY)


def test_incremental_rollup_reuses_stored_daily_sketches(spark, logs, out):
    source = logs(
        feed_actions=[make_feed_action(user, "2025-03-03") for user in range(10)]
    )
    plans.active_users_rollup_approx(spark, source, target=out)
    initial_files = list_data_files(out)
    logs(feed_actions=[make_feed_action(user, "2025-03-04") for user in range(5, 20)])
    rollup_df = plans.active_users_rollup_approx(spark, source, date(2025, 3, 4), out)
    assert (
        rollup_df.filter("grain = 'week' and dimension = 'os'").first().active_users
        == 20
    )
    assert set(initial_files) < set(list_data_files(out))


def test_weekly_flow_estimates_all_three_statuses_within_tolerance(spark, source):
    estimated = index_by_key(
        plans.weekly_audience_flow_approx(spark, source), "this_week", "status"
    )
    weeks = to_records(sql(source, WEEKLY_FLOW))
    assert len(estimated) == 3 * len(weeks)
    for week in weeks:
        tolerance = max(0.03 * (week["wau"] - week["gone_users"]), 2)
        for status in ("gone", "retained", "new"):
            actual = estimated[week["this_week"], status]["count_users"]
            assert actual == pytest.approx(week[f"{status}_users"], abs=tolerance)


def test_estimates_stay_within_tolerance_at_high_cardinality(spark):
    first_week = date(2025, 3, 3)
    second_week = date(2025, 3, 10)
    profile = {"age": lit(30), "gender": lit(1), "os": lit("iOS")}
    first_week_df = spark.range(600_000).withColumn("event_date", lit(first_week))
    second_week_df = spark.range(400_000, 900_000).withColumn(
        "event_date", lit(second_week)
    )
    feed_df = (
        first_week_df.union(second_week_df)
        .withColumnRenamed("id", "user_id")
        .withColumns(profile)
    )

    flow = (
        sketches.estimate_weekly_flow(feed_df, second_week)
        .filter(col("this_week") == second_week)
        .collect()
    )
    exact = {"gone": -400_000, "retained": 200_000, "new": 300_000}
    assert {row.status: row.count_users for row in flow} == pytest.approx(
        exact, abs=27_000
    )
    monthly_rows = (
        sketches.roll_up_sketches(sketches.build_daily_sketches(feed_df))
        .filter("grain = 'month'")
        .collect()
    )
    assert [row.active_users for row in monthly_rows] == pytest.approx(
        [900_000] * 3, rel=0.05
    )


def test_stream_estimates_hourly_users_per_service_and_app_wide(spark, source):
    exact_query = f"""
        SELECT date_trunc('hour', time) AS hour_time, service, count(*) AS row_count,
            count(DISTINCT user_id) AS active_users
        FROM (SELECT *, unnest(['app', if(log_name = 'feed_actions', 'feed', 'messenger')])
            AS service FROM ({COMBINED_LOGS_SQL}))
        GROUP BY ALL"""
    estimated_df = streaming.active_users_stream_approx(spark, source)
    assert_user_counts_close(
        estimated_df, sql(source, exact_query), "hour_time", "service"
    )


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    delays_by_log_and_day = defaultdict(list)
    for row in to_records(sql(source, COMBINED_LOGS_SQL)):
        event_time = row["time"]
        delay = (row["arrived_at"] - event_time).total_seconds()
        seconds_to_bucket_end = 900 - event_time.minute % 15 * 60 - event_time.second
        delays_by_log_and_day[row["log_name"], event_time.date()].append(
            (delay, seconds_to_bucket_end)
        )
    actual = index_by_key(
        plans.arrival_delay_quantiles(spark, source), "log_name", "event_date"
    )
    assert actual.keys() == delays_by_log_and_day.keys()
    for key, row in actual.items():
        delays, remaining_seconds = np.array(delays_by_log_and_day[key]).T
        assert (row["row_count"], row["max_delay"]) == (len(delays), delays.max())
        assert row["missed_bucket_rows"] == (delays >= remaining_seconds).sum()
        for percentile in (50, 95, 99):
            delay = row[f"p{percentile}_delay"]
            rank_tolerance = 0.001 * len(delays) + 1
            min_rank = (delays < delay).sum() + 1
            max_rank = (delays <= delay).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(delays)
                <= max_rank + rank_tolerance
            )
