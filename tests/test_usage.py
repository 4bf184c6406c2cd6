"""Tests for sessionization across reruns and campaign effects against a least-squares reference."""

from datetime import date, timedelta

import numpy as np
import pytest

from feedgauge import plans
from feedgauge.operators.impact import METRICS
from feedgauge.plans import audience_sql, usage_sql
from tests.support import (
    make_feed_action,
    assert_matches_sql,
    index_by_key,
    message,
    make_user_actions,
    sql,
)

CAMPAIGN_DATE = date(2025, 3, 25)


def test_late_event_merges_sessions_across_week_boundary(spark, logs, out):
    source = logs(
        feed_actions=[
            make_feed_action(1, "2025-03-30 23:31"),
            make_feed_action(1, "2025-03-31 00:31"),
        ]
    )
    hourly_rows = plans.app_session_load(spark, source, target=out).collect()
    assert [row.sessions for row in hourly_rows] == [1, 1]
    assert (
        sum(row.sessions for row in plans.app_session_load(spark, source, 60).collect())
        == 1
    )

    logs(message_actions=[message(1, 2, "2025-03-31 00:01", arrived="2025-04-02")])
    hourly_rows = (
        plans.app_session_load(spark, source, target=out).orderBy("hour_time").collect()
    )
    assert [row[1:] for row in hourly_rows] == [
        (1, 1, 3600, 3600, 1),
        (0, 0, None, None, 1),
    ]
    assert_matches_sql(spark.read.parquet(out).drop("week"), source, usage_sql.SESSIONS)


@pytest.mark.parametrize("before, after, quantile", [(28, 14, 2.086), (18, 9, 2.228)])
def test_campaign_effects_match_least_squares_fit(
    spark, source, out, before, after, quantile
):
    study_df = plans.campaign_impact_study(
        spark, source, CAMPAIGN_DATE, before, after, out
    )
    results = index_by_key(study_df, "metric", "event_date")
    totals = spark.read.parquet(f"{out}/totals")
    kpis = index_by_key(sql(source, audience_sql.APP_KPIS), "event_date")
    totals = index_by_key(totals, "metric")
    day_offsets = np.arange(-before, after)
    days = [CAMPAIGN_DATE + timedelta(days=int(offset)) for offset in day_offsets]
    x_pre, x_post = np.split(
        np.column_stack([day_offsets, np.eye(7)[day_offsets % 7]]), [before]
    )
    x_cumulative = x_post.cumsum(axis=0)
    variance_factor = np.arange(1, after + 1) + np.diag(
        x_cumulative @ np.linalg.inv(x_pre.T @ x_pre) @ x_cumulative.T
    )
    assert len(results) == after * len(METRICS)
    for metric in METRICS:
        actual = np.array([kpis.get(day, {}).get(metric, 0) for day in days])
        coefficients = np.linalg.lstsq(x_pre, actual[:before])[0]
        residual_variance = np.square(actual[:before] - x_pre @ coefficients).sum() / (
            before - 8
        )
        effect = np.cumsum(actual[before:] - x_post @ coefficients)
        margin = quantile * np.sqrt(residual_variance * variance_factor)
        expected = {
            "actual": actual[before:],
            "expected": x_post @ coefficients,
            "cumulative_effect": effect,
            "effect_low": effect - margin,
            "effect_high": effect + margin,
        }
        rows = [results[metric, day] for day in days[before:]]
        for column, values in expected.items():
            assert [row[column] for row in rows] == pytest.approx(values, abs=1e-7)
        assert totals[metric]["spans_zero"] == (abs(effect[-1]) <= margin[-1])


def test_new_users_are_first_seen_across_both_logs_on_campaign_date(spark, logs):
    feed = [
        row
        for user_id in (1, 2, 3)
        for row in make_user_actions(user_id, "2025-03-26", 2**user_id, 0)
    ]
    messages = [
        message(1, 3, "2025-03-25"),
        message(2, 3, "2025-03-25"),
        message(2, 3, "2024-01-01"),
    ]
    study_df = plans.campaign_impact_study(
        spark, logs(feed_actions=feed, message_actions=messages)
    )
    views = index_by_key(study_df, "metric", "event_date")["views", date(2025, 3, 26)]
    assert (views["actual"], views["from_newcomers"]) == (14, 2)
