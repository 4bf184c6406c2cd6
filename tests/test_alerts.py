from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from feedgauge import plans
from feedgauge.functions.anomaly import deviation, exceeds_threshold, round_baseline
from feedgauge.plans import alerts_sql
from tests.support import (
    append_rows,
    assert_matches_sql,
    index_by_key,
    message,
    make_user_actions,
)

FRIDAYS = [
    datetime(2025, 4, 4, 19, 20) - timedelta(weeks=weeks_ago) for weeks_ago in range(6)
]


@pytest.fixture
def drop_in_views(logs):
    """Build logs where views halve today. The oldest Friday is outside the lookback window."""
    views = [5, 10, 10, 10, 10, 90]
    feed = [
        row
        for time, count in zip(FRIDAYS, views)
        for row in make_user_actions(1, time, count, 0)
    ]
    return logs(
        feed_actions=feed, message_actions=[message(1, 2, time) for time in FRIDAYS]
    )


@pytest.mark.parametrize(
    "value, baseline, diff, alerts",
    [
        (5.0, 10.0, 0.5, True),
        (20.0, 10.0, 0.5, True),
        (9.0, 10.0, pytest.approx(0.1), False),
        (0.0, 0.0, 0.0, False),
        (3.0, 0.0, 1.0, True),
        (0.0, 3.0, 1.0, True),
        (3.0, None, None, False),
        (None, 3.0, None, False),
    ],
)
def test_alerts_when_deviation_exceeds_threshold(spark, value, baseline, diff, alerts):
    deviation_col = deviation(lit(value).cast("double"), lit(baseline).cast("double"))
    assert tuple(
        spark.range(1)
        .select(deviation_col, exceeds_threshold(deviation_col, 0.15))
        .first()
    ) == (diff, alerts)


def test_baselines_round_half_to_even_despite_floating_point_error(spark):
    means = [0.125, 0.135, 0.125 + 1e-15, 0.135 - 1e-15, 0.1251]
    actual = (
        spark.range(1).select(*(round_baseline(lit(mean)) for mean in means)).first()
    )
    assert list(actual) == [0.12, 0.14, 0.12, 0.14, 0.13]


def test_alert_is_queued_once_with_chart(spark, drop_in_views, out):
    results_by_metric = index_by_key(
        plans.anomaly_alert_run(spark, drop_in_views, output=out), "metric"
    )
    assert [metric for metric, row in results_by_metric.items() if row["message"]] == [
        "views"
    ]
    alert_text = results_by_metric["views"]["message"]
    assert all(part in alert_text for part in ("views", "19:15", "5.00", "50.00%"))

    plans.anomaly_alert_run(spark, drop_in_views, output=out)
    plans.anomaly_alert_run(spark, drop_in_views, datetime(2025, 4, 4, 21), output=out)
    assert [row.message for row in spark.read.parquet(f"{out}/outbox").collect()] == [
        alert_text
    ]
    chart = spark.read.parquet(f"{out}/alert_charts").orderBy("date").collect()
    points = [(row.metric, row.metric_value, row.is_current) for row in chart]
    assert points == [("views", 10, False)] * 4 + [("views", 5, True)]


def test_higher_threshold_suppresses_alert(spark, drop_in_views):
    assert (
        plans.anomaly_alert_run(spark, drop_in_views, threshold=0.5)
        .filter("is_alert")
        .isEmpty()
    )


def test_skips_open_bucket_and_accepts_timezone_aware_run_time(spark, drop_in_views):
    utc_plus_9 = timezone(timedelta(hours=9))
    for minute, bucket in (
        (29, datetime(2025, 3, 28, 19, 15)),
        (30, datetime(2025, 4, 4, 19, 15)),
    ):
        run_time = datetime(2025, 4, 5, 4, minute, tzinfo=utc_plus_9)
        assert (
            plans.anomaly_alert_run(spark, drop_in_views, run_time).first().ts == bucket
        )


def test_strict_mode_does_not_fall_back_to_older_bucket(spark, drop_in_views):
    assert plans.anomaly_alert_run(spark, drop_in_views, strict=True).count() == 6
    later_run_time = datetime(2025, 4, 4, 19, 47)
    assert plans.anomaly_alert_run(
        spark, drop_in_views, later_run_time, strict=True
    ).isEmpty()


def test_higher_baseline_precision_prevents_false_alert_on_small_rate(spark, logs):
    feed = [row for time in FRIDAYS for row in make_user_actions(1, time, 70, 1)]
    source = logs(
        feed_actions=feed, message_actions=[message(1, 2, time) for time in FRIDAYS]
    )
    for digits, expected_alerts in ((2, ["ctr"]), (4, [])):
        results = plans.anomaly_alert_run(
            spark, source, baseline_digits=digits
        ).collect()
        assert [row.metric for row in results if row.is_alert] == expected_alerts


def test_stored_baselines_detect_outage_without_history(
    spark, drop_in_views, tmp_path, out
):
    baseline_path = str(tmp_path / "baselines")
    plans.alert_baseline_table(spark, drop_in_views, target=baseline_path)
    feed_only_source = append_rows(
        tmp_path / "today", feed_actions=make_user_actions(1, FRIDAYS[0], 10, 0)
    )
    for _ in range(2):
        plans.alert_lookup_run(
            spark, feed_only_source, baseline_table=baseline_path, output=out
        )
    queued_alerts = (
        spark.read.parquet(f"{out}/outbox").select("metric", "current_value").collect()
    )
    assert sorted(queued_alerts) == [("active_users_messages", 0), ("sent_messages", 0)]


def test_stale_baselines_are_refreshed_before_a_check(spark, drop_in_views, out):
    plans.alert_baseline_table(spark, drop_in_views, date(2025, 3, 1), out)
    results_by_metric = index_by_key(
        plans.alert_lookup_run(spark, drop_in_views, baseline_table=out), "metric"
    )
    assert results_by_metric["views"]["baseline"] == 10


def test_baseline_refresh_replaces_and_expires_entries(spark, unruly, out):
    january_count = plans.alert_baseline_table(
        spark, unruly, date(2025, 2, 1), out
    ).count()
    assert (
        0
        < plans.alert_baseline_table(spark, unruly, date(2025, 5, 6), out).count()
        < january_count
    )
    refreshed_df = plans.alert_baseline_table(spark, unruly, target=out)
    assert_matches_sql(refreshed_df, unruly, alerts_sql.WEEKLY_BASELINES)
