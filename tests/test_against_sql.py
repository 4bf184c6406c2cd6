"""Tests that every job expressible in plain SQL matches its reference query."""

import pytest

from feedgauge import plans, streaming
from feedgauge.plans import (
    abtest_sql,
    alerts_sql,
    audience_sql,
    hourly_sql,
    ingest_sql,
    reports_sql,
    scorecards_sql,
    slices_sql,
    usage_sql,
)
from feedgauge.streaming import live_sql, loading_sql, monitoring_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_PLAN = {
    plans.daily_slices_load: slices_sql.YESTERDAYS_SLICES,
    plans.daily_slices_backfill: slices_sql.DAILY_SLICES,
    plans.daily_slices_late_merge: slices_sql.MERGED_SLICES,
    plans.daily_slices_run_replay: slices_sql.REPLAYED_SLICES,
    plans.user_daily_messages: slices_sql.USER_DAILY_MESSAGES,
    plans.user_daily_metrics: slices_sql.USER_DAILY_METRICS,
    plans.slice_message_reconciliation: slices_sql.MESSAGE_RECONCILIATION,
    plans.feed_export_load: ingest_sql.PARSED_FEED_EXPORT,
    plans.log_quality_audit: ingest_sql.LOG_QUALITY,
    plans.silent_bucket_gaps: ingest_sql.SILENT_GAPS,
    plans.app_daily_kpis: audience_sql.APP_KPIS,
    plans.rolling_active_users: audience_sql.ROLLING_USERS,
    plans.user_activity_state_merge: audience_sql.MERGED_USER_ACTIVITY,
    plans.weekly_audience_flow: audience_sql.WEEKLY_FLOW,
    plans.weekly_flow_bars: audience_sql.WEEKLY_FLOW_BARS,
    plans.weekly_headline_history: audience_sql.HEADLINE_HISTORY,
    plans.user_week_status: audience_sql.USER_WEEK_STATUS,
    plans.cohort_retention: audience_sql.COHORT_RETENTION,
    plans.cohort_retention_matrix: audience_sql.COHORT_MATRIX,
    plans.retention_curve_by_slice: audience_sql.RETENTION_CURVES,
    plans.app_session_load: usage_sql.HOURLY_SESSIONS,
    plans.daily_report_run: reports_sql.DAILY_REPORT,
    plans.weekly_top_posts: reports_sql.WEEKLY_TOP_POSTS,
    plans.top_posts_messaging_users: reports_sql.TOP_POSTS_OF_SENDERS,
    plans.weekly_top_messengers: reports_sql.WEEKLY_TOP_MESSENGERS,
    plans.alert_lookup_run: alerts_sql.LOOKUP_VERDICTS,
    plans.bucket_metrics: alerts_sql.BUCKET_METRICS,
    plans.alert_backfill: alerts_sql.ALL_VERDICTS,
    plans.alert_run_replay: alerts_sql.REPLAYED_VERDICTS,
    plans.alert_comparison_series: alerts_sql.COMPARISON_SERIES,
    plans.alert_baseline_table: alerts_sql.WEEKLY_BASELINES,
    plans.alert_threshold_sweep: alerts_sql.THRESHOLD_SWEEP,
    plans.alert_episodes: alerts_sql.ALERT_EPISODES,
    plans.alerts_by_slice: alerts_sql.SLICE_VERDICTS,
    plans.experiment_user_ctr: abtest_sql.USER_RATES,
    plans.ctr_histograms: abtest_sql.RATE_HISTOGRAMS,
    plans.experiment_group_balance: scorecards_sql.GROUP_BALANCE,
    plans.hourly_activity: hourly_sql.HOURLY_ACTIVITY,
    plans.hourly_heatmap: hourly_sql.HOURLY_HEATMAP,
    plans.hau_posts_correlation: hourly_sql.HAU_POSTS_CORRELATION,
    plans.posts_coefficients: hourly_sql.POSTS_COEFFICIENTS,
    plans.backtest_fold_scheme: hourly_sql.FOLD_SCHEME,
    plans.seasonal_naive_backtest: hourly_sql.NAIVE_BACKTEST,
    streaming.bucket_metrics_stream: monitoring_sql.BUCKET_HISTORY,
    streaming.anomaly_alert_stream: monitoring_sql.ON_TIME_ALERTS,
    streaming.closed_bucket_alert_stream: monitoring_sql.CLOSED_BUCKET_ALERTS,
    streaming.weekly_audience_stream: live_sql.WEEKLY_STATUS_COUNTS,
    streaming.experiment_monitor_stream: live_sql.ARM_TOTALS,
    streaming.log_filing_stream: loading_sql.ROWS_PER_DAY,
    streaming.daily_slices_stream: slices_sql.DAILY_SLICES,
    streaming.message_export_stream: loading_sql.PARSED_MESSAGE_EXPORT,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_PLAN, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, source, job):
    assert_matches_sql(job(spark, source), source, REFERENCE_SQL_BY_PLAN[job])


def test_alert_run_matches_reference_sql_excluding_message(spark, source):
    results_df = plans.anomaly_alert_run(spark, source)
    assert_matches_sql(results_df.drop("message"), source, alerts_sql.LATEST_VERDICTS)
