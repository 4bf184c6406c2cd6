"""Batch jobs and reports. Each takes a SparkSession and a source location and returns a DataFrame.

Jobs that write output take a destination argument, which defaults to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module is a plain DuckDB SQL reference implementation of
its sibling module, which the tests compare the job results against.
"""

from feedgauge.plans.abtest import (
    ab_test_analysis,
    ctr_histograms,
    experiment_slice_tests,
    experiment_user_ctr,
    hash_bucket_ctr,
    overall_ctr_histograms,
    poisson_bootstrap_ctr,
)
from feedgauge.plans.alerts import (
    alert_backfill,
    alert_baseline_table,
    alert_comparison_series,
    alert_episodes,
    alert_lookup_run,
    alert_run_replay,
    alert_threshold_sweep,
    alerts_by_slice,
    anomaly_alert_run,
    bucket_metrics,
)
from feedgauge.plans.audience import (
    active_users_rollup_approx,
    app_daily_kpis,
    cohort_retention,
    cohort_retention_matrix,
    retention_curve_by_slice,
    rolling_active_users,
    user_activity_state_merge,
    user_week_status,
    weekly_audience_flow,
    weekly_audience_flow_approx,
    weekly_flow_bars,
    weekly_headline_history,
)
from feedgauge.plans.capacity import load_scenario_forecast
from feedgauge.plans.dashboards import dashboard_refresh
from feedgauge.plans.forecasts import (
    activity_forecast_study,
    backtest_window_scores,
    damped_smoothing_by_slice,
    damping_grid_search,
    forecast_backtest,
    forecast_error_by_lead,
    forecast_model_comparison,
    forecast_peak_coverage,
    hau_forecast,
    hau_forecast_by_slice,
    hau_forecast_with_posts,
)
from feedgauge.plans.hourly import (
    backtest_fold_scheme,
    hau_posts_correlation,
    hourly_activity,
    hourly_heatmap,
    posts_coefficients,
    seasonal_naive_backtest,
)
from feedgauge.plans.ingest import (
    arrival_delay_quantiles,
    feed_export_load,
    log_quality_audit,
    silent_bucket_gaps,
)
from feedgauge.plans.reports import (
    daily_report_run,
    top_posts_messaging_users,
    weekly_top_messengers,
    weekly_top_posts,
)
from feedgauge.plans.scorecards import (
    bootstrap_ctr_difference,
    experiment_bucket_tests,
    experiment_daily_trend,
    experiment_group_balance,
    experiment_rank_tests,
    experiment_rollout_advice,
    experiment_setting_sensitivity,
    experiment_welch_scorecard,
)
from feedgauge.plans.slices import (
    daily_slices_backfill,
    daily_slices_late_merge,
    daily_slices_load,
    daily_slices_run_replay,
    slice_message_reconciliation,
    user_daily_messages,
    user_daily_metrics,
)
from feedgauge.plans.usage import app_session_load, campaign_impact_study

__all__ = [
    "ab_test_analysis",
    "active_users_rollup_approx",
    "activity_forecast_study",
    "alert_backfill",
    "alert_baseline_table",
    "alert_comparison_series",
    "alert_episodes",
    "alert_lookup_run",
    "alert_run_replay",
    "alert_threshold_sweep",
    "alerts_by_slice",
    "anomaly_alert_run",
    "app_daily_kpis",
    "app_session_load",
    "arrival_delay_quantiles",
    "backtest_fold_scheme",
    "backtest_window_scores",
    "bootstrap_ctr_difference",
    "bucket_metrics",
    "campaign_impact_study",
    "cohort_retention",
    "cohort_retention_matrix",
    "ctr_histograms",
    "daily_report_run",
    "daily_slices_backfill",
    "daily_slices_late_merge",
    "daily_slices_load",
    "daily_slices_run_replay",
    "damped_smoothing_by_slice",
    "damping_grid_search",
    "dashboard_refresh",
    "experiment_bucket_tests",
    "experiment_daily_trend",
    "experiment_group_balance",
    "experiment_rank_tests",
    "experiment_rollout_advice",
    "experiment_setting_sensitivity",
    "experiment_slice_tests",
    "experiment_user_ctr",
    "experiment_welch_scorecard",
    "feed_export_load",
    "forecast_backtest",
    "forecast_error_by_lead",
    "forecast_model_comparison",
    "forecast_peak_coverage",
    "hash_bucket_ctr",
    "hau_forecast",
    "hau_forecast_by_slice",
    "hau_forecast_with_posts",
    "hau_posts_correlation",
    "hourly_activity",
    "hourly_heatmap",
    "load_scenario_forecast",
    "log_quality_audit",
    "overall_ctr_histograms",
    "poisson_bootstrap_ctr",
    "posts_coefficients",
    "retention_curve_by_slice",
    "rolling_active_users",
    "seasonal_naive_backtest",
    "silent_bucket_gaps",
    "slice_message_reconciliation",
    "top_posts_messaging_users",
    "user_activity_state_merge",
    "user_daily_messages",
    "user_daily_metrics",
    "user_week_status",
    "weekly_audience_flow",
    "weekly_audience_flow_approx",
    "weekly_flow_bars",
    "weekly_headline_history",
    "weekly_top_messengers",
    "weekly_top_posts",
]
