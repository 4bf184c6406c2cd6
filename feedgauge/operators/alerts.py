"""Anomaly detection that compares buckets with the same weekday and time in previous weeks."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    hour,
    lit,
    minute,
    unix_date,
    when,
)

from feedgauge.functions.anomaly import (
    BASELINE_DIGITS,
    LOOKBACK_DAYS,
    THRESHOLD,
    WEEKLY_LAGS,
    deviation,
    exceeds_threshold,
    round_baseline,
)
from feedgauge.functions.metrics import ctr, sum_columns
from feedgauge.functions.periods import (
    BUCKET,
    as_utc,
    bucket_end,
    bucket_start,
    date_of,
    in_dates,
    day_of_week,
    last_closed_bucket,
    moment,
    time_of_day,
)
from feedgauge.functions.rows import explode_values
from feedgauge.operators.buckets import (
    COUNTS,
    FEED_METRICS,
    aggregate_buckets,
    unpivot_metrics,
    filter_monitored,
    monitored_buckets,
)
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.runs import assign_run_ids
from feedgauge.operators.slicing import SLICE_KEYS, aggregate_slice_activity
from feedgauge.sources.workspace import materialize

VERDICT_COLUMNS = ("current_value", "baseline", "diff", "is_alert")
SWEEP_PERCENTS = (5, 10, 15, 20, 30, 50)


def get_weekly_lookback_times(ts: datetime) -> list[datetime]:
    """Return `ts` and the same time in each previous week of the lookback window."""
    return [ts - timedelta(days=lag) for lag in (0, *WEEKLY_LAGS)]


def get_comparison_dates(check_time: datetime) -> list[date]:
    """Return the log dates required for a check at `check_time`."""
    return [ts.date() for ts in get_weekly_lookback_times(as_utc(check_time))]


def get_replay_dates(runs: DataFrame) -> list[date]:
    """Return the log dates required by `replay_runs`."""
    return [
        day
        for (day,) in _explode_run_dates(runs).select("event_date").distinct().collect()
    ]


def with_verdict(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add `diff` and `is_alert` by comparing `current_value` with `baseline`."""
    with_diff = df.withColumn("diff", deviation(col("current_value"), col("baseline")))
    return with_diff.withColumn("is_alert", exceeds_threshold(col("diff"), threshold))


def detect_anomalies(
    metrics: DataFrame,
    threshold: float = THRESHOLD,
    group_cols: Sequence[str] = (),
    digits: int = BASELINE_DIGITS,
) -> DataFrame:
    """Check each `unpivot_metrics` row for anomalies, using earlier rows for its baseline."""
    lookback_window = (
        Window.partitionBy(
            *group_cols, "metric", day_of_week("ts"), hour("ts"), minute("ts")
        )
        .orderBy(unix_date(date_of("ts")))
        .rangeBetween(-LOOKBACK_DAYS, -1)
    )
    baseline = round_baseline(avg("current_value").over(lookback_window), digits)
    return with_verdict(metrics.withColumn("baseline", baseline), threshold)


def detect_anomalies_against_history(
    metrics: DataFrame, history: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect anomalies in the `unpivot_metrics` rows that have a baseline in `history`."""
    target_ts = explode_values(
        col("ts") + lit(timedelta(days=lag)) for lag in WEEKLY_LAGS
    )
    baselines = (
        history.select(target_ts.alias("ts"), "metric", "current_value")
        .join(metrics, "ts", "left_semi")
        .groupBy("ts", "metric")
        .agg(round_baseline(avg("current_value")).alias("baseline"))
    )
    return with_verdict(metrics.join(baselines, ["ts", "metric"]), threshold)


def expand_history_to_checks(history: DataFrame) -> DataFrame:
    """Explode each `gains_by_lateness` row into one row per check that it arrived in time for.

    In the output, `ts` is the checked bucket and the data is from `weeks_back` weeks earlier.
    """
    weeks_back = col("weeks_back")
    exploded = history.withColumn(
        "weeks_back", explode_values(range(len(WEEKLY_LAGS) + 1))
    )
    check_ts = col("ts") + weeks_back * lit(timedelta(weeks=1))
    return exploded.filter(weeks_back >= col("weeks_late")).withColumn("ts", check_ts)


def detect_anomalies_point_in_time(
    due_buckets: DataFrame, history: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect anomalies in each due bucket `ts`, using only the data available when it closed.

    `history` is the output of `gains_by_lateness`. Only each due bucket and its four weekly
    lookback buckets are used.
    """
    lookback_ts = explode_values(
        col("ts") - lit(timedelta(days=lag)) for lag in (0, *WEEKLY_LAGS)
    )
    relevant_history = history.join(
        due_buckets.select(lookback_ts.alias("ts")), "ts", "left_semi"
    )
    increments = expand_history_to_checks(relevant_history).join(
        due_buckets, "ts", "left_semi"
    )
    totals = (
        increments.groupBy("ts", "weeks_back")
        .agg(*sum_columns(*COUNTS))
        .withColumn("ctr", ctr())
    )
    value = col("current_value")
    is_past = col("weeks_back") > 0
    metrics = unpivot_metrics(filter_monitored(totals), ["weeks_back"])
    comparison = metrics.groupBy("ts", "metric").agg(
        F.max(when(~is_past, value)).alias("current_value"),
        round_baseline(avg(when(is_past, value))).alias("baseline"),
    )
    return with_verdict(comparison, threshold)


def comparable_values(events: DataFrame, check_time: datetime) -> DataFrame:
    """Return unpivoted metrics for closed buckets on `get_comparison_dates`, with `latest_ts`."""
    is_closed = col("ts") <= moment(last_closed_bucket(check_time))
    closed_events = events.filter(
        in_dates(get_comparison_dates(check_time)) & is_closed
    )
    latest_ts = F.max("ts").over(Window.partitionBy("metric"))
    return unpivot_metrics(monitored_buckets(closed_events)).withColumn(
        "latest_ts", latest_ts
    )


def comparison_curves(metrics: DataFrame) -> DataFrame:
    """Convert `comparable_values` to a time series per metric and date, flagging the latest date."""
    return metrics.sortWithinPartitions("metric", "ts").select(
        "latest_ts",
        "metric",
        date_of("ts").alias("date"),
        time_of_day("ts").alias("hm"),
        col("current_value").alias("metric_value"),
        (date_of("ts") == date_of("latest_ts")).alias("is_current"),
    )


def weekly_baselines(metrics: DataFrame) -> DataFrame:
    """Compute the baseline (mean value) per weekday, time of day and metric."""
    group_cols = [
        day_of_week("ts").alias("day_of_week"),
        time_of_day("ts").alias("hm"),
        "metric",
    ]
    baseline = round_baseline(avg("current_value")).alias("baseline")
    non_null = metrics.dropna(subset="current_value")
    return non_null.groupBy(*group_cols).agg(count("*").alias("samples"), baseline)


def detect_anomalies_by_lookup(
    events: DataFrame, baselines: DataFrame, ts: datetime, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect anomalies in one bucket for the metrics that have a baseline in `weekly_baselines`.

    Counts default to 0 when a log has no rows in the bucket, so an outage triggers an alert.
    """
    matches_slot = (col("day_of_week") == ts.isoweekday()) & (
        col("hm") == f"{ts:%H:%M}"
    )
    observed = unpivot_metrics(
        aggregate_buckets(events.filter(col("ts") == moment(ts)))
    )
    value = coalesce("current_value", when(col("metric") != "ctr", 0.0))
    comparison = baselines.filter(matches_slot).join(observed, "metric", "left")
    comparison = comparison.withColumns({"ts": moment(ts), "current_value": value})
    return with_verdict(comparison, threshold).select("metric", "ts", *VERDICT_COLUMNS)


def sweep_thresholds(
    results: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Count the buckets and days that would alert at each threshold, per metric and hour."""
    trials = results.dropna(subset="diff").withColumn(
        "threshold_percent", explode_values(percents)
    )
    alerts = count_if(
        exceeds_threshold(col("diff"), col("threshold_percent") / 100)
    ).alias("alerts")
    daily_counts = trials.groupBy(
        "metric", hour("ts").alias("hour_of_day"), "threshold_percent", date_of("ts")
    ).agg(count("*").alias("judged"), alerts)
    return daily_counts.groupBy("metric", "hour_of_day", "threshold_percent").agg(
        *sum_columns("judged", "alerts"),
        count_if(col("alerts") > 0).alias("alert_days"),
    )


def find_alert_episodes(results: DataFrame) -> DataFrame:
    """Group consecutive alerts with the same metric and direction into episodes."""
    direction = when(col("current_value") > col("baseline"), "up").otherwise("down")
    alerts = results.filter("is_alert").withColumn("direction", direction)
    return (
        assign_run_ids(alerts, ["metric", "direction"], col("ts"), bucket_end())
        .groupBy("metric", "direction", "run")
        .agg(
            F.min("ts").alias("episode_start"),
            F.max(bucket_end()).alias("episode_end"),
            count("*").alias("buckets"),
            F.max("diff").alias("max_diff"),
        )
        .select(
            "metric", "episode_start", "episode_end", "direction", "buckets", "max_diff"
        )
    )


def detect_slice_anomalies(
    feed: DataFrame, ts: datetime, threshold: float = THRESHOLD
) -> DataFrame:
    """Detect anomalies in the feed metrics of one bucket, per slice.

    Unlike a missing app-wide bucket, a slice with no rows counts as 0, so that an outage on a
    single platform is detected.
    """
    starts = get_weekly_lookback_times(ts)
    bucketed = feed.withColumn("seen", bucket_start("time"))
    activity = aggregate_slice_activity(
        bucketed.filter(col("seen").isin(*map(moment, starts))), ["seen"]
    )
    counts = [
        F.sum(when(col("seen") == col("ts"), col(name)).otherwise(0)).alias(name)
        for name in ("active_users_feed", "views", "likes")
    ]
    buckets = (
        activity.withColumn("ts", explode_values(map(moment, starts)))
        .groupBy(*SLICE_KEYS, "ts")
        .agg(*counts)
    )
    metrics = unpivot_metrics(
        buckets.withColumn("ctr", ctr()), SLICE_KEYS, FEED_METRICS
    )
    current = detect_anomalies(metrics, threshold, SLICE_KEYS).filter(
        col("ts") == moment(ts)
    )
    return current.select(*SLICE_KEYS, "metric", *VERDICT_COLUMNS)


def replay_runs(
    events: DataFrame, runs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Replay past runs (run_id, started_at) using only the events available when each started.

    A first pass finds the five buckets each run compared. Only events in those buckets are then
    joined to the run, so the relevant dates are scanned twice in total rather than once per run.
    """
    run_keys = ["run_id", "started_at", "latest_ts"]
    lookback_ts = explode_values(
        col("latest_ts") - lit(timedelta(days=d)) for d in (0, *WEEKLY_LAGS)
    )
    run_buckets = _latest_buckets(events, _explode_run_dates(runs)).withColumn(
        "ts", lookback_ts
    )
    run_buckets = run_buckets.filter(
        datediff(date_of("started_at"), date_of("ts")) <= LOOKBACK_DAYS
    )
    available = lookup_join(events, materialize(run_buckets), ["ts"]).filter(
        "arrived_at <= started_at"
    )

    results = detect_anomalies(
        unpivot_metrics(monitored_buckets(available, run_keys), run_keys),
        threshold,
        run_keys,
    )
    is_stale = col("started_at") >= bucket_end() + lit(BUCKET)
    latest = results.filter(col("ts") == col("latest_ts"))
    return latest.select(
        "run_id", "metric", "ts", *VERDICT_COLUMNS, is_stale.alias("is_stale")
    )


def _explode_run_dates(runs: DataFrame) -> DataFrame:
    dates = explode_values(
        date_sub(date_of("started_at"), lag) for lag in (0, *WEEKLY_LAGS)
    )
    return runs.withColumn("event_date", dates)


def _latest_buckets(events: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Find the latest closed bucket on each run's dates with rows from both logs at run start."""
    in_feed = col("in_feed")
    arrived_at = col("arrived_at")
    buckets = events.groupBy("event_date", "ts").agg(
        F.min(when(in_feed, arrived_at)).alias("first_feed_row"),
        F.min(when(~in_feed, arrived_at)).alias("first_message"),
    )
    candidates = run_dates.join(buckets.dropna(), "event_date")
    available_at = greatest(bucket_end(), "first_feed_row", "first_message")
    available = candidates.filter(available_at <= col("started_at"))
    return available.groupBy("run_id", "started_at").agg(F.max("ts").alias("latest_ts"))
