"""Anomaly alerting on six metrics in 15-minute buckets, and backtesting of the alert rule.

The rule compares a bucket with its baseline: the mean for the same weekday and time of day over the
past month. It alerts when the difference, relative to the larger value, exceeds the threshold.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedgauge.functions.anomaly import (
    BASELINE_DIGITS,
    THRESHOLD,
    WEEKLY_LAGS,
    format_alert_message,
)
from feedgauge.functions.periods import (
    date_of,
    day_of_week,
    last_closed_bucket,
    moment,
    time_of_day,
)
from feedgauge.operators import alerts
from feedgauge.operators.alerts import VERDICT_COLUMNS
from feedgauge.operators.buckets import (
    METRICS,
    bucketed_events,
    unpivot_metrics,
    monitored_buckets,
)
from feedgauge.plans.defaults import CLOCK, TODAY
from feedgauge.sources.logs import (
    read_log_for_days,
    read_logs,
    read_logs_for_days,
    read_successful_runs,
)
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import (
    DATE,
    DOUBLE,
    FEED,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIME,
    columns,
)
from feedgauge.sources.tables import TableLayout, Table
from feedgauge.sources.workspace import materialize

ALERT_TOPIC = "alert"
CHART_TABLE = TableLayout(
    columns(
        latest_ts=TIME,
        metric=TEXT,
        date=DATE,
        hm=TEXT,
        metric_value=DOUBLE,
        is_current=FLAG,
        alert_date=DATE,
    ),
    key=("latest_ts", "metric", "date", "hm"),
    partition_by="alert_date",
)
REFRESH_DATE_FILE = "_refresh_date"
BASELINE_TABLE = TableLayout(
    columns(day_of_week=INT, hm=TEXT, metric=TEXT, samples=LONG, baseline=DOUBLE),
    key=("day_of_week", "hm", "metric"),
    partition_by="day_of_week",
)


def anomaly_alert_run(
    spark: SparkSession,
    source: str,
    clock: datetime = CLOCK,
    threshold: float = THRESHOLD,
    output: str | None = None,
    strict: bool = False,
    baseline_digits: int = BASELINE_DIGITS,
) -> DataFrame:
    """Check the last closed bucket, queue a message per alerting metric, and return the verdicts.

    Writes messages to `output/outbox` and their chart series to `output/alert_charts`. Queuing is
    idempotent. If either log has no rows for the bucket, the run falls back to the latest bucket
    with rows in both; a `strict` run returns no verdicts instead. Baselines are rounded to
    `baseline_digits` decimal places; increase it if the click-through rate is only a few percent.
    """
    metric_values = materialize(_read_comparable_values(spark, source, clock))
    target_ts = moment(last_closed_bucket(clock)) if strict else col("latest_ts")
    all_verdicts = alerts.detect_anomalies(
        metric_values, threshold, digits=baseline_digits
    )
    verdicts = all_verdicts.filter(col("ts") == target_ts)
    triggered_alerts = verdicts.filter("is_alert")
    curves = alerts.comparison_curves(metric_values).join(
        triggered_alerts, "metric", "left_semi"
    )

    folder = Output(spark, output)
    chart_table = folder.table("alert_charts", CHART_TABLE)
    chart_table.append_missing(curves.withColumn("alert_date", date_of("latest_ts")))
    Outbox(folder).queue(ALERT_TOPIC, triggered_alerts, format_alert_message())
    message = when(col("is_alert"), format_alert_message()).alias("message")
    return verdicts.select("metric", "ts", *VERDICT_COLUMNS, message)


def alert_lookup_run(
    spark: SparkSession,
    source: str,
    clock: datetime = CLOCK,
    threshold: float = THRESHOLD,
    baseline_table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Check the last closed bucket against stored baselines, reading a single day of the logs.

    `baseline_table` is refreshed nightly by `alert_baseline_table`; if it is empty or was built for
    another date, it is refreshed first. Counts default to 0 for a log with no rows, so outages
    trigger alerts. Messages are queued idempotently in `output/outbox`.
    """
    ts = last_closed_bucket(clock)
    table = Table(spark, baseline_table, BASELINE_TABLE)
    if table.folder.read_note(REFRESH_DATE_FILE) != ts.date().isoformat():
        alert_baseline_table(spark, source, ts.date(), table.location)
    events = bucketed_events(*read_logs(spark, source, ts.date(), ts.date()))
    verdicts = materialize(
        alerts.detect_anomalies_by_lookup(events, table.read(), ts, threshold)
    )
    Outbox(Output(spark, output)).queue(
        ALERT_TOPIC, verdicts.filter("is_alert"), format_alert_message()
    )
    return verdicts


def bucket_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the six monitored metrics for each 15-minute bucket with rows in both logs."""
    return monitored_buckets(_read_bucketed_events(spark, source)).select(
        "ts",
        date_of("ts").alias("date"),
        time_of_day("ts").alias("hm"),
        day_of_week("ts").alias("day_of_week"),
        *METRICS,
    )


def alert_backfill(
    spark: SparkSession, source: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Evaluate every historical bucket and metric against its own trailing baseline."""
    metric_values = unpivot_metrics(
        monitored_buckets(_read_bucketed_events(spark, source))
    )
    return alerts.detect_anomalies(metric_values, threshold).select(
        "ts", "metric", *VERDICT_COLUMNS
    )


def alert_run_replay(
    spark: SparkSession, source: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Replay each successful alert run using only the rows that had arrived by its start time.

    `is_stale` flags runs that fell back to an older bucket because a log had no recent rows.
    """
    runs = read_successful_runs(spark, source, "anomaly_alerts").select(
        "run_id", "started_at"
    )
    events = bucketed_events(
        *read_logs_for_days(spark, source, alerts.get_replay_dates(runs))
    )
    return alerts.replay_runs(events, runs, threshold)


def alert_comparison_series(
    spark: SparkSession, source: str, clock: datetime = CLOCK
) -> DataFrame:
    """Return each metric's series for the date of `clock` and the same weekday in prior weeks."""
    return alerts.comparison_curves(_read_comparable_values(spark, source, clock)).drop(
        "latest_ts"
    )


def alert_baseline_table(
    spark: SparkSession,
    source: str,
    refresh_date: date = TODAY,
    target: str | None = None,
) -> DataFrame:
    """Refresh and return the baselines per weekday, time of day and metric.

    Baselines cover the four weeks before `refresh_date` and are precomputed so that alert runs
    avoid scanning a month of logs. Rows that no longer have any source buckets are deleted.
    """
    first_day = refresh_date - timedelta(days=max(WEEKLY_LAGS))
    events = bucketed_events(
        *read_logs(spark, source, first_day, refresh_date - timedelta(days=1))
    )
    table = Table(spark, target, BASELINE_TABLE)
    table.sync(alerts.weekly_baselines(unpivot_metrics(monitored_buckets(events))))
    table.folder.write_note(REFRESH_DATE_FILE, refresh_date.isoformat())
    return table.read()


def alert_threshold_sweep(
    spark: SparkSession, source: str, percents: Sequence[int] = alerts.SWEEP_PERCENTS
) -> DataFrame:
    """Count the alerts each candidate threshold would have raised, per metric and hour of day."""
    return alerts.sweep_thresholds(alert_backfill(spark, source), percents)


def alert_episodes(
    spark: SparkSession, source: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Group each metric's consecutive same-direction alerts into episodes with peak deviation."""
    return alerts.find_alert_episodes(alert_backfill(spark, source, threshold))


def alerts_by_slice(
    spark: SparkSession,
    source: str,
    clock: datetime = CLOCK,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Check the last closed bucket's feed metrics per slice to identify affected user segments."""
    ts = last_closed_bucket(clock)
    feed = read_log_for_days(spark, source, FEED, alerts.get_comparison_dates(ts))
    return alerts.detect_slice_anomalies(feed, ts, threshold)


def _read_comparable_values(
    spark: SparkSession, source: str, clock: datetime
) -> DataFrame:
    logs = read_logs_for_days(spark, source, alerts.get_comparison_dates(clock))
    return alerts.comparable_values(bucketed_events(*logs), clock)


def _read_bucketed_events(spark: SparkSession, source: str) -> DataFrame:
    return bucketed_events(*read_logs(spark, source))
