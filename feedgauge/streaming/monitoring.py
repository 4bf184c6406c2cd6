"""Streaming 15-minute metrics and anomaly alerts over the feed and message logs."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedgauge.functions.anomaly import THRESHOLD, format_alert_message
from feedgauge.functions.metrics import max_columns, pooled_ctr, sum_columns
from feedgauge.functions.periods import (
    bucket_end,
    bucket_window,
    bucket_start,
    date_of,
    last_closed_bucket,
    moment,
    month_of,
    without_zone,
)
from feedgauge.operators import alerts, buckets
from feedgauge.operators.buckets import (
    COUNTS,
    METRICS,
    unpivot_metrics,
    filter_monitored,
)
from feedgauge.operators.events import union_app_events
from feedgauge.plans.alerts import ALERT_TOPIC
from feedgauge.sources.logs import stream_logs
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import DATE, DOUBLE, INT, LONG, TIME, columns
from feedgauge.sources.tables import TableLayout
from feedgauge.sources.workspace import materialize
from feedgauge.streaming.lateness import GRACE_PERIOD, AllowedLateness
from feedgauge.streaming.ledger import SeenKeyStore
from feedgauge.streaming.runner import run_stream
from feedgauge.streaming.tallies import RunningAggregateTable

PROVISIONAL_TOPIC = "provisional_alert"
TOPICS = (ALERT_TOPIC, PROVISIONAL_TOPIC)
CHECK_STATE_FILE = "_checked.json"
BUCKET_USER_KEYS = ("event_date", "ts", "user_id", "in_feed")
HISTORY_TABLE = TableLayout(
    columns(
        ts=TIME, **dict.fromkeys(COUNTS, LONG), late_rows=LONG, ctr=DOUBLE, month=DATE
    ),
    key=("ts",),
    partition_by="month",
)
# The batch that last updated a history row, and the row's latest arrival time from each log.
PROGRESS_COLUMNS = {
    "batch": LONG,
    "last_feed_arrival": TIME,
    "last_message_arrival": TIME,
}
ARRIVALS_TABLE = TableLayout(
    columns(
        ts=TIME,
        weeks_late=INT,
        **dict.fromkeys(COUNTS, LONG),
        **PROGRESS_COLUMNS,
        month=DATE
    ),
    key=("ts", "weeks_late"),
    partition_by="month",
)
CLOSED_TABLE = TableLayout(
    columns(ts=TIME, **dict.fromkeys(COUNTS, LONG), ctr=DOUBLE, month=DATE),
    key=("ts",),
    partition_by="month",
)


class AlertMonitor:
    """Maintains a bucket history with arrival times and raises anomaly alerts from it."""

    def __init__(self, output: Output):
        merge_exprs = [*sum_columns(*COUNTS), *max_columns(*PROGRESS_COLUMNS)]
        self._history = RunningAggregateTable(
            output, "alert_history", ARRIVALS_TABLE, merge_exprs
        )
        self._users = SeenKeyStore(output, "alert_users", BUCKET_USER_KEYS, grain="ts")
        self.outbox = Outbox(output)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of `bucketed_events` into the history."""
        batch_df = batch_df.withColumn("weeks_late", buckets.weeks_late())
        users_df = buckets.user_counts(
            batch_df, ["weeks_late"], also=max_columns("arrived_at")
        )
        users_df = materialize(users_df.drop("late_rows"))
        counts_df = users_df.drop("arrived_at")
        deltas_df = self._users.change_in(
            buckets.gains_by_lateness, COUNTS, counts_df, batch_id
        )
        arrivals_df = users_df.groupBy("ts", "weeks_late").agg(
            F.max(when(col("in_feed"), col("arrived_at"))).alias("last_feed_arrival"),
            F.max(when(~col("in_feed"), col("arrived_at"))).alias(
                "last_message_arrival"
            ),
            lit(batch_id).cast("long").alias("batch"),
        )
        updates_df = deltas_df.unionByName(arrivals_df, allowMissingColumns=True)
        self._history.upsert(_add_month(updates_df), batch_id)

    def check(self, threshold: float, open_buckets: bool) -> None:
        """Evaluate buckets that were open at the last check or whose metrics have changed."""
        state_folder = self._history.table.folder
        history_df = self._history.table.read()
        latest_batch_id, *arrivals = history_df.agg(
            *max_columns(*PROGRESS_COLUMNS)
        ).first()
        if latest_batch_id is None:
            return
        closed_ts = (
            last_closed_bucket(min(arrivals) - GRACE_PERIOD)
            if all(arrivals)
            else datetime.min
        )
        state_json = state_folder.read_note(CHECK_STATE_FILE)
        prev_batch_id, prev_closed_ts = (
            json.loads(state_json) if state_json else (-1, str(datetime.min))
        )

        needs_check = (col("batch") > prev_batch_id) | (
            col("ts") > lit(prev_closed_ts).cast(TIME)
        )
        affected_df = alerts.expand_history_to_checks(history_df.filter(needs_check))
        on_time_df = history_df.filter(col("weeks_late") == 0).select("ts")
        pending_df = materialize(on_time_df.join(affected_df, "ts", "left_semi"))
        scored_df = alerts.detect_anomalies_point_in_time(
            pending_df, history_df, threshold
        )
        is_closed = col("ts") <= moment(closed_ts)
        alerts_df = scored_df.filter(col("is_alert") & (is_closed | lit(open_buckets)))
        topic = when(is_closed, ALERT_TOPIC).otherwise(PROVISIONAL_TOPIC)
        # If the job stops between these two writes, the check is rerun; it is idempotent.
        self.outbox.revise(
            TOPICS,
            pending_df,
            alerts_df.withColumn("topic", topic),
            format_alert_message(),
        )
        state_folder.write_note(
            CHECK_STATE_FILE, json.dumps([latest_batch_id, str(closed_ts)])
        )


def bucket_metrics_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact metrics per 15-minute bucket; late rows update their event-time bucket.

    A bucket appears as soon as either log has a row for it. `late_rows` counts rows that arrived
    after the bucket ended. Each batch adds its counts, and looks up only its own users to find
    which are new to their bucket.
    """
    folder = Output(spark, output)
    merge_exprs = [*sum_columns(*COUNTS, "late_rows"), pooled_ctr().alias("ctr")]
    history = RunningAggregateTable(
        folder, "bucket_history", HISTORY_TABLE, merge_exprs
    )
    seen_users = SeenKeyStore(folder, "bucket_users", BUCKET_USER_KEYS, grain="ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        users_df = seen_users.mark_first(buckets.user_counts(batch_df), batch_id)
        history.upsert(_add_month(buckets.with_active_user_counts(users_df)), batch_id)

    events_df = buckets.bucketed_events(*stream_logs(spark, source, files_per_batch))
    run_stream("bucket_history", events_df, process_batch, folder, every)
    return history.table.read().select("ts", *METRICS, "late_rows")


def anomaly_alert_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Check each 15-minute bucket for anomalies once it closes; return all alerts queued so far.

    A bucket and its baseline are computed from the rows that had arrived when it ended. It closes
    once both logs have delivered later arrivals; wall-clock time is not used. A backlog run reads
    all available data first, and also evaluates buckets that are still open. Their messages use
    the topic `provisional_alert`, and the next run confirms or retracts them.

    Results are final if files come in arrival order. An out-of-order file causes the affected
    buckets to be re-evaluated, so the outbox never depends on batch boundaries or restarts.
    """
    folder = Output(spark, output)
    monitor = AlertMonitor(folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        monitor.take(batch_df, batch_id)
        if every:
            monitor.check(threshold, open_buckets=False)

    events_df = buckets.bucketed_events(*stream_logs(spark, source, files_per_batch))
    # Prune columns up front: a micro-batch reads all of the stream's columns, even unused ones.
    projected_df = events_df.select(
        "ts", "user_id", "in_feed", "action", "arrived_at", "is_late"
    )
    run_stream("alert_history", projected_df, process_batch, folder, every)
    if not every:
        monitor.check(threshold, open_buckets=True)
    return monitor.outbox.read(*TOPICS).drop("message")


def closed_bucket_alert_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = THRESHOLD,
    wait_minutes: int = 5,
) -> DataFrame:
    """Check each 15-minute bucket once the watermark closes it; return all alerts queued so far.

    Buckets and their baselines include only rows that arrive less than `wait_minutes` after their
    bucket ends; `output/closed_buckets_left_out` counts the rest. This limits state to the users of
    open buckets. A bucket closes when both logs are a minute past that deadline. It is then
    upserted into `output/closed_buckets`, which provides the baselines for later weeks.
    """
    folder = Output(spark, output)
    lateness = AllowedLateness(bucket_end(), wait_minutes)
    history = RunningAggregateTable(
        folder, "closed_buckets", CLOSED_TABLE, max_columns(*METRICS)
    )
    outbox = Outbox(folder)

    def process_batch(closed_df: DataFrame, batch_id: int) -> None:
        closed_df = materialize(_add_month(closed_df))
        if closed_df.isEmpty():
            return
        history.upsert(closed_df, batch_id)
        current_df, history_df = (
            unpivot_metrics(filter_monitored(df))
            for df in (closed_df, history.table.read())
        )
        alerts_df = alerts.detect_anomalies_against_history(
            current_df, history_df, threshold
        ).filter("is_alert")
        outbox.queue(ALERT_TOPIC, alerts_df, format_alert_message())

    streams = stream_logs(spark, source, files_per_batch)
    log_dfs = [df.withColumn("ts", bucket_start("time")) for df in streams]
    watermarked_dfs = (
        lateness.watermarked(df, "event_time", col("time")) for df in log_dfs
    )
    totals_df = buckets.aggregate_buckets(
        union_app_events(*watermarked_dfs).withColumn("ts", bucket_window("event_time"))
    )
    totals_df = totals_df.withColumn("ts", without_zone(col("ts.start")))
    dropped_counter = lateness.counter(
        "closed_buckets", union_app_events(*log_dfs), folder
    )
    run_stream(
        "closed_buckets",
        totals_df,
        process_batch,
        folder,
        every,
        "append",
        beside=dropped_counter,
    )
    return outbox.read(ALERT_TOPIC).drop("message")


def _add_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_of(date_of("ts")))
