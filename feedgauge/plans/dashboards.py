"""Build the tables for the four dashboards."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, get, lit, try_divide

from feedgauge.functions.metrics import ctr
from feedgauge.functions.periods import (
    as_utc,
    date_of,
    in_date_range,
    last_closed_bucket,
    moment,
    get_week_start,
    time_of_day,
)
from feedgauge.operators import audience, rankings, retention
from feedgauge.operators.buckets import FEED_METRICS, aggregate_buckets, bucketed_events
from feedgauge.operators.daily import app_kpis, app_user_days
from feedgauge.operators.slicing import SLICE_KEYS, aggregate_slice_activity
from feedgauge.plans.defaults import CLOCK
from feedgauge.sources.logs import find_affected_days, read_feed, read_logs_for_days
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import DATE, DOUBLE, LONG, columns
from feedgauge.sources.tables import TableLayout
from feedgauge.sources.users import UserTable
from feedgauge.sources.workspace import materialize, run_concurrently

DASHBOARDS = ("feed_overview", "live_feed", "app_overview", "product_metrics")
DAILY_FEED_METRICS = ("feed_users", "views", "likes", "ctr", "active_posts")
AUDIENCE_DAYS = 30
# The live chart compares today with yesterday and the same day last week.
LIVE_DAYS_BACK = (0, 1, 7)
DAILY_USERS = ("feed_users", "message_users", "both_users", "app_users")
DAILY_COUNTS = (*DAILY_USERS, "views", "likes", "active_posts", "sent_messages")
DAILY_METRICS_TABLE = TableLayout(
    columns(event_date=DATE, **dict.fromkeys(DAILY_COUNTS, LONG), ctr=DOUBLE),
    key=("event_date",),
    partition_by="event_date",
)
REFRESH_STATE_FILE = "_refreshed.json"


class Panel(NamedTuple):
    """Data for one chart. `axes` are the dimension columns; all other columns are metrics."""

    name: str
    axes: tuple[str, ...]
    rows: DataFrame


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    clock: datetime = CLOCK,
    output: str | None = None,
    dashboards: Sequence[str] = DASHBOARDS,
) -> DataFrame:
    """Refresh the feed, live, app and product dashboard tables as of `clock`.

    Each chart gets a small typed table in `output/<dashboard>/<panel>`, so BI tools never query
    the logs. `live_feed` reads only three days, so it can be refreshed on its own every 15
    minutes. The other dashboards store historical metrics and user activity in `output/_history`.
    After the first refresh they read only days with new rows, plus the last month for the
    audience panel.

    Returns all written metrics in long format: dashboard, panel, point, metric and value.
    """
    if not dashboards or not set(dashboards) <= set(DASHBOARDS):
        raise ValueError(
            f"choose dashboards from {list(DASHBOARDS)}, not {list(dashboards)}"
        )
    folder = Output(spark, output)
    builder = Dashboards(folder, source, as_utc(clock))
    selected = sorted(set(dashboards))
    panels = [(name, panel) for name in selected for panel in getattr(builder, name)()]
    tables = {f"{name}/{panel.name}": panel.rows for name, panel in panels}
    written_dfs = folder.write_all(**tables).values()
    metric_dfs = (
        _unpivot_panel_metrics(name, panel, df)
        for (name, panel), df in zip(panels, written_dfs)
    )
    return reduce(DataFrame.union, metric_dfs)


class DashboardHistory:
    """Stored daily metrics (`figures`) and per-user feed (`readers`) and app (`app_users`) activity."""

    def __init__(self, output: Output):
        self._spark = output.spark
        self.figures = output.table("_history/daily_figures", DAILY_METRICS_TABLE)
        self.readers = UserTable(output.spark, output.path("_history/readers"))
        self.app_users = UserTable(output.spark, output.path("_history/app_users"))

    def refresh(self, source: str, today: date) -> None:
        """Recompute days with new rows. Days on or after `today` are deferred to a later refresh."""
        state = self.figures.folder.read_note(REFRESH_STATE_FILE)
        watermark, pending_days = (
            json.loads(state) if state else (datetime.min.isoformat(), [])
        )
        affected_days, new_watermark = find_affected_days(
            self._spark, source, datetime.fromisoformat(watermark)
        )
        affected_days = {*affected_days, *map(date.fromisoformat, pending_days)}
        if days_to_refresh := {day for day in affected_days if day < today}:
            feed, messages = read_logs_for_days(self._spark, source, days_to_refresh)
            user_days = materialize(app_user_days(feed, messages))
            run_concurrently(
                self._spark,
                partial(self.figures.replace, app_kpis(user_days, feed)),
                partial(
                    self.readers.merge,
                    audience.user_activity(_filter_feed_users(user_days)),
                ),
                partial(self.app_users.merge, audience.user_activity(user_days)),
            )
        new_state = json.dumps(
            [new_watermark, sorted(affected_days - days_to_refresh)], default=str
        )
        self.figures.folder.write_note(REFRESH_STATE_FILE, new_state)


class Dashboards:
    """Builds panels with one method per dashboard. Shared inputs are computed once."""

    def __init__(self, output: Output, source: str, clock: datetime):
        self._output = output
        self._spark = output.spark
        self._source = source
        self._clock, self._today = clock, clock.date()
        self._yesterday = self._today - timedelta(days=1)

    def feed_overview(self) -> list[Panel]:
        """Return daily feed metrics, the trailing month's audience and this week's top posts."""
        daily_metrics = self._kpis.select("event_date", *DAILY_FEED_METRICS)
        recent_feed = self._feed(self._today - timedelta(days=AUDIENCE_DAYS - 1))
        top_posts = rankings.top_posts(
            rankings.get_post_actions(self._feed(get_week_start(self._today)))
        )
        return [
            Panel("days", ("event_date",), daily_metrics),
            Panel(
                "audience",
                SLICE_KEYS,
                aggregate_slice_activity(recent_feed).withColumn("ctr", ctr()),
            ),
            Panel("top_posts", ("post_id",), top_posts.drop("week_start")),
        ]

    def live_feed(self) -> list[Panel]:
        """Return feed metrics per closed 15-minute bucket for today and the comparison days."""
        days = [self._today - timedelta(days=offset) for offset in LIVE_DAYS_BACK]
        events = bucketed_events(*read_logs_for_days(self._spark, self._source, days))
        closed_bucket_events = events.filter(
            col("ts") <= moment(last_closed_bucket(self._clock))
        )
        bucket_metrics = aggregate_buckets(closed_bucket_events).select(
            date_of("ts").alias("date"), time_of_day("ts").alias("hm"), *FEED_METRICS
        )
        return [Panel("quarter_hours", ("date", "hm"), bucket_metrics)]

    def app_overview(self) -> list[Panel]:
        """Return daily active users by service and daily engagement metrics."""
        both_users = col("both_users")
        users = self._kpis.select(
            "event_date",
            "app_users",
            "new_users",
            "both_users",
            (col("feed_users") - both_users).alias("feed_only_users"),
            (col("message_users") - both_users).alias("messenger_only_users"),
        )
        engagement = self._kpis.select(
            "event_date",
            "sent_messages",
            try_divide("sent_messages", "message_users").alias("messages_per_sender"),
            try_divide("views", "feed_users").alias("views_per_reader"),
            try_divide("likes", "feed_users").alias("likes_per_reader"),
        )
        return [
            Panel("users", ("event_date",), users),
            Panel("engagement", ("event_date",), engagement),
        ]

    def product_metrics(self) -> list[Panel]:
        """Return the feed's rolling active users, weekly user flow and recent cohort retention."""
        feed_activity = self._activity(
            self._past.readers, _filter_feed_users(self._todays_users)
        )
        activity = materialize(feed_activity)
        today = self._today
        rolling_users = audience.with_stickiness(audience.rolling_audience(activity))
        flow = audience.weekly_flow(activity, today).drop("week_label")
        cohorts = retention.add_retention_rates(
            retention.compute_recent_cohorts(activity, today)
        )
        return [
            Panel("active_users", ("event_date",), rolling_users),
            Panel("weekly_flow", ("this_week",), flow),
            Panel("retention", ("start_day", "day"), cohorts),
        ]

    @cached_property
    def _past(self) -> DashboardHistory:
        history = DashboardHistory(self._output)
        history.refresh(self._source, self._today)
        return history

    @cached_property
    def _todays_users(self) -> DataFrame:
        logs = read_logs_for_days(self._spark, self._source, [self._today])
        return materialize(app_user_days(*map(self._so_far, logs)))

    @cached_property
    def _kpis(self) -> DataFrame:
        today_kpis = app_kpis(self._todays_users, self._feed(self._today)).drop(
            "new_users"
        )
        daily_kpis = (
            self._past.figures.read()
            .filter(in_date_range(last_day=self._yesterday))
            .unionByName(today_kpis)
        )
        # Late-arriving rows can change a user's first active date, so daily new-user counts aren't stored.
        activity = self._activity(self._past.app_users, self._todays_users)
        by_first_date = activity.groupBy(get("active_dates", 0).alias("event_date"))
        new_users = by_first_date.agg(count("*").alias("new_users"))
        return materialize(
            daily_kpis.join(new_users, "event_date", "left").fillna(0, "new_users")
        )

    def _activity(self, user_table: UserTable, today_users: DataFrame) -> DataFrame:
        past_activity = audience.activity_as_of(user_table.read(), self._yesterday)
        return audience.merge_activity(
            past_activity, audience.user_activity(today_users)
        ).drop("merge_result")

    def _feed(self, first_day: date | None = None) -> DataFrame:
        return self._so_far(
            read_feed(self._spark, self._source, first_day, self._today)
        )

    def _so_far(self, events: DataFrame) -> DataFrame:
        return events.filter(col("time") < moment(self._clock))


def _filter_feed_users(user_days: DataFrame) -> DataFrame:
    return user_days.filter(col("feed_rows") > 0)


def _unpivot_panel_metrics(dashboard: str, panel: Panel, df: DataFrame) -> DataFrame:
    metric_cols = [
        col(name).cast("double") for name in df.columns if name not in panel.axes
    ]
    labelled_df = df.select(
        lit(dashboard).alias("dashboard"),
        lit(panel.name).alias("panel"),
        concat_ws(" ", *panel.axes).alias("point"),
        *metric_cols,
    )
    return labelled_df.unpivot(["dashboard", "panel", "point"], None, "metric", "value")
