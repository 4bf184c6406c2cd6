"""Reports on active users, weekly audience flow and cohort retention.

The exact reports need each user's full history. If given a `user_table` maintained by
`user_activity_state_merge`, they read it instead of the feed log.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgauge.functions.periods import moment
from feedgauge.operators import audience, retention, sketches
from feedgauge.operators.daily import app_kpis, app_user_days
from feedgauge.operators.slicing import SLICE_KEYS
from feedgauge.plans.defaults import ARRIVED_FROM, TODAY
from feedgauge.session import unless_set
from feedgauge.sources.logs import read_arrivals, read_feed, read_logs
from feedgauge.sources.schemas import BYTES, DATE, FEED, TEXT, columns
from feedgauge.sources.tables import TableLayout, Table
from feedgauge.sources.users import UserTable

SKETCH_TABLE = TableLayout(
    columns(event_date=DATE, dimension=TEXT, dimension_value=TEXT, sketch=BYTES),
    key=("event_date", *SLICE_KEYS),
    partition_by="event_date",
)


def app_daily_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily active users (feed, messenger, both, either), new users and engagement."""
    feed, messages = read_logs(spark, source)
    return app_kpis(app_user_days(feed, messages), feed)


def rolling_active_users(
    spark: SparkSession, source: str, user_table: str | None = None
) -> DataFrame:
    """Compute the feed's exact DAU, rolling 7-day WAU, rolling 30-day MAU and stickiness."""
    daily_counts = audience.rolling_audience(
        load_user_activity(spark, source, None, user_table)
    )
    return audience.with_stickiness(daily_counts)


def active_users_rollup_approx(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Estimate distinct users per slice by day, week and month from stored daily sketches.

    Refreshes the sketches in `target` from `first_day` onwards. Weekly and monthly estimates come
    from merging stored sketches, so a nightly run reads only the latest days of the log.
    """
    table = Table(spark, target, SKETCH_TABLE)
    with unless_set(spark, sketches.SKETCH_AGG_SETTINGS):
        table.replace(
            sketches.build_daily_sketches(read_feed(spark, source, first_day))
        )
    return sketches.roll_up_sketches(table.read())


def user_activity_state_merge(
    spark: SparkSession,
    source: str,
    arrived_from: datetime = ARRIVED_FROM,
    target: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Upsert feed activity that arrived at or after `arrived_from` into the user activity table.

    An empty table is first backfilled from earlier arrivals. The merge looks up only users with new
    rows and writes only those that changed. New rows dated before `first_day` are not read.
    Returns every user with a `merge_result` of inserted, updated or unchanged.
    """
    table = UserTable(spark, target)
    if table.is_empty():
        backfill_events = read_feed(spark, source).filter(
            col("arrived_at") < moment(arrived_from)
        )
        table.merge(audience.user_activity(backfill_events))
    new_activity = audience.user_activity(
        read_arrivals(spark, source, FEED, arrived_from, first_day)
    )
    changed_users = table.merge(new_activity).select("user_id", "merge_result")
    merged = (
        table.read()
        .join(changed_users, "user_id", "left")
        .fillna("unchanged", "merge_result")
    )
    return audience.with_activity_stats(merged).select(
        "user_id",
        "first_day",
        "last_day",
        "active_days",
        "weeks_visited",
        "merge_result",
    )


def weekly_audience_flow(
    spark: SparkSession, source: str, today: date = TODAY, user_table: str | None = None
) -> DataFrame:
    """Count churned (negated), retained and new feed users per week up to `today`.

    Status depends only on the previous week, so a user returning after a longer gap counts as new.
    """
    activity = load_user_activity(
        spark, source, today, user_table, audience.weekly_activity
    )
    return audience.weekly_flow(activity, today)


def weekly_flow_bars(
    spark: SparkSession, source: str, today: date = TODAY, user_table: str | None = None
) -> DataFrame:
    """Return the weekly flow as stacked bars: a row per week and status, with its bottom offset."""
    return audience.to_stacked_flow_bars(
        weekly_audience_flow(spark, source, today, user_table)
    )


def weekly_audience_flow_approx(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Estimate new, retained and churned (negated) users per week without shuffling user IDs."""
    return sketches.estimate_weekly_flow(
        read_feed(spark, source, last_day=today), today
    )


def weekly_headline_history(
    spark: SparkSession, source: str, user_table: str | None = None
) -> DataFrame:
    """Compute week-to-date active users and audience flow as of the end of each day."""
    return audience.week_to_date_flow(
        load_user_activity(spark, source, None, user_table)
    )


def user_week_status(
    spark: SparkSession, source: str, today: date = TODAY, user_table: str | None = None
) -> DataFrame:
    """Return each user's weekly flow status, distinguishing first-time from returning users."""
    activity = load_user_activity(
        spark, source, today, user_table, audience.weekly_activity
    )
    return audience.week_statuses(activity, today)


def cohort_retention(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    days_back: int = retention.COHORT_DAYS,
    user_table: str | None = None,
) -> DataFrame:
    """Compute daily retention for cohorts of users first seen in the last `days_back` days."""
    return retention.add_retention_rates(
        _load_cohorts(spark, source, today, days_back, user_table)
    )


def cohort_retention_matrix(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    days_back: int = retention.COHORT_DAYS,
    user_table: str | None = None,
) -> DataFrame:
    """Build the retention matrix: a row per recent cohort and a zero-filled column per date."""
    cohorts = _load_cohorts(spark, source, today, days_back, user_table)
    return retention.build_cohort_matrix(cohorts, today, days_back)


def retention_curve_by_slice(
    spark: SparkSession, source: str, horizon: int = retention.CURVE_DAYS
) -> DataFrame:
    """Compute day-N retention for days 0 to `horizon`, grouped by users' first-day slices.

    Users who started too recently to have reached day N are excluded from that day's rate.
    """
    return retention.compute_slice_curves(read_feed(spark, source), horizon)


def load_user_activity(
    spark: SparkSession,
    source: str,
    today: date | None,
    user_table: str | None,
    aggregate_feed: Callable[[DataFrame], DataFrame] = audience.user_activity,
) -> DataFrame:
    """Load each user's active days, up to `today` if given.

    Reads `user_table` if provided; otherwise applies `aggregate_feed` to the feed log.
    """
    if not user_table:
        return aggregate_feed(read_feed(spark, source, last_day=today))
    table = UserTable(spark, user_table)
    if table.is_empty():
        raise ValueError(f"{user_table} is empty; user_activity_state_merge fills it")
    activity = table.read()
    return audience.activity_as_of(activity, today) if today else activity


def _load_cohorts(
    spark: SparkSession,
    source: str,
    today: date,
    days_back: int,
    user_table: str | None,
) -> DataFrame:
    aggregate_feed = partial(
        audience.recent_activity, earliest=today - timedelta(days=days_back + 1)
    )
    activity = load_user_activity(spark, source, today, user_table, aggregate_feed)
    return retention.compute_recent_cohorts(activity, today, days_back)
