"""User acquisition, retention and churn metrics.

All metrics are derived from *activity*: one row per user with a sorted array of their active
dates. The array size is bounded by the number of calendar days regardless of a user's event count,
and each task deduplicates visits before the shuffle. Activity can also be persisted and merged
incrementally with new rows, so that reports don't need to scan the full history.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lead,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    unix_date,
    when,
)

from feedgauge.functions.periods import (
    DAYS_PER_WEEK,
    calendar_day,
    format_report_date,
    week_of,
)
from feedgauge.functions.rows import explode_records

STATUSES = ("gone", "retained", "new")
TRAILING_DAYS = {"wau": 7, "mau": 30}


def user_activity(feed: DataFrame) -> DataFrame:
    """Return one row per `user_id` with its sorted, distinct `active_dates`."""
    dates = sort_array(collect_list("event_date")).alias("active_dates")
    return feed.select("user_id", "event_date").distinct().groupBy("user_id").agg(dates)


def weekly_activity(feed: DataFrame) -> DataFrame:
    """Build activity with dates truncated to Monday, which is sufficient for weekly metrics."""
    return user_activity(feed.withColumn("event_date", week_of("event_date")))


def recent_activity(feed: DataFrame, earliest: date) -> DataFrame:
    """Build activity with older dates clamped to `earliest`, which is sufficient for new cohorts."""
    clamped_date = greatest("event_date", calendar_day(earliest))
    return user_activity(feed.withColumn("event_date", clamped_date))


def activity_as_of(activity: DataFrame, as_of_date: date) -> DataFrame:
    """Return activity up to and including `as_of_date`."""
    dates = F.filter("active_dates", lambda day: day <= as_of_date).alias(
        "active_dates"
    )
    return activity.filter(get("active_dates", 0) <= as_of_date).select(
        "user_id", dates
    )


def merge_activity(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing`, taking the union of each user's active dates.

    `merge_result` marks each row as inserted, updated or unchanged.
    """
    old_dates = col("before")
    new_dates = col("added")
    joined = existing.select("user_id", col("active_dates").alias("before")).join(
        updates.select("user_id", col("active_dates").alias("added")), "user_id", "full"
    )
    merged = joined.withColumn(
        "active_dates",
        coalesce(sort_array(array_union(old_dates, new_dates)), old_dates, new_dates),
    )
    result = (
        when(old_dates.isNull(), "inserted")
        .when(size("active_dates") > size(old_dates), "updated")
        .otherwise("unchanged")
    )
    return merged.select("user_id", "active_dates", result.alias("merge_result"))


def with_activity_stats(activity: DataFrame) -> DataFrame:
    """Add first_day, last_day, active_days and weeks_visited."""
    return activity.withColumns(
        {
            "first_day": array_min("active_dates"),
            "last_day": array_max("active_dates"),
            "active_days": size("active_dates").cast("long"),
            "weeks_visited": _weeks_visited(),
        }
    )


def week_statuses(activity: DataFrame, as_of_date: date) -> DataFrame:
    """Classify each user per week as new, retained or gone (churned since the previous week).

    Only the previous week is considered, so a reactivated user is classified as new again.
    """
    week = col("visit")
    next_week = date_add("visit", DAYS_PER_WEEK)
    is_retained = datediff(week, "previous") == DAYS_PER_WEEK
    is_churned = ~col("next").eqNullSafe(next_week) & (next_week <= as_of_date)
    statuses = _explode_visits(activity, _weeks_visited()).select(
        "user_id",
        explode_records(
            [
                {
                    "this_week": week,
                    "status": when(is_retained, "retained").otherwise("new"),
                    "last_active_week": col("previous"),
                },
                {
                    "this_week": next_week,
                    "status": when(is_churned, "gone"),
                    "last_active_week": week,
                },
            ]
        ),
    )
    is_returning = (col("status") == "new") & col("last_active_week").isNotNull()
    return statuses.dropna(subset="status").withColumn("is_returning", is_returning)


def signed_user_count(status: Column, user_count: Column) -> Column:
    """Negate the count of churned users, which reports show as a negative number."""
    return when(status == "gone", -user_count).otherwise(user_count)


def weekly_flow(activity: DataFrame, as_of_date: date) -> DataFrame:
    """Compute churned (negated), retained and new user counts and WAU, one row per week."""
    counts = [
        signed_user_count(lit(status), count_if(col("status") == status)).alias(
            f"{status}_users"
        )
        for status in STATUSES
    ]
    weekly = week_statuses(activity, as_of_date).groupBy("this_week").agg(*counts)
    return weekly.select(
        "this_week",
        format_report_date("this_week").alias("week_label"),
        *(f"{status}_users" for status in STATUSES),
        (col("retained_users") + col("new_users")).alias("wau"),
    )


def to_stacked_flow_bars(flow: DataFrame) -> DataFrame:
    """Unpivot `weekly_flow` for a stacked bar chart: churned below zero, new on top of retained."""
    bottoms = {"gone": 0, "retained": 0, "new": col("retained_users")}
    bars = explode_records(
        {"status": status, "count_users": col(f"{status}_users"), "bar_bottom": bottom}
        for status, bottom in bottoms.items()
    )
    return flow.select("this_week", "week_label", bars)


def week_to_date_flow(activity: DataFrame) -> DataFrame:
    """Compute week-to-date WAU and churned, retained and new users for every calendar day."""
    week_start = week_of("visit")
    gap_days = datediff(week_start, "previous")
    first_visits = (
        _explode_visits(activity, col("active_dates"))
        .groupBy(col("visit").alias("report_date"))
        .agg(
            count_if(gap_days.between(1, DAYS_PER_WEEK)).alias("retained"),
            count_if(gap_days.isNull() | (gap_days > DAYS_PER_WEEK)).alias("new"),
        )
    )
    daily = _fill_missing_days(first_visits, "report_date").withColumn(
        "this_week", week_of("report_date")
    )
    wtd_window = Window.partitionBy("this_week").orderBy("report_date")
    prev_week_window = _daily_window(unix_date("this_week")).rangeBetween(
        -DAYS_PER_WEEK, -1
    )
    wau_increment = col("retained") + col("new")
    daily = daily.withColumn(
        "previous_wau", coalesce(F.sum(wau_increment).over(prev_week_window), lit(0))
    )
    return daily.select(
        "report_date",
        "this_week",
        F.sum(wau_increment).over(wtd_window).alias("wau"),
        (F.sum("retained").over(wtd_window) - col("previous_wau")).alias("gone_users"),
        F.sum("retained").over(wtd_window).alias("retained_users"),
        F.sum("new").over(wtd_window).alias("new_users"),
    )


def rolling_audience(
    activity: DataFrame, window_sizes: Mapping[str, int] = TRAILING_DAYS
) -> DataFrame:
    """Compute exact `dau` and rolling active user counts for every calendar day.

    A user is added on a visit that follows a gap longer than the window, and removed one window
    length after a visit that precedes such a gap. Cumulative sums of these changes give the
    totals, avoiding a distinct count per window.
    """
    gap_before = datediff("visit", "previous")
    gap_after = datediff("next", "visit")
    changes = [
        count_if(gap.isNull() | (gap > window_days)).alias(f"{name}_{change}")
        for name, window_days in window_sizes.items()
        for change, gap in (("joins", gap_before), ("lapses", gap_after))
    ]
    visits = _explode_visits(activity, col("active_dates")).groupBy(
        col("visit").alias("event_date")
    )
    daily = visits.agg(count("*").alias("dau"), *changes)

    def cumulative_sum(column: str, lag_days: int) -> Column:
        frame = _daily_window(col("event_date")).rowsBetween(
            Window.unboundedPreceding, -lag_days
        )
        return coalesce(F.sum(column).over(frame), lit(0))

    rolling_counts = [
        (
            cumulative_sum(f"{name}_joins", 0)
            - cumulative_sum(f"{name}_lapses", window_days)
        ).alias(name)
        for name, window_days in window_sizes.items()
    ]
    return _fill_missing_days(daily, "event_date").select(
        "event_date", "dau", *rolling_counts
    )


def with_stickiness(daily: DataFrame) -> DataFrame:
    """Add `stickiness` (DAU / MAU) to the output of `rolling_audience`."""
    return daily.withColumn("stickiness", try_divide("dau", "mau"))


def _weeks_visited() -> Column:
    return array_distinct(transform("active_dates", week_of))


def _explode_visits(activity: DataFrame, dates: Column) -> DataFrame:
    """Explode sorted dates into one row per user and `visit`, with `previous` and `next` dates."""
    user_dates = activity.select("user_id", dates.alias("dates"))
    visits = user_dates.select(
        "*", posexplode_outer("dates").alias("position", "visit")
    )
    return visits.select(
        "user_id",
        "visit",
        get("dates", col("position") - 1).alias("previous"),
        get("dates", col("position") + 1).alias("next"),
    )


def _daily_window(order_col: Column):
    """Return an unpartitioned window, safe because daily tables don't grow with traffic."""
    return Window.orderBy(order_col)


def _fill_missing_days(counts: DataFrame, date_col: str) -> DataFrame:
    """Add zero-filled rows for missing days between the first and last date."""
    fill_end = coalesce(
        date_sub(lead(date_col).over(_daily_window(col(date_col))), 1), col(date_col)
    )
    exploded = counts.withColumn("until", fill_end).withColumn(
        "on", explode(sequence(date_col, "until"))
    )
    return exploded.select(
        col("on").alias(date_col),
        *(
            when(col("on") == col(date_col), col(name)).otherwise(0).alias(name)
            for name in counts.columns
            if name != date_col
        ),
    )
