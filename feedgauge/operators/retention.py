"""Cohort retention, with users grouped by their first active day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_format,
    datediff,
    explode,
    get,
    least,
    lit,
    sequence,
    when,
)

from feedgauge.functions.metrics import max_columns, profile_columns
from feedgauge.operators.slicing import SLICE_KEYS, explode_slices
from feedgauge.sources.workspace import materialize

COHORT_DAYS = 15
CURVE_DAYS = 30


def compute_recent_cohorts(
    activity: DataFrame, today: date, lookback_days: int = COHORT_DAYS
) -> DataFrame:
    """Count daily active users for each cohort that started at most `lookback_days` days ago."""
    users = activity.withColumn("start_day", get("active_dates", 0))
    recent_users = users.filter(
        col("start_day") >= today - timedelta(days=lookback_days)
    )
    user_days = recent_users.select("start_day", explode("active_dates").alias("day"))
    return user_days.groupBy("start_day", "day").agg(count("*").alias("users"))


def add_retention_rates(cohorts: DataFrame) -> DataFrame:
    """Add the day number, cohort size and retention rate to the output of `compute_recent_cohorts`."""
    cohort_size = F.max("users").over(Window.partitionBy("start_day"))
    return cohorts.select(
        "start_day",
        "day",
        datediff("day", "start_day").alias("day_number"),
        "users",
        cohort_size.alias("cohort_size"),
        (col("users") / cohort_size).alias("rate"),
    )


def build_cohort_matrix(
    cohorts: DataFrame, today: date, lookback_days: int = COHORT_DAYS
) -> DataFrame:
    """Pivot `compute_recent_cohorts` output to one zero-filled column per date for the heat map."""
    day_cols = [
        f"day_{today - timedelta(days=offset):%Y_%m_%d}"
        for offset in range(lookback_days, -1, -1)
    ]
    labelled = cohorts.withColumn("day", date_format("day", "'day'_yyyy_MM_dd"))
    return labelled.groupBy("start_day").pivot("day", day_cols).sum("users").fillna(0)


def compute_slice_curves(feed: DataFrame, horizon: int = CURVE_DAYS) -> DataFrame:
    """Compute day-N retention per slice, assigning users to slices by their first-day profiles.

    A user is eligible for day N once the log extends to N days after their start day.
    """
    cohorts = materialize(_compute_slice_cohorts(feed, horizon))
    observed_days = datediff(cohorts.agg(F.max("last_day")).scalar(), "start_day")
    # The day 0 row counts the whole cohort, which is eligible on every day observed so far.
    is_day_zero = col("day_number") == 0
    max_day_number = when(is_day_zero, least(observed_days, lit(horizon))).otherwise(
        col("day_number")
    )
    curve_points = cohorts.withColumn("reach", max_day_number).withColumn(
        "point", explode(sequence("day_number", "reach"))
    )
    is_retained = col("point") == col("day_number")
    curves = curve_points.groupBy(*SLICE_KEYS, "point").agg(
        F.sum(when(is_day_zero, col("users")).otherwise(0)).alias("eligible_users"),
        F.sum(when(is_retained, col("users")).otherwise(0)).alias("retained_users"),
    )
    rate = col("retained_users") / col("eligible_users")
    return curves.withColumnRenamed("point", "day_number").withColumn("rate", rate)


def _compute_slice_cohorts(feed: DataFrame, horizon: int) -> DataFrame:
    """Count active users per slice, start day and day number; `last_day` is their latest activity."""
    user_window = Window.partitionBy("user_id")
    activity_bounds = {
        "start_day": F.min("event_date").over(user_window),
        "last_day": F.max("event_date").over(user_window),
    }
    user_days = (
        feed.select("user_id", "event_date", *profile_columns())
        .distinct()
        .withColumns(activity_bounds)
    )
    day_number = datediff("event_date", "start_day")
    active_days = collect_set(when(day_number <= horizon, day_number)).over(user_window)
    cohort_users = explode_slices(
        user_days.withColumn("returns", active_days).filter(day_number == 0)
    ).distinct()
    return (
        cohort_users.withColumn("day_number", explode("returns"))
        .groupBy(*SLICE_KEYS, "start_day", "day_number")
        .agg(count("*").alias("users"), *max_columns("last_day"))
    )
