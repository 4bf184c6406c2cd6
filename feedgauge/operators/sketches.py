"""Approximate distinct user counts from bounded-size sketches, without shuffling user ids."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from feedgauge.functions.metrics import profile_columns
from feedgauge.functions.periods import DAYS_PER_WEEK, month_of, week_of
from feedgauge.functions.rows import explode_records
from feedgauge.operators.audience import signed_user_count
from feedgauge.operators.slicing import DIMENSIONS, SLICE_KEYS, explode_slices

# 2^14 registers: 16 kB at most, standard error 0.8%.
HLL_PRECISION = 14
# 2^16 hashes: about 1 MB at most, standard error 0.4%. Theta sketches can be intersected.
THETA_PRECISION = 16
# Each task emits one sketch per week it reads. These are first merged into this many buckets.
MERGE_BUCKETS = 64
# By default, a task with more than 128 groups falls back to sort-based aggregation.
SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}


def user_sketch(user_id: Column) -> Column:
    """Return an aggregate that builds an HLL sketch of the distinct non-null user ids."""
    return hll_sketch_agg(user_id, HLL_PRECISION)


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Build an HLL sketch of users per day and slice. Performs best with `SKETCH_AGG_SETTINGS`."""
    profile_sketches = (
        feed.select("event_date", "user_id", *profile_columns())
        .groupBy("event_date", *DIMENSIONS)
        .agg(user_sketch(col("user_id")).alias("sketch"))
    )
    merged_sketch = hll_union_agg("sketch").alias("sketch")
    return (
        explode_slices(profile_sketches)
        .groupBy("event_date", *SLICE_KEYS)
        .agg(merged_sketch)
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users per slice from `build_daily_sketches` output."""
    day = col("event_date")
    period_starts = {"day": day, "week": week_of(day), "month": month_of(day)}
    periods = explode_records(
        {"grain": grain, "period_start": start}
        for grain, start in period_starts.items()
    )
    active_users = hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users")
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period_start", *SLICE_KEYS)
        .agg(active_users)
    )


def estimate_weekly_flow(feed: DataFrame, today: date) -> DataFrame:
    """Estimate new, retained and churned (`gone`, negated) user counts per week up to `today`."""
    bucket_keys = {
        "week": week_of("event_date"),
        "lot": spark_partition_id() % MERGE_BUCKETS,
    }
    sketch = theta_sketch_agg("user_id", THETA_PRECISION).alias("sketch")
    bucket_sketches = feed.withColumns(bucket_keys).groupBy(*bucket_keys).agg(sketch)
    target_weeks = explode_records(
        [
            {"this_week": col("week"), "is_current": True},
            {"this_week": date_add("week", DAYS_PER_WEEK), "is_current": False},
        ]
    )

    def union_sketches(condition: Column) -> Column:
        return theta_union_agg(when(condition, col("sketch")), THETA_PRECISION)

    is_current = col("is_current")
    week_pairs = (
        bucket_sketches.select("sketch", target_weeks)
        .filter(col("this_week") <= today)
        .groupBy("this_week")
        .agg(
            union_sketches(is_current).alias("current"),
            union_sketches(~is_current).alias("previous"),
        )
    )
    status_sketches = {
        "new": theta_difference("current", "previous"),
        "retained": theta_intersection("current", "previous"),
        "gone": theta_difference("previous", "current"),
    }
    estimates = explode_records(
        {"status": status, "users": theta_sketch_estimate(status_sketch)}
        for status, status_sketch in status_sketches.items()
    )
    count_users = signed_user_count(col("status"), col("users")).alias("count_users")
    return week_pairs.select("this_week", estimates).select(
        "this_week", "status", count_users
    )
