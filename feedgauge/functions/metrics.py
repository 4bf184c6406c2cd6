"""Definitions of views, likes, click-through rate (CTR) and user profiles, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, try_divide, when, xxhash64

# Smoothing pseudo-count: the number of views added to each user at the group's CTR.
SMOOTHING_VIEWS = 5
USER_BUCKETS = 50


def is_view() -> Column:
    """Check whether the action is exactly `view`; never null."""
    return col("action").eqNullSafe("view")


def is_like() -> Column:
    """Check whether the action is exactly `like`; never null."""
    return col("action").eqNullSafe("like")


def action_counts() -> list[Column]:
    """Return aggregates that count `views` and `likes` over feed rows."""
    return [count_if(is_view()).alias("views"), count_if(is_like()).alias("likes")]


def action_flags() -> list[Column]:
    """Return per-row 0/1 `views` and `likes` indicators to be summed downstream."""
    return [
        is_view().cast("long").alias("views"),
        is_like().cast("long").alias("likes"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def max_columns(*names: str) -> list[Column]:
    """Return a max aggregate for each column, aliased to the column's name."""
    return [F.max(name).alias(name) for name in names]


def ctr() -> Column:
    """Return likes per view, or null (never infinity or NaN) if there are no views."""
    return try_divide("likes", "views")


def pooled_ctr() -> Column:
    """Return the aggregate CTR: total likes divided by total views."""
    return try_divide(F.sum("likes"), F.sum("views"))


def smoothed_ctr(group_ctr: str, strength: float | Column = SMOOTHING_VIEWS) -> Column:
    """Shrink a user's CTR towards the group CTR; users with fewer views are shrunk more."""
    return try_divide(col("likes") + strength * col(group_ctr), col("views") + strength)


def user_bucket(num_buckets: int | Column = USER_BUCKETS) -> Column:
    """Hash `user_id` to a deterministic `bucket` from 0 to `num_buckets` - 1."""
    return pmod(xxhash64("user_id"), lit(num_buckets)).cast("int").alias("bucket")


def profile_columns() -> list[Column]:
    """Return a feed row's age, gender and OS. Any gender code other than 1 maps to male."""
    gender = when(col("gender") == 1, "female").otherwise("male")
    return [col("age"), gender.alias("gender"), col("os")]
