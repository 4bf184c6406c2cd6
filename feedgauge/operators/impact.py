"""Estimate an event's impact on daily metrics against pre-event trend and weekly seasonality."""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    floor,
    lit,
    sqrt,
    weekday,
    when,
)

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.periods import DAYS_PER_WEEK, in_date_range
from feedgauge.functions.rows import build_parameter_grid

METRICS = ("feed_users", "message_users", "views", "likes", "sent_messages")
# One slope plus one level per weekday.
NUM_MODEL_PARAMS = 1 + DAYS_PER_WEEK


def compute_daily_metrics(
    user_days: DataFrame, days: Sequence[date], event_day: date
) -> DataFrame:
    """Compute each metric's daily `actual` and the portion from users first seen on `event_day`."""
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    users = user_days.withColumn("is_newcomer", first_day == event_day)
    totals = users.filter(in_date_range(days[0], days[-1])).groupBy(
        "event_date", "is_newcomer"
    )
    totals = totals.agg(
        count_if(col("feed_rows") > 0).alias("feed_users"),
        count_if(col("sent_messages") > 0).alias("message_users"),
        *sum_columns("views", "likes", "sent_messages"),
    )
    values = totals.unpivot(
        ["event_date", "is_newcomer"], list(METRICS), "metric", "actual"
    )
    date_spine = build_parameter_grid(
        user_days.sparkSession, metric=METRICS, event_date=days, actual=[0]
    )
    new_user_total = F.sum(when(col("is_newcomer"), col("actual")).otherwise(0))
    filled = values.unionByName(date_spine, allowMissingColumns=True).groupBy(
        "metric", "event_date"
    )
    return filled.agg(*sum_columns("actual"), new_user_total.alias("from_newcomers"))


def add_effect_estimates(
    daily_metrics: DataFrame, event_day: date, days_before: int
) -> DataFrame:
    """Add `expected` and, from the event onward, the `cumulative_effect` with its 95% interval.

    Centering the day index on each weekday's mean gives the least-squares fit a closed form.
    The interval covers residual noise in the summed days and estimation error in levels and slope.
    """
    is_before = col("event_date") < event_day
    actual = col("actual")
    day = datediff("event_date", lit(event_day))
    centered_day = col("distance")
    metric_window = Window.partitionBy("metric")
    weekday_window = Window.partitionBy("metric", weekday("event_date"))
    centered = daily_metrics.withColumns(
        {
            "distance": day - avg(when(is_before, day)).over(weekday_window),
            "level": avg(when(is_before, actual)).over(weekday_window),
            "samples": count_if(is_before).over(weekday_window),
        }
    )
    sum_squares = F.sum(when(is_before, centered_day * centered_day)).over(
        metric_window
    )
    slope = (
        F.sum(when(is_before, centered_day * actual)).over(metric_window) / sum_squares
    )
    fitted = centered.withColumn("expected", col("level") + slope * centered_day)

    def sum_since_event(value):
        return F.sum(when(~is_before, value)).over(metric_window.orderBy("event_date"))

    residual = actual - col("expected")
    dof = days_before - NUM_MODEL_PARAMS
    residual_variance = (
        F.sum(when(is_before, residual * residual)).over(metric_window) / dof
    )
    # The k-th use of a weekday's level raises its variance multiplier from (k - 1)^2 to k^2.
    level_term = (2 * floor(day / DAYS_PER_WEEK) + 1) / col("samples")
    variance = residual_variance * (
        sum_since_event(1 + level_term)
        + F.pow(sum_since_event(centered_day), 2) / sum_squares
    )
    effect = sum_since_event(residual)
    margin = compute_t_critical_value(dof) * sqrt(variance)
    bounds = {"effect_low": effect - margin, "effect_high": effect + margin}
    estimates = fitted.withColumns({"cumulative_effect": effect, **bounds})
    return estimates.drop("distance", "level", "samples")


def compute_t_critical_value(dof: int) -> float:
    """Approximate the 97.5% Student's t quantile (Abramowitz-Stegun 26.7.5).

    `dof` is the degrees of freedom. The result is rounded to three decimals, as in t-tables.
    """
    z = NormalDist().inv_cdf(0.975)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return round(sum(term / dof**order for order, term in enumerate(terms)), 3)
