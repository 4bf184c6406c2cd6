"""Hourly activity time series and their train/test splits.

Only the hourly aggregation scales with traffic. Its output is bounded by the date range, so a
*series* is stored as one row with an array per measure, and a *split* as one row with arrays
for the training window (`train_hau`) and the forecast horizon (`hau`).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    hour,
    lit,
    nullif,
    sequence,
    signum,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.periods import HOURS_PER_DAY, date_of, hour_start, hours_after
from feedgauge.functions.rows import explode_values, explode_records
from feedgauge.functions.smoothing import LASSO_STRENGTH, Prior
from feedgauge.operators.slicing import SLICE_KEYS, aggregate_slice_activity

MEASURES = ("hau", "posts")
HOURS_PER_WEEK = 168
INITIAL_TRAIN_HOURS = 31 * HOURS_PER_DAY
EXPANDING, ROLLING = "expanding", "rolling"


@dataclass(frozen=True)
class Timeline:
    """An inclusive date range indexed by zero-based hourly steps."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(f"{self.last_day} is before {self.first_day}")

    @property
    def hours(self) -> int:
        """The number of hourly steps."""
        return self.step_of(self.last_day) + HOURS_PER_DAY

    def step_of(self, day: date) -> int:
        """Return the step index of the first hour of `day`."""
        return (day - self.first_day).days * HOURS_PER_DAY

    def time_of(self, step: Column) -> Column:
        """Return the start timestamp of `step`."""
        return hours_after(lit(self.first_day), step)


def compute_hourly_counts(feed: DataFrame) -> DataFrame:
    """Count distinct users (`hau`) and rows with a `post_id` (`posts`) per non-empty hour."""
    events = feed.withColumn("hour_time", hour_start("time"))
    user_hours = events.groupBy("hour_time", "user_id").agg(
        count("post_id").alias("posts")
    )
    return user_hours.groupBy("hour_time").agg(
        count("*").alias("hau"), *sum_columns("posts")
    )


def compute_hourly_slice_counts(feed: DataFrame) -> DataFrame:
    """Count distinct users (`hau`) per slice and non-empty hour."""
    counts = aggregate_slice_activity(
        feed.withColumn("hour_time", hour_start("time")), ["hour_time"]
    )
    return counts.select(
        *SLICE_KEYS, "hour_time", col("active_users_feed").alias("hau")
    )


def build_series(
    hourly_counts: DataFrame,
    timeline: Timeline,
    by: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Collect hourly counts within the timeline into one series per group, zero-filling gaps."""
    day_offset = datediff(date_of("hour_time"), lit(timeline.first_day))
    step = (day_offset * HOURS_PER_DAY + hour("hour_time")).alias("step")
    measures, zero = measures or _get_measure_columns(hourly_counts), lit(0).cast(
        "long"
    )

    def fill_gaps(name: str) -> Column:
        def prepend_zeros(point: Column, index: Column) -> Column:
            prev_step = coalesce(get("points", index - 1)["step"], lit(-1))
            return array_append(
                array_repeat(zero, point["step"] - prev_step - 1), point[name]
            )

        values = flatten(transform("points", prepend_zeros))
        return F.slice(
            concat(values, array_repeat(zero, timeline.hours)), 1, timeline.hours
        )

    points = sort_array(collect_list(struct(step, *measures))).alias("points")
    return (
        hourly_counts.groupBy(*by)
        .agg(points)
        .select(*by, *(fill_gaps(m).alias(m) for m in measures))
    )


def explode_series(
    series: DataFrame, timeline: Timeline, future_hours: int = 0
) -> DataFrame:
    """Explode a series into one row per `step` and `hour_time`; future hours have null measures."""
    steps = sequence(lit(0), lit(timeline.hours + future_hours - 1))
    values = (get(name, "step").alias(name) for name in _get_measure_columns(series))
    hour_time = timeline.time_of(col("step")).alias("hour_time")
    return series.withColumn("step", explode(steps)).select("step", hour_time, *values)


def split(
    series: DataFrame,
    origin: Column | int,
    horizon: int,
    train_hours: Column | None = None,
) -> DataFrame:
    """Split series at step `origin` into `train_hours` (default all) training and `horizon` test hours."""
    with_bounds = series.withColumn("origin", lit(origin)).withColumns(
        {
            "train_hours": col("origin") if train_hours is None else train_hours,
            "horizon": lit(horizon),
        }
    )
    test_start = col("origin") + 1
    train_length = col("train_hours")
    split_cols = {}
    for name in _get_measure_columns(series):
        split_cols[f"train_{name}"] = F.slice(
            name, test_start - train_length, train_length
        )
        split_cols[name] = F.slice(name, test_start, horizon)
    squared_diffs = zip_with(
        F.slice("train_hau", 2, train_length - 1),
        F.slice("train_hau", 1, train_length - 1),
        lambda current, previous: F.pow(current - previous, 2),
    )
    return with_bounds.withColumns(split_cols).withColumn(
        "error_scale", array_mean(squared_diffs)
    )


def build_folds(
    series: DataFrame,
    timeline: Timeline,
    horizon: int = HOURS_PER_WEEK,
    window_types: Sequence[str] = (EXPANDING,),
) -> DataFrame:
    """Build a split per `window_type` and `fold`, one day apart, while the horizon fits the timeline.

    The first fold trains on 31 days. In later folds, an expanding window uses all earlier hours
    and a rolling window keeps the initial length.
    """
    if not set(window_types) <= {EXPANDING, ROLLING}:
        raise ValueError(f"a window is {EXPANDING} or {ROLLING}, not {window_types}")
    num_folds = (timeline.hours - INITIAL_TRAIN_HOURS - horizon) // HOURS_PER_DAY + 1
    if num_folds < 1:
        raise ValueError(
            f"a backtest needs at least {INITIAL_TRAIN_HOURS + horizon} hours"
        )
    fold_series = series.withColumn(
        "window_type", explode_values(window_types)
    ).withColumn("fold", explode(sequence(lit(0), lit(num_folds - 1))))
    origin = INITIAL_TRAIN_HOURS + col("fold") * HOURS_PER_DAY
    train_hours = when(col("window_type") == ROLLING, INITIAL_TRAIN_HOURS).otherwise(
        origin
    )
    return split(fold_series, origin, horizon, train_hours)


def describe_folds(folds: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the train and test time ranges and mean HAU of each fold from `build_folds`."""
    origin = col("origin")
    boundary_steps = {
        "train_start": origin - col("train_hours"),
        "train_end": origin - 1,
        "test_start": origin,
        "test_end": origin + col("horizon") - 1,
    }
    return folds.select(
        "window_type",
        "fold",
        *(timeline.time_of(step).alias(name) for name, step in boundary_steps.items()),
        col("train_hours").cast("long"),
        array_mean("train_hau").alias("train_mean"),
        array_mean("hau").alias("test_mean"),
        "error_scale",
    )


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array column's elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def compute_correlation(hourly_counts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly `hau` and `posts`; null if either is constant."""
    has_variance = [F.min(name) < F.max(name) for name in MEASURES]
    pearson = covar_pop(*MEASURES) / (stddev_pop("hau") * stddev_pop("posts"))
    return hourly_counts.agg(
        count("*").alias("hour_count"),
        when(has_variance[0] & has_variance[1], pearson).alias("correlation"),
    )


def estimate_posts_effect(
    hourly_counts: DataFrame, prior: Prior = Prior()
) -> DataFrame:
    """Regress `hau` on `posts` under four penalties, centring both on their hour-of-day means."""
    hour_of_day_window = Window.partitionBy(hour("hour_time"))
    x, y = col("posts"), col("hau")
    centred = hourly_counts.withColumns(
        {m: col(m) - avg(m).over(hour_of_day_window) for m in MEASURES}
    )
    products = {"sxx": x * x, "sxy": x * y, "syy": y * y, "hours": lit(1)}
    totals = centred.agg(
        *(F.sum(product).alias(name) for name, product in products.items())
    )

    sxx = nullif("sxx", lit(0.0))
    sxy = col("sxy")
    ols_sse = greatest(col("syy") - sxy * sxy / sxx, lit(0.0))
    residual_var = ols_sse / col("hours")
    prior_weight = residual_var / prior.deviation**2
    coefficients = {
        "none": sxy / sxx,
        "fixed_ridge": sxy / (sxx + residual_var),
        "positive_prior": greatest(sxy + prior_weight * prior.mean, lit(0.0))
        / (sxx + prior_weight),
        "lasso": signum(sxy)
        * greatest(F.abs(sxy) - LASSO_STRENGTH * residual_var, lit(0.0))
        / sxx,
    }
    fits = explode_records(
        {"penalty": name, "coefficient": c} for name, c in coefficients.items()
    )
    sse = ols_sse + sxx * F.pow(col("coefficient") - sxy / sxx, 2)
    return totals.select("*", fits).select("penalty", "coefficient", sse.alias("sse"))


def _get_measure_columns(df: DataFrame) -> list[str]:
    return [name for name in MEASURES if name in df.columns]
