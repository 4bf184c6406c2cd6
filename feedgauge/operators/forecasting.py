"""Forecast splits with a damped trend, daily seasonality and an optional posts regressor.

Each combination of slice, model, damping and fold is a separate row, so Spark fits them in
parallel. Each fit receives only the training hours, which prevents leakage from the test period.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    pandas_udf,
    rint,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from feedgauge.functions import smoothing
from feedgauge.functions.periods import HOURS_PER_DAY, date_of
from feedgauge.functions.rows import explode_records, repartition_across_cores
from feedgauge.operators.series import Timeline, array_mean
from feedgauge.sources.schemas import DOUBLE, columns

NO_REGRESSOR = "no_regressor"
# Number of parameters each model fits in addition to the smoothing parameters.
MODELS = {
    NO_REGRESSOR: 0,
    "fixed_ridge": 1,
    "positive_prior": 1,
    "auto_ridge": 2,
    "lasso": 1,
}
DAMPING = 0.8
NUM_DRAWS = 1_000
INTERVAL_COLUMNS = ("prediction_5", "prediction", "prediction_95")
# Smoothing gains for level, slope and seasonality, used when they aren't fitted.
FIXED_GAINS = (0.2, 0.01, 0.1)

FIT_SCHEMA = columns(
    coefficient=DOUBLE,
    train_sse=DOUBLE,
    **dict.fromkeys(("trend", "seasonality", "error_5", "error_95"), ArrayType(DOUBLE)),
)


def fit(
    splits: DataFrame,
    candidates: Iterable[tuple[str, float]],
    draws: int = 0,
    seed: int = 0,
    prior: smoothing.Prior = smoothing.Prior(),
) -> DataFrame:
    """Fit each candidate `model` and `damping` to each split, adding the `FIT_SCHEMA` columns.

    If `draws` is nonzero, include the 5% and 95% quantiles of that many simulated error paths.
    """
    candidates = list(candidates)
    if unknown := {model for model, _ in candidates} - set(MODELS):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {list(MODELS)}"
        )

    def fit_series(
        hau: np.ndarray, posts: np.ndarray, model: str, damping: float, horizon: int
    ):
        fitted = smoothing.fit(
            hau, posts, None if model == NO_REGRESSOR else model, damping, prior
        )
        errors = np.empty((2, 0))
        if draws:
            paths = fitted.error_draws(horizon, draws, np.random.default_rng(seed))
            errors = np.quantile(paths, [0.05, 0.95], axis=0)
        curves = (fitted.trend(horizon), fitted.seasonality(horizon), *errors)
        return fitted.coefficient, fitted.sse, *curves

    @pandas_udf(FIT_SCHEMA)
    def fit_batch(tasks: pd.DataFrame) -> pd.DataFrame:
        rows = [fit_series(*task) for task in tasks.itertuples(index=False)]
        return pd.DataFrame(rows, columns=FIT_SCHEMA.names)

    if "posts" not in splits.columns:
        splits = splits.withColumns(
            {"train_posts": array_repeat(lit(0), "train_hours"), "posts": array(lit(0))}
        )
    settings = explode_records(
        {
            "model": m,
            "damping": damping,
            "parameter_count": smoothing.NUM_FITTED_PARAMS + MODELS[m],
        }
        for m, damping in candidates
    )
    task = struct("train_hau", "train_posts", "model", "damping", "horizon")
    fitted = repartition_across_cores(splits.select("*", settings)).withColumn(
        "fit", fit_batch(task)
    )
    return fitted.select("*", "fit.*").withColumn(
        "coefficient", when(col("model") != NO_REGRESSOR, col("coefficient"))
    )


def build_forecast_horizon(splits: DataFrame, timeline: Timeline) -> DataFrame:
    """Explode each split into one row per forecast hour, with the actual `hau` if known.

    `lead_days` is 1 on the first forecast day. `naive` is the seasonal naive baseline, which
    repeats the last training day.
    """
    lead = col("lead")
    hours = splits.withColumn("lead", explode(sequence(lit(0), col("horizon") - 1)))
    return hours.withColumns(
        {
            "hour_time": timeline.time_of(col("origin") + lead),
            "lead_days": (lead / HOURS_PER_DAY + 1).cast("int"),
            "hau": get("hau", lead),
            "naive": element_at("train_hau", lead % HOURS_PER_DAY - HOURS_PER_DAY),
        }
    )


def compute_predictions(fits: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute hourly predictions from `fit`, their three components, and intervals if simulated."""
    arrays = ("posts", "trend", "seasonality", "error_5", "error_95")
    hours = build_forecast_horizon(fits, timeline).withColumns(
        {name: get(name, "lead") for name in arrays}
    )
    regression = coalesce(col("coefficient") * col("posts"), lit(0.0))
    prediction = col("trend") + col("seasonality") + regression
    return hours.withColumns(
        {"regression": regression, **prediction_interval_columns(prediction)}
    )


def prediction_interval_columns(prediction: Column) -> dict[str, Column]:
    """Build `INTERVAL_COLUMNS` from a prediction and its error quantiles `error_5` and `error_95`.

    Bounds are rounded to non-negative user counts, then widened if needed to cover the prediction.
    """

    def compute_bound(
        error_column: str, widen: Callable[[Column, Column], Column]
    ) -> Column:
        user_count = greatest(rint(prediction + col(error_column)), lit(0.0))
        return when(col(error_column).isNotNull(), widen(user_count, prediction))

    low = compute_bound("error_5", least)
    high = compute_bound("error_95", greatest)
    return dict(zip(INTERVAL_COLUMNS, (low, prediction, high)))


def forecast_with_fixed_gains(
    splits: DataFrame,
    timeline: Timeline,
    damping: float = DAMPING,
    gains: tuple[float, float, float] = FIXED_GAINS,
) -> DataFrame:
    """Compute hourly trend, seasonality and prediction with fixed gains, initialized from day one.

    No parameter search is needed, so the recursion runs as a single `F.aggregate` in the JVM.
    """
    level_gain, slope_gain, season_gain = gains

    def build_state(level: Column, slope: Column, season: Column) -> Column:
        return struct(
            level.alias("level"), slope.alias("slope"), season.alias("season")
        )

    def update_state(state: Column, hau: Column) -> Column:
        # Rotate the seasonal array: take this hour's value from the front, update it and append it.
        slope = damping * state["slope"]
        season = state["season"]
        error = hau - (state["level"] + slope + season[0])
        rotated = array_append(
            F.slice(season, 2, HOURS_PER_DAY), season[0] + season_gain * error
        )
        return build_state(
            state["level"] + slope + level_gain * error,
            slope + slope_gain * error,
            rotated,
        )

    first_day = F.slice("train_hau", 1, HOURS_PER_DAY)
    level = array_mean(first_day)
    initial_state = build_state(
        level, lit(0.0), transform(first_day, lambda hau: hau - level)
    )
    remaining_hau = F.slice("train_hau", HOURS_PER_DAY + 1, col("train_hours"))
    smoothed = repartition_across_cores(splits).withColumn(
        "final", aggregate(remaining_hau, initial_state, update_state)
    )

    steps = col("lead") + 1
    damped_steps = (
        steps if damping == 1 else damping * (1 - F.pow(damping, steps)) / (1 - damping)
    )
    trend = col("final.level") + col("final.slope") * damped_steps
    seasonality = get("final.season", col("lead") % HOURS_PER_DAY)
    return build_forecast_horizon(smoothed, timeline).withColumns(
        {"trend": trend, "seasonality": seasonality, "prediction": trend + seasonality}
    )


def daily_peaks(predictions: DataFrame) -> DataFrame:
    """Compare the peak hour with its upper bound and count hourly exceedances, per fold and day."""
    hour = F.hour("hour_time")
    details = struct(
        hour.alias("peak_hour"), col("hau").alias("peak_hau"), *INTERVAL_COLUMNS[1:]
    )
    days = predictions.groupBy(
        "fold", date_of("hour_time").alias("event_date"), "lead_days"
    ).agg(
        max_by(details, struct("hau", -hour)).alias("peak"),
        count_if(col("hau") > col("prediction_95")).alias("hours_above"),
    )
    exceeded = (col("peak.peak_hau") > col("peak.prediction_95")).alias("exceeded")
    return days.select(
        "fold", "event_date", "lead_days", "peak.*", exceeded, "hours_above"
    )
