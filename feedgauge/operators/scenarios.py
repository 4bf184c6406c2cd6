"""Fit a persistable model of hourly app users and forecast planned traffic scenarios."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from feedgauge.functions import smoothing
from feedgauge.functions.metrics import action_counts, sum_columns
from feedgauge.functions.periods import hour_start, seconds_between
from feedgauge.operators.forecasting import NUM_DRAWS, prediction_interval_columns
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.series import Timeline, build_series

FEED_REGRESSORS = ("posts", "views", "likes")
REGRESSORS = (*FEED_REGRESSORS, "messages")
# The fields of a `smoothing.Fit`.
STATE_SCHEMA = (
    "damping double, gains array<double>, coefficient array<double>, level double, slope double,"
    " season array<double>, errors array<double>"
)


def compute_hourly_traffic(events: DataFrame) -> DataFrame:
    """Count distinct `app_users` and all `REGRESSORS` per hour present in `union_app_events` output."""
    grouped = events.withColumn("hour_time", hour_start("time")).groupBy(
        "hour_time", "user_id"
    )
    message_count = count_if(~col("in_feed")).alias("messages")
    user_hours = grouped.agg(
        count("post_id").alias("posts"), *action_counts(), message_count
    )
    return user_hours.groupBy("hour_time").agg(
        count("*").alias("app_users"), *sum_columns(*REGRESSORS)
    )


def fit_model(
    hourly_traffic: DataFrame,
    timeline: Timeline,
    regressors: Sequence[str],
    damping: float,
) -> DataFrame:
    """Fit the model and return one row with its `regressors` and `STATE_SCHEMA` fields at `origin`."""

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for users, *traffic in batch.itertuples(index=False):
                yield pd.DataFrame(
                    [vars(smoothing.fit_multiple_regressors(users, traffic, damping))]
                )

    series = build_series(hourly_traffic, timeline, measures=["app_users", *regressors])
    origin = timeline.time_of(lit(timeline.hours))
    metadata_cols = {"regressors": lit(list(regressors)), "origin": origin}
    return series.mapInPandas(fit_batches, STATE_SCHEMA).withColumns(metadata_cols)


def predict(model: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Predict app users for each plan row, given its `scenario`, `hour_time` and regressor values.

    Raises `ValueError` if a value is missing, or a time is not hour-aligned or precedes `origin`.
    """
    regressors, coefficients, origin = model.select(
        "regressors", "coefficient", "origin"
    ).first()
    lead = (
        seconds_between(lit(str(origin)).cast("timestamp_ntz"), col("hour_time")) / 3600
    )
    plan = plan.withColumn("lead", lead)
    horizon = _validate_plan_and_get_horizon(plan, regressors)

    def forecast_baseline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for state in (row for batch in batches for row in batch.to_dict("records")):
            fit = smoothing.Fit(**state)
            error_paths = fit.error_draws(
                horizon, NUM_DRAWS, np.random.default_rng(seed)
            )
            low, high = np.quantile(error_paths, [0.05, 0.95], axis=0)
            base = fit.trend(horizon) + fit.seasonality(horizon)
            forecast = pd.DataFrame({"base": base, "error_5": low, "error_95": high})
            yield forecast.reset_index(names="lead")

    baseline_schema = "lead long, base double, error_5 double, error_95 double"
    baseline = model.drop("regressors", "origin").mapInPandas(
        forecast_baseline, baseline_schema
    )
    plan_inputs = plan.select("scenario", "hour_time", "lead", *regressors)
    joined = lookup_join(plan_inputs, baseline, ["lead"], horizon)
    effects = (
        coefficient * col(name) for name, coefficient in zip(regressors, coefficients)
    )
    coefficient_cols = {
        f"{name}_coefficient": lit(c) for name, c in zip(regressors, coefficients)
    }
    predictions = joined.withColumns(
        coefficient_cols | prediction_interval_columns(sum(effects, col("base")))
    )
    return predictions.drop("lead", "error_5", "error_95")


def _validate_plan_and_get_horizon(plan: DataFrame, regressors: Sequence[str]) -> int:
    lead = col("lead")
    values = (col(name) if name in plan.columns else lit(None) for name in regressors)
    missing_checks = [bool_or(value.isNull() | value.isNaN()) for value in values]
    invalid_lead_check = bool_or(lead.isNull() | (lead < 0) | (lead % 1 != 0))
    max_lead, has_invalid_lead, *missing_flags = plan.agg(
        F.max(lead), invalid_lead_check, *missing_checks
    ).first()
    if missing_regressors := [
        name for name, is_missing in zip(regressors, missing_flags) if is_missing
    ]:
        raise ValueError(f"the plan lacks values for {missing_regressors}")
    if has_invalid_lead:
        raise ValueError("the plan's times must be full hours after the training days")
    return int(max_lead or 0) + 1
