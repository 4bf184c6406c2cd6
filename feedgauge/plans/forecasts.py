"""Forecast hourly active users (`hau`) to plan server capacity for peak load.

Jobs read and train on data from `first_day` to `last_day` only. `prediction_5` and
`prediction_95` are quantiles of 1,000 simulated paths and are reproducible for a given `seed`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    lit,
    row_number,
    sqrt,
)

from feedgauge.functions.accuracy import bic, accuracy_metrics, smape
from feedgauge.functions.smoothing import Prior
from feedgauge.operators import forecasting, series
from feedgauge.operators.forecasting import (
    INTERVAL_COLUMNS,
    DAMPING,
    NUM_DRAWS,
    MODELS,
    NO_REGRESSOR,
)
from feedgauge.operators.series import (
    EXPANDING,
    MEASURES,
    ROLLING,
    HOURS_PER_WEEK,
    Timeline,
)
from feedgauge.operators.slicing import SLICE_KEYS
from feedgauge.plans.defaults import HISTORY_END, HISTORY_START, HOLDOUT_START
from feedgauge.plans.hourly import read_timeline_feed, hourly_series
from feedgauge.sources.outputs import Output
from feedgauge.sources.workspace import materialize

# Lasso is too similar to the ridge models to justify a separate backtest.
BACKTEST_MODELS = (NO_REGRESSOR, "fixed_ridge", "positive_prior", "auto_ridge")
DAMPING_GRID = tuple(tenths / 10 for tenths in range(1, 10))
BACKTEST_COLUMNS = ("fold", "hour_time", "hau", "prediction")
FIT_SUMMARY_COLUMNS = ("model", "coefficient", "parameter_count", "train_sse")
TRAINING_COLUMNS = ("train_hours", "error_scale")


def activity_forecast_study(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    holdout_start: date = HOLDOUT_START,
    horizon: int = HOURS_PER_WEEK,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Compare models, tune the damping factor and forecast `horizon` hours, reading the log once.

    The forecast always uses the tuned model without a regressor, because future `posts` values
    are unknown; `best_model` shows whether the regressor would help. Writes `hourly_series`,
    `correlation`, `model_comparison`, `folds`, `model_scores`, `damping_scores` and `forecast`
    to `output`.
    """
    timeline = Timeline(first_day, last_day)
    history = materialize(hourly_series(spark, source, timeline))
    folds = series.build_folds(history, timeline, horizon)
    candidates = {(model, DAMPING) for model in BACKTEST_MODELS} | {
        (NO_REGRESSOR, d) for d in DAMPING_GRID
    }
    backtest = forecasting.compute_predictions(
        forecasting.fit(folds, sorted(candidates)), timeline
    )
    scores = materialize(backtest.groupBy("model", "damping").agg(*accuracy_metrics()))
    model_scores = _mark_best(scores.filter(col("damping") == DAMPING), "model")
    damping_scores = _mark_best(scores.filter(col("model") == NO_REGRESSOR), "damping")
    best_model = model_scores.filter("is_best").first().model
    best_damping = damping_scores.filter("is_best").first().damping

    hourly_df = series.explode_series(history, timeline).drop("step")
    forecast = _run_forecast(history, timeline, horizon, best_damping, seed)
    written_dfs = Output(spark, output).write_all(
        forecast=forecast.select(
            "hour_time", "trend", "seasonality", *INTERVAL_COLUMNS
        ),
        model_comparison=_score_models(
            _predict_holdout(history, timeline, holdout_start, MODELS)
        ),
        hourly_series=hourly_df,
        correlation=series.compute_correlation(hourly_df.filter(col("hau") > 0)),
        folds=series.describe_folds(folds, timeline),
        model_scores=model_scores,
        damping_scores=damping_scores,
    )
    best_param_cols = (
        lit(best_model).alias("best_model"),
        lit(best_damping).alias("damping"),
    )
    return written_dfs["forecast"].select(
        "hour_time", *best_param_cols, *INTERVAL_COLUMNS
    )


def hau_forecast(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
    damping: float = DAMPING,
    seed: int = 0,
) -> DataFrame:
    """Forecast HAU as trend plus daily seasonality, with prediction intervals for capacity planning."""
    timeline = Timeline(first_day, last_day)
    forecast = _run_forecast(
        hourly_series(spark, source, timeline), timeline, horizon, damping, seed
    )
    return forecast.select("hour_time", "trend", "seasonality", *INTERVAL_COLUMNS)


def hau_forecast_with_posts(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    holdout_start: date = HOLDOUT_START,
    model: str = "fixed_ridge",
    seed: int = 0,
    prior_mean: float = Prior.mean,
    prior_deviation: float = Prior.deviation,
) -> DataFrame:
    """Predict holdout HAU from trend, seasonality and a regression on observed `posts`.

    The coefficient prior applies to the `positive_prior` model.
    """
    timeline = Timeline(first_day, last_day)
    prior = Prior(prior_mean, prior_deviation)
    history = hourly_series(spark, source, timeline)
    predictions = _predict_holdout(
        history, timeline, holdout_start, [model], NUM_DRAWS, seed, prior
    )
    return predictions.select(
        "hour_time", *MEASURES, "trend", "seasonality", "regression", *INTERVAL_COLUMNS
    )


def forecast_model_comparison(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    holdout_start: date = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Compare five models on the same train/test split by coefficient, BIC and holdout error.

    Writes each model's `holdout_predictions` to `output`.
    """
    timeline = Timeline(first_day, last_day)
    predictions = _predict_holdout(
        hourly_series(spark, source, timeline), timeline, holdout_start, MODELS
    )
    output_df = predictions.select(
        *FIT_SUMMARY_COLUMNS, *TRAINING_COLUMNS, "hour_time", "hau", "prediction"
    )
    return _score_models(Output(spark, output).write("holdout_predictions", output_df))


def forecast_backtest(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
    window_type: str = EXPANDING,
    models: Sequence[str] = BACKTEST_MODELS,
    output: str | None = None,
) -> DataFrame:
    """Refit each model on each fold and return the predictions with the actual values.

    Writes the `predictions` and each model's `scores` across all folds to `output`.
    """
    timeline = Timeline(first_day, last_day)
    folds = series.build_folds(
        hourly_series(spark, source, timeline), timeline, horizon, [window_type]
    )
    fits = forecasting.fit(folds, ((model, DAMPING) for model in models))
    predictions = forecasting.compute_predictions(fits, timeline).select(
        "model", *BACKTEST_COLUMNS, "error_scale"
    )
    folder = Output(spark, output)
    predictions = folder.write("predictions", predictions)
    folder.write("scores", predictions.groupBy("model").agg(*accuracy_metrics()))
    return predictions.drop("error_scale")


def backtest_window_scores(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
    models: Sequence[str] = BACKTEST_MODELS,
) -> DataFrame:
    """Score each model on expanding and rolling folds to show whether older training data helps."""
    timeline = Timeline(first_day, last_day)
    history = hourly_series(spark, source, timeline)
    folds = series.build_folds(history, timeline, horizon, (EXPANDING, ROLLING))
    fits = forecasting.fit(folds, ((model, DAMPING) for model in models))
    return (
        forecasting.compute_predictions(fits, timeline)
        .groupBy("window_type", "model")
        .agg(*accuracy_metrics())
    )


def damping_grid_search(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
    dampings: Sequence[float] = DAMPING_GRID,
    output: str | None = None,
) -> DataFrame:
    """Compute backtest sMAPE for each damping factor and the naive baseline, and flag the best factor.

    Writes the underlying `predictions` and the `best_parameters` to `output`.
    """
    timeline = Timeline(first_day, last_day)
    folds = series.build_folds(
        hourly_series(spark, source, timeline), timeline, horizon
    )
    fits = forecasting.fit(folds, ((NO_REGRESSOR, damping) for damping in dampings))
    predictions = forecasting.compute_predictions(fits, timeline).select(
        "damping", *BACKTEST_COLUMNS, "naive"
    )
    folder = Output(spark, output)
    candidate_index = array_position(lit(list(dampings)), col("damping")).cast("int")
    scores = (
        folder.write("predictions", predictions)
        .groupBy(candidate_index.alias("candidate"), "damping")
        .agg(smape().alias("smape"), smape("naive").alias("naive_smape"))
    )
    flagged_scores = materialize(_mark_best(scores, "candidate"))
    folder.write(
        "best_parameters", flagged_scores.filter("is_best").select("damping", "smape")
    )
    return flagged_scores


def forecast_peak_coverage(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
    damping: float = DAMPING,
    seed: int = 0,
) -> DataFrame:
    """Check, per fold, whether capacity sized to the upper prediction bound covers daily peaks."""
    timeline = Timeline(first_day, last_day)
    folds = series.build_folds(
        hourly_series(spark, source, timeline), timeline, horizon
    )
    fits = forecasting.fit(folds, [(NO_REGRESSOR, damping)], NUM_DRAWS, seed)
    return forecasting.daily_peaks(forecasting.compute_predictions(fits, timeline))


def forecast_error_by_lead(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = 4 * HOURS_PER_WEEK,
    damping: float = DAMPING,
    seed: int = 0,
) -> DataFrame:
    """Compute backtest accuracy by lead time in days, up to four weeks ahead by default.

    `covered_share` is the share of actual values within the prediction interval (nominally 0.9).
    A long horizon leaves few folds to test on; `hours` is the number of predictions per row.
    """
    timeline = Timeline(first_day, last_day)
    folds = series.build_folds(
        hourly_series(spark, source, timeline), timeline, horizon
    )
    fits = forecasting.fit(folds, [(NO_REGRESSOR, damping)], NUM_DRAWS, seed)
    by_lead_days = forecasting.compute_predictions(fits, timeline).groupBy("lead_days")
    is_covered = col("hau").between(col("prediction_5"), col("prediction_95"))
    return by_lead_days.agg(
        count("*").alias("hours"),
        *accuracy_metrics(),
        smape("naive").alias("naive_smape"),
        avg(is_covered.cast("int")).alias("covered_share"),
    )


def hau_forecast_by_slice(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
    damping: float = DAMPING,
    seed: int = 0,
) -> DataFrame:
    """Forecast HAU with prediction intervals, fitting one model per gender, OS and age slice."""
    timeline = Timeline(first_day, last_day)
    slices = _read_slice_series(spark, source, timeline).withColumn(
        "train_mean", series.array_mean("hau")
    )
    forecast = _run_forecast(slices, timeline, horizon, damping, seed)
    return forecast.select(*SLICE_KEYS, "hour_time", "train_mean", *INTERVAL_COLUMNS)


def damped_smoothing_by_slice(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon: int = HOURS_PER_WEEK,
    damping: float = DAMPING,
) -> DataFrame:
    """Forecast every slice with the same fixed smoothing parameters so that slices are comparable."""
    timeline = Timeline(first_day, last_day)
    splits = series.split(
        _read_slice_series(spark, source, timeline), timeline.hours, horizon
    )
    forecast = forecasting.forecast_with_fixed_gains(splits, timeline, damping)
    return forecast.select(
        *SLICE_KEYS, "hour_time", "trend", "seasonality", "prediction"
    )


def _read_slice_series(
    spark: SparkSession, source: str, timeline: Timeline
) -> DataFrame:
    counts = series.compute_hourly_slice_counts(
        read_timeline_feed(spark, source, timeline)
    )
    return series.build_series(counts, timeline, SLICE_KEYS)


def _run_forecast(
    history: DataFrame, timeline: Timeline, horizon: int, damping: float, seed: int
) -> DataFrame:
    splits = series.split(history, timeline.hours, horizon)
    fits = forecasting.fit(splits, [(NO_REGRESSOR, damping)], NUM_DRAWS, seed)
    return forecasting.compute_predictions(fits, timeline)


def _predict_holdout(
    history: DataFrame,
    timeline: Timeline,
    holdout_start: date,
    models: Sequence[str],
    num_draws: int = 0,
    seed: int = 0,
    prior: Prior = Prior(),
) -> DataFrame:
    origin = timeline.step_of(holdout_start)
    if not 0 < origin < timeline.hours:
        raise ValueError(
            f"holding out from {holdout_start} leaves no training days or no test days"
        )
    splits = series.split(history, origin, timeline.hours - origin)
    fits = forecasting.fit(
        splits, ((model, DAMPING) for model in models), num_draws, seed, prior
    )
    return forecasting.compute_predictions(fits, timeline)


def _score_models(predictions: DataFrame) -> DataFrame:
    return (
        predictions.groupBy(*FIT_SUMMARY_COLUMNS, *TRAINING_COLUMNS)
        .agg(*accuracy_metrics())
        .withColumns({"bic": bic(), "test_rmse": sqrt("mse")})
        .select(*FIT_SUMMARY_COLUMNS, "bic", "test_rmse", "error_scale", "rmsse")
    )


def _mark_best(candidates: DataFrame, tiebreaker_col: str) -> DataFrame:
    """Flag the lowest-sMAPE candidate as `is_best`. The unpartitioned window assumes a small input."""
    rank_window = Window.orderBy(asc_nulls_last("smape"), tiebreaker_col)
    return candidates.withColumn("is_best", row_number().over(rank_window) == 1)
