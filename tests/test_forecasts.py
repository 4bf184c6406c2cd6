import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache

import numpy as np
import pytest

from feedgauge import plans
from feedgauge.functions import smoothing
from feedgauge.plans.slices_sql import SLICED_FEED
from tests.support import (
    make_feed_action,
    append_rows,
    assert_rows_equal,
    index_by_key,
    to_records,
    sql,
    generate_edge_case_tables,
)

START = datetime(2025, 1, 10)
HOURS, TRAIN, WEEK = 1_536, 1_344, 168
ORIGINS = range(744, HOURS - WEEK + 1, 24)
HOUR_INDEX_SQL = "date_diff('hour', TIMESTAMP '2025-01-10', time)"
DAILY_SEASONALITY = 100 + 60 * np.sin(np.arange(24) / 24 * 2 * np.pi)


@pytest.fixture(scope="module")
def rhythmic(tmp_path_factory):
    """Generate a synthetic log with growth, daily seasonality, an outage, a spike and edge cases."""
    rng = np.random.default_rng(7)
    choice = random.Random(7).choice
    steps = np.arange(-48, HOURS + WEEK)
    hourly_users = rng.poisson(DAILY_SEASONALITY[steps % 24] / 20 * (1 + steps / 4_000))
    hourly_users[900:930], hourly_users[1_200] = 0, 150
    feed = []
    for step, count in zip(steps.tolist(), hourly_users):
        for user in [0] * (count // 2) + rng.choice(200, count, replace=False).tolist():
            event_time = START + timedelta(
                hours=step, seconds=choice([0, 1_800, 3_599])
            )
            profile = {
                "age": choice([None, -1, 30]),
                "gender": choice([None, 1]),
                "os": choice(["", "iOS"]),
            }
            action = choice(["view", "like", None])
            arrived_at = event_time + timedelta(days=choice([0, 5]))
            feed += [
                make_feed_action(
                    user,
                    event_time,
                    action,
                    arrived_at,
                    post_id=choice([None, 1, 2]),
                    **profile,
                )
            ]
    return append_rows(
        tmp_path_factory.mktemp("rhythmic"), feed_actions=feed + feed[::50]
    )


@pytest.fixture(params=["sample", "rhythmic"])
def traffic(request):
    """Provide each dataset that has enough activity to forecast."""
    return request.getfixturevalue(request.param)


@cache
def real_series(
    source, rows="SELECT '' AS dimension, '' AS dimension_value, * FROM feed_actions"
):
    """Return hourly active users per slice for the training period and the following week."""
    query = f"""SELECT dimension, dimension_value, {HOUR_INDEX_SQL} AS step, count(DISTINCT user_id) AS hau
        FROM ({rows}) WHERE step BETWEEN 0 AND {HOURS + WEEK - 1} GROUP BY ALL"""
    hau_by_slice = defaultdict(lambda: np.zeros(HOURS + WEEK))
    for row in to_records(sql(source, query)):
        hau_by_slice[row["dimension"], row["dimension_value"]][row["step"]] = row["hau"]
    return hau_by_slice


def get_actual_hau(source):
    return real_series(source)["", ""]


def table(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def get_actuals_and_naive_forecast(hau, origins, horizon=WEEK):
    """Return actuals after each origin and a seasonal naive forecast repeating the prior day."""
    actual = np.concatenate([hau[origin : origin + horizon] for origin in origins])
    return actual, np.concatenate(
        [np.resize(hau[o - 24 : o], horizon) for o in origins]
    )


def rmse(actual, predicted):
    return math.sqrt(np.mean((actual - predicted) ** 2))


def smape(actual, predicted):
    denominator = abs(actual) + abs(predicted)
    return np.mean(
        2 * abs(actual - predicted)[denominator > 0] / denominator[denominator > 0]
    )


def assert_prediction_within_interval(forecast):
    assert np.isfinite(forecast[["prediction_5", "prediction", "prediction_95"]]).all(
        axis=None
    )
    assert forecast.prediction.between(
        forecast.prediction_5, forecast.prediction_95
    ).all()


def test_fit_reproduces_pure_daily_seasonality():
    fit = smoothing.fit(np.tile(DAILY_SEASONALITY, 30), np.zeros(720), None, 0.8)
    assert fit.trend(48) + fit.seasonality(48) == pytest.approx(
        np.tile(DAILY_SEASONALITY, 2)
    )


def test_error_draws_preserve_magnitude_of_early_spike():
    hau = np.tile(DAILY_SEASONALITY, 64)
    hau[48] += 900
    fit = smoothing.fit(hau, np.zeros(HOURS), None, 0.8)
    # The initial seasonal component is a mean over all 64 days, so it absorbs 1/64 of the spike.
    max_error = fit.error_draws(24, 1_000, np.random.default_rng(0)).max()
    assert max_error == pytest.approx(900, rel=1.5 / 64) and fit.sse > max_error**2


def test_each_penalty_applies_expected_shrinkage_to_weak_effect():
    # Ordinary least squares gives a coefficient of 6 / 4 = 1.5 and a mean squared error of 1.
    x = np.array([[1.0], [-1.0], [1.0], [-1.0]])
    y = 1.5 * x + np.array([[1.0], [1.0], [-1.0], [-1.0]])
    expected_coefficients = {
        "fixed_ridge": 6 / 5,
        "positive_prior": 6 / 29,
        "auto_ridge": 4 / 3,
        "lasso": 1,
    }
    for penalty, expected in expected_coefficients.items():
        assert smoothing.estimate_penalised_coefficients(
            y, x, penalty, smoothing.Prior()
        ) == pytest.approx([expected])

    rng = np.random.default_rng(0)
    posts = rng.normal(0, 0.08, 720)
    hau = np.tile(DAILY_SEASONALITY, 30) + 2 * posts + rng.normal(0, 1, 720)
    flat_prior_fit = smoothing.fit(
        hau, posts, "positive_prior", 0.8, smoothing.Prior(0, 1e6)
    )
    for penalty in expected_coefficients:
        assert (
            0
            < smoothing.fit(hau, posts, penalty, 0.8).coefficient
            < 0.98 * flat_prior_fit.coefficient
        )


@pytest.mark.parametrize(
    "penalty", ["fixed_ridge", "positive_prior", "auto_ridge", "lasso"]
)
@pytest.mark.parametrize("effect", [0.3, 0.0, -0.3])
def test_fit_recovers_regressor_coefficient(penalty, effect):
    rng = np.random.default_rng(0)
    posts = rng.normal(500, 40, 720)
    hau = np.tile(DAILY_SEASONALITY, 30) + effect * posts + rng.normal(0, 1, 720)
    expected = max(effect, 0) if penalty == "positive_prior" else effect
    assert smoothing.fit(hau, posts, penalty, 0.8).coefficient == pytest.approx(
        expected, abs=0.005
    )
    assert smoothing.fit(hau, np.full(720, 7), penalty, 0.8).coefficient == 0


def test_strong_prior_determines_coefficient(spark, rhythmic):
    strong_prior = {"prior_mean": 0.07, "prior_deviation": 1e-7}
    fits = index_by_key(
        plans.posts_coefficients(spark, rhythmic, **strong_prior), "penalty"
    )
    assert fits["positive_prior"]["coefficient"] == pytest.approx(0.07)
    assert fits["none"]["coefficient"] > 0.2
    forecast_df = plans.hau_forecast_with_posts(
        spark, rhythmic, model="positive_prior", **strong_prior
    )
    forecast = table(forecast_df, "hour_time")
    assert forecast.regression.to_numpy() == pytest.approx(
        0.07 * forecast.posts.to_numpy()
    )


def test_errors_by_lead_time_match_backtest_and_beat_seasonal_naive(spark, traffic):
    errors_by_lead = table(plans.forecast_error_by_lead(spark, traffic), "lead_days")
    backtest_df = plans.forecast_backtest(
        spark, traffic, horizon=4 * WEEK, models=["no_regressor"]
    )
    predicted = table(backtest_df, "fold", "hour_time").prediction.to_numpy()
    actual, naive = get_actuals_and_naive_forecast(
        get_actual_hau(traffic), ORIGINS[:6], 4 * WEEK
    )
    lead_days = np.arange(len(actual)) % (4 * WEEK) // 24 + 1
    assert errors_by_lead.lead_days.tolist() == list(range(1, 29)) and set(
        errors_by_lead.hours
    ) == {6 * 24}
    for row in errors_by_lead.itertuples():
        mask = lead_days == row.lead_days
        assert row.smape == pytest.approx(smape(actual[mask], predicted[mask]))
        assert row.naive_smape == pytest.approx(smape(actual[mask], naive[mask]))
    assert (
        errors_by_lead.smape.mean() < errors_by_lead.naive_smape.mean()
        and errors_by_lead.covered_share.mean() > 0.7
    )


def test_error_paths_match_forward_simulation():
    errors = np.random.default_rng(0).normal(size=24)
    fit = smoothing.Fit(
        0.7, np.array([0.3, 0.1, 0.2]), 0.0, 0.0, 0.0, np.zeros(24), errors
    )
    level = 0.0
    slope = 0.0
    season = np.zeros(24)
    path = []
    for hour, error in enumerate(np.resize(errors, 60)):
        path.append(level + 0.7 * slope + season[hour % 24] + error)
        level = level + 0.7 * slope + 0.3 * error
        slope = 0.7 * slope + 0.1 * error
        season[hour % 24] += 0.2 * error
    assert fit.error_draws(60, 1, np.random.default_rng(0))[0] == pytest.approx(path)


def test_forecast_is_damped_trend_plus_daily_seasonality(spark, source):
    forecast = table(plans.hau_forecast(spark, source), "hour_time")
    assert list(forecast.hour_time) == [
        START + timedelta(hours=HOURS + h) for h in range(WEEK)
    ]
    assert (forecast.prediction == forecast.trend + forecast.seasonality).all()
    assert (np.diff(abs(np.diff(forecast.trend))) <= 1e-12).all()
    assert list(forecast.seasonality[24:]) == list(forecast.seasonality[:-24])
    assert_prediction_within_interval(forecast)


def test_forecast_beats_seasonal_naive_and_interval_covers_actuals(spark, traffic):
    forecast = table(plans.hau_forecast(spark, traffic), "hour_time")
    actual, naive = get_actuals_and_naive_forecast(get_actual_hau(traffic), [HOURS])
    assert rmse(actual, forecast.prediction) < rmse(actual, naive)
    assert (
        (forecast.prediction_5 <= actual) & (actual <= forecast.prediction_95)
    ).mean() > 0.8
    assert forecast.equals(table(plans.hau_forecast(spark, traffic), "hour_time"))


def test_holdout_users_do_not_leak_into_predictions(spark, logs):
    def get_predictions(source):
        holdout_df = plans.hau_forecast_with_posts(spark, source).drop("hau")
        backtest_df = plans.forecast_backtest(
            spark, source, models=["auto_ridge"]
        ).drop("hau")
        return index_by_key(holdout_df, "hour_time"), index_by_key(
            backtest_df, "fold", "hour_time"
        )

    baseline = get_predictions(logs(**generate_edge_case_tables()))
    spike_rows = [
        make_feed_action(user, "2025-03-08 00:10", post_id=None)
        for user in range(10_000, 10_500)
    ]
    assert get_predictions(logs(feed_actions=spike_rows)) == baseline


def test_forecast_with_posts_adds_one_regression_term(spark, traffic):
    forecast = table(plans.hau_forecast_with_posts(spark, traffic), "hour_time")
    actual, naive = get_actuals_and_naive_forecast(
        get_actual_hau(traffic), [TRAIN], HOURS - TRAIN
    )
    assert list(forecast.hau) == list(actual)
    component_sum = forecast.trend + forecast.seasonality + forecast.regression
    assert np.allclose(forecast.prediction, component_sum)
    coefficient = forecast.regression.sum() / forecast.posts.sum()
    assert coefficient > 0 and np.allclose(
        forecast.regression, coefficient * forecast.posts
    )
    assert rmse(actual, forecast.prediction) < rmse(actual, naive)
    assert_prediction_within_interval(forecast)


def test_model_comparison_matches_written_predictions(spark, traffic, out):
    models = index_by_key(
        plans.forecast_model_comparison(spark, traffic, output=out), "model"
    )
    predictions = table(spark.read.parquet(f"{out}/holdout_predictions"), "hour_time")
    actual, naive = get_actuals_and_naive_forecast(
        get_actual_hau(traffic), [TRAIN], HOURS - TRAIN
    )
    scale = np.mean(np.diff(get_actual_hau(traffic)[:TRAIN]) ** 2)
    assert len(models) == 5
    for model, row in models.items():
        error = rmse(
            actual, predictions[predictions.model == model].prediction.to_numpy()
        )
        bic = TRAIN * math.log(row["train_sse"] / TRAIN) + row[
            "parameter_count"
        ] * math.log(TRAIN)
        metrics = [row[name] for name in ("test_rmse", "error_scale", "rmsse", "bic")]
        assert metrics == pytest.approx([error, scale, error / math.sqrt(scale), bic])
        assert error < rmse(actual, naive)
        assert (row["coefficient"] is None) == (model == "no_regressor")


@pytest.mark.parametrize("window_type", ["expanding", "rolling"])
def test_backtest_returns_and_scores_all_predictions(spark, traffic, out, window_type):
    backtest_df = plans.forecast_backtest(
        spark, traffic, window_type=window_type, output=out
    )
    scores = index_by_key(spark.read.parquet(f"{out}/scores"), "model")
    actual, naive = get_actuals_and_naive_forecast(get_actual_hau(traffic), ORIGINS)
    assert len(scores) == 4 and len(ORIGINS) == 27
    for model, rows in table(backtest_df, "fold", "hour_time").groupby("model"):
        predicted = rows.prediction.to_numpy()
        assert list(rows.hau) == list(actual)
        assert math.sqrt(scores[model]["mse"]) == pytest.approx(rmse(actual, predicted))
        assert scores[model]["smape"] == pytest.approx(smape(actual, predicted))
        assert rmse(actual, predicted) < rmse(actual, naive)
    all_scores_df = plans.backtest_window_scores(spark, traffic)
    window_scores_df = all_scores_df.where(all_scores_df.window_type == window_type)
    assert_rows_equal(window_scores_df.drop("window_type"), scores.values())


def test_grid_search_flags_and_saves_damping_with_lowest_smape(spark, traffic, out):
    grid = table(plans.damping_grid_search(spark, traffic, output=out), "candidate")
    predictions = table(spark.read.parquet(f"{out}/predictions"), "fold", "hour_time")
    actual, naive = get_actuals_and_naive_forecast(get_actual_hau(traffic), ORIGINS)
    errors = [
        smape(actual, rows.prediction.to_numpy())
        for _, rows in predictions.groupby("damping")
    ]
    assert list(grid.damping) == list(grid.candidate / 10) and len(grid) == 9
    assert list(grid.smape) == pytest.approx(errors)
    assert grid.naive_smape.nunique() == 1
    assert grid.naive_smape[0] == pytest.approx(smape(actual, naive))
    assert list(grid.index[grid.is_best]) == [grid.smape.idxmin()]
    assert grid.smape.min() < grid.naive_smape[0]
    best_params = spark.read.parquet(f"{out}/best_parameters").first()
    assert best_params.damping == grid.damping[grid.smape.idxmin()]


def test_study_forecasts_with_best_model_and_damping(spark, traffic, out):
    forecast = table(
        plans.activity_forecast_study(spark, traffic, output=out), "hour_time"
    )
    model_scores = table(spark.read.parquet(f"{out}/model_scores"), "smape", "model")
    damping_scores = table(
        spark.read.parquet(f"{out}/damping_scores"), "smape", "damping"
    )
    assert (len(model_scores), len(damping_scores)) == (4, 9)
    assert set(forecast.best_model) == {model_scores.model[0]}
    assert set(forecast.damping) == {damping_scores.damping[0]}

    standalone_results = {
        "forecast": plans.hau_forecast(
            spark, traffic, damping=float(damping_scores.damping[0])
        ),
        "correlation": plans.hau_posts_correlation(spark, traffic),
        "model_comparison": plans.forecast_model_comparison(spark, traffic),
        "folds": plans.backtest_fold_scheme(spark, traffic).where(
            "window_type = 'expanding'"
        ),
        "hourly_series": plans.hourly_activity(spark, traffic, horizon=0).drop(
            "segment"
        ),
    }
    for name, expected_df in standalone_results.items():
        assert_rows_equal(spark.read.parquet(f"{out}/{name}"), expected_df)


def test_empty_log_forecasts_zero_users(spark, empty):
    study = plans.activity_forecast_study(spark, empty).collect()
    assert [(row.prediction_5, row.prediction, row.prediction_95) for row in study] == [
        (0, 0, 0)
    ] * WEEK
    grid = plans.damping_grid_search(spark, empty).where("is_best").collect()
    assert [tuple(row) for row in grid] == [(1, 0.1, None, None, True)]
    models = plans.forecast_model_comparison(spark, empty).collect()
    assert {(row.bic, row.rmsse, row.test_rmse) for row in models} == {(None, None, 0)}


def test_peak_coverage_compares_upper_bounds_with_actual_peaks(spark, traffic):
    coverage = table(plans.forecast_peak_coverage(spark, traffic), "fold", "event_date")
    actual = get_actuals_and_naive_forecast(get_actual_hau(traffic), ORIGINS)[
        0
    ].reshape(-1, 24)
    assert list(coverage.lead_days) == list(range(1, 8)) * 27
    assert list(coverage.peak_hau) == list(actual.max(axis=1))
    assert list(coverage.peak_hour) == list(actual.argmax(axis=1))
    assert (coverage.exceeded == (coverage.peak_hau > coverage.prediction_95)).all()
    assert (coverage.hours_above >= coverage.exceeded).all()
    assert (coverage.prediction <= coverage.prediction_95).all()
    assert 0.01 < coverage.hours_above.sum() / actual.size < 0.1


def test_slice_forecasts_beat_seasonal_naive_in_every_dimension(spark, traffic):
    hau_by_slice = {
        key: y
        for key, y in real_series(traffic, SLICED_FEED).items()
        if y[:HOURS].any()
    }
    forecast = table(plans.hau_forecast_by_slice(spark, traffic), "hour_time")
    assert len(forecast) == WEEK * len(hau_by_slice)
    assert_prediction_within_interval(forecast)
    mse_reduction = defaultdict(float)
    for key, rows in forecast.groupby(["dimension", "dimension_value"]):
        actual, naive = get_actuals_and_naive_forecast(hau_by_slice[key], [HOURS])
        assert np.allclose(rows.train_mean, hau_by_slice[key][:HOURS].mean())
        mse_reduction[key[0]] += (
            rmse(actual, naive) ** 2 - rmse(actual, rows.prediction.to_numpy()) ** 2
        )
    assert len(mse_reduction) == 3 and min(mse_reduction.values()) > 0


def test_fixed_parameter_smoothing_matches_reference_recursion(spark, source):
    expected = []
    for (dimension, value), hau in real_series(source, SLICED_FEED).items():
        if not hau[:HOURS].any():
            continue
        level, slope = hau[:24].mean(), 0.0
        season = hau[:24] - level
        for step in range(24, HOURS):
            error = hau[step] - (level + 0.8 * slope + season[step % 24])
            level = level + 0.8 * slope + 0.2 * error
            slope = 0.8 * slope + 0.01 * error
            season[step % 24] += 0.1 * error
        for step in range(HOURS, HOURS + WEEK):
            slope *= 0.8
            level += slope
            components = {
                "trend": float(level),
                "seasonality": float(season[step % 24]),
            }
            key = {"dimension": dimension, "dimension_value": value}
            hour = START + timedelta(hours=step)
            expected.append(
                {
                    **key,
                    "hour_time": hour,
                    **components,
                    "prediction": sum(components.values()),
                }
            )
    assert_rows_equal(plans.damped_smoothing_by_slice(spark, source), expected)


@pytest.mark.parametrize(
    "job, options, complaint",
    [
        (plans.hau_forecast, {"last_day": date(2025, 1, 1)}, "is before"),
        (plans.forecast_backtest, {"last_day": date(2025, 2, 1)}, "at least 912 hours"),
        (plans.forecast_backtest, {"models": ["ridge"]}, "unknown models"),
        (plans.forecast_backtest, {"window_type": "sliding"}, "expanding or rolling"),
        (
            plans.hau_forecast_with_posts,
            {"holdout_start": date(2025, 3, 15)},
            "no test days",
        ),
    ],
)
def test_invalid_options_raise_value_error(spark, empty, job, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        job(spark, empty, **options)
