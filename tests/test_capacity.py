"""Tests for scenario forecasts on held-out hours and for forecasting from a saved model."""

from datetime import datetime

import numpy as np
import pytest

from feedgauge import plans
from feedgauge.functions import smoothing
from tests.support import assert_rows_equal, to_records, sql

HOURLY_APP_METRICS_SQL = """
SELECT date_diff('hour', TIMESTAMP '2025-03-08', time) AS step, count(DISTINCT user_id) AS users,
    count(post_id) AS posts, count(*) FILTER (sent) AS messages
FROM (SELECT user_id, time, post_id, false AS sent FROM feed_actions
    UNION ALL SELECT user_id, time, NULL, true FROM message_actions)
WHERE step BETWEEN 0 AND 335 GROUP BY ALL
"""
PLAN_SCHEMA = "scenario string, hour_time timestamp_ntz, likes long, messages long"


def test_recovers_coefficients_of_multiple_regressors():
    rng = np.random.default_rng(0)
    posts = rng.normal(500, 40, 720)
    messages = 0.5 * posts + rng.normal(0, 20, 720)
    users = (
        np.tile(np.arange(24), 30)
        + 0.3 * posts
        - 0.1 * messages
        + rng.normal(0, 1, 720)
    )
    fit = smoothing.fit_multiple_regressors(
        users, [posts, messages, np.full(720, 7)], 0.8
    )
    assert fit.coefficient == pytest.approx([0.3, -0.1, 0], abs=0.01)


def test_forecasts_default_scenarios_on_sample(spark, sample):
    actuals = np.zeros((3, 336))
    for hour in to_records(sql(sample, HOURLY_APP_METRICS_SQL)):
        actuals[:, hour["step"]] = hour["users"], hour["posts"], hour["messages"]
    history, holdout = np.split(actuals, 2, axis=1)
    forecasts = (
        plans.load_scenario_forecast(spark, sample).toPandas().sort_values("hour_time")
    )
    expected_traffic = {"observed": holdout[1:], "last_week": history[1:]}
    expected_traffic |= {
        "double_feed": history[1:] * [[2], [1]],
        "double_messages": history[1:] * [[1], [2]],
    }
    for scenario, traffic in expected_traffic.items():
        assert (
            forecasts[forecasts.scenario == scenario][["posts", "messages"]]
            .to_numpy()
            .T
            == traffic
        ).all()
    effect = (
        forecasts.posts * forecasts.posts_coefficient
        + forecasts.messages * forecasts.messages_coefficient
    )
    assert np.allclose(forecasts.prediction, forecasts.base + effect)
    assert forecasts.prediction.between(
        forecasts.prediction_5, forecasts.prediction_95
    ).all()

    observed = forecasts[forecasts.scenario == "observed"]
    seasonal_naive = np.resize(history[0, -24:], 168)
    assert (
        np.square(observed.prediction - holdout[0]).mean()
        < np.square(seasonal_naive - holdout[0]).mean()
    )
    assert (
        (observed.prediction_5 <= holdout[0]) & (holdout[0] <= observed.prediction_95)
    ).mean() > 0.7


def test_saved_model_forecasts_without_source_and_rejects_invalid_plans(
    spark, unruly, tmp_path, out
):
    def run_forecast(name, row, source="nowhere", refit=False):
        plan_path = str(tmp_path / name)
        spark.createDataFrame([("launch", *row)], PLAN_SCHEMA).write.parquet(plan_path)
        options = {"regressors": ["likes", "messages"], "output": out, "refit": refit}
        return to_records(
            plans.load_scenario_forecast(spark, source, plan=plan_path, **options)
        )

    future_row = (datetime(2025, 5, 1, 20), 300, 40)
    initial_forecast = run_forecast("first", future_row, unruly, refit=True)
    assert len(initial_forecast) == 1 and initial_forecast[0]["likes_coefficient"] > 0
    assert_rows_equal(run_forecast("again", future_row), initial_forecast)
    with pytest.raises(ValueError, match=r"lacks values for \['messages'\]"):
        run_forecast("gap", (datetime(2025, 5, 1, 20), 300, None))
    with pytest.raises(ValueError, match="full hours after"):
        run_forecast("past", (datetime(2025, 3, 1), 300, 40))
