"""Capacity planning: forecast app-wide hourly active users under what-if traffic scenarios."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit, sequence

from feedgauge.functions.rows import explode_records
from feedgauge.operators import scenarios
from feedgauge.operators.events import union_app_events
from feedgauge.operators.forecasting import DAMPING
from feedgauge.operators.scenarios import FEED_REGRESSORS, REGRESSORS
from feedgauge.operators.series import HOURS_PER_WEEK, Timeline, build_series
from feedgauge.plans.defaults import HISTORY_END, HISTORY_START
from feedgauge.sources.logs import read_logs
from feedgauge.sources.outputs import Output

# Default scenarios: name -> (traffic lag in hours, regressors to double).
SCENARIOS = {
    "observed": (0, ()),
    "last_week": (HOURS_PER_WEEK, ()),
    "double_feed": (HOURS_PER_WEEK, FEED_REGRESSORS),
    "double_messages": (HOURS_PER_WEEK, ("messages",)),
}


def load_scenario_forecast(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    regressors: Sequence[str] = ("posts", "messages"),
    plan: str | None = None,
    seed: int = 0,
    output: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Fit and save a model of the app's hourly active users, then forecast each traffic scenario.

    The additive model has a damped trend, daily seasonality and a coefficient for each of the
    `regressors` (posts, views, likes, messages), and is written to `output/model`. `plan` is the
    path to a Parquet table with `scenario`, `hour_time` and the regressor columns. If omitted, the
    next week is forecast using its observed traffic, the previous week's traffic, and the previous
    week's traffic with feed or message volume doubled. If `plan` is given and `refit` is false, the
    saved model is used and the logs are not read.
    """
    if not regressors or not set(regressors) <= set(REGRESSORS):
        raise ValueError(
            f"choose regressors from {list(REGRESSORS)}, not {list(regressors)}"
        )
    folder = Output(spark, output)
    training_timeline = Timeline(first_day, last_day)
    if refit:
        hourly_traffic = _read_hourly_traffic(spark, source, training_timeline)
        folder.write(
            "model",
            scenarios.fit_model(hourly_traffic, training_timeline, regressors, DAMPING),
        )
    if not plan:
        folder.write("plan", _build_default_plan(spark, source, last_day, regressors))
    model, planned_traffic = map(
        spark.read.parquet, (folder.path("model"), plan or folder.path("plan"))
    )
    return scenarios.predict(model, planned_traffic, seed)


def _read_hourly_traffic(
    spark: SparkSession, source: str, timeline: Timeline
) -> DataFrame:
    logs = read_logs(spark, source, timeline.first_day, timeline.last_day)
    return scenarios.compute_hourly_traffic(union_app_events(*logs))


def _build_default_plan(
    spark: SparkSession, source: str, last_day: date, regressors: Sequence[str]
) -> DataFrame:
    timeline = Timeline(last_day - timedelta(days=6), last_day + timedelta(days=7))
    series = build_series(
        _read_hourly_traffic(spark, source, timeline), timeline, measures=regressors
    )
    step = col("step")
    forecast_steps = sequence(lit(HOURS_PER_WEEK), lit(timeline.hours - 1))
    scenario_rows = explode_records(
        {"scenario": scenario, "hour_time": timeline.time_of(step)}
        | {
            name: get(name, step - lag_hours) * (2 if name in doubled_regressors else 1)
            for name in regressors
        }
        for scenario, (lag_hours, doubled_regressors) in SCENARIOS.items()
    )
    return series.withColumn("step", explode(forecast_steps)).select(scenario_rows)
