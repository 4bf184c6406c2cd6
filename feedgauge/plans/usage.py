"""App usage jobs: sessionization and campaign impact on daily activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedgauge.functions.periods import DAYS_PER_WEEK, date_of, in_date_range, week_of
from feedgauge.operators import impact, sessions
from feedgauge.operators.daily import app_user_days
from feedgauge.operators.events import union_app_events
from feedgauge.plans.defaults import CAMPAIGN_DAY
from feedgauge.sources.logs import read_logs
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import DATE, FLAG, LONG, TIME, columns
from feedgauge.sources.tables import TableLayout, Table
from feedgauge.sources.workspace import materialize

SESSION_TABLE = TableLayout(
    columns(user_id=LONG, first_time=TIME, last_time=TIME, is_mixed=FLAG, week=DATE),
    key=("user_id", "first_time"),
    partition_by="week",
    large=True,
)


def app_session_load(
    spark: SparkSession, source: str, gap_minutes: int = 30, target: str | None = None
) -> DataFrame:
    """Sessionize both logs, store the sessions, and return hourly durations and peak concurrency.

    A session ends only after more than `gap_minutes` of inactivity. A late row can merge two
    sessions of any age, so the logs are read in full; only weeks that changed are rewritten.
    Sessions count toward their start hour, but `peak_open` includes earlier ones still open.
    """
    if gap_minutes < 1:
        raise ValueError("the gap must be a minute or more")
    spans = materialize(
        sessions.build_activity_spans(
            union_app_events(*read_logs(spark, source)), gap_minutes
        )
    )
    table = Table(spark, target, SESSION_TABLE)
    week = week_of(date_of("first_time"))
    table.sync(sessions.sessionize(spans, gap_minutes).withColumn("week", week))
    return sessions.compute_hourly_load(
        table.read(), spans.select("hour_time").distinct()
    )


def campaign_impact_study(
    spark: SparkSession,
    source: str,
    campaign_day: date = CAMPAIGN_DAY,
    days_before: int = 28,
    days_after: int = 14,
    output: str | None = None,
) -> DataFrame:
    """Estimate a campaign's daily effect on five metrics without a control group.

    Each baseline uses the trend and weekday seasonality of the preceding `days_before` days.
    `from_newcomers` is the contribution of users first seen on the campaign day. Two datasets are
    written to `output`: `days`, with actual and expected values for every day, and `totals`, with
    each metric's cumulative effect and whether its 95% interval includes zero (`spans_zero`).
    """
    if days_before < 2 * DAYS_PER_WEEK or days_after < 1:
        raise ValueError(
            "the study needs two weeks before the campaign and a day of it"
        )
    days = [
        campaign_day + timedelta(days=offset)
        for offset in range(-days_before, days_after)
    ]
    user_days = app_user_days(*read_logs(spark, source, last_day=days[-1]))
    metrics = impact.compute_daily_metrics(user_days, days, campaign_day)

    folder = Output(spark, output)
    effects = folder.write(
        "days", impact.add_effect_estimates(metrics, campaign_day, days_before)
    )
    interval = [col("effect_low"), col("effect_high")]
    totals = effects.filter(in_date_range(days[-1])).select(
        "metric", "cumulative_effect", *interval
    )
    folder.write("totals", totals.withColumn("spans_zero", lit(0).between(*interval)))
    return effects.filter(in_date_range(campaign_day))
