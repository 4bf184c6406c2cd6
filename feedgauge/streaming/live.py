"""Streaming audience metrics: hourly active users, weekly user flow and experiment arm totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    hll_sketch_estimate,
    hll_union,
    lit,
    max_by,
    when,
)

from feedgauge.functions.metrics import (
    action_counts,
    max_columns,
    pooled_ctr,
    sum_columns,
)
from feedgauge.functions.periods import (
    DAYS_PER_WEEK,
    date_of,
    in_date_range,
    hour_start,
    month_of,
    week_of,
)
from feedgauge.functions.rows import explode_records
from feedgauge.operators.audience import signed_user_count
from feedgauge.operators.events import union_app_events
from feedgauge.operators.experiments import EXPERIMENT_ARM_KEYS, ExperimentList
from feedgauge.operators.sketches import user_sketch
from feedgauge.sources.logs import read_table, stream_logs, stream_table
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import (
    DATE,
    DOUBLE,
    EXPERIMENTS,
    FEED,
    LONG,
    TEXT,
    TIME,
    columns,
)
from feedgauge.sources.tables import TableLayout
from feedgauge.sources.workspace import materialize
from feedgauge.streaming.lateness import AllowedLateness
from feedgauge.streaming.ledger import SeenKeyStore
from feedgauge.streaming.runner import run_stream
from feedgauge.streaming.tallies import RunningAggregateTable

HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
HOURLY_TABLE = TableLayout(
    columns(
        hour_time=TIME, service=TEXT, row_count=LONG, active_users=LONG, month=DATE
    ),
    key=("hour_time", "service"),
    partition_by="month",
)
# For each week: users active in that week, in the previous week, and in either.
WEEK_AUDIENCES = ("current", "previous", "either")
WEEKS_TABLE = TableLayout(
    columns(this_week=DATE, **dict.fromkeys(WEEK_AUDIENCES, LONG), month=DATE),
    key=("this_week",),
    partition_by="month",
)
FLOW_TABLE = TableLayout(
    columns(this_week=DATE, status=TEXT, count_users=LONG),
    key=("this_week", "status"),
    partition_by="this_week",
)
ARMS_TABLE = TableLayout(
    columns(
        experiment_id=LONG,
        arm=TEXT,
        users=LONG,
        views=LONG,
        likes=LONG,
        ctr=DOUBLE,
        last_time=TIME,
    ),
    key=EXPERIMENT_ARM_KEYS,
    partition_by="arm",
)


def active_users_stream_approx(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    wait_minutes: int | None = None,
) -> DataFrame:
    """Maintain approximate hourly users and exact row counts for the feed, messenger and app.

    State per hour is two HLL sketches of at most 16 kB, regardless of user count. The app estimate
    is their union, so users of both services count once. With `wait_minutes`, state for past hours
    is evicted, and `output/hourly_users_left_out` counts the rows that arrive at least that long
    after their hour ends.
    """
    lateness = AllowedLateness(col("hour_time") + lit(HOUR), wait_minutes)
    streams = stream_logs(spark, source, files_per_batch)
    log_dfs = [df.withColumn("hour_time", hour_start("time")) for df in streams]
    watermarked_dfs = (
        lateness.watermarked(df, "expires", lateness.period_end, HOUR) for df in log_dfs
    )
    events_df = union_app_events(*watermarked_dfs)
    agg_exprs = []
    for service, condition in (
        ("feed", col("in_feed")),
        ("messenger", ~col("in_feed")),
    ):
        agg_exprs.append(count_if(condition).alias(f"{service}_rows"))
        agg_exprs.append(user_sketch(when(condition, col("user_id"))).alias(service))
    app_cols = {
        "app": hll_union("feed", "messenger"),
        "app_rows": col("feed_rows") + col("messenger_rows"),
    }
    hourly_df = events_df.groupBy("hour_time", "expires").agg(*agg_exprs)
    service_metrics = explode_records(
        {
            "service": s,
            "row_count": col(f"{s}_rows"),
            "active_users": hll_sketch_estimate(s),
        }
        for s in ("feed", "messenger", "app")
    )
    month = month_of(date_of("hour_time")).alias("month")
    updates_df = (
        hourly_df.withColumns(app_cols)
        .select("hour_time", month, service_metrics)
        .filter("row_count > 0")
    )

    folder = Output(spark, output)
    merge_exprs = [
        *max_columns("row_count"),
        max_by("active_users", "row_count").alias("active_users"),
    ]
    hourly_users = RunningAggregateTable(
        folder, "hourly_users", HOURLY_TABLE, merge_exprs
    )
    dropped_counter = lateness.counter(
        "hourly_users", union_app_events(*log_dfs), folder
    )
    run_stream(
        "hourly_users",
        updates_df,
        hourly_users.upsert,
        folder,
        every,
        beside=dropped_counter,
    )
    return hourly_users.table.read().drop("month")


def weekly_audience_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    wait_minutes: int | None = None,
) -> DataFrame:
    """Maintain exact weekly counts of new, retained and churned (`gone`, negated) users.

    A late row can change a user's status from `gone` to `retained`. Audience sizes only increase,
    so the stream accumulates those and derives statuses from their differences. With
    `wait_minutes`, a week is final that long after it ends, and `output/weekly_audiences_left_out`
    counts later rows.
    """
    feed_df = stream_table(spark, source, FEED, files_per_batch)
    week = col("week")
    next_week = date_add("week", DAYS_PER_WEEK)
    lateness = AllowedLateness(
        week_of("event_date").cast(TIME) + lit(WEEK), wait_minutes
    )
    audiences = [
        (week, "current"),
        (week, "either"),
        (next_week, "previous"),
        (next_week, "either"),
    ]
    memberships = explode_records(
        {"this_week": week_col, "audience": name} for week_col, name in audiences
    )

    folder = Output(spark, output)
    seen_users = SeenKeyStore(
        folder, "weekly_users", ["this_week", "audience", "user_id"]
    )
    weekly_totals = RunningAggregateTable(
        folder, "weekly_audiences", WEEKS_TABLE, sum_columns(*WEEK_AUDIENCES)
    )
    flow_table = folder.table("weekly_flow", FLOW_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits_df = batch_df.select(
            "user_id", week_of("event_date").alias("week")
        ).distinct()
        members_df = seen_users.mark_first(
            visits_df.select("user_id", memberships).distinct(), batch_id
        )
        indicators = {
            name: (col("audience") == name).cast("long") for name in WEEK_AUDIENCES
        }
        deltas_df = members_df.filter("is_first").withColumns(
            {**indicators, "month": month_of("this_week")}
        )
        weekly_totals.upsert(deltas_df, batch_id)
        flow_table.sync(_compute_status_counts(weekly_totals.table.read()))

    dropped_counter = lateness.counter("weekly_audiences", feed_df, folder)
    run_stream(
        "weekly_audiences",
        lateness.timely(feed_df),
        process_batch,
        folder,
        every,
        beside=dropped_counter,
    )
    return flow_table.read()


def experiment_monitor_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain exact users, views, likes and CTR for each arm of the listed experiments.

    Rows are joined to a snapshot of the experiment list taken at startup. An experiment added later
    is picked up on the next restart; rows that were already processed are not backfilled.
    """
    experiments = ExperimentList(materialize(read_table(spark, source, EXPERIMENTS)))
    feed_df = stream_table(spark, source, FEED, files_per_batch)
    arm_events_df = experiments.arm_rows(
        feed_df.filter(in_date_range(*experiments.days))
    )

    folder = Output(spark, output)
    seen_users = SeenKeyStore(
        folder, "experiment_users", [*EXPERIMENT_ARM_KEYS, "user_id"]
    )
    merge_exprs = [
        *sum_columns("users", "views", "likes"),
        *max_columns("last_time"),
        pooled_ctr().alias("ctr"),
    ]
    arm_totals = RunningAggregateTable(
        folder, "experiment_arms", ARMS_TABLE, merge_exprs
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [*action_counts(), F.max("time").alias("last_time")]
        users_df = seen_users.mark_first(
            batch_df.groupBy(*EXPERIMENT_ARM_KEYS, "user_id").agg(*agg_exprs), batch_id
        )
        arm_totals.upsert(
            users_df.withColumn("users", col("is_first").cast("long")), batch_id
        )

    run_stream("experiment_arms", arm_events_df, process_batch, folder, every)
    return arm_totals.table.read()


def _compute_status_counts(weekly_df: DataFrame) -> DataFrame:
    current, previous, either = map(col, WEEK_AUDIENCES)
    users_by_status = {
        "new": either - previous,
        "retained": current + previous - either,
        "gone": either - current,
    }
    counts = explode_records(
        {"status": status, "count_users": signed_user_count(lit(status), n)}
        for status, n in users_by_status.items()
    )
    # Exclude weeks past the end of the log, where every user would appear to have churned.
    has_started = (
        col("this_week")
        <= weekly_df.filter(current > 0).agg(F.max("this_week")).scalar()
    )
    return (
        weekly_df.filter(has_started)
        .select("this_week", counts)
        .filter(col("count_users") != 0)
    )
