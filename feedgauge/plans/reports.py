"""Build the daily report and the top-N rankings."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, desc, format_string, lit

from feedgauge.functions.periods import get_week_start
from feedgauge.operators import audience, rankings, retention
from feedgauge.operators.rankings import DEFAULT_TOP_N
from feedgauge.plans.audience import load_user_activity
from feedgauge.plans.defaults import TODAY
from feedgauge.sources.logs import read_feed, read_logs, read_messages
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.outputs import Output
from feedgauge.sources.workspace import materialize, materialize_all, run_concurrently

REPORT_TOPIC = "report"
HEADLINE_TEMPLATE = (
    "Week of %s so far: WAU %d, gone users %d, retained users %d, new users %d."
)


def daily_report_run(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    output: str | None = None,
    user_table: str | None = None,
) -> DataFrame:
    """Write the daily app report, queue its headline and return all metrics in long format.

    Writes the weekly user flow, the cohort matrix and CSV rankings of this week's top posts,
    senders and receivers to `output/<today>`. A retry overwrites these files, and the headline is
    queued only once, after they are written. With a `user_table`, only the current week of the
    feed log is read.
    """
    feed, messages = read_logs(spark, source, get_week_start(today), today)
    by_sender = read_messages(spark, source, last_day=today).groupBy("user_id")
    (flow, cohorts), top_posts, top_messengers = run_concurrently(
        spark,
        partial(
            _compute_flow_and_cohorts,
            load_user_activity(spark, source, today, user_table),
            today,
        ),
        partial(
            _get_week_top_posts,
            feed,
            by_sender.agg(count("*").alias("weight")),
            DEFAULT_TOP_N,
        ),
        partial(materialize, rankings.get_top_messengers(messages)),
    )
    ranking_dfs = {"top_posts": top_posts} | {
        f"top_{name}": top_messengers.filter(col("list_name") == name).drop(
            "week_start", "list_name"
        )
        for name in ("senders", "receivers")
    }

    root_folder = Output(spark, output)
    daily_folder = Output(spark, root_folder.path(today.isoformat()))
    run_concurrently(
        spark,
        partial(daily_folder.write, "weekly_flow", flow),
        partial(
            daily_folder.write,
            "cohort_matrix",
            retention.build_cohort_matrix(cohorts, today),
        ),
        *(
            partial(daily_folder.write_ranked, name, df)
            for name, df in ranking_dfs.items()
        ),
    )
    latest_week = flow.orderBy(desc("this_week")).limit(1)
    _queue_headline(Outbox(root_folder), latest_week, today)

    status_counts = audience.to_stacked_flow_bars(flow).filter(col("count_users") != 0)
    post_counts = top_posts.unpivot("post_id", ["likes", "views"], "measure", "count")
    section_name = concat(lit("top_"), "list_name")
    sections = [
        _build_section(
            status_counts, "flow", "this_week", col("status"), "count_users"
        ),
        _build_section(latest_week, "headline", "this_week", "wau", "wau"),
        _build_section(cohorts, "cohort", "start_day", col("day"), "users"),
        _build_section(post_counts, "top_posts", "post_id", col("measure"), "count"),
        _build_section(top_messengers, section_name, "user_id", "messages", "messages"),
    ]
    return reduce(DataFrame.union, sections)


def weekly_top_posts(
    spark: SparkSession,
    source: str,
    length: int = DEFAULT_TOP_N,
    output: str | None = None,
) -> DataFrame:
    """Return the report's top posts for every week in the log and write one CSV file per week.

    Each action is weighted by the number of messages its user had sent by the end of the week, so
    the ranking reflects the preferences of the most active senders.
    """
    feed, messages = read_logs(spark, source)
    actions = rankings.get_post_actions(feed)
    weighted_actions = rankings.apply_weights(
        actions, rankings.compute_weekly_weights(actions, messages)
    )
    top_posts = materialize(rankings.top_posts(weighted_actions, length))
    Output(spark, output).write_ranked("top_posts", top_posts, ["week_start"])
    return top_posts


def top_posts_messaging_users(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    length: int = DEFAULT_TOP_N,
    output: str | None = None,
) -> DataFrame:
    """Return this week's top posts among users who have ever sent a message, and write them as CSV.

    Unlike in the report, actions are weighted equally, so a high-volume sender can't dominate.
    """
    feed = read_feed(spark, source, get_week_start(today), today)
    senders = read_messages(spark, source, last_day=today).select("user_id").distinct()
    top_posts = _get_week_top_posts(feed, senders.withColumn("weight", lit(1)), length)
    Output(spark, output).write_ranked("top_posts", top_posts)
    return top_posts


def weekly_top_messengers(
    spark: SparkSession,
    source: str,
    length: int = DEFAULT_TOP_N,
    output: str | None = None,
) -> DataFrame:
    """Return each week's top senders and receivers and write one CSV file per week and ranking."""
    top_messengers = materialize(
        rankings.get_top_messengers(read_messages(spark, source), length)
    )
    Output(spark, output).write_ranked(
        "top_messengers", top_messengers, ["week_start", "list_name"]
    )
    return top_messengers


def _compute_flow_and_cohorts(activity: DataFrame, today: date) -> list[DataFrame]:
    activity = materialize(activity)
    flow = audience.weekly_flow(activity, today)
    return materialize_all(flow, retention.compute_recent_cohorts(activity, today))


def _get_week_top_posts(feed: DataFrame, weights: DataFrame, length: int) -> DataFrame:
    top_posts = rankings.top_posts(
        rankings.apply_weights(rankings.get_post_actions(feed), weights), length
    )
    return materialize(top_posts.drop("week_start"))


def _queue_headline(outbox: Outbox, latest_week: DataFrame, today: date) -> None:
    text = format_string(
        HEADLINE_TEMPLATE,
        "week_label",
        "wau",
        "gone_users",
        "retained_users",
        "new_users",
    )
    metadata_cols = {
        "ts": lit(today).cast("timestamp_ntz"),
        "metric": lit("wau"),
        "current_value": col("wau"),
    }
    outbox.queue(REPORT_TOPIC, latest_week.withColumns(metadata_cols), text)


def _build_section(
    df: DataFrame,
    section: str | Column,
    item_col: str,
    detail: str | Column,
    amount_col: str,
) -> DataFrame:
    """Project `df` to the report's long-format schema.

    `item_col` and `amount_col` are column names; `section` and `detail` are literals or expressions.
    """
    return df.select(
        lit(section).alias("section"),
        col(item_col).cast("string").alias("item"),
        lit(detail).cast("string").alias("detail"),
        col(amount_col).alias("amount"),
    )
