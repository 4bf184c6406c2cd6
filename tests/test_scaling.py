"""Tests for the query plan properties that let jobs scale to large, skewed logs."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from feedgauge import plans, streaming
from feedgauge.functions.periods import in_dates
from feedgauge.operators import joins, rankings
from feedgauge.plans import alerts_sql, reports_sql, scorecards_sql
from feedgauge.sources.logs import read_logs
from feedgauge.streaming import live_sql
from tests.support import (
    make_feed_action,
    assert_matches_sql,
    assert_rows_equal,
    make_experiment,
    message,
    generate_edge_case_tables,
)

SINGLE_PASS_PLANS = [
    plans.user_daily_metrics,
    plans.log_quality_audit,
    plans.rolling_active_users,
    plans.weekly_audience_flow,
    plans.weekly_headline_history,
    plans.cohort_retention,
    plans.alert_episodes,
    plans.experiment_user_ctr,
    plans.ctr_histograms,
    plans.experiment_group_balance,
    plans.experiment_welch_scorecard,
    plans.experiment_rank_tests,
    plans.experiment_bucket_tests,
    plans.bootstrap_ctr_difference,
    plans.experiment_daily_trend,
    plans.hau_forecast_by_slice,
    plans.forecast_peak_coverage,
]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, without reused subtrees."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("job", SINGLE_PASS_PLANS, ids=lambda job: job.__name__)
def test_plan_scans_feed_once_and_avoids_cross_joins(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))
    assert len(re.findall(r"FileScan parquet .*feed_actions", plan)) == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert plan.count("ArrowEvalPython") <= 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    plans.hash_bucket_ctr(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert "In(exp_group" in pushed_filters
    # Parquet ignores these two predicates, but they show that the filter uses the raw timestamp
    # rather than a derived date.
    assert (
        "GreaterThanOrEqual(time,2025-01-31" in pushed_filters
        and "LessThan(time,2025-02-07" in pushed_filters
    )
    assert (
        "struct<user_id:bigint,action:string,time:timestamp_ntz,exp_group:int>" in plan
    )


def test_partitioned_logs_match_source_and_support_partition_pruning(spark, logs, out):
    streaming.log_filing_stream(spark, logs(**generate_edge_case_tables(seed=1)), out)
    source = logs(**generate_edge_case_tables(seed=2))
    streaming.log_filing_stream(spark, source, out)
    for partitioned_df, source_df in zip(
        read_logs(spark, out), read_logs(spark, source)
    ):
        assert_rows_equal(partitioned_df, source_df)
    plan = get_executed_plan(plans.hash_bucket_ctr(spark, out))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2025-01-31", plan)
    audience_df = streaming.weekly_audience_stream(spark, out)
    assert_matches_sql(audience_df, source, live_sql.WEEKLY_STATUS_COUNTS)


@pytest.mark.parametrize("every", [1, 2, 1_000])
def test_in_dates_handles_contiguous_and_sparse_dates(spark, every):
    start_date = date(2020, 1, 1)
    calendar_df = spark.range(4_000).select(
        date_add(lit(start_date), col("id").cast("int"))
    )
    days = [start_date + timedelta(days=offset) for offset in range(5, 3_000, every)]
    matched_rows = calendar_df.toDF("event_date").filter(in_dates(days)).collect()
    assert sorted(day for (day,) in matched_rows) == days


def test_experiments_of_any_duration_match_only_rows_in_their_date_range(spark, logs):
    experiments = [
        make_experiment(1, "0001-01-01", "9999-12-31"),
        make_experiment(2, "1969-12-30", "1970-01-02"),
        make_experiment(3, "1970-03-01", None),
        make_experiment(4, "1969-06-01", "1970-02-12"),
    ]
    days = [date(1968, 6, 1) + timedelta(days=offset) for offset in range(1_200)]
    feed = [
        make_feed_action(user_id, day.isoformat()) for user_id, day in enumerate(days)
    ]
    source = logs(feed_actions=feed, experiments=experiments)
    balance_df = plans.experiment_group_balance(spark, source)
    assert_matches_sql(balance_df, source, scorecards_sql.GROUP_BALANCE)


def test_salted_join_distributes_hot_key_with_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = session.range(64_000, numPartitions=32).select(join_key)
    joined_df = joins.salted_join(skewed_df, session.range(64_000).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 8_000


@pytest.mark.parametrize("users", [2_000, 8_000])
def test_apply_weights_scales_partitions_with_input_and_avoids_sort(
    spark, logs, monkeypatch, users
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    source = logs(
        feed_actions=[
            make_feed_action(user_id, "2025-03-04") for user_id in range(users)
        ]
        * 4,
        message_actions=[message(user_id, 0, "2025-03-03") for user_id in range(users)],
    )
    feed_df, messages_df = read_logs(session, source)
    actions_df = rankings.get_post_actions(feed_df)
    weighted_df = rankings.apply_weights(
        actions_df, rankings.compute_weekly_weights(actions_df, messages_df)
    )
    partition_sizes = [
        row["count"]
        for row in weighted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4 * users and max(partition_sizes) < 1_250
    assert "Sort" not in get_executed_plan(weighted_df)


def test_salted_join_scales_partitions_with_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1_000)
    joined_df = joins.salted_join(spark.range(10), spark.range(40_000), ["id"])
    assert joined_df.count() == 10 and joined_df.rdd.getNumPartitions() > 40


def test_users_without_messages_are_counted_for_salting_but_not_weighted(spark, logs):
    source = logs(
        feed_actions=[make_feed_action(1, "2025-03-04")] * 3
        + [make_feed_action(2, "2025-03-04", post_id=2)],
        message_actions=[message(2, 1, "2025-03-03")] * 2
        + [message(1, 2, "2025-03-10")],
    )
    feed_df, messages_df = read_logs(spark, source)
    actions_df = rankings.get_post_actions(feed_df)
    weights_df = rankings.compute_weekly_weights(actions_df, messages_df)
    assert sorted(weights_df.drop("week_start").collect()) == [(1, None, 3), (2, 2, 1)]
    assert rankings.apply_weights(actions_df, weights_df).select(
        "post_id", "views"
    ).collect() == [(2, 2)]


@pytest.mark.parametrize(
    "job, query",
    [
        (plans.weekly_top_posts, reports_sql.WEEKLY_TOP_POSTS),
        (plans.alert_run_replay, alerts_sql.REPLAYED_VERDICTS),
        (plans.experiment_group_balance, scorecards_sql.GROUP_BALANCE),
        (streaming.experiment_monitor_stream, live_sql.ARM_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_when_lookup_exceeds_broadcast_limit(
    spark, unruly, monkeypatch, job, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    assert_matches_sql(job(spark, unruly), unruly, query)
