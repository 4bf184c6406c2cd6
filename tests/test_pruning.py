"""Tests that read plans are independent of log size and that partitioned logs are pruned."""

import re
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from feedgauge import plans, streaming
from feedgauge.plans import (
    abtest_sql,
    alerts_sql,
    reports_sql,
    scorecards_sql,
    slices_sql,
)
from feedgauge.sources.logs import read_arrivals, read_feed, read_log_for_days
from tests.support import (
    make_feed_action,
    append_rows,
    assert_matches_sql,
    list_data_files,
    generate_edge_case_tables,
)

MONDAY = date(2025, 3, 3)


@pytest.fixture(scope="module")
def filed(spark, tmp_path_factory):
    source = append_rows(
        tmp_path_factory.mktemp("arrivals"), **generate_edge_case_tables()
    )
    output = tmp_path_factory.mktemp("filed")
    streaming.log_filing_stream(spark, source, str(output))
    for table in ("experiments.parquet", "job_runs.parquet"):
        shutil.copytree(Path(source, table), output / table)
    return source, str(output)


def make_day_boundary_actions(start_date, num_days):
    midnight = datetime.fromisoformat(start_date.isoformat())
    boundary_offsets = (timedelta(0), timedelta(days=1, milliseconds=-1))
    return [
        make_feed_action(n, midnight + timedelta(days=n) + offset)
        for n in range(num_days)
        for offset in boundary_offsets
    ]


def count_returned_and_scanned_rows(df):
    returned_count = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return returned_count, scan.metrics().apply("numOutputRows").value()


def test_partitioned_log_scans_only_requested_dates(spark, logs, out):
    rows = make_day_boundary_actions(MONDAY, 28)
    logs(feed_actions=rows[::2])
    streaming.log_filing_stream(spark, logs(feed_actions=rows[1::2]), out)
    assert len(list_data_files(f"{out}/feed_actions.parquet")) == 28
    week_df = read_feed(spark, out, date(2025, 3, 10), date(2025, 3, 16))
    assert count_returned_and_scanned_rows(week_df) == (14, 14)
    assert count_returned_and_scanned_rows(week_df.filter("exp_group in (3, 4)")) == (
        0,
        0,
    )
    assert count_returned_and_scanned_rows(
        read_feed(spark, out, date(2025, 3, 30))
    ) == (2, 2)
    mondays_df = read_log_for_days(
        spark, out, "feed_actions", [MONDAY, date(2025, 3, 17)]
    )
    assert count_returned_and_scanned_rows(mondays_df) == (4, 4)


def test_partitioned_log_skips_earlier_arrivals(spark, logs, out):
    streaming.log_filing_stream(
        spark, logs(feed_actions=make_day_boundary_actions(MONDAY, 3)), out
    )
    late_rows = [
        make_feed_action(1, "2025-03-03", arrived=f"2025-04-01 {hour}:00")
        for hour in (11, 12)
    ]
    source = logs(feed_actions=late_rows)
    streaming.log_filing_stream(spark, source, out)
    for location, expected_scanned in ((source, 8), (out, 2)):
        arrivals_df = read_arrivals(
            spark, location, "feed_actions", datetime(2025, 4, 1, 12)
        )
        assert count_returned_and_scanned_rows(arrivals_df) == (1, expected_scanned)


def test_small_and_large_logs_use_same_physical_plan(spark, logs):
    def get_normalized_plan(source):
        week_df = read_feed(spark, source, MONDAY, date(2025, 3, 9)).filter(
            "exp_group = 1"
        )
        return re.sub(
            r"#\d+", "", week_df._jdf.queryExecution().executedPlan().toString()
        )

    source = logs(feed_actions=make_day_boundary_actions(MONDAY, 3))
    small_log_plan = get_normalized_plan(source)
    filler_df = spark.range(5_000_000).select(xxhash64("id").alias("user_id"))
    filler_df.write.mode("append").parquet(f"{source}/feed_actions.parquet")
    assert get_normalized_plan(source) == small_log_plan


@pytest.mark.parametrize(
    "day", [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]
)
def test_reads_dates_around_unix_epoch(spark, logs, day):
    source = logs(feed_actions=make_day_boundary_actions(date(1969, 12, 30), 5))
    assert read_feed(spark, source, day, day).count() == 2


def test_feed_job_accepts_glob_source_with_only_feed_table(spark, tmp_path):
    for user_id, region in enumerate(("east", "west")):
        feed_path = tmp_path / "all" / region / "feed_actions.parquet"
        append_rows(
            feed_path.parent,
            feed_actions=[make_feed_action(user_id, "2025-04-04 19:20")],
        )
        shutil.copytree(feed_path, tmp_path / region / feed_path.name)
    alerts_df = plans.alerts_by_slice(spark, f"{tmp_path}/*").filter(
        "metric = 'active_users_feed'"
    )
    assert [row.current_value for row in alerts_df.collect()] == [2, 2, 2]


def test_reads_files_with_mixed_timestamp_encodings(spark, logs):
    source = logs(feed_actions=make_day_boundary_actions(MONDAY, 3))
    (file,) = Path(source, "feed_actions.parquet").iterdir()
    arrow_table = pq.read_table(file)
    pq.write_table(
        arrow_table, file.with_name("millis.parquet"), coerce_timestamps="ms"
    )
    pq.write_table(
        arrow_table,
        file.with_name("legacy.parquet"),
        use_deprecated_int96_timestamps=True,
    )
    assert read_feed(spark, source, MONDAY, MONDAY).count() == 6


@pytest.mark.parametrize(
    "job, query",
    [
        (plans.daily_slices_load, slices_sql.YESTERDAYS_SLICES),
        (plans.daily_slices_late_merge, slices_sql.MERGED_SLICES),
        (plans.alert_run_replay, alerts_sql.REPLAYED_VERDICTS),
        (plans.top_posts_messaging_users, reports_sql.TOP_POSTS_OF_SENDERS),
        (plans.ctr_histograms, abtest_sql.RATE_HISTOGRAMS),
        (plans.experiment_group_balance, scorecards_sql.GROUP_BALANCE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_pruning_preserves_late_and_early_rows(spark, filed, job, query):
    source, partitioned_source = filed
    assert_matches_sql(job(spark, partitioned_source), source, query)
