"""Tests that table load jobs are idempotent and can resume after an interruption."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedgauge import plans
from feedgauge.plans import audience_sql, slices, slices_sql
from feedgauge.sources.logs import read_feed
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.tables import Table
from feedgauge.sources.users import VERSIONS_PER_SNAPSHOT, UserTable
from tests.support import (
    make_feed_action,
    append_rows,
    assert_matches_sql,
    list_data_files,
    index_by_key,
    make_log_line,
    message,
    make_user_actions,
)

THURSDAY = "2025-04-03"
SLICE_KEY = ("dimension", "dimension_value")


def test_daily_slices_match_hand_computed_values(spark, logs):
    feed = [
        *make_user_actions(1, THURSDAY, 2, 1),
        make_feed_action(1, THURSDAY, os="Android"),
        make_feed_action(2, THURSDAY, "share", age=None, gender=None, os=None),
        make_feed_action(1, "2025-04-04"),
    ]
    message_pairs = [(1, 2), (1, 2), (1, None), (1, 1), (3, 1)]
    source = logs(
        feed_actions=feed,
        message_actions=[message(*pair, THURSDAY) for pair in message_pairs],
    )
    rows = plans.daily_slices_load(spark, source).collect()
    # User 1 has two profiles, and each is credited with all of that user's messages.
    # User 2 only receives messages, so their message metrics are 0.
    assert sorted(tuple(row)[1:] for row in rows) == [
        ("age", "30", 3, 1, 4, 6, 4, 4),
        ("gender", "female", 3, 1, 4, 6, 4, 4),
        ("gender", "male", 0, 0, 0, 0, 0, 0),
        ("os", "Android", 1, 0, 2, 3, 2, 2),
        ("os", "iOS", 2, 1, 2, 3, 2, 2),
    ]


def test_reload_is_idempotent_sorted_and_preserves_other_partitions(spark, logs, out):
    source = logs(
        feed_actions=[make_feed_action(1, "2025-04-02"), make_feed_action(1, THURSDAY)]
    )
    plans.daily_slices_load(spark, source, date(2025, 4, 3), out)
    wednesday_files = list_data_files(out)
    plans.daily_slices_load(spark, source, target=out)
    files = list_data_files(out)
    plans.daily_slices_load(spark, source, target=out)
    assert list_data_files(out) == files

    logs(feed_actions=[make_feed_action(2, THURSDAY, age=19, arrived="2025-04-08")])
    reloaded_df = plans.daily_slices_load(spark, source, target=out)
    assert_matches_sql(reloaded_df, source, slices_sql.YESTERDAYS_SLICES)
    first_file, second_file = list_data_files(out)
    stored_keys = [
        tuple(row.values())
        for row in pq.read_table(second_file, columns=[*SLICE_KEY]).to_pylist()
    ]
    assert [first_file] == wednesday_files and stored_keys == sorted(stored_keys)


def test_load_reads_and_writes_catalog_tables(spark, unruly, tmp_path):
    spark.sql(f"CREATE DATABASE app LOCATION '{tmp_path}/database'")
    for log_name in ("feed_actions", "message_actions"):
        spark.catalog.createTable(f"app.{log_name}", f"{unruly}/{log_name}.parquet")
    plans.daily_slices_load(spark, "catalog:app", catalog_name="app.daily_slices")
    stored_df = spark.sql(
        "SELECT event_date, * EXCEPT (event_date) FROM app.daily_slices"
    )
    assert_matches_sql(stored_df, unruly, slices_sql.YESTERDAYS_SLICES)


def test_view_adapts_log_with_different_schema(spark):
    spark.sql("""
        CREATE OR REPLACE GLOBAL TEMPORARY VIEW message_actions AS
        SELECT bigint(sender) AS user_id, bigint(receiver) AS receiver_id,
            to_timestamp_ntz(sent) AS time, time AS arrived_at
        FROM VALUES (1, 2, '2025-04-03 23:59:59') AS stored(sender, receiver, sent)""")
    (sender,) = plans.user_daily_messages(spark, "catalog:global_temp").collect()
    assert tuple(sender) == (date(2025, 4, 3), 1, 1, 1, 0, 0)


def test_interrupted_backfill_resumes_after_last_completed_step(
    spark, unruly, out, monkeypatch
):
    original_replace = Table.replace

    def fail_on_second_step(table, df):
        if table.partitions():
            raise InterruptedError
        original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_second_step)
        plans.daily_slices_backfill(spark, unruly, target=out, step_days=15)
    completed_files = set(list_data_files(out))
    assert len(completed_files) == 15

    resumed_df = plans.daily_slices_backfill(spark, unruly, target=out, step_days=15)
    assert_matches_sql(resumed_df, unruly, slices_sql.DAILY_SLICES)
    assert completed_files < set(list_data_files(out))
    plans.daily_slices_backfill(spark, unruly, target=out)
    assert completed_files.isdisjoint(list_data_files(out))


def test_late_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, logs, out
):
    source = logs(
        feed_actions=[
            make_feed_action(1, "2025-03-29"),
            make_feed_action(1, "2025-03-30"),
        ]
    )
    plans.daily_slices_late_merge(spark, source, target=out)
    saturday_file, _ = list_data_files(out)
    logs(
        feed_actions=[
            make_feed_action(2, "2025-03-30", "share", "2025-04-01", gender=0)
        ],
        message_actions=[message(1, 2, "2025-03-30", "2025-04-02")],
    )
    merged_df = plans.daily_slices_late_merge(spark, source, target=out)
    assert_matches_sql(merged_df, source, slices_sql.MERGED_SLICES)
    assert {row.merge_result for row in merged_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    files = list_data_files(out)
    assert saturday_file in files

    rerun_df = plans.daily_slices_late_merge(spark, source, target=out)
    assert {row.merge_result for row in rerun_df.collect()} == {"unchanged"}
    assert list_data_files(out) == files


def test_incremental_merge_catches_up_on_missed_runs_without_full_scan(
    spark, logs, out, monkeypatch
):
    plans.daily_slices_late_merge(
        spark, logs(feed_actions=[make_feed_action(1, "2025-03-29")]), target=out
    )
    monkeypatch.delattr(slices, "read_logs")
    source = logs(
        feed_actions=[
            make_feed_action(2, "2025-04-02"),
            make_feed_action(3, "2025-04-06"),
        ]
    )
    merged_df = plans.daily_slices_late_merge(spark, source, datetime(2025, 4, 6), out)
    assert_matches_sql(merged_df.drop("merge_result"), source, slices_sql.DAILY_SLICES)


def test_user_merge_writes_only_deltas_and_recovers_from_failure(
    spark, out, monkeypatch
):
    def merge_activity(user_ids, day):
        rows = [(user_id, [date(2025, 3, day)]) for user_id in user_ids]
        activity_df = spark.createDataFrame(
            rows, "user_id long, active_dates array<date>"
        )
        UserTable(spark, out).merge(activity_df.coalesce(1))

    def fail_during_write(table, df):
        original_replace(
            table,
            df.filter("assert_true(user_id != 150, 'stopped by the test') IS NULL"),
        )

    original_replace = Table.replace
    merge_activity(range(200), 1)
    for version in range(1, 2 * VERSIONS_PER_SNAPSHOT + 2):
        if version == 2 * VERSIONS_PER_SNAPSHOT:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="by the test"
            ):
                patch.setattr(Table, "replace", fail_during_write)
                merge_activity([0, version], version + 1)
        merge_activity([0, version], version + 1)
    assert spark.read.parquet(out).count() == 2 * 200 + 2 * (
        2 * VERSIONS_PER_SNAPSHOT - 2
    )
    active_days = {
        user_id: [d.day for d in dates]
        for user_id, dates in UserTable(spark, out).read().collect()
    }
    returning_user_days = {user_id: [1, user_id + 1] for user_id in range(1, 18)}
    assert active_days == dict.fromkeys(range(200), [1]) | returning_user_days | {
        0: list(range(1, 19))
    }


def test_late_merge_handles_extreme_event_timestamps(spark, logs):
    days = ("0001-01-01", "0999-06-01", "9999-12-30")
    arrivals = ("2025-03-01", "2025-04-02")
    source = logs(
        feed_actions=[
            make_feed_action(1, day, arrived=arrival)
            for day in days
            for arrival in arrivals
        ]
    )
    merged_df = plans.daily_slices_late_merge(spark, source)
    assert_matches_sql(merged_df, source, slices_sql.MERGED_SLICES)


def test_user_activity_merge_needs_only_stored_state_and_new_arrivals(
    spark, logs, out, tmp_path
):
    plans.user_activity_state_merge(
        spark, logs(feed_actions=[make_feed_action(1, "2025-03-30")]), target=out
    )
    late_rows = [
        make_feed_action(1, "2025-03-20", arrived="2025-04-02"),
        make_feed_action(2, "2025-04-02"),
    ]
    arrivals_source = append_rows(tmp_path / "arrivals", feed_actions=late_rows)
    users = index_by_key(
        plans.user_activity_state_merge(spark, arrivals_source, target=out), "user_id"
    )
    weeks = [date(2025, 3, 17), date(2025, 3, 24)]
    assert list(users[1].values()) == [
        1,
        date(2025, 3, 20),
        date(2025, 3, 30),
        2,
        weeks,
        "updated",
    ]
    assert users[2]["merge_result"] == "inserted"

    files = list_data_files(out)
    rerun_df = plans.user_activity_state_merge(spark, arrivals_source, target=out)
    assert {row.merge_result for row in rerun_df.collect()} == {"unchanged"}
    assert list_data_files(out) == files


def test_cohort_retention_can_read_from_user_table(spark, unruly, empty, out):
    plans.user_activity_state_merge(spark, unruly, target=out)
    cohorts_df = plans.cohort_retention(spark, empty, user_table=out)
    assert_matches_sql(cohorts_df, unruly, audience_sql.COHORT_RETENTION)


def test_audience_reports_can_read_from_user_table(spark, unruly, empty, out):
    plans.user_activity_state_merge(spark, unruly, target=out)
    for report, query in {
        plans.rolling_active_users: audience_sql.ROLLING_USERS,
        plans.weekly_flow_bars: audience_sql.WEEKLY_FLOW_BARS,
        plans.weekly_headline_history: audience_sql.HEADLINE_HISTORY,
        plans.user_week_status: audience_sql.USER_WEEK_STATUS,
    }.items():
        assert_matches_sql(report(spark, empty, user_table=out), unruly, query)


def test_export_load_is_idempotent_and_quarantines_raw_invalid_lines(spark, logs, out):
    # Synthetic export lines, three of which are deliberately malformed.
    valid_line = "7\t\\N\t\t2025-04-09 23:59:59\t-1\t2\t iOS\t0"
    invalid_lines = {
        "bad_shape": valid_line + "\t",
        "bad_value": valid_line.replace("04-09", "04-31"),
        "missing_key": valid_line.replace("7", "\\N"),
    }
    lines = [
        make_log_line(n, text)
        for n, text in enumerate([valid_line, valid_line, *invalid_lines.values()])
    ]
    source = logs(export_lines=lines * 2)
    assert plans.feed_export_load(spark, source, out).count() == 5
    files = list_data_files(out)
    assert plans.feed_export_load(spark, logs(export_lines=lines), out).count() == 5
    assert list_data_files(out) == files

    quarantined_rows = spark.read.parquet(f"{out}/feed_actions_quarantine").collect()
    assert {row.status: row.payload for row in quarantined_rows} == invalid_lines
    assert Path(out, "feed_actions.parquet", "event_date=2025-04-09").is_dir()
    assert Path(out, "feed_actions_quarantine", "arrival_date=2025-04-09").is_dir()
    expected_row = (7, None, "", datetime(2025, 4, 9, 23, 59, 59), -1, 2, " iOS", 0)
    assert [tuple(row)[:8] for row in read_feed(spark, out).collect()] == [
        expected_row
    ] * 2


def test_audit_reports_missing_columns_and_type_mismatches(spark, logs):
    source = logs()
    (file,) = Path(source, "message_actions.parquet").iterdir()
    arrow_table = pq.read_table(file).drop_columns(["receiver_id", "user_id"])
    pq.write_table(
        arrow_table.append_column("user_id", pa.array([], pa.string())), file
    )
    expected_error = "message_actions: user_id should be bigint but is string; receiver_id .* missing"
    with pytest.raises(SchemaError, match=expected_error):
        plans.log_quality_audit(spark, source)
