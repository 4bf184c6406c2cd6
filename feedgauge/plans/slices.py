"""The reporting table: daily feed and message totals by gender, operating system and age."""

import json
import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, struct

from feedgauge.functions.periods import as_utc, date_of, in_dates, moment
from feedgauge.operators import daily
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.slicing import SLICE_KEYS
from feedgauge.plans.defaults import ARRIVED_FROM, TODAY
from feedgauge.sources.logs import (
    find_affected_days,
    read_feed,
    read_logs,
    read_logs_for_days,
    read_messages,
    read_successful_runs,
)
from feedgauge.sources.schemas import DATE, LONG, TEXT, columns
from feedgauge.sources.tables import TableLayout, Table

REPORTING_TABLE = TableLayout(
    columns(
        event_date=DATE,
        dimension=TEXT,
        dimension_value=TEXT,
        **dict.fromkeys(daily.MEASURES, LONG),
    ),
    key=("event_date", *SLICE_KEYS),
    partition_by="event_date",
)
BACKFILL_STATE_FILE = "_backfill.json"
MERGE_STATE_FILE = "_merged.json"
BACKFILL_STEP_DAYS = 56

logger = logging.getLogger(__name__)


def daily_slices_load(
    spark: SparkSession,
    source: str,
    run_date: date = TODAY,
    target: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Load the day before `run_date` into the reporting table, and return that day's rows.

    Only that day's partition is overwritten, so retries are idempotent. If `catalog_name` is
    given, the table is registered in the catalog for SQL queries.
    """
    day = run_date - timedelta(days=1)
    table = Table(spark, target, REPORTING_TABLE)
    table.sync(daily.daily_slices(*read_logs(spark, source, day, day)), [day])
    if catalog_name:
        table.register(catalog_name)
    return table.read([day])


def daily_slices_backfill(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    last_day: date | None = None,
    target: str | None = None,
    step_days: int = BACKFILL_STEP_DAYS,
) -> DataFrame:
    """Backfill the reporting table for a date range (all dates by default), and return the table.

    Days are committed in batches of `step_days`, with a checkpoint after each. Rerunning the same
    range resumes an interrupted backfill, or starts over if the previous one completed.
    """
    table = Table(spark, target, REPORTING_TABLE)
    range_key = f"{first_day}..{last_day}"
    last_completed_day = json.loads(
        table.folder.read_note(BACKFILL_STATE_FILE) or "{}"
    ).get(range_key)
    resume_at = (
        date.fromisoformat(last_completed_day) + timedelta(days=1)
        if last_completed_day
        else first_day
    )
    days = sorted(table.partitions_of(read_feed(spark, source, resume_at, last_day)))
    for offset in range(0, len(days), step_days):
        batch_days = days[offset : offset + step_days]
        table.replace(
            daily.daily_slices(*read_logs(spark, source, batch_days[0], batch_days[-1]))
        )
        table.folder.write_note(
            BACKFILL_STATE_FILE, json.dumps({range_key: batch_days[-1].isoformat()})
        )
        logger.info(
            "backfilled %s to %s; the last day is %s",
            batch_days[0],
            batch_days[-1],
            days[-1],
        )
    table.folder.write_note(BACKFILL_STATE_FILE, "{}")
    return table.read()


def daily_slices_late_merge(
    spark: SparkSession,
    source: str,
    arrived_from: datetime = ARRIVED_FROM,
    target: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Merge rows that arrived at or after `arrived_from` into the reporting table.

    The first merge fills missing partitions from earlier arrivals. A watermark is saved with the
    table, so later merges process only new arrivals, including any missed by a skipped run.
    Distinct counts can't be updated incrementally, so each day with a new row is recomputed.
    Other days are unchanged, and days before `first_day` are ignored. Returns the table with a
    `merge_result` of inserted, updated or unchanged.
    """
    table = Table(spark, target, REPORTING_TABLE)
    since = as_utc(arrived_from)
    state = json.loads(table.folder.read_note(MERGE_STATE_FILE) or "{}")
    requested_start = (first_day or date.min).isoformat()
    if not state or requested_start < state["filled_from"]:
        is_stored = in_dates(map(date.fromisoformat, table.partitions()))
        needs_backfill = (col("arrived_at") < moment(since)) & ~is_stored
        earlier_arrivals = (
            log.filter(needs_backfill) for log in read_logs(spark, source, first_day)
        )
        table.replace(daily.daily_slices(*earlier_arrivals))
        state["filled_from"] = requested_start
    if "reached" in state:
        since = min(since, datetime.fromisoformat(state["reached"]))

    affected_days, watermark = find_affected_days(spark, source, since, first_day)
    merged = table.sync(
        daily.daily_slices(*read_logs_for_days(spark, source, affected_days)),
        affected_days,
    )
    table.folder.write_note(
        MERGE_STATE_FILE, json.dumps(state | {"reached": watermark.isoformat()})
    )
    join_keys = list(REPORTING_TABLE.key)
    result = table.read().join(
        merged.select(*join_keys, "merge_result"), join_keys, "left"
    )
    return result.fillna("unchanged", "merge_result")


def daily_slices_run_replay(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct the reporting table from the scheduler's run history, with each day's `run_id`.

    Each day uses its latest successful run and only the rows that had arrived when that run started.
    Compare the result with a backfill to measure the impact of missed runs and late-arriving rows.
    """
    event_date = date_sub(date_of("scheduled_for"), 1).alias("event_date")
    latest_runs = (
        read_successful_runs(spark, source, "daily_slices")
        .groupBy(event_date)
        .agg(F.max(struct("started_at", "run_id")).alias("run"))
        .select("event_date", "run.*")
    )
    days = [day for (day,) in latest_runs.select("event_date").collect()]

    def join_latest_run(df: DataFrame) -> DataFrame:
        return lookup_join(df, latest_runs, ["event_date"], len(days))

    logs = read_logs_for_days(spark, source, days)
    visible_logs = (
        join_latest_run(log).filter("arrived_at <= started_at") for log in logs
    )
    return join_latest_run(daily.daily_slices(*visible_logs)).drop("started_at")


def user_daily_messages(spark: SparkSession, source: str) -> DataFrame:
    """Count messages and distinct contacts in both directions, per day and sender.

    Columns are named from the other party's perspective: `messages_received` counts messages
    others received from the user, and `messages_sent` counts messages others sent to the user.
    """
    return daily.daily_sender_metrics(
        daily.aggregate_conversations(read_messages(spark, source))
    )


def user_daily_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Build the fact rows for the slices: views, likes and messages per day, user and profile.

    A user with two profiles in a day has two rows, each with that day's full message counts.
    """
    feed, messages = read_logs(spark, source)
    return daily.user_metrics(
        daily.aggregate_feed_profiles(feed), daily.aggregate_conversations(messages)
    )


def slice_message_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the slices' message totals with the log: reported = messages - lost + extra.

    A message counts as `lost` when its user has no feed profile that day, or only receives
    messages. It counts as `extra` once for each additional profile of its user.
    """
    return daily.reconcile_messages(*read_logs(spark, source))
