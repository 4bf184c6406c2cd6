"""Readers for the input tables.

A source is either a folder containing `<table>.parquet` (a file or a directory) for each table, or
`catalog:<database>` for tables in a catalog available to the session.

Both logs are returned with an `event_date` column, and jobs specify the dates to read. If a log is
partitioned by `event_date`, as written by `log_filing_stream`, partition pruning skips other
dates. Otherwise the date is derived from `time`, which requires a full scan.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from feedgauge.functions.periods import (
    as_utc,
    calendar_day,
    date_of,
    in_date_range,
    in_dates,
    moment,
)
from feedgauge.operators.events import union_app_events
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import (
    FEED,
    JOB_RUNS,
    LOGS,
    MESSAGES,
    SCHEMAS,
    require_columns,
)

CATALOG_PREFIX = "catalog:"
# Optional log column. Parquet predicate pushdown skips row groups by date, but not by TIMESTAMP_NTZ.
ARRIVAL_DATE = "arrival_date"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _declared(
        _read_stored_table(spark, source, table, SCHEMAS[table].toDDL()), table
    )


def read_feed(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the feed log for an inclusive date range. Both bounds are optional."""
    return read_table(spark, source, FEED).filter(in_date_range(first_day, last_day))


def read_messages(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the message log for an inclusive date range. Both bounds are optional."""
    return read_table(spark, source, MESSAGES).filter(
        in_date_range(first_day, last_day)
    )


def read_logs(
    spark: SparkSession,
    source: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> list[DataFrame]:
    """Read the feed and message logs for the same inclusive date range."""
    return [
        read_table(spark, source, log).filter(in_date_range(first_day, last_day))
        for log in LOGS
    ]


def read_log_for_days(
    spark: SparkSession, source: str, log: str, days: Collection[date]
) -> DataFrame:
    """Read a log for the given dates, which need not be contiguous."""
    return read_table(spark, source, log).filter(in_dates(days))


def read_logs_for_days(
    spark: SparkSession, source: str, days: Collection[date]
) -> list[DataFrame]:
    """Read the feed and message logs for the given dates."""
    return [read_log_for_days(spark, source, log, days) for log in LOGS]


def read_arrivals(
    spark: SparkSession,
    source: str,
    log: str,
    since: datetime,
    first_day: date | None = None,
) -> DataFrame:
    """Read log rows that arrived at or after `since`, excluding events before `first_day`."""
    df = _read_stored_table(
        spark, source, log, f"{SCHEMAS[log].toDDL()}, {ARRIVAL_DATE} date"
    )
    if ARRIVAL_DATE in df.columns:
        arrival_date = col(ARRIVAL_DATE)
        df = df.filter(
            arrival_date.isNull() | (arrival_date >= calendar_day(as_utc(since).date()))
        )
    return _declared(df, log).filter(
        (col("arrived_at") >= moment(since)) & in_date_range(first_day)
    )


def find_affected_days(
    spark: SparkSession, source: str, since: datetime, first_day: date | None = None
) -> tuple[list[date], datetime]:
    """Return the event dates with new arrivals in either log, and the watermark for the next run.

    The watermark is the lagging log's latest arrival time, so no row that arrives in order is missed.
    """
    arrivals = union_app_events(
        *(read_arrivals(spark, source, log, since, first_day) for log in LOGS)
    )
    aggregations = (collect_set("event_date"), F.max("arrived_at"))
    log_stats = arrivals.groupBy("in_feed").agg(*aggregations).collect()
    watermark = (
        min(last_arrival for *_, last_arrival in log_stats)
        if len(log_stats) == len(LOGS)
        else as_utc(since)
    )
    return sorted({day for _, days, _ in log_stats for day in days}), watermark


def read_successful_runs(spark: SparkSession, source: str, job_name: str) -> DataFrame:
    """Read a job's successful attempts from the scheduler's run history."""
    runs = read_table(spark, source, JOB_RUNS)
    return runs.filter((runs.job_name == job_name) & (runs.outcome == "success"))


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up files as they are added."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.startswith(CATALOG_PREFIX):
        return _declared(reader.table(_get_catalog_table_name(source, table)), table)
    location = _get_table_path(source, table)
    if not Folder(spark, location).exists():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        location = f"{source}/{{{table}.parquet}}"
    return _declared(reader.schema(SCHEMAS[table]).parquet(location), table)


def stream_logs(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs as streams."""
    feed = stream_table(spark, source, FEED, files_per_batch)
    return feed, stream_table(spark, source, MESSAGES, files_per_batch)


def verify_stored_columns(spark: SparkSession, source: str, table: str) -> None:
    """Raise `SchemaError` unless the stored table has every declared column and type.

    Reading files with a declared schema would silently fill a missing column with nulls.
    """
    if source.startswith(CATALOG_PREFIX):
        stored = spark.read.table(_get_catalog_table_name(source, table))
    else:
        stored = spark.read.parquet(_get_table_path(source, table))
    require_columns(table, stored.schema, SCHEMAS[table])


def _read_stored_table(
    spark: SparkSession, source: str, table: str, file_columns: str
) -> DataFrame:
    if source.startswith(CATALOG_PREFIX):
        return spark.read.table(_get_catalog_table_name(source, table))
    return spark.read.schema(file_columns).parquet(_get_table_path(source, table))


def _get_table_path(source: str, table: str) -> str:
    return f"{source}/{table}.parquet"


def _get_catalog_table_name(source: str, table: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{table}"


def _declared(rows: DataFrame, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    require_columns(table, rows.schema, schema)
    if table not in LOGS:
        return rows.select(*schema.names)
    event_date = date_of("event_date" if "event_date" in rows.columns else "time")
    return rows.select(*schema.names, event_date.alias("event_date"))
