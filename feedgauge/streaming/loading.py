"""Streaming ingestion for the date-partitioned logs, the reporting table and the message export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.periods import date_of
from feedgauge.operators import daily
from feedgauge.operators.events import union_app_events, log_name
from feedgauge.operators.slicing import DIMENSIONS
from feedgauge.plans.ingest import ExportTables
from feedgauge.plans.slices import REPORTING_TABLE
from feedgauge.sources.logs import ARRIVAL_DATE, read_logs, stream_logs, stream_table
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import EXPORT_LINES, LOGS, MESSAGES
from feedgauge.sources.workspace import materialize
from feedgauge.streaming.ledger import SeenKeyStore
from feedgauge.streaming.runner import run_stream, run_writers
from feedgauge.streaming.tallies import RunningAggregateTable


def log_filing_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Copy both logs into daily partitions exactly once and return row counts per log and day.

    Jobs that use `output` as their source can prune partitions by date, whereas a log stored in
    arrival order needs a full scan. An `arrival_date` column is also added so that merges can skip
    earlier arrivals. Each batch writes one file per day that it touches, or more if the day is
    large.
    """
    folder = Output(spark, output)
    writers = {
        name: log_df.withColumn(ARRIVAL_DATE, date_of("arrived_at"))
        .hint("rebalance", "event_date")
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", folder.path(f"{name}.parquet"))
        for name, log_df in zip(LOGS, stream_logs(spark, source, files_per_batch))
    }
    run_writers(writers, folder, every)
    written_df = union_app_events(*read_logs(spark, folder.location))
    return written_df.groupBy(log_name(), "event_date").agg(
        count("*").alias("row_count")
    )


def daily_slices_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the reporting table incrementally through the day, with no lateness limit.

    All of a user's messages for the day are also attributed to any new profile, so slices aren't
    additive across batches. Instead, each batch looks up the stored counts for its users and
    applies the delta between their slices with and without the new rows.
    """
    folder = Output(spark, output)
    slices = RunningAggregateTable(
        folder, "daily_slices", REPORTING_TABLE, sum_columns(*daily.MEASURES)
    )
    seen_conversations = SeenKeyStore(
        folder, "daily_conversations", [*daily.USER_DAY_KEYS, "partner"]
    )
    user_state = SeenKeyStore(folder, "daily_users", daily.USER_DAY_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        profiles_df, pairs_df = daily.aggregate_profiles_and_conversations(batch_df)
        # Wrap the receiver in a struct to make the join key null-safe.
        pairs_df = seen_conversations.mark_first(
            pairs_df.withColumn("partner", struct("receiver_id")), batch_id
        )
        user_deltas_df = materialize(daily.compute_user_deltas(profiles_df, pairs_df))
        slice_deltas_df = user_state.change_in(
            daily.slices_of_gains, daily.MEASURES, user_deltas_df, batch_id
        )
        slices.upsert(slice_deltas_df, batch_id)

    events_df = union_app_events(*stream_logs(spark, source, files_per_batch))
    # Prune columns up front: a micro-batch reads all of the stream's columns, even unused ones.
    projected_df = events_df.select(
        *daily.USER_DAY_KEYS, "in_feed", "receiver_id", *DIMENSIONS, "action"
    )
    run_stream("daily_slices", projected_df, process_batch, folder, every)
    return slices.table.read()


def message_export_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming message export lines, load each valid one once and quarantine the rest."""
    folder = Output(spark, output)
    tables = ExportTables(folder, MESSAGES)
    lines_df = stream_table(spark, source, EXPORT_LINES, files_per_batch)
    run_stream(
        "message_export",
        lines_df,
        lambda batch_df, _: tables.load(batch_df),
        folder,
        every,
    )
    return tables.read()
