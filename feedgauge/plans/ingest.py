"""Ingest exported lines into typed tables and run data quality checks on the logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedgauge.functions.periods import date_of
from feedgauge.operators import quality
from feedgauge.operators.events import union_app_events
from feedgauge.operators.exports import exported_fields, parse_lines
from feedgauge.sources.logs import read_logs, read_table, verify_stored_columns
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import (
    DATE,
    EXPORT_LINES,
    FEED,
    LOGS,
    LONG,
    TEXT,
    TIME,
    columns,
)
from feedgauge.sources.tables import TableLayout
from feedgauge.sources.workspace import materialize, run_concurrently

# Duplicate lines match in every column, so deduplication only checks a line's arrival date partition.
QUARANTINE_TABLE = TableLayout(
    columns(
        line_id=LONG, payload=TEXT, arrived_at=TIME, status=TEXT, arrival_date=DATE
    ),
    key=("line_id",),
    partition_by="arrival_date",
    large=True,
)


class ExportTables:
    """Target tables for a log export: a typed table for valid lines and a quarantine for the rest.

    Loads are idempotent because lines are deduplicated against the tables themselves. Redelivered
    lines are skipped however late they arrive, and a partial load is safe to retry.
    """

    def __init__(self, output: Output, log_name: str):
        self._log_name = log_name
        self._fields = {
            field.name: field.dataType for field in exported_fields(log_name)
        }
        schema = columns(line_id=LONG, **self._fields, arrived_at=TIME, event_date=DATE)
        layout = TableLayout(
            schema, key=("line_id",), partition_by="event_date", large=True
        )
        self.loaded = output.table(f"{log_name}.parquet", layout)
        self.quarantine = output.table(f"{log_name}_quarantine", QUARANTINE_TABLE)

    def load(self, lines: DataFrame) -> None:
        """Validate incoming lines and append new ones to the typed or quarantine table."""
        parsed_df = materialize(parse_lines(lines, self._log_name))
        is_valid = col("status") == "ok"
        valid_df = parsed_df.filter(is_valid).withColumn("event_date", date_of("time"))
        invalid_df = parsed_df.filter(~is_valid).withColumn(
            "arrival_date", date_of("arrived_at")
        )
        run_concurrently(
            lines.sparkSession,
            partial(self.loaded.append_missing, valid_df),
            partial(self.quarantine.append_missing, invalid_df),
        )

    def read(self) -> DataFrame:
        """Return all lines from both tables with their status. Quarantined lines have null fields."""
        valid_df = self.loaded.read().withColumn("status", lit("ok"))
        lines = valid_df.unionByName(self.quarantine.read(), allowMissingColumns=True)
        return lines.select("line_id", "status", *self._fields)


def feed_export_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate exported feed lines, load valid ones partitioned by date and quarantine the rest.

    Values are never inferred or repaired: a line either matches the log's schema exactly or is
    quarantined with its raw payload and rejection reason. Other jobs can use `output` as a source.
    """
    tables = ExportTables(Output(spark, output), FEED)
    tables.load(read_table(spark, source, EXPORT_LINES))
    return tables.read()


def log_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate, incomplete, late and early rows, which distort reports, per log and day.

    A row is late if it arrived after the nightly load for its event date. Raises `SchemaError` if
    a declared column is missing from a log or has a different type.
    """
    for log_name in LOGS:
        verify_stored_columns(spark, source, log_name)
    return quality.audit_logs(*read_logs(spark, source))


def arrival_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute arrival delays in seconds per log and day, to decide how long jobs wait for late data.

    Counts and the maximum are exact; percentiles have a relative rank error of at most 0.001.
    """
    return quality.compute_arrival_delays(union_app_events(*read_logs(spark, source)))


def silent_bucket_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find time ranges in which a log has no rows. Alerts need both logs, so they miss these outages."""
    return quality.find_data_gaps(union_app_events(*read_logs(spark, source)))
