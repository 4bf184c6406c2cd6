"""Late data handling: bound lateness so a stream can finalize a period and evict its state.

A row is *on time* if it arrives before its period's end plus the allowed lateness. This depends
only on the row, so results are independent of batch boundaries as long as files come in arrival
order. Later rows are dropped and counted per day; batch jobs still read them from the logs.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.periods import month_of, with_zone
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import DATE, LONG, columns
from feedgauge.sources.tables import TableLayout
from feedgauge.streaming.tallies import RunningAggregateTable

# Allowed delay between a row reaching the store and becoming visible in the log files.
GRACE_PERIOD = timedelta(minutes=1)
DROPPED_ROWS_TABLE = TableLayout(
    columns(event_date=DATE, left_out_rows=LONG, month=DATE),
    key=("event_date",),
    partition_by="month",
)


@dataclass(frozen=True)
class AllowedLateness:
    """An arrival deadline of `minutes` after the end of a row's period. None means no limit."""

    period_end: Column
    minutes: int | None

    def timely(self, df: DataFrame) -> DataFrame:
        """Return the rows that arrived before the deadline."""
        return df if self.minutes is None else df.filter(self._is_met)

    def watermarked(
        self,
        df: DataFrame,
        col_name: str,
        timestamp: Column,
        max_lead: timedelta = timedelta(0),
    ) -> DataFrame:
        """Return the on-time rows with a `col_name` column whose watermark tracks the deadline.

        `timestamp` must be at most `max_lead` after the event time. Without a lateness limit, the
        column is null.
        """
        if self.minutes is None:
            return df.withColumn(col_name, lit(None).cast("timestamp"))
        on_time_df = self.timely(df).withColumn(col_name, with_zone(timestamp))
        delay = (
            max_lead + timedelta(minutes=self.minutes) + GRACE_PERIOD
        ) // timedelta(seconds=1)
        # Keep rows from devices whose clocks run ahead, but don't let them advance the watermark.
        is_future_dated = col("time") > col("arrived_at")
        watermarked_df = on_time_df.filter(~is_future_dated).withWatermark(
            col_name, f"{delay} seconds"
        )
        return watermarked_df.union(on_time_df.filter(is_future_dated))

    def counter(
        self, name: str, df: DataFrame, output: Output
    ) -> dict[str, DataStreamWriter]:
        """Return the writer that counts dropped rows in `output/<name>_left_out`, keyed by name.

        The result is empty if there is no lateness limit.
        """
        if self.minutes is None:
            return {}
        table = RunningAggregateTable(
            output, f"{name}_left_out", DROPPED_ROWS_TABLE, sum_columns("left_out_rows")
        )
        dropped_df = df.filter(~self._is_met).select(
            "event_date",
            lit(1).alias("left_out_rows"),
            month_of("event_date").alias("month"),
        )
        return {f"{name}_left_out": dropped_df.writeStream.foreachBatch(table.upsert)}

    @property
    def _is_met(self) -> Column:
        return col("arrived_at") < self.period_end + lit(
            timedelta(minutes=self.minutes)
        )
