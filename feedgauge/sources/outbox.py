"""Outbox of deduplicated notifications, queued for a delivery service to consume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedgauge.functions.periods import date_of, month_of
from feedgauge.functions.rows import explode_values
from feedgauge.sources.outputs import Output
from feedgauge.sources.schemas import DATE, DOUBLE, TEXT, TIME, columns
from feedgauge.sources.tables import TableLayout

OUTBOX_TABLE = TableLayout(
    columns(
        topic=TEXT,
        ts=TIME,
        metric=TEXT,
        current_value=DOUBLE,
        baseline=DOUBLE,
        diff=DOUBLE,
        message=TEXT,
        month=DATE,
    ),
    key=("topic", "ts", "metric"),
    partition_by="month",
)


class Outbox:
    """A table of outgoing messages, keyed by `topic`, event timestamp `ts` and `metric`."""

    def __init__(self, output: Output):
        self._table = output.table("outbox", OUTBOX_TABLE)

    def queue(self, topic: str, df: DataFrame, text: Column) -> None:
        """Queue one message per row, skipping existing keys. Missing metric values stay null."""
        self._table.append_missing(
            _build_messages(df.withColumn("topic", lit(topic)), text)
        )

    def revise(
        self, topics: Sequence[str], timestamps: DataFrame, df: DataFrame, text: Column
    ) -> None:
        """Replace the messages for `topics` at `timestamps` with `df`, which must include `topic`."""
        months = self._table.partitions_of(_build_messages(timestamps, lit(None)))
        keys_to_replace = timestamps.withColumn("topic", explode_values(topics))
        retained_messages = self._table.read(months).join(
            keys_to_replace, ["topic", "ts"], "left_anti"
        )
        self._table.sync(
            retained_messages.unionByName(
                _build_messages(df, text).to(OUTBOX_TABLE.schema)
            ),
            months,
        )

    def read(self, *topics: str) -> DataFrame:
        """Return all messages queued so far for the given topics."""
        return (
            self._table.read().filter(col("topic").isin(*topics)).drop("topic", "month")
        )


def _build_messages(df: DataFrame, text: Column) -> DataFrame:
    return df.withColumns({"message": text, "month": month_of(date_of("ts"))})
