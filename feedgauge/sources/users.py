"""The table of active days per user, merged incrementally by writing only changed users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from feedgauge.operators import audience
from feedgauge.operators.joins import semi_join
from feedgauge.sources.schemas import DATE, DATES, INT, LONG, columns
from feedgauge.sources.tables import TableLayout, Table
from feedgauge.sources.workspace import materialize

USER_TABLE = TableLayout(
    columns(
        user_id=LONG,
        first_day=DATE,
        last_day=DATE,
        active_days=LONG,
        weeks_visited=DATES,
        active_dates=DATES,
        version=INT,
        slot=INT,
    ),
    key=("user_id",),
    partition_by="slot",
    large=True,
)
VERSIONS_PER_SNAPSHOT = 8


class UserTable:
    """Versioned user activity. Reads resolve each user to their latest version.

    Every eighth version is a full snapshot; the others are deltas containing only changed users.
    Versions rotate through a ring buffer of sixteen slots, so only obsolete data is overwritten.
    A merge can be interrupted safely at any point, and at most two snapshots are retained.
    """

    def __init__(self, spark: SparkSession, location: str | None):
        self._table = Table(spark, location, USER_TABLE)
        is_new = not self._table.partitions()
        self._version = (
            -1 if is_new else self._table.read().agg(F.max("version")).first()[0]
        )

    def is_empty(self) -> bool:
        """Return True if no users have been stored yet."""
        return self._version < 0

    def read(self) -> DataFrame:
        """Return the `user_id` and latest `active_dates` of every user."""
        return self._latest(self._live())

    def merge(self, activity_df: DataFrame) -> DataFrame:
        """Upsert active days and return the changed users with their `merge_result`."""
        if self.is_empty():
            self._write(activity_df)
            return self.read().withColumn("merge_result", lit("inserted"))
        activity_df = materialize(activity_df)
        existing_df = self._latest(
            semi_join(self._live(), activity_df.select("user_id"))
        )
        merged_df = audience.merge_activity(existing_df, activity_df)
        delta_df = materialize(merged_df.filter(col("merge_result") != "unchanged"))
        if not delta_df.isEmpty():
            is_snapshot = (self._version + 1) % VERSIONS_PER_SNAPSHOT == 0
            self._write(
                audience.merge_activity(self.read(), delta_df)
                if is_snapshot
                else delta_df
            )
        return delta_df

    def _live(self) -> DataFrame:
        snapshot_version = max(self._version - self._version % VERSIONS_PER_SNAPSHOT, 0)
        return self._table.read(
            map(_get_version_slot, range(snapshot_version, self._version + 1))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if self._version % VERSIONS_PER_SNAPSHOT == 0:
            return df.select("user_id", "active_dates")
        latest_dates = max_by("active_dates", "version").alias("active_dates")
        return df.groupBy("user_id").agg(latest_dates)

    def _write(self, activity_df: DataFrame) -> None:
        version = self._version + 1
        version_cols = {
            "version": lit(version),
            "slot": lit(_get_version_slot(version)),
        }
        self._table.replace(
            audience.with_activity_stats(activity_df).withColumns(version_cols)
        )
        if self._table.partitions():
            self._version = version


def _get_version_slot(version: int) -> int:
    return version % (2 * VERSIONS_PER_SNAPSHOT)
