"""Unbounded streaming state, stored as Parquet files instead of in the state store.

State per user and bucket, day or week grows indefinitely, and a late row may need any of it. With
the state store, executors would have to hold all of it and restore it after a failure. With files,
untouched periods cost nothing, and in the rest only rows matching the batch's keys are aggregated.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, from_json, lit

from feedgauge.functions.metrics import sum_columns
from feedgauge.operators import joins
from feedgauge.sources.folders import Folder
from feedgauge.sources.outputs import Output
from feedgauge.sources.workspace import materialize


class SeenKeyStore:
    """Rows from a stream's previous micro-batches, looked up by the `key` columns.

    The first key column partitions the files into periods, such as days. Each period is compacted
    in levels, like a binary counter: its n-th batch is merged with all lower levels into the level
    of n's lowest set bit. A period thus has about log2(n) folders, and a row is rewritten about
    log2(n) times. A batch only writes to an unused level, so it can be retried safely.

    `grain` is the finest-grained key column with low cardinality. It defaults to the period.
    """

    def __init__(
        self, output: Output, name: str, key: Sequence[str], grain: str | None = None
    ):
        self._spark = output.spark
        self._folder = Folder(output.spark, output.path(name))
        self._key = list(key)
        self._period = key[0]
        self._grain = grain or key[0]

    def mark_first(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Flag previously unseen keys with `is_first` and store them. Expects one row per key."""
        batch_df = materialize(batch_df)
        seen_df, periods = self._earlier(batch_df.select(*self._key), batch_id)
        if seen_df is None:
            flagged_df = batch_df.withColumn("is_first", lit(True))
        else:
            flagged_df = batch_df.join(
                seen_df.withColumn("is_first", lit(False)), self._key, "left"
            )
            flagged_df = materialize(flagged_df.fillna(True, "is_first"))
            periods_df = flagged_df.filter("is_first").select(
                col(self._period).cast("string")
            )
            periods = {period for (period,) in periods_df.distinct().collect()}
        self._add(flagged_df.filter("is_first").select(*self._key), periods, batch_id)
        return flagged_df

    def change_in(
        self,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        measures: Sequence[str],
        batch_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Store a batch and return the resulting deltas in the `measures` of an aggregation.

        `aggregate_fn` must be additive across keys. It is evaluated only for the batch's keys, with
        and without the new rows. `batch_df` is read several times, so materialize it first.
        """
        seen_df, periods = self._earlier(batch_df, batch_id)
        self._add(batch_df, periods, batch_id)
        if seen_df is None:
            return aggregate_fn(batch_df)
        seen_df = materialize(seen_df)
        retractions_df = aggregate_fn(seen_df).withColumns(
            {name: -col(name) for name in measures}
        )
        changes_df = aggregate_fn(seen_df.unionByName(batch_df)).unionByName(
            retractions_df
        )
        return changes_df.groupBy(*changes_df.drop(*measures).columns).agg(
            *sum_columns(*measures)
        )

    def _earlier(
        self, df: DataFrame, batch_id: int
    ) -> tuple[DataFrame | None, set[str]]:
        """Return the stored rows matching the keys in `df`, and the periods present in `df`.

        The first element is None if nothing is stored for those periods.
        """
        period, grain = (
            col(name).cast("string") for name in (self._period, self._grain)
        )
        group_sizes = sorted(
            (n, p, g) for p, g, n in df.groupBy(period, grain).count().collect()
        )
        periods = {p for _, p, _ in group_sizes}
        batch_counts = self._counts(batch_id - 1)
        levels = [
            (p, level)
            for p in periods
            for level in _get_set_bit_positions(batch_counts.get(p, 0))
        ]
        if not levels:
            return None, periods

        # Late rows are few but span many groups, so broadcast their keys. Stored rows are shuffled
        # only for the batch's largest groups, which don't fit within the broadcast limit.
        running_totals = accumulate(n for n, _, _ in group_sizes)
        large_groups = [
            g
            for (*_, g), n in zip(group_sizes, running_totals)
            if n > joins.MAX_BROADCAST_ROWS
        ]
        is_large = grain.isin(large_groups) if large_groups else lit(False)
        stored_df = self._read(levels, df)
        keys_df = df.select(*self._key)
        small_groups_df = stored_df.join(
            broadcast(keys_df.filter(~is_large)), self._key, "left_semi"
        )
        large_groups_df = stored_df.filter(is_large).join(
            keys_df.filter(is_large), self._key, "left_semi"
        )
        return small_groups_df.union(large_groups_df), periods

    def _add(self, df: DataFrame, periods: set[str], batch_id: int) -> None:
        """Write `df`, compacting lower levels. It must have rows for each of the `periods`."""
        batch_counts = self._counts(batch_id - 1)
        batch_counts |= {period: batch_counts.get(period, 0) + 1 for period in periods}
        target_levels = {
            period: _get_set_bit_positions(batch_counts[period])[0]
            for period in periods
        }
        if target_levels:
            lower_levels = [
                (period, level)
                for period, target in target_levels.items()
                for level in range(target)
            ]
            df = df.unionByName(self._read(lower_levels, df)) if lower_levels else df
            df = df.hint("rebalance", self._period)
            level_by_period = from_json(
                lit(json.dumps(target_levels)), "map<string, int>"
            )
            leveled_df = df.withColumn(
                "level", level_by_period[col(self._period).cast("string")]
            )
            writer = leveled_df.sortWithinPartitions(
                self._period, "level", *self._key[1:]
            ).write
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._folder.location,
                mode="overwrite",
                partitionBy=[self._period, "level"],
            )
        self._folder.write_note(
            _get_manifest_filename(batch_id), json.dumps(batch_counts)
        )

    def _counts(self, batch_id: int) -> dict[str, int]:
        """Return the number of batches stored per period as of `batch_id`."""
        return (
            json.loads(self._folder.read_note(_get_manifest_filename(batch_id)))
            if batch_id >= 0
            else {}
        )

    def _read(self, levels: list[tuple[str, int]], template_df: DataFrame) -> DataFrame:
        base_path = self._folder.location
        paths = (
            f"{base_path}/{self._period}={period}/level={level}"
            for period, level in levels
        )
        reader = self._spark.read.schema(template_df.schema).option(
            "basePath", base_path
        )
        return reader.parquet(*paths).select(*template_df.columns)


def _get_manifest_filename(batch_id: int) -> str:
    return f"_batches_{batch_id % 2}.json"


def _get_set_bit_positions(number: int) -> list[int]:
    return [bit for bit in range(number.bit_length()) if number >> bit & 1]
