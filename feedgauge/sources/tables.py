"""Result tables: partitioned Parquet directories that support idempotent writes."""

import json
import logging
import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from feedgauge.functions.rows import repartition_across_cores
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import require_columns
from feedgauge.sources.workspace import new_temp_folder, materialize

SCHEMA_FILE = "_schema.json"
ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key and partitioning of a table.

    `key` uniquely identifies a row and sets the sort order within files. `partition_by` is a
    low-cardinality column, such as a date or label. A `large` table grows with log volume, so each
    task writes its own files per partition; other tables get one file per partition.
    """

    schema: StructType
    key: tuple[str, ...]
    partition_by: str
    large: bool = False

    @property
    def order(self) -> list[str]:
        """The sort columns: the partition column followed by the key columns."""
        return list(dict.fromkeys([self.partition_by, *self.key]))


class Table:
    """A Parquet table stored with its schema. Concurrent writers are not supported.

    The table is created if it doesn't exist. `location` defaults to a new shared temp folder.
    """

    def __init__(self, spark: SparkSession, location: str | None, layout: TableLayout):
        self.spark = spark
        self.location = location or new_temp_folder(spark)
        self.layout = layout
        self.folder = Folder(spark, self.location)
        self._partition = layout.partition_by
        stored_schema = json.loads(self.folder.claim(SCHEMA_FILE, layout.schema.json()))
        require_columns(
            self.location, StructType.fromJson(stored_schema), layout.schema
        )

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self._partition}="
        return [
            n.removeprefix(prefix) for n in self.folder.names() if n.startswith(prefix)
        ]

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values in `df`."""
        return [value for (value,) in df.select(self._partition).distinct().collect()]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        paths = [self.location]
        if partitions is not None:
            selected = set(map(str, partitions)).intersection(self.partitions())
            paths = [self._partition_folder(value) for value in sorted(selected)]
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.location
        )
        return reader.parquet(*paths).select(*self.layout.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking existing keys. Repeating the call creates duplicates."""
        # Appends share one staging directory by default, so the completed tasks of a killed job
        # would be committed along with the next job's.
        writer = self._writer(df).option(ATTEMPT_SETTING, 1 + secrets.randbits(30))
        writer.mode("append").parquet(self.location)
        logger.info("appended to %s", self.location)

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows with new keys. A key must always map to the same partition."""
        if self.partitions():
            df = materialize(df)
            existing_df = self.read(self.partitions_of(df))
            df = df.join(existing_df, list(self.layout.key), "left_anti")
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others untouched."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.location)
        logger.info("wrote partitions of %s", self.location)

    def sync(self, df: DataFrame, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Insert, update and delete rows so the table, or the given partitions, match `df`.

        Only changed partitions are rewritten. Returns the input rows with a
        `merge_result` of inserted, updated or unchanged.
        """
        target_partitions = self.partitions()
        if partitions is not None:
            target_partitions = set(target_partitions).intersection(
                map(str, partitions)
            )
        if not target_partitions:
            self.replace(df)
            return df.withColumn("merge_result", lit("inserted"))

        diff_df = materialize(self._compare(df, self.read(target_partitions)))
        is_retained = col("merge_result") != "deleted"
        changed_partitions = (
            diff_df.groupBy(self._partition)
            .agg(
                bool_or(is_retained),
                bool_or(col("merge_result") != "unchanged").alias("changed"),
            )
            .filter("changed")
            .collect()
        )
        logger.info(
            "%d partitions of %s differ", len(changed_partitions), self.location
        )
        if to_overwrite := [
            str(value) for value, has_rows, _ in changed_partitions if has_rows
        ]:
            should_overwrite = col(self._partition).cast("string").isin(to_overwrite)
            self.replace(diff_df.filter(is_retained & should_overwrite))
        for value, has_rows, _ in changed_partitions:
            if not has_rows:
                empty_df = self.read([]).drop(self._partition)
                empty_df.write.mode("overwrite").parquet(self._partition_folder(value))
        return diff_df.filter(is_retained)

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog under `name`."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.layout.schema.toDDL()})"
            f" USING parquet PARTITIONED BY ({self._partition}) LOCATION :location",
            args={"name": name, "location": self.location},
        )
        self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def _compare(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        column_names = self.layout.schema.names
        join_keys = self.layout.order
        new, old = col("new"), col("old")
        joined_df = source_df.select(
            *join_keys, struct(*column_names).alias("new")
        ).join(
            target_df.select(*join_keys, struct(*column_names).alias("old")),
            join_keys,
            "full",
        )
        merge_result = (
            when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .when(new == old, "unchanged")
            .otherwise("updated")
        )
        merged_df = joined_df.select(
            coalesce(new, old).alias("row"), merge_result.alias("merge_result")
        )
        return merged_df.select("row.*", "merge_result")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.to(self.layout.schema)
        if not self.layout.large:
            df = repartition_across_cores(df, self._partition)
        return df.sortWithinPartitions(*self.layout.order).write.partitionBy(
            self._partition
        )

    def _partition_folder(self, value: Any) -> str:
        return f"{self.location}/{self._partition}={value}"
