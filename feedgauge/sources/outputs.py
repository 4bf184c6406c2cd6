"""Output folders for reports, studies and streams. Named results are overwritten on retry."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources.folders import Folder
from feedgauge.sources.tables import TableLayout, Table
from feedgauge.sources.workspace import new_temp_folder, run_concurrently

MARKER_FILE = "_output"

logger = logging.getLogger(__name__)


class Output(Folder):
    """A job's output folder. Defaults to a new temporary folder in shared storage."""

    def __init__(self, spark: SparkSession, location: str | None):
        super().__init__(spark, location or new_temp_folder(spark))
        self.spark = spark
        self.claim(MARKER_FILE, "feedgauge")

    def path(self, name: str) -> str:
        """Return the storage path of a named result."""
        return f"{self.location}/{name}"

    def table(self, name: str, layout: TableLayout) -> Table:
        """Open a table in this folder, creating it if absent."""
        return Table(self.spark, self.path(name), layout)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result as Parquet, and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.path(name))
        logger.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **results: DataFrame) -> dict[str, DataFrame]:
        """Write several results concurrently, and return the written DataFrames by name."""
        write_tasks = (partial(self.write, name, df) for name, df in results.items())
        return dict(zip(results, run_concurrently(self.spark, *write_tasks)))

    def write_ranked(
        self, name: str, ranked: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one CSV file per ranking, with a header and `row_index` as the first column."""
        other_columns = [column for column in ranked.columns if column != "row_index"]
        repartitioned = (
            ranked.repartition(*partition_by) if partition_by else ranked.repartition(1)
        )
        ordered = repartitioned.sortWithinPartitions(*partition_by, "row_index").select(
            "row_index", *other_columns
        )
        writer = ordered.write.partitionBy(list(partition_by)).mode("overwrite")
        writer.csv(self.path(name), header=True)
        logger.info("wrote %s", self.path(name))
