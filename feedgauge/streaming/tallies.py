"""Running aggregate tables, updated exactly once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from feedgauge.sources.folders import Folder
from feedgauge.sources.outputs import Output
from feedgauge.sources.tables import TableLayout
from feedgauge.sources.workspace import materialize

STAGED_BATCH_FILE = "_batch"


class RunningAggregateTable:
    """A result table that upserts each micro-batch by key with exactly-once semantics.

    `merge_exprs` are the aggregate expressions that combine a key's existing row with its updates.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        layout: TableLayout,
        merge_exprs: Sequence[Column],
    ):
        self.table = output.table(name, layout)
        self._output = output
        self._staging = f"_staged/{name}"
        self._merges = merge_exprs

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge the updates into the table, rewriting the affected partitions.

        Spark retries an interrupted batch, which may already be partially written. To stay
        idempotent, the new partitions are fully staged first and a retry reuses the staged data.
        """
        changes_df = self._merged(updates_df)
        if batch_id == 0:
            self.table.replace(changes_df)
            return
        # Materialize on retries too: streaming state only advances when the batch is consumed.
        changes_df = materialize(changes_df)
        spark = self._output.spark
        staging_folder = Folder(spark, self._output.path(self._staging))
        if staging_folder.read_note(STAGED_BATCH_FILE) != str(batch_id):
            existing_df = self.table.read(self.table.partitions_of(changes_df))
            self._output.write(
                self._staging, self._merged(existing_df.unionByName(changes_df))
            )
            staging_folder.write_note(STAGED_BATCH_FILE, str(batch_id))
        self.table.replace(
            spark.read.schema(changes_df.schema).parquet(staging_folder.location)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.table.layout.order).agg(*self._merges)
