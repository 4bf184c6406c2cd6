"""Run streaming queries with checkpoints stored in the job's output folder."""

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedgauge.session import unless_set
from feedgauge.sources.outputs import Output

# Exact distinct counts need a state row per user, so store state on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Sink = Callable[[DataFrame, int], None]

logger = logging.getLogger(__name__)


def run_stream(
    name: str,
    stream_df: DataFrame,
    sink: Sink,
    output: Output,
    trigger_interval: str | None,
    output_mode: str = "update",
    beside: Mapping[str, DataStreamWriter] | None = None,
) -> None:
    """Write each micro-batch to `sink` until the query terminates or fails.

    Batches contain new or updated rows in update mode, and finalized rows in append mode.
    `beside` holds additional stream writers, keyed by name, to run concurrently with this query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, batch_id)
        logger.info("stream %s has taken batch %d", name, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_writers({name: writer, **(beside or {})}, output, trigger_interval)


def run_writers(
    writers: Mapping[str, DataStreamWriter],
    output: Output,
    trigger_interval: str | None,
) -> None:
    """Run queries until all terminate or one fails. Each resumes from its named checkpoint."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        queries = []
        with unless_set(output.spark, STATE_SETTINGS):
            for name, writer in writers.items():
                checkpoint = output.path(f"_checkpoint/{name}")
                logger.info("starting stream %s from %s", name, checkpoint)
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                stack.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]
