"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token ids, with an end id after every document. Blocks are
scanned for that id in parallel. A document can span many blocks, so a prefix scan over one summary
row per block finds the start offset of each block's first document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    raise_error,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from feedgauge.llm.corpus import let, checkpoint_and_release_shuffles
from feedgauge.llm.files import list_files, open_file, tasks_can_open

BLOCK_TOKENS = 2 << 20
BLOCKS_PER_TASK = 32
BLOCK_ENDS_SCHEMA = "file string, file_tokens long, first long, ends array<int>"


def count_tokens(
    spark: SparkSession,
    location: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    through_spark: bool = False,
) -> DataFrame:
    """Return one row per document in the token files at `location` (a file, directory or glob).

    Columns: `file`, the document's 0-based `number` in it, its `start` offset in tokens, `n_tokens`
    including the end id, and `terminated`. `dtype` is the NumPy dtype of a token id. Where possible,
    tasks read only their own blocks (see `files`). `through_spark` forces Spark to read whole files,
    for storage that only Spark has credentials for. The result is the same either way.

    An end id directly after another is an empty document of one token. Tokens after a file's last
    end id form a document with `terminated` false; documents never span files. Documents may be of
    any length, and duplicates are all counted. Empty files and directories produce no rows. A file
    that ends in a partial id fails the job, as this indicates the wrong `dtype`.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= end_id <= np.iinfo(token_dtype).max:
        raise ValueError(f"{end_id} isn't an id of type {dtype}")

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(row, 1) for row in range(len(batch))):
                ids = _decode_token_ids(
                    token_dtype, block_tokens, **block.to_pylist()[0]
                )
                ends = pa.array([np.flatnonzero(ids == end_id)], pa.list_(pa.int32()))
                yield block.select(["file", "file_tokens", "first"]).append_column(
                    "ends", ends
                )

    listing = list_files(spark, location)
    files = _token_files(listing, token_dtype.itemsize)
    if through_spark or not tasks_can_open(listing):
        blocks = _split_fetched_files(files, token_dtype.itemsize, block_tokens)
    else:
        blocks = _distribute_blocks(files, block_tokens)
    return _merge_block_boundaries(
        checkpoint_and_release_shuffles(
            blocks.mapInArrow(find_document_ends, BLOCK_ENDS_SCHEMA)
        ),
        block_tokens,
    )


def summarize_token_counts(counts: DataFrame) -> DataFrame:
    """Aggregate `count_tokens` output by `file`: document and token totals, min and max length."""
    return counts.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.min("n_tokens").alias("shortest"),
        F.max("n_tokens").alias("longest"),
        bool_and("terminated").alias("terminated"),
    )


def _token_files(listing: DataFrame, token_width: int) -> DataFrame:
    size_error = raise_error(
        concat("path", lit(f" doesn't hold whole ids of {token_width} bytes"))
    )
    num_tokens = when(
        col("length") % token_width == 0, expr(f"length div {token_width}")
    ).otherwise(size_error)
    files = listing.filter(col("length") > 0).select("path", num_tokens, "content")
    return files.toDF("file", "file_tokens", "content")


def _block_starts(block_tokens: int) -> Column:
    return sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))


def _distribute_blocks(files: DataFrame, block_tokens: int) -> DataFrame:
    """Repartition block offsets (`first`) across the cluster, without opening any files."""
    blocks = files.select(
        "file", "file_tokens", explode(_block_starts(block_tokens)).alias("first")
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(
        max(parallelism, blocks.count() // BLOCKS_PER_TASK), "file", "first"
    )


def _split_fetched_files(
    files: DataFrame, token_width: int, block_tokens: int
) -> DataFrame:
    """Split each file into blocks of (`first`, `data`) within the task that read it."""

    def split_into_blocks(content: Column) -> Column:
        def slice_block(block_start: Column) -> Column:
            data = substring(
                content,
                (block_start * token_width + 1).cast("int"),
                block_tokens * token_width,
            )
            return struct(block_start.alias("first"), data.alias("data"))

        return transform(_block_starts(block_tokens), slice_block)

    return files.select(
        "file", "file_tokens", inline(let(col("content"), split_into_blocks))
    )


def _decode_token_ids(
    kind: np.dtype,
    max_tokens: int,
    file: str,
    file_tokens: int,
    first: int,
    data: bytes | None = None,
) -> np.ndarray:
    count = min(max_tokens, file_tokens - first)
    if data is None:
        with open_file(file) as source:
            data = source.read_at(count * kind.itemsize, first * kind.itemsize)
    return np.frombuffer(data, kind, count)


def _merge_block_boundaries(block_ends: DataFrame, block_tokens: int) -> DataFrame:
    block_start = col("first")
    last_stop = block_start + try_element_at("ends", lit(-1)) + 1
    blocks = block_ends.select(
        "file",
        "file_tokens",
        block_start,
        size("ends").alias("n_ends"),
        last_stop.alias("last_stop"),
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy(block_start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumns(
        {
            "n_before": coalesce(F.sum("n_ends").over(preceding_blocks), lit(0)),
            "open_since": coalesce(F.max("last_stop").over(preceding_blocks), lit(0)),
        }
    )

    blocks_with_ends = block_ends.select("file", block_start, "ends").join(
        blocks, ["file", "first"]
    )

    def build_document(end_offset, index):
        start = coalesce(block_start + get("ends", index - 1) + 1, "open_since")
        return struct(
            (col("n_before") + index).alias("number"),
            start.alias("start"),
            (block_start + end_offset + 1 - start).alias("n_tokens"),
        )

    terminated = blocks_with_ends.select(
        "file", inline(transform("ends", build_document))
    )
    trailing_start = coalesce("last_stop", "open_since")
    trailing_tokens = col("file_tokens") - trailing_start
    unterminated = blocks.filter(
        (block_start + block_tokens >= col("file_tokens")) & (trailing_tokens > 0)
    )
    unterminated = unterminated.select(
        "file",
        col("n_before") + col("n_ends"),
        trailing_start,
        trailing_tokens,
        lit(False),
    )
    return terminated.withColumn("terminated", lit(True)).union(unterminated)
