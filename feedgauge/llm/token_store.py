"""Store token ids as Parquet list columns, laid out for selective reads.

A store has two tables. `documents` has one file per shard, sorted by `doc_id` within and across
files, with each document's `ids`, `n_tokens` and offset in its shard. `shards` has each shard's
document range and its `base`, the number of tokens in all preceding shards. Row groups and pages
are small and have Parquet column and offset indexes, so a document or token range reads only the
pages it covers, and counts can be read without scanning any ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from feedgauge.llm.batches import SMALL_BATCH_CONF, split_batches, unpack_binary_array
from feedgauge.llm.corpus import SHUFFLE_CLEANUP_CONF, text_or_empty
from feedgauge.llm.tokens import TOKEN_ID_DTYPE, encoder_factory
from feedgauge.operators.joins import lookup_join
from feedgauge.session import unless_set

DOCUMENTS_SCHEMA = "doc_id long, shard_start long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = (
    "shard int, first_id long, last_id long, n_documents long, n_tokens long, base long"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Dictionary encoding suits subword ids; delta suits increasing ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Writer v2 delta-encodes non-dictionary integers."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("the encoding is either 'dictionary' or 'delta'")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to predict when a size limit is near.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 32,
        }


def write_tokens(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize every `text`, append `end_id`, and write a token store to a new location.

    Texts are sorted before tokenization because they are smaller than their ids. Spark chooses the
    number of `shards` by default. The shards table is written last and marks the store as complete.

    A null or empty text is stored as just the end id. Every row is stored, including duplicates:
    null ids sort last, and rows with the same id are ordered by text hash. Other columns are
    ignored. Texts are never truncated, and empty input gives an empty store.
    """
    spark = documents.sparkSession
    make_encoder = encoder_factory(spark, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for batch in split_batches(batches):
            encoder = encoder or make_encoder()
            data, offsets = unpack_binary_array(encoder.encode(batch["text"]))
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            ids = pa.ListArray.from_arrays(offsets.astype("i4"), data.view("<i4"))
            columns = [
                batch["doc_id"],
                tokens_written + offsets[:-1],
                offsets[1:] - offsets[:-1],
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "shard_start", "n_tokens", "ids"])
            tokens_written += offsets[-1]

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    tokenized = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, DOCUMENTS_SCHEMA
    )
    shard_stop = col("shard_start") + col("n_tokens")
    tokenized = tokenized.withColumns(
        {"shard_stop": shard_stop, "shard": spark_partition_id()}
    )
    with unless_set(spark, SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
        tokenized.write.options(**layout.options()).parquet(f"{location}/documents")

    shard_stats = _read_documents(spark, location).groupBy("shard")
    shard_stats = shard_stats.agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # An unpartitioned window is safe here: there is only one row per file.
    base = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("base", base).write.parquet(f"{location}/shards")


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read a store as (doc_id, start, n_tokens, ids), where `start` is the global token offset.

    Supports predicate pushdown on `doc_id` and column pruning.
    """
    shard_offsets = _read_shards(spark, location).select("shard", "base")
    documents = lookup_join(_read_documents(spark, location), shard_offsets, ["shard"])
    start = (col("base") + col("shard_start")).alias("start")
    return documents.select("doc_id", start, "n_tokens", "ids")


def read_token_range(
    spark: SparkSession, location: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range `start:stop` as one (doc_id, start, ids) row per document."""
    shards = _read_shards(spark, location)
    shards = shards.filter(
        (shards.base < stop) & (shards.base + shards.n_tokens > start)
    )
    shard_key = struct("shard", "base")
    first, last = shards.agg(F.min(shard_key), F.max(shard_key)).first()
    overlaps_range = lit(False)
    if first and start < stop:
        starts_before_stop = (col("shard") < last.shard) | (
            col("shard_start") < stop - last.base
        )
        ends_after_start = (col("shard") > first.shard) | (
            col("shard_stop") > start - first.base
        )
        overlaps_range = (
            col("shard").between(first.shard, last.shard)
            & starts_before_stop
            & ends_after_start
        )
    documents = _read_documents(spark, location).filter(overlaps_range)
    documents = lookup_join(documents, shards.select("shard", "base"), ["shard"])
    doc_start = col("base") + col("shard_start")
    slice_start = greatest(doc_start, lit(start))
    slice_length = least(doc_start + col("n_tokens"), lit(stop)) - slice_start
    ids = F.slice(
        "ids", (slice_start - doc_start + 1).cast("int"), slice_length.cast("int")
    )
    return documents.select("doc_id", slice_start.alias("start"), ids.alias("ids"))


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    schema = f"{DOCUMENTS_SCHEMA}, shard_stop long, shard int"
    return spark.read.schema(schema).parquet(f"{location}/documents")


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{location}/shards")
