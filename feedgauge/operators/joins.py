"""Skew-resistant joins between a large DataFrame and a lookup table."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

# Lookups have a few fixed-width columns, so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# Counts both join sides. Keeps each task's lookup partition and downstream aggregation small.
ROWS_PER_TASK = 2_000_000
ROWS_PER_SALT = 250_000
MAX_SALTS = 4_096
# At most this many keys can each hold over 0.1% of the rows. The remaining keys need no salting.
MAX_HOT_KEYS = 1_000
STREAM_SALTS = 64

logger = logging.getLogger(__name__)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_lookup_rows: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join to a lookup, broadcasting it if small enough and using `salted_join` otherwise.

    `max_lookup_rows` is a known upper bound on the lookup's row count. If omitted, the lookup is
    evaluated to count its rows, so materialize it first if it is expensive to compute.
    """
    size = lookup.count() if max_lookup_rows is None else max_lookup_rows
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(on))
    logger.info(
        "a lookup of up to %d rows on %s is too large to broadcast; salting it",
        size,
        on,
    )
    return salted_join(rows, lookup, on, key_counts, size)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match `keys`, broadcasting a small key set to avoid a shuffle."""
    is_small = keys.count() <= MAX_BROADCAST_ROWS
    return rows.join(broadcast(keys) if is_small else keys, keys.columns, "left_semi")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame | None = None,
    max_lookup_rows: int | None = None,
) -> DataFrame:
    """Inner join to a lookup, salting each hot key of `rows` in proportion to its row count.

    Only the lookup rows for hot keys are replicated. The salt is derived from the input partition
    ID, so it also distributes exact duplicates and is deterministic across task retries.
    Finding hot keys requires a scan of `rows`, unless `key_counts` supplies the `count` per key.
    Streaming keys can't be counted in advance, so all of them are salted.

    Batch inputs use a shuffle hash join, which avoids sorting but requires the lookup rows for any
    one key to fit in memory. The partition count scales with the combined size of both sides.
    The lookup is counted unless `max_lookup_rows` gives an upper bound on its row count.
    """
    on = list(on)
    if rows.isStreaming:
        salted, replicated = (
            side.withColumn("salts", lit(STREAM_SALTS)) for side in (rows, lookup)
        )
    else:
        counts = rows.groupBy(*on).count() if key_counts is None else key_counts
        hot_keys = broadcast(_find_hot_keys(counts, on))
        salted, replicated = (
            side.join(hot_keys, on, "left").fillna(1, "salts")
            for side in (rows, lookup)
        )
    salted = salted.withColumn("salt", spark_partition_id() % col("salts"))
    replicated = replicated.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    join_keys = [*on, "salt"]
    if not rows.isStreaming:
        num_partitions = _estimate_num_partitions(
            rows,
            key_counts,
            lookup.count() if max_lookup_rows is None else max_lookup_rows,
        )
        if num_partitions > 1:
            # By default, Spark coalesces partitions by compressed size and adds none as data grows.
            salted, replicated = (
                side.repartition(num_partitions, *join_keys)
                for side in (salted, replicated)
            )
        replicated = replicated.hint("shuffle_hash")
    return salted.drop("salts").join(replicated.drop("salts"), join_keys).drop("salt")


def _estimate_num_partitions(
    rows: DataFrame, key_counts: DataFrame | None, lookup_size: int
) -> int:
    size = (
        rows.count()
        if key_counts is None
        else key_counts.agg(F.sum("count")).first()[0] or 0
    )
    return math.ceil((size + lookup_size) / ROWS_PER_TASK)


def _find_hot_keys(counts: DataFrame, on: list[str]) -> DataFrame:
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    hot_keys = counts.filter(col("count") > ROWS_PER_SALT)
    return (
        hot_keys.orderBy(desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(*on, num_salts.alias("salts"))
    )
