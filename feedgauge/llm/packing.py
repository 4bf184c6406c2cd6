"""Pack tokenized documents into training sequences without splitting documents that fit in one."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from feedgauge.llm.batches import lengths_to_offsets
from feedgauge.llm.bins import best_fit_decreasing, refine_bins
from feedgauge.llm.corpus import let, quoted_col, checkpoint_and_release_shuffles
from feedgauge.llm.tokens import TOKEN_ID_DTYPE

PIECES_PER_GROUP = 100_000
PIECE_FIELDS = ("piece", "start", "length", "ids")
PLACEMENT_SCHEMA = "serial long, sequence_id long, offset long"


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split binary `ids` into one row per piece: `piece` (zero-based), `start`, `length` and `ids`.

    Only documents longer than `capacity` are split. The first piece holds the remainder, and the
    others are full. The new columns replace any of the same name, and other columns are copied to
    each piece. Null or empty ids produce no rows.
    """

    def split_ids(ids: Column) -> Column:
        n_tokens = (octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("int")
        n_pieces = ceil(n_tokens / capacity).cast("int")

        def build_piece(index: Column) -> Column:
            stop = n_tokens - (n_pieces - 1 - index) * capacity
            start = greatest(stop - capacity, lit(0))
            token_ids = substring(
                ids,
                start * TOKEN_ID_DTYPE.itemsize + 1,
                (stop - start) * TOKEN_ID_DTYPE.itemsize,
            )
            values = (index, start.cast("long"), (stop - start).cast("long"), token_ids)
            return struct(
                *(value.alias(name) for name, value in zip(PIECE_FIELDS, values))
            )

        return when(
            n_tokens > 0, transform(sequence(lit(0), n_pieces - 1), build_piece)
        )

    other_cols = [
        quoted_col(name)
        for name in tokenized.columns
        if name.lower() not in PIECE_FIELDS
    ]
    return tokenized.select(*other_cols, inline(let(col("ids"), split_ids)))


def pack(
    pieces: DataFrame, capacity: int, pieces_per_lot: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, aiming for the fewest sequences.

    Pieces are distributed round-robin into groups, so every group gets the same length distribution
    regardless of ids or sources. Each group is packed with best-fit decreasing and refined by local
    search (see `bins`). Only lengths are sent to those tasks, and the other columns are joined back
    afterwards. A full-length piece is its own sequence and is never shuffled.

    Every row is placed once, including duplicates and rows with nulls in other columns, and the new
    columns replace any of the same name. Both are null if `length` is null or not between 1 and
    `capacity`. Pieces of equal length are placed in input order. Empty input gives an empty result.
    """
    df = pieces.drop("sequence_id", "offset")
    df = checkpoint_and_release_shuffles(
        df.select(col("length").cast("int"), struct("*").alias("row"))
    )
    # Checkpointed rows keep their order, so every task that reads them generates the same ids.
    df = df.withColumn("serial", monotonically_increasing_id())
    length, row_id = col("length"), col("serial")
    is_partial = coalesce(length.between(1, capacity - 1), lit(False))
    partial_pieces = df.filter(is_partial)
    n_groups = max(1, -(-partial_pieces.count() // pieces_per_lot))

    def pack_group(group: pa.Table) -> pa.Table:
        row_ids = group["serial"].to_numpy()
        lengths = group["length"].to_numpy()
        bins = refine_bins(best_fit_decreasing(lengths.tolist(), capacity), capacity)
        slot_lengths = np.concatenate(bins)
        slots_per_bin = list(map(len, bins))
        slot_row_ids = np.empty_like(row_ids)
        slot_row_ids[np.argsort(slot_lengths, kind="stable")] = row_ids[
            np.lexsort((row_ids, lengths))
        ]
        first_slot = np.repeat(lengths_to_offsets(slots_per_bin)[:-1], slots_per_bin)
        token_offsets = lengths_to_offsets(slot_lengths)[:-1]
        columns = [
            slot_row_ids,
            slot_row_ids[first_slot],
            token_offsets - token_offsets[first_slot],
        ]
        return pa.table(columns, ["serial", "sequence_id", "offset"])

    # A row id holds the partition id in its upper bits and a row counter in its lower 33 bits.
    round_robin_idx = F.hash(shiftright(row_id, 33)) + row_id.bitwiseAND(2**33 - 1)
    with_group = partial_pieces.select(
        row_id, length, pmod(round_robin_idx, lit(n_groups)).cast("int").alias("lot")
    )
    placements = (
        with_group.repartitionById(n_groups, "lot")
        .groupBy("lot")
        .applyInArrow(pack_group, PLACEMENT_SCHEMA)
    )
    full_piece_placement = (when(length == capacity, value) for value in (row_id, 0))
    full_or_invalid = df.filter(~is_partial).select("row.*", *full_piece_placement)
    return (
        partial_pieces.join(placements, "serial")
        .select("row.*", "sequence_id", "offset")
        .union(full_or_invalid)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
