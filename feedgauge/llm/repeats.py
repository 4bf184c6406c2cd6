"""Find duplicate hashes in a corpus, at the scale of one hash per word.

A Spark row per hash would cost several times the hash's size, so tasks partition their hashes into
buckets and shuffle one packed row (a packet) per bucket. A second shuffle groups the duplicates by
document. Hot keys cannot overload a task: each batch emits a hash for counting only once, and each
bucket is reduced as a stream that keeps one occurrence per distinct hash.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from feedgauge.llm.batches import (
    pack_binary_array,
    run_start_mask,
    split_batches,
    unpack_binary_array,
)
from feedgauge.llm.corpus import CorpusStats, text_or_empty
from feedgauge.llm.words import HASH_BASES

# Maximum input text per bucket. For prose, this yields under two million hashes.
TEXT_BYTES_PER_BUCKET = 10_000_000
FOLD_AT_ONCE = 2_000_000
# Location of a hash: the document key and an operator-defined integer tag.
LOCATION_DTYPE = np.dtype([("tag", "<i4"), ("variant", "<i4"), ("id", "<i8")])
# The tag's two low bytes are serialized separately, so the remaining bytes repeat and compress.
SERIALIZED_LOCATION_DTYPE = np.dtype([("lows", "<u2"), ("highs", "V14")])
# Settled packets hold final results, bucketed by document. The others still have to be counted.
PACKET_SCHEMA = "bucket int, settled boolean, hashes binary, lows binary, highs binary"


class Occurrences(NamedTuple):
    """Parallel arrays of hashes and their locations."""

    hashes: np.ndarray
    places: np.ndarray

    def pick(self, rows: np.ndarray) -> "Occurrences":
        return Occurrences(self.hashes.take(rows), self.places.take(rows))


class HashedBatch(NamedTuple):
    """The hashes an operator computes for a batch of documents.

    `routes` are uniformly distributed 64-bit partition keys, equal for equal content.
    `reported` occurrences are included in their documents' results without being counted.
    """

    counted: Occurrences
    routes: np.ndarray
    reported: Occurrences | None = None


def build_locations(
    batch: pa.RecordBatch, rows: np.ndarray, tags: np.ndarray | int
) -> np.ndarray:
    """Build a location record for each of the given row indices of a batch."""
    locations = np.empty(len(rows), LOCATION_DTYPE)
    locations["tag"] = tags
    for field in ("id", "variant"):
        locations[field] = batch[field].to_numpy()[rows]
    return locations


def find_repeats(
    documents: DataFrame,
    stats: CorpusStats,
    hash_batch: Callable[[pa.RecordBatch], HashedBatch],
    summarize: Callable[[Occurrences, np.ndarray], dict[str, pa.Array]],
    fields: str,
    later_only: bool,
) -> DataFrame:
    """Return the `key` (see `CorpusStats`) and `fields` of each document with repeated hashes.

    `hash_batch` takes batches of (id, variant, text). `summarize` takes all repeated occurrences
    for a group of documents, sorted by document, tag and hash, along with the document offsets,
    and returns the fields. With `later_only`, the occurrence with the smallest (id, variant, tag)
    does not count as a repeat, and only locations are returned: the hashes are zeroed.
    """
    num_tasks, num_buckets = _tasks_and_buckets(
        documents.sparkSession, stats.text_bytes
    )

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(num_tasks, "bucket").groupBy("bucket")

    def partition_by_document(occurrences: Occurrences) -> pa.RecordBatch:
        keys = (occurrences.places["id"] ^ occurrences.places["variant"]).astype(
            np.uint64
        )
        return _partition_into_packets(
            occurrences, keys * np.uint64(HASH_BASES[0]), num_buckets, settled=True
        )

    def hash_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counted, partition_keys, reported = hash_batch(batch)
            first_rows, repeats = _split_first_and_repeats(counted, later_only)
            yield _partition_into_packets(
                counted.pick(first_rows),
                partition_keys[first_rows],
                num_buckets,
                settled=False,
            )
            yield partition_by_document(
                _concat_occurrences([repeats, reported]) if reported else repeats
            )

    def find_bucket_repeats(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, num_unmerged = [], 0
        for batch in packets:
            yield batch.filter(batch["settled"])
            pending.append(
                _deserialize_packets(batch.filter(pc.invert(batch["settled"])))
            )
            num_unmerged += len(pending[-1].hashes)
            if num_unmerged >= FOLD_AT_ONCE:
                first_rows, repeats = _split_first_and_repeats(
                    seen := _concat_occurrences(pending), later_only
                )
                yield partition_by_document(repeats)
                pending, num_unmerged = [seen.pick(first_rows)], 0
        yield partition_by_document(
            _split_first_and_repeats(_concat_occurrences(pending), later_only)[1]
        )

    def summarize_documents(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        repeats = None
        for incoming in map(_deserialize_packets, packets):
            repeats = _sort_and_deduplicate(
                _concat_occurrences([repeats, incoming]) if repeats else incoming
            )
        ids = repeats.places["id"]
        variants = repeats.places["variant"]
        doc_starts = np.flatnonzero(run_start_mask(ids, variants))
        keys = pa.StructArray.from_arrays(
            [ids[doc_starts], variants[doc_starts]], ["id", "variant"]
        )
        yield pa.record_batch(
            {"key": keys, **summarize(repeats, np.append(doc_starts, len(ids)))}
        )

    texts = documents.select(stats.key.alias("key"), text_or_empty().alias("text"))
    # Sort deterministically so that a retried task emits identical packets.
    texts = texts.select("key.*", "text").sortWithinPartitions("id", "variant")
    repeat_packets = group_by_bucket(
        texts.mapInArrow(hash_and_partition, PACKET_SCHEMA)
    ).applyInArrow(find_bucket_repeats, PACKET_SCHEMA)
    return group_by_bucket(repeat_packets).applyInArrow(
        summarize_documents, f"key struct<id: long, variant: int>, {fields}"
    )


def _tasks_and_buckets(spark: SparkSession, text_bytes: int) -> tuple[int, int]:
    """Return the task count, capped at the shuffle partitions, and a bucket count divisible by it."""
    min_buckets = max(
        spark.sparkContext.defaultParallelism, -(-text_bytes // TEXT_BYTES_PER_BUCKET)
    )
    num_tasks = min(min_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return num_tasks, num_tasks * -(-min_buckets // num_tasks)


def _split_first_and_repeats(
    seen: Occurrences, later_only: bool
) -> tuple[np.ndarray, Occurrences]:
    """Return the row index of each hash's earliest occurrence, and the repeated occurrences."""
    order = np.argsort(seen.hashes)
    is_new_hash = run_start_mask(seen.hashes[order])
    duplicate_rows = order[~(is_new_hash & np.roll(is_new_hash, -1))]
    hashes, locations = seen.pick(duplicate_rows)
    duplicate_rows = duplicate_rows[
        np.lexsort((locations["tag"], locations["variant"], locations["id"], hashes))
    ]
    hashes, locations = seen.pick(duplicate_rows)

    is_earliest = run_start_mask(hashes)
    group_ids = np.cumsum(is_earliest) - 1
    is_repeat = (
        run_start_mask(locations["id"], locations["variant"], locations["tag"])
        & ~is_earliest
    )
    if later_only:
        hashes = np.zeros_like(hashes)
    else:
        is_repeat[np.flatnonzero(is_earliest)[group_ids[is_repeat]]] = True
    keep_mask = np.ones(len(order), bool)
    keep_mask[duplicate_rows[~is_earliest]] = False
    return np.flatnonzero(keep_mask), Occurrences(hashes, locations).pick(
        np.flatnonzero(is_repeat)
    )


def _sort_and_deduplicate(occurrences: Occurrences) -> Occurrences:
    """Sort occurrences by document, tag and hash, and drop duplicates."""
    keys = (
        occurrences.hashes,
        occurrences.places["tag"],
        occurrences.places["variant"],
        occurrences.places["id"],
    )
    order = np.lexsort(keys)
    return occurrences.pick(order[run_start_mask(*(key[order] for key in keys))])


def _partition_into_packets(
    occurrences: Occurrences, partition_keys: np.ndarray, buckets: int, settled: bool
) -> pa.RecordBatch:
    """Build one packet per bucket, keeping each document's locations adjacent for compression."""
    bucket_ids = ((partition_keys >> np.uint64(24)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.lexsort((occurrences.places["id"], bucket_ids))
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    hashes, locations = occurrences.pick(order)
    location_parts = {
        name: locations.view(SERIALIZED_LOCATION_DTYPE)[name].copy()
        for name in SERIALIZED_LOCATION_DTYPE.names
    }
    metadata = {
        "bucket": bucket_ids[order[bucket_starts]].astype("i4"),
        "settled": np.full(len(bucket_starts), settled),
    }
    offsets = np.append(bucket_starts, len(order))
    payload = {
        name: pack_binary_array(part, offsets)
        for name, part in {"hashes": hashes, **location_parts}.items()
    }
    return pa.record_batch(metadata | payload)


def _deserialize_packets(packets: pa.RecordBatch) -> Occurrences:
    hashes = unpack_binary_array(packets["hashes"])[0].view(np.uint64)
    locations = np.empty(len(hashes), SERIALIZED_LOCATION_DTYPE)
    for name in SERIALIZED_LOCATION_DTYPE.names:
        locations[name] = unpack_binary_array(packets[name])[0].view(
            SERIALIZED_LOCATION_DTYPE[name]
        )
    return Occurrences(hashes, locations.view(LOCATION_DTYPE))


def _concat_occurrences(parts: Iterable[Occurrences]) -> Occurrences:
    return Occurrences(*map(np.concatenate, zip(*parts)))
