"""Substring deduplication: remove passages that already occur earlier in the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, when

from feedgauge.llm.batches import (
    annotate,
    lengths_to_offsets,
    pack_binary_array,
    build_struct_lists,
)
from feedgauge.llm.corpus import checkpoint_and_release_shuffles, compute_corpus_stats
from feedgauge.llm.repeats import (
    HashedBatch,
    Occurrences,
    find_repeats,
    build_locations,
)
from feedgauge.llm.words import (
    SPACE,
    VERBATIM,
    Words,
    find_true_runs,
    concat_with_newlines,
    translate_bytes,
)


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by an n-gram of `window` words that also occurs earlier.

    Words are split on ASCII whitespace and compared verbatim. Earlier means in a document with a
    smaller `doc_id`, or starting earlier in the same one; matches are evaluated on the original
    input. Each n-gram gets two independent Rabin-Karp hashes. One selects its bucket and the other,
    of 64 bits, identifies it within that bucket, so the collision probability is below 10^-12 per
    n-gram at any corpus size.

    Every input row is returned with these columns, which replace any of the same name:
    `removed_spans` (maximal intervals [start, stop) of word indices), `n_words`, `n_removed` and
    `kept_text`, which preserves the whitespace between the remaining words.

    A null text has no words and stays null. Null ids sort last. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are separate
    documents in an arbitrary but deterministic order. Texts are never truncated, and empty input
    gives an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    def hash_windows(batch: pa.RecordBatch) -> HashedBatch:
        words = Words(batch["text"], VERBATIM)
        rows, starts = words.windows(window)
        hashes, partition_keys = (
            words.rabin_karp(starts, starts + window, family) for family in (0, 1)
        )
        locations = build_locations(batch, rows, starts - words.bounds[rows])
        return HashedBatch(Occurrences(hashes, locations), partition_keys)

    def merge_windows(
        repeats: Occurrences, doc_offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        starts = repeats.places["tag"]
        is_span_start = np.diff(starts, prepend=0) > window
        is_span_start[doc_offsets[:-1]] = True
        first_windows = np.flatnonzero(is_span_start)
        stops = starts[np.append(first_windows[1:], len(starts)) - 1] + window
        span_offsets = np.searchsorted(first_windows, doc_offsets)
        return {
            "spans": build_struct_lists(
                span_offsets, start=starts[first_windows], stop=stops
            )
        }

    stats = compute_corpus_stats(documents)
    fields = "spans array<struct<start: int, stop: int>>"
    repeated_spans = find_repeats(
        documents, stats, hash_windows, merge_windows, fields, later_only=True
    )
    keyed_docs = documents.drop("removed_spans")
    keyed_docs = keyed_docs.select(stats.key.alias("key"), struct("*").alias("row"))
    docs_with_spans = keyed_docs.join(
        checkpoint_and_release_shuffles(repeated_spans), "key", "left"
    ).select("row.*", coalesce("spans", array()).alias("removed_spans"))
    fields = "n_words long, n_removed long, kept_text string"
    deduplicated = annotate(
        docs_with_spans, fields, lambda: _remove_spans, col("removed_spans")
    )
    return deduplicated.withColumn(
        "kept_text", when(col("text").isNotNull(), col("kept_text"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    """Delete each span and its trailing whitespace (leading whitespace if it ends the text)."""
    data, text_offsets = concat_with_newlines(texts)
    word_starts, word_stops = find_true_runs(translate_bytes(data, VERBATIM) != SPACE)
    word_offsets = np.searchsorted(word_starts, text_offsets)
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    span_starts, span_stops = (
        word_offsets[rows] + endpoints.to_numpy()
        for endpoints in spans.flatten().flatten()
    )

    ends_text = span_stops == word_offsets[rows + 1]
    byte_starts = np.where(
        ends_text & (span_starts > word_offsets[rows]),
        word_stops[span_starts - 1],
        word_starts[span_starts],
    )
    byte_stops = np.where(
        ends_text, word_stops[span_stops - 1], word_starts.take(span_stops, mode="clip")
    )
    boundaries = np.column_stack([byte_starts, byte_stops]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[text_offsets[1:] - 1] = False

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    kept_lengths = np.diff(text_offsets) - 1 - sum_per_text(byte_stops - byte_starts)
    kept_texts = pack_binary_array(
        data[keep_mask], lengths_to_offsets(kept_lengths), pa.string()
    )
    return [np.diff(word_offsets), sum_per_text(span_stops - span_starts), kept_texts]
