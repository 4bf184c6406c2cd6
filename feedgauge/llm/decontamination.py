"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from feedgauge.llm.batches import annotate, lengths_to_offsets, build_struct_lists
from feedgauge.llm.corpus import checkpoint_and_release_shuffles
from feedgauge.llm.words import (
    ALPHANUMERIC,
    SPACE,
    count_utf8_chars,
    intervals_to_mask,
    find_true_runs,
    concat_with_newlines,
    translate_bytes,
)

# Maximum total pattern size per automaton. At this size, a task needs about 300 MB of memory.
PATTERN_BYTES = 5_000_000
SPANS_TYPE = "array<struct<first_word: int, stop_word: int, start: int, stop: int>>"
FIELDS = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"

Patterns = dict[bytes, set[str]]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_columns: Sequence[str] = ("text",),
    pattern_bytes: int = PATTERN_BYTES,
) -> DataFrame:
    """Flag the words in `text` that are covered by a benchmark n-gram of `window` words.

    `benchmark` must have an `item_id` and the `text_columns`, such as a question and its answer.
    In both inputs, A-Z is lowercased and non-alphanumeric ASCII characters are word delimiters. A
    benchmark text shorter than `window` is a single n-gram. All n-grams go into one automaton, and
    each document is scanned once without a shuffle. If the n-grams exceed `pattern_bytes`, they
    are split across several automata with one scan each; the result is the same.

    Returns every row with these columns added, replacing any of the same name: `n_words`,
    `n_hit`, `contaminated`, the matched `item_ids` (as sorted strings) and `hit_spans`. Spans are
    maximal runs of matched words, as half-open word and character ranges in the original text.

    A null text in either input has no words. Items that share an id count as one; an item with a
    null id still matches but isn't listed. Rows are processed independently, so duplicates get the
    same result and other columns may be null. Texts are never truncated. An empty corpus gives an
    empty result, and an empty benchmark gives no matches.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    sc = documents.sparkSession.sparkContext
    initial_cols = {
        "hit_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    df = documents.withColumns(initial_cols)
    blocks = _build_pattern_blocks(benchmark, text_columns, window, pattern_bytes)
    for block_idx, patterns in enumerate(blocks):
        make_scanner = partial(_PatternScanner, sc.broadcast(patterns))
        df = checkpoint_and_release_shuffles(df) if block_idx else df
        df = annotate(df, FIELDS, make_scanner, *map(col, initial_cols))
    return df.withColumn("contaminated", col("n_hit") > 0)


def _build_pattern_blocks(
    benchmark: DataFrame, text_columns: Sequence[str], window: int, pattern_bytes: int
) -> Iterator[Patterns]:
    """Yield one or more blocks that map normalised, space-padded n-grams to their item ids."""
    texts = explode(array(*text_columns)).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).dropna(subset="text")
    block, block_bytes = defaultdict(set), 0
    for item_id, text in items.toLocalIterator():
        words = text.encode().translate(ALPHANUMERIC).split()
        for start in range(max(len(words) - window + 1, bool(words))):
            pattern = b" %b " % b" ".join(words[start : start + window])
            if pattern not in block:
                if block and block_bytes + len(pattern) > pattern_bytes:
                    yield dict(block)
                    block, block_bytes = defaultdict(set), 0
                block_bytes += len(pattern)
            block[pattern] |= {item_id} - {None}
    yield dict(block)


class _PatternScanner:
    """Per-task automaton that scans a batch of texts and merges the matches with earlier ones."""

    def __init__(self, patterns: Broadcast):
        self._items = list(patterns.value.values())
        self._lengths = np.array(
            [pattern.count(b" ") - 1 for pattern in patterns.value], int
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(patterns.value):
            self._automaton.add_word(pattern.decode("latin-1"), pattern_id)
        self._automaton.make_automaton()

    def __call__(
        self, texts: pa.Array, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> list:
        data, text_offsets = concat_with_newlines(texts)
        translated = translate_bytes(data, ALPHANUMERIC)
        starts, stops = find_true_runs(translated != SPACE)
        word_offsets = np.searchsorted(starts, text_offsets)
        word_rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

        first, stop, pattern_ids = self._matches(translated, starts, stops)
        within_one_text = word_rows[first] == word_rows[stop - 1]
        first, stop, pattern_ids = (
            arr[within_one_text] for arr in (first, stop, pattern_ids)
        )
        item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        for row, pattern_id in set(
            zip(word_rows[first].tolist(), pattern_ids.tolist())
        ):
            item_ids[row] |= self._items[pattern_id]

        base_offsets = np.repeat(
            word_offsets[:-1], prev_spans.value_lengths().to_numpy()
        )
        prev_intervals = (
            base_offsets + endpoints.to_numpy()
            for endpoints in prev_spans.flatten().flatten()[:2]
        )
        is_hit = intervals_to_mask(len(starts), first, stop) | intervals_to_mask(
            len(starts), *prev_intervals
        )
        continues_span = is_hit[:-1] & is_hit[1:] & (word_rows[:-1] == word_rows[1:])
        first = np.flatnonzero(is_hit & np.append(True, ~continues_span))
        last = np.flatnonzero(is_hit & np.append(~continues_span, True))

        span_rows = word_rows[first]
        char_offsets = count_utf8_chars(
            data, text_offsets[span_rows], np.array([starts[first], stops[last]])
        )
        spans = build_struct_lists(
            np.searchsorted(first, word_offsets),
            first_word=first - word_offsets[span_rows],
            stop_word=last + 1 - word_offsets[span_rows],
            start=char_offsets[0],
            stop=char_offsets[1],
        )
        n_hit = np.bincount(word_rows[is_hit], minlength=len(texts))
        return [np.diff(word_offsets), n_hit, spans, list(map(sorted, item_ids))]

    def _matches(
        self, translated: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple:
        """Return the start word index, exclusive end word index and pattern id of each match."""
        keep_mask = translated != SPACE
        keep_mask[stops] = True
        normalised = " " + translated[keep_mask].tobytes().decode("latin-1")
        matches = self._automaton.iter(normalised) if self._items else ()
        ends, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        stop = np.searchsorted(lengths_to_offsets(stops - starts + 1), ends)
        return stop - self._lengths[pattern_ids], stop, pattern_ids
