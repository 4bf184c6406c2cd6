"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much.

All logic uses row-level Spark expressions, so there are no shuffles or Python UDFs.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    exists,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedgauge.llm.corpus import let, text_or_empty, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Terminal punctuation plus any closing quotes or brackets. CJK marks need no trailing whitespace.
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|:\s*+$"""
# Consecutive punctuation used for decoration or emphasis, such as "!!" or "###".
DECORATION = r"[!?#*$%&=~_+<>]{2,}+"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"\||\s[>»›•·/]\s"
MENU_ENTRIES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")
FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    *(f"n_{rule}_lines" for rule in LINE_RULES),
    "lost_share",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `clean_lines`. A value equal to its threshold passes."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_lost_percent: int = 40
    max_decorated_percent: int = 30
    min_words_between_separators: int = 4
    min_words_to_quote_boilerplate: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    menu_entries: tuple[str, ...] = MENU_ENTRIES


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove low-quality lines from `text`, and evaluate each document by how much was removed.

    A non-blank line fails on the first of these rules that matches:

    - navigation: it is a menu entry, or a list of short entries with two or more separators;
    - boilerplate: it is short and contains a footer or banner phrase;
    - punctuation: it has no terminal punctuation, or too much decorative punctuation per word.

    Returns every row with `FIELDS` added, replacing any columns of the same name. The input metrics
    are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier non-blank
    line), `n_repeat_words` (words in a repeated n-gram, compared by 64-bit hash) and `base_failed`
    (too short or too repetitive). The cleaning results are the number of lines each rule removed,
    `lost_share` (their fraction of all line characters) and `clean_text`. `kept` is true if the
    document passes.

    A null text is treated as empty, and neither passes. Rows are processed independently, so
    duplicates get the same result and other columns may be null. Texts are never truncated, and
    empty input gives an empty result.
    """

    def build_result(metrics: Column, lines: Column) -> Column:
        failed = F.filter(lines, lambda line: line.fault.isNotNull())
        passed = F.filter(lines, lambda line: line.fault.isNull())
        removed_chars, total_chars = (
            _array_sum(transform(subset.text, _length)) for subset in (failed, lines)
        )
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        values = [
            *(metrics[name] for name in FIELDS[:5]),
            base_failed,
            ~base_failed
            & (100 * removed_chars <= rules.max_lost_percent * total_chars),
            *(
                _array_size(failed) - _array_size(array_remove(failed.fault, rule))
                for rule in LINE_RULES
            ),
            removed_chars / greatest(total_chars, lit(1)),
            array_join(passed.text, "\n"),
        ]
        return struct(
            *(value.alias(name) for name, value in zip(FIELDS, values, strict=True))
        )

    def evaluate_document(lines: Column) -> Column:
        classified = transform(lines, lambda line: _classify_line(line, rules))
        analysis = struct(
            _compute_base_metrics(lines, rules).alias("base"), classified.alias("lines")
        )
        return let(analysis, lambda doc: build_result(doc.base, doc.lines))

    lines = transform(
        split(text_or_empty(), "\n"),
        lambda text: struct(text.alias("text"), _matches(text, WORD).alias("words")),
    )
    return with_struct_fields(documents, let(lines, evaluate_document), FIELDS)


def _classify_line(line: Column, rules: QualityRules) -> Column:
    text, n_words = line.text, _array_size(line.words)
    n_separators, n_decorations = (
        _array_size(_matches(text, p)) for p in (MENU_SEPARATOR, DECORATION)
    )
    is_menu = let(
        n_separators,
        lambda n: (n >= 2)
        & (n_words - n < rules.min_words_between_separators * (n + 1)),
    )
    is_decorated = let(
        n_decorations,
        lambda n: (n >= 2) & (100 * n > rules.max_decorated_percent * n_words),
    )
    is_menu_entry = text.rlike(
        rf"(?iu)^\P{{L}}*+{_build_alternation_regex(rules.menu_entries)}\P{{L}}*+$"
    )
    is_short = n_words < rules.min_words_to_quote_boilerplate
    phrases = lit([phrase.lower() for phrase in rules.boilerplate])
    has_boilerplate = let(
        F.lower(text), lambda lower: exists(phrases, lambda p: lower.contains(p))
    )
    failed_rule = (
        when(n_words == 0, None)
        .when(is_menu | is_menu_entry, "navigation")
        .when(is_short & has_boilerplate, "boilerplate")
        .when(~text.rlike(SENTENCE_END) | is_decorated, "punctuation")
    )
    return struct(text.alias("text"), failed_rule.alias("fault"))


def _compute_base_metrics(lines: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(lines, lambda line: size(line.words) > 0).text

    def build_metrics(words: Column) -> Column:
        return struct(
            _array_size(words).alias("n_words"),
            _length(array_join(words, "")).alias("word_chars"),
            _array_size(_matches(text_or_empty(), f"[{SYMBOLS}]")).alias("n_symbols"),
            (
                _array_size(non_blank_lines)
                - _array_size(array_distinct(non_blank_lines))
            ).alias("n_dup_lines"),
            _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
        )

    return let(flatten(lines.words), build_metrics)


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count words in repeated n-grams. Sorting finds the duplicates in O(n log n) for any text."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (prev_ngram.hash == ngram.hash) | (next_ngram.hash == ngram.hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return least(lit(window), get(starts, index + 1) - start)

        return _array_sum(transform(starts, count_non_overlapping))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(ngrams), find_repeat_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    starts = sequence(lit(0), size(words) - window)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, window))
    )
    return when(size(words) > window, let(hashes, count_from_hashes)).otherwise(0)


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _length(text: Column) -> Column:
    return length(text).cast("long")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
