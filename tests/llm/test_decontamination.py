"""Test automaton matching against a brute-force n-gram lookup. Benchmark items are synthetic."""

import pytest

from feedgauge.llm import queries
from feedgauge.llm.decontamination import PATTERN_BYTES, find_contamination
from tests.llm.brute_force import leaks, normalised_words, sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    join_with_random_whitespace,
    table,
    to_sorted_tuples,
)


@pytest.mark.parametrize("pattern_bytes", [PATTERN_BYTES, 250])
def test_finds_all_matches_with_single_or_multiple_automata(spark, pattern_bytes):
    items = [
        (n, ", ".join(generate_words(n, n, vocabulary=7)).upper()) for n in range(2, 12)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "日本語"),
        (2, "one"),
        (22, "W1"),
        items[5],
    ]
    texts = [
        *(
            join_with_random_whitespace(generate_words(n + 50, n, vocabulary=12), n)
            for n in range(150)
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[99]),
        (7, " ".join(generate_words(0, 100_000, 7))),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = find_contamination(
        table(spark, rows), benchmark, 4, pattern_bytes=pattern_bytes
    )
    result = result.collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(leaks(rows, items, 4))
    for row in result:
        words = normalised_words(row.text)
        for word_start, word_stop, char_start, char_stop in row.hit_spans:
            assert (
                normalised_words(row.text[char_start:char_stop])
                == words[word_start:word_stop]
            )


def test_offsets_index_original_text_and_matches_do_not_span_documents(spark):
    items = [("q1", "What's two plus two?", "It is four")]
    benchmark = spark.createDataFrame(items, ["item_id", "question", "answer"])
    text = "😀 Größe: WHAT'S  two plus-two?? Well… it is\nfour."
    documents = table(
        spark, [(1, "so it is"), (2, "four, admit is four"), (3, text)], partitions=1
    )
    result_df = find_contamination(
        documents, benchmark, text_columns=("question", "answer")
    )
    (row,) = result_df.filter("contaminated").collect()
    passages = [text[span.start : span.stop] for span in row.hit_spans]
    assert passages == ["WHAT'S  two plus-two", "it is\nfour"]
    clean_df = find_contamination(
        documents, benchmark.limit(0), text_columns=("question",)
    )
    assert to_sorted_tuples(clean_df, "n_hit", "contaminated") == [(0, False)] * 3


def test_benchmark_leaks_report_matches_brute_force(spark, sample):
    items = read_sample_rows(sample, "benchmark", ("item_id", "text"))
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in leaks(
            read_sample_rows(sample), items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(queries.benchmark_leaks(spark, sample)) == to_sorted_tuples(
        expected
    )
