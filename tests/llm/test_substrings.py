"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from feedgauge.llm import batches, queries, repeats
from feedgauge.llm.substrings import remove_repeated_passages
from tests.llm.brute_force import remove_repeated_windows, sha256, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    join_with_random_whitespace,
    table,
    to_sorted_tuples,
)


def assert_matches_brute_force(spark, rows, window):
    expected = remove_repeated_windows(rows, window)
    actual = remove_repeated_passages(table(spark, rows), window).collect()
    assert to_sorted_tuples([row[:2] for row in actual]) == to_sorted_tuples(rows)
    for row in actual:
        expected_words = expected[row.doc_id, row.text]
        assert split_words(row.kept_text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(split_words(row.text)),
            row.n_words - len(expected_words),
        )
        assert row.n_removed or row.kept_text == row.text
        boundaries = [boundary for span in row.removed_spans for boundary in span]
        assert boundaries == sorted(set(boundaries)), "spans must be maximal"


@pytest.mark.parametrize("window", [1, 6])
def test_finds_duplicates_across_batches_tasks_and_partial_aggregations(
    spark, monkeypatch, window
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 700)
    monkeypatch.setattr(repeats, "FOLD_AT_ONCE", 20)
    texts = [
        *(
            join_with_random_whitespace(generate_words(n, n % 70, vocabulary=4), n)
            for n in range(120)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(spark, [*rows, *rows[40:45], (None, texts[69])], window)


def test_handles_long_text_and_passage_shared_by_many_documents(spark):
    passage = generate_words(0, 60)
    long_passage = generate_words(1, 150_000)
    rows = [(n, " ".join([*generate_words(n + 2, 5), *passage])) for n in range(1, 300)]
    assert_matches_brute_force(
        spark, [*rows, (2**62, " ".join(long_passage * 2 + ["again"] * 50))], 20
    )


def test_preserves_whitespace_and_keeps_texts_with_same_id_separate(spark):
    rows = [
        (1, "a b c"),
        (2, "x.\na b c  y\n\nz a b c\n"),
        (2, "p q r s"),
        (3, " a b c "),
    ]
    deduplicated_df = remove_repeated_passages(table(spark, rows), 3)
    assert {row.kept_text for row in deduplicated_df.collect()} == {
        "a b c",
        "x.\ny\n\nz\n",
        "p q r s",
        "  ",
    }


def test_report_matches_brute_force_on_sample(spark, sample):
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in remove_repeated_windows(
            read_sample_rows(sample), 20
        ).items()
    ]
    assert to_sorted_tuples(
        queries.repeated_passages(spark, sample)
    ) == to_sorted_tuples(expected)


def test_digest_normalizes_whitespace(spark, out):
    rows = list(
        enumerate(
            [
                join_with_random_whitespace(generate_words(0, 300)),
                "\n a\t\tb \n",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    table(spark, rows).write.parquet(f"{out}/documents.parquet")
    expected = [(doc_id, sha256(" ".join(split_words(text)))) for doc_id, text in rows]
    assert (
        to_sorted_tuples(queries.repeated_passages(spark, out), "doc_id", "kept_sha256")
        == expected
    )
