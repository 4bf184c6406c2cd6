"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from feedgauge.llm import batches, components, jaccard, queries
from feedgauge.llm.components import connected_components
from feedgauge.llm.jaccard import drop_near_duplicates, near_duplicate_classes
from tests.llm.brute_force import cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    join_with_random_whitespace,
    table,
    to_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_near_duplicate_chains(seed):
    """Generate chains of near-duplicates by making small edits to copies of earlier texts."""
    rng = random.Random(seed)
    texts = [generate_words(seed + n, 20 + 9 * n, vocabulary=150) for n in range(6)]
    for _ in range(350):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(words))
            inserted = generate_words(rng.random(), rng.randrange(3), vocabulary=150)
            words[position : position + rng.randrange(3)] = inserted
        texts.append(words)
    return [
        rng.choice([str, str.upper])(join_with_random_whitespace(words, n))
        for n, words in enumerate(texts)
    ]


@pytest.mark.parametrize("length, percent", [(1, 92), (2, 85), (4, 70)])
def test_clusters_match_brute_force(spark, monkeypatch, length, percent):
    monkeypatch.setattr(batches, "SLICE_BYTES", 3_000)
    texts = [
        *make_near_duplicate_chains(length),
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
        "a b",
        "A\tB",
        "a b a",
    ]
    rows = list(zip(random.Random(2).sample(range(-999, 999), len(texts)), texts))
    rows += [
        *rows[:3],
        (None, texts[9]),
        (None, "nobody's text"),
        (rows[20][0], texts[30]),
    ]
    result_df = near_duplicate_classes(table(spark, rows), length, percent / 100)
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == to_sorted_tuples(
        cluster_near_duplicates(rows, length, percent)
    )


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    words = [f"w{n}" for n in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:17], words[4:])
    )
    rows = [
        (5, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (7, below_threshold),
        (8, ""),
        (9, ""),
        (None, full_text),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows), shingle_words=1, threshold=0.85
    )
    assert to_sorted_tuples(deduplicated_df) == [
        (2, at_threshold),
        (7, below_threshold),
        (8, ""),
        (9, ""),
    ]


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = jaccard._verified
    base_words = generate_words(0, 150)
    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    rows = [(2**63 - 1, "the greatest id"), (-(2**63), " ".join(base_words))]
    for doc_id in range(2_000):
        edit_positions = random.Random(doc_id).sample(range(150), 2)
        words = (
            f"own{doc_id}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )
        rows.append((doc_id, " ".join(words)))
    cluster_sizes_df = (
        near_duplicate_classes(table(spark, rows), 4, 0.85)
        .groupBy("component_id")
        .count()
    )
    assert dict(cluster_sizes_df.collect()) == {-(2**63): 2_001, 2**63 - 1: 1}
    assert sum(pair_counts) < 20 * len(rows)


def test_connected_components_of_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    path = random.Random(3).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((1_100, leaf) for leaf in range(1_000, 1_200))]
    result_df = connected_components(session.createDataFrame(edges, "a long, b long"))
    expected = [
        *((n, 0) for n in range(1, 200)),
        *((n, 1_000) for n in range(1_001, 1_200)),
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_near_duplicates_report_matches_brute_force(spark, sample):
    expected = cluster_near_duplicates(read_sample_rows(sample), 4, 85)
    assert to_sorted_tuples(queries.near_duplicates(spark, sample)) == to_sorted_tuples(
        expected
    )
