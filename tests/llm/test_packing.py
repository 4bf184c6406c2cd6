"""Test that each token is packed exactly once and local search improves on best-fit decreasing."""

import random
from collections import Counter
from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import queries
from feedgauge.llm.bins import best_fit_decreasing, refine_bins
from feedgauge.llm.packing import assemble_sequences, split_into_pieces, pack
from feedgauge.llm.tokens import TOKEN_ID_DTYPE, tokenize, resolve_tokenizer_path
from tests.llm.brute_force import assert_contiguous, crc32, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    join_with_random_whitespace,
    table,
    to_sorted_tuples,
)

TOKENIZER = "byte_bpe_50k.json"


def sum_squared_bin_loads(bins):
    return sum(sum(bin_items) ** 2 for bin_items in bins)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.booleans())
def test_local_search_preserves_pieces_and_never_degrades_packing(
    lengths, use_singleton_bins
):
    initial_bins = (
        [[length] for length in lengths]
        if use_singleton_bins
        else best_fit_decreasing(lengths, 30)
    )
    initial_count = len(initial_bins)
    initial_score = sum_squared_bin_loads(initial_bins)
    bins = refine_bins(initial_bins, 30)
    assert Counter(chain(*bins)) == Counter(lengths)
    assert all(0 < sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) <= initial_count and sum_squared_bin_loads(bins) >= initial_score


def test_swaps_reduce_bin_count_when_moves_cannot():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert (
        sorted(map(sorted, refine_bins([[4, 4], [3, 3, 3], [3]], 10)))
        == [[3, 3, 4]] * 2
    )
    lengths = [random.Random(n).randint(200, 500) for n in range(3_000)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    excess_bins = len(initial_bins) - sum(lengths) / 1024
    assert (
        len(refine_bins(initial_bins, 1024)) - sum(lengths) / 1024 < 0.6 * excess_bins
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *(
            join_with_random_whitespace(generate_words(n, n % 40), n)
            for n in range(150)
        ),
        *EDGE_CASE_TEXTS,
    ]
    tokenized_df = tokenize(
        table(spark, enumerate(texts)), resolve_tokenizer_path(TOKENIZER), end_id=2
    )
    packed_df = pack(
        split_into_pieces(tokenized_df.drop("text"), 64), 64, pieces_per_lot=50
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect(), key=lambda row: row.piece)
    assert assert_contiguous(rows, 64) == len(sequences)
    restored = [[] for _ in texts]
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        restored[row.doc_id].extend(
            sequences[row.sequence_id][row.offset :][: row.length]
        )
    assert restored == token_ids(TOKENIZER, texts, 2)


def test_splits_ten_million_token_document_in_one_pass(spark):
    long_document_df = spark.range(1).selectExpr(
        "binary(repeat('abcd', int(id) + 10000000)) AS ids"
    )
    totals = (
        split_into_pieces(long_document_df, 64)
        .selectExpr("count(*)", "sum(octet_length(ids))")
        .first()
    )
    assert totals == (156_250, 40_000_000)


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(None, 5)] * 40 + [(1, 10), (2, None), (3, 0), (4, 11)]
    packed_rows = pack(
        spark.createDataFrame(rows, "doc_id long, length long"), 10
    ).collect()
    assert sorted(row.doc_id for row in packed_rows if row.sequence_id is None) == [
        2,
        3,
        4,
    ]
    assert (
        assert_contiguous(
            [row for row in packed_rows if row.sequence_id is not None], 10
        )
        == 21
    )


def test_packed_pieces_report_matches_brute_force(spark, sample):
    doc_ids, texts = zip(*read_sample_rows(sample))
    expected = []
    for doc_id, ids in zip(doc_ids, token_ids(TOKENIZER, texts, 2)):
        boundaries = sorted({0, *range(len(ids), 0, -1024)})
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, stop - start, crc32(ids[start:stop]))
            )
    rows = queries.packed_pieces(spark, sample).collect()
    assert to_sorted_tuples([row[:5] for row in rows]) == to_sorted_tuples(expected)
    assert assert_contiguous(rows, 1024) <= len(
        best_fit_decreasing([row[3] for row in expected], 1024)
    )
