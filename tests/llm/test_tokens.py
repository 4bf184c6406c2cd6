"""Tests for parity with the tokenizers library, token store round trips and flat-file counts."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from feedgauge.llm import queries, tokens
from feedgauge.llm.files import arrow_uri
from feedgauge.llm.token_counts import count_tokens, summarize_token_counts
from feedgauge.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from feedgauge.llm.tokens import TOKEN_ID_DTYPE, ChunkEncoder, resolve_tokenizer_path
from tests.llm.brute_force import crc32, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mount_folder,
    generate_words,
    read_sample_rows,
    join_with_random_whitespace,
    table,
    to_sorted_tuples,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,'sA1-é́  　\x85\x1cΣİ語😀",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*"!_=<|×ж\u0338"]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = ChunkEncoder(tokenizer.to_str())
    assert encoder.cuts_texts

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    @example(["\n\n", ".", "\n\n<|endoftext|>"])
    def assert_matches_tokenizer(texts):
        encoded = encoder.encode(pa.array(texts)).tolist()
        actual = [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encodes_low_code_points_before_punctuation_with_cache_overflow(
    name, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHED_CHUNKS", 100)
    texts = [f"a{c}. {c}!b\n{c}{c} {c}={c}" for c in map(chr, range(0x900))]
    encoder = ChunkEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), end_id=1
    )
    for _ in range(2):
        encoded = encoder.encode(pa.array(texts)).tolist()
        assert [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded
        ] == token_ids(name, texts, 1)


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    (ids,) = (
        ChunkEncoder(tokenizer.to_str()).encode(pa.array(["one, two.\nthree"])).tolist()
    )
    assert (
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        == tokenizer.encode("one, two.\nthree").ids
    )


def count_scanned_rows(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_ids_and_prunes_filtered_reads(
    spark, out, encoding, stored_as
):
    texts = [
        *(
            join_with_random_whitespace(generate_words(n, n % 90), n)
            for n in range(900)
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (0, texts[0]),
        *enumerate(texts),
        (None, " ".join(generate_words(0, 50_000))),
    ]
    layout = StorageLayout(encoding, row_group_bytes=20_000, page_rows=10)
    documents_df = table(spark, random.Random(0).sample(rows, len(rows)))
    documents_df = documents_df.selectExpr("*", "'mine' AS ids", "NULL AS shard")
    write_tokens(documents_df, out, resolve_tokenizer_path(WORDS), 1, layout, shards=3)

    ids = token_ids(WORDS, [text for _, text in rows], 1)
    offsets = list(accumulate(map(len, ids), initial=0))
    expected = [
        (row[0], start, len(doc_tokens), doc_tokens)
        for row, start, doc_tokens in zip(rows, offsets, ids)
    ]
    assert to_sorted_tuples(read_tokens(spark, out)) == to_sorted_tuples(expected)
    assert count_scanned_rows(read_tokens(spark, out).filter("doc_id = 500")) <= 20

    token_stream = [token for doc_tokens in ids for token in doc_tokens]
    for start, stop in [
        (offsets[50] + 3, offsets[800] + 1),
        (offsets[9], offsets[10]),
        (5, 5),
    ]:
        segments = sorted(
            read_token_range(spark, out, start, stop).select("start", "ids").collect()
        )
        assert [token for segment in segments for token in segment.ids] == token_stream[
            start:stop
        ]
    assert (
        count_scanned_rows(read_token_range(spark, out, offsets[400], offsets[401]))
        <= 20
    )

    footers = [pq.read_metadata(file) for file in Path(out, "documents").glob("part-*")]
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    column = footers[0].row_group(0).column(3)
    assert (
        stored_as in column.encodings
        and column.has_column_index
        and column.has_offset_index
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, out):
    write_tokens(table(spark, []), out, resolve_tokenizer_path(WORDS), 1)
    assert (
        read_tokens(spark, out).isEmpty()
        and read_token_range(spark, out, 0, 9).isEmpty()
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_tokens(table(spark, [(1, "a")]), out, resolve_tokenizer_path(WORDS), 1)


def test_store_report_matches_reference_on_sample(spark, sample):
    doc_ids, texts = zip(*sorted(read_sample_rows(sample)))
    ids = token_ids(WORDS, texts, 1)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(crc32, ids)
    )
    assert to_sorted_tuples(queries.stored_tokens(spark, sample)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 16), (">u4", 10_000)]
)
def test_counts_tokens_of_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    # The two bytes of the end-of-document ID also occur across the boundary between IDs 256 and 1.
    end_id = 257
    lengths = [1, 1, 14, 16, 16, 200, 3, 1, 47]
    token_stream = [
        token for n in lengths for token in [*np.resize([256, 1], n - 1), end_id]
    ]
    contents = {
        "a b%20.bin": token_stream,
        "sub/cut.bin": token_stream + [5] * 40,
        "open": [5] * 32,
        "none": [],
    }
    for name, ids in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        np.array(ids, dtype).tofile(tmp_path / name)

    counts_df = count_tokens(spark, str(tmp_path), end_id, dtype, block_tokens)
    terminated_docs = list(
        zip(range(9), accumulate(lengths, initial=0), lengths, [True] * 9)
    )
    expected = [
        (name, *row) for name in ("a b%20.bin", "cut.bin") for row in terminated_docs
    ]
    expected += [
        ("cut.bin", 9, len(token_stream), 40, False),
        ("open", 0, 0, 32, False),
    ]
    assert to_sorted_tuples(
        [(Path(r.file).name, *r[1:]) for r in counts_df.collect()]
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        summarize_token_counts(counts_df), "n_documents", "n_tokens"
    ) == [(1, 32), (10, 339), (9, 299)]


def test_reading_through_spark_returns_same_counts(spark, tmp_path):
    np.array([5, 9, 9, *[5] * 10, 9, 5], "<u2").tofile(tmp_path / "ids.bin")
    (tmp_path / "none.bin").touch()
    expected = [(0, 0, 2, True), (1, 2, 1, True), (2, 3, 11, True), (3, 14, 1, False)]
    remote_df = count_tokens(*mount_folder(spark, tmp_path), 9, block_tokens=4)
    local_df = count_tokens(spark, str(tmp_path), 9, block_tokens=4, through_spark=True)
    assert (
        to_sorted_tuples(remote_df.drop("file"))
        == to_sorted_tuples(local_df.drop("file"))
        == expected
    )


def test_tasks_read_files_exceeding_binary_file_max_length(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 10)
    np.array([*[5] * 99, 9], "<u2").tofile(tmp_path / "ids.bin")
    assert to_sorted_tuples(count_tokens(session, str(tmp_path), 9), "n_tokens") == [
        (100,)
    ]


def test_converts_hadoop_paths_to_pyarrow_uris():
    # The bucket and host are placeholders.
    assert arrow_uri("s3a://bucket/a b%20.bin") == "s3://bucket/a%20b%2520.bin"
    assert arrow_uri("hdfs://host:8020/a#1") == "hdfs://host:8020/a%231"


def test_empty_directory_returns_no_counts_and_truncated_id_raises(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).isEmpty()
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x00")
    with pytest.raises(Exception, match="whole ids of 2 bytes"):
        count_tokens(spark, str(tmp_path), 0)
