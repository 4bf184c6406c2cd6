"""End-to-end pipeline test on a synthetic corpus with one case targeting each stage."""

import pytest

import corpus_pipeline
from tests.llm.brute_force import assert_contiguous, crc32, token_ids
from tests.llm.corpora import generate_words, to_sorted_tuples
from tests.support import list_data_files


def make_sentence(words):
    return " ".join(words) + "."


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, out, monkeypatch
):
    original = generate_words(1, 300)
    passage = make_sentence(generate_words(2, 60))
    question = generate_words(3, 15)
    unique_texts = [make_sentence(generate_words(seed, 100)) for seed in range(10, 15)]
    texts = {
        1: make_sentence(original),
        2: make_sentence(original[:150] + ["edited"] + original[151:]),
        3: f"Home | News | Shop\n{unique_texts[0]}\n{passage}",
        4: f"{unique_texts[1]}\n{passage}\n{unique_texts[2]}",
        5: f"{unique_texts[3]} {make_sentence(question).upper()}",
        6: "BUY!! NOW!! " * 30,
        7: passage,
        8: unique_texts[4],
        9: None,
    }
    source = str(tmp_path / "source")
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    spark.createDataFrame(rows, columns).write.parquet(f"{source}/documents.parquet")
    benchmark = spark.createDataFrame([(1, " ".join(question))], ["item_id", "text"])
    benchmark.write.parquet(f"{source}/benchmark.parquet")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            corpus_pipeline, "remove_repeated_passages", lambda *_, **__: 1 / 0
        )
        corpus_pipeline.run(spark, source, out)
    files_before_resume = set(list_data_files(out))
    pieces = corpus_pipeline.run(spark, source, out).collect()
    assert files_before_resume and files_before_resume < set(list_data_files(out))

    expected_texts = {
        1: texts[1],
        3: f"{unique_texts[0]}\n{passage}",
        4: f"{unique_texts[1]}\n{unique_texts[2]}",
        8: unique_texts[4],
    }
    expected = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in expected_texts.items()
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{out}/decontamination")) == expected
    ids = token_ids("byte_bpe_50k.json", expected_texts.values(), 2)
    assert {row.doc_id: row.ids_crc32 for row in pieces} == dict(
        zip(expected_texts, map(crc32, ids))
    )
    assert assert_contiguous(pieces, 1024) == -(-sum(map(len, ids)) // 1024)
    with pytest.raises(ValueError, match="another source"):
        corpus_pipeline.run(spark, f"{source}/other", out)
