"""Test every operator and stage on empty tables, edge-case rows and conflicting column names."""

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from feedgauge.llm import queries
from feedgauge.llm.corpus import SCHEMAS
from feedgauge.llm.decontamination import find_contamination
from feedgauge.llm.jaccard import near_duplicate_classes
from feedgauge.llm.language import fit_language_model, identify_languages
from feedgauge.llm.packing import split_into_pieces, pack
from feedgauge.llm.quality import clean_lines
from feedgauge.llm.substrings import remove_repeated_passages
from feedgauge.llm.tokens import tokenize, resolve_tokenizer_path
from feedgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table, to_sorted_tuples

# Column names that the operators use internally or add to their output.
INTERNAL_COLUMNS = (
    "key",
    "id",
    "row",
    "size",
    "spans",
    "serial",
    "lot",
    "first",
    "features",
    "raw",
    "a.b",
)
INTERNAL_COLUMNS += (
    "label",
    "weight",
    "fold",
    "prediction",
    "probability",
    "document",
    "draw",
    "bucket",
)
RESULT_COLUMNS = (
    "n_words",
    "KEPT",
    "kept_text",
    "removed_spans",
    "component_id",
    "item_ids",
    "score",
)
RESULT_COLUMNS += ("ids", "length", "offset", "contaminated", "lang_pred", "clean_text")
TEXTS = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, 30)) + "." for n in range(20))]
ROWS = [*enumerate(TEXTS), (10, TEXTS[10]), (None, TEXTS[11]), (None, None)]


def packed(documents):
    tokenized_df = tokenize(
        documents, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return pack(split_into_pieces(tokenized_df, 4096), 4096)


def contamination(documents):
    return find_contamination(
        documents, documents.selectExpr("doc_id AS item_id", "text")
    )


def languages(documents):
    lang = when(col("doc_id") > 5, (col("doc_id") % 2).cast("string"))
    return identify_languages(
        documents, fit_language_model(documents.withColumn("lang", lang))
    )


def toxicity(documents):
    labels = documents.withColumn("toxic", col("doc_id") % 2)
    return score_toxicity(documents, fit_toxicity_model(documents, labels))


OPERATORS = [clean_lines, remove_repeated_passages, near_duplicate_classes]
OPERATORS += [packed, contamination, languages, toxicity]


def make_table_with_conflicting_columns(spark, rows):
    return table(spark, rows).withColumns(
        dict.fromkeys([*INTERNAL_COLUMNS, *RESULT_COLUMNS], lit("mine"))
    )


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_operator_preserves_rows_and_overwrites_only_result_columns(spark, operator):
    result_df = operator(make_table_with_conflicting_columns(spark, ROWS))
    rows = result_df.collect()
    assert to_sorted_tuples(
        [(row.doc_id, row.text) for row in rows]
    ) == to_sorted_tuples(ROWS)
    assert {row[name] for row in rows for name in INTERNAL_COLUMNS} == {"mine"}
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    empty_df = operator(make_table_with_conflicting_columns(spark, []))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_preserves_passthrough_columns(spark, sample, name, stage):
    documents = make_table_with_conflicting_columns(spark, ROWS).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = stage(spark, documents, sample)
    rows = result_df.collect()
    assert {row.doc_id for row in rows} >= set(range(len(EDGE_CASE_TEXTS), len(TEXTS)))
    if name != "packing":
        assert result_df.dtypes == documents.dtypes
        assert {
            row[name] for row in rows for name in [*INTERNAL_COLUMNS, *RESULT_COLUMNS]
        } == {"mine"}
    assert stage(spark, documents.limit(0), sample).collect() == []


def test_empty_source_produces_empty_reports(spark, out):
    for name, schema in {**SCHEMAS, "benchmark": "item_id string, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{out}/{name}.parquet")
    for report in (queries.stored_tokens, queries.toxicity_scores, corpus_pipeline.run):
        assert report(spark, out).collect() == []
