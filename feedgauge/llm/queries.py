"""Queries that run each operator on a source's full corpus and return one compact row per result.

A source is a directory with `documents.parquet`, `benchmark.parquet` and `labels.parquet`. Texts
and token ids are reported as checksums, so that two runs can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from feedgauge.llm.batches import SMALL_BATCH_CONF
from feedgauge.llm.corpus import read_table, checkpoint_and_release_shuffles
from feedgauge.llm.decontamination import find_contamination
from feedgauge.llm.jaccard import near_duplicate_classes
from feedgauge.llm.language import fit_language_model, identify_languages
from feedgauge.llm.packing import split_into_pieces, pack
from feedgauge.llm.quality import FIELDS, clean_lines
from feedgauge.llm.revisits import resolve_revisits
from feedgauge.llm.substrings import remove_repeated_passages
from feedgauge.llm.token_store import read_tokens, write_tokens
from feedgauge.llm.tokens import list_crc32, tokenize, resolve_tokenizer_path
from feedgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from feedgauge.llm.warc import read_archives
from feedgauge.session import unless_set
from feedgauge.sources.workspace import new_temp_folder

SEQUENCE_TOKENS = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's placement."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    tokenized = tokenize(
        _read_texts(spark, source), tokenizer_path, PACKING_END_ID
    ).drop("text")
    pieces = split_into_pieces(tokenized, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a digest of each remaining text."""
    deduped = remove_repeated_passages(_read_texts(spark, source), window=20)
    normalised_text = regexp_replace(
        ifnull("kept_text", lit("")), r"[\x09-\x0D]\s*| \s+", " "
    )
    digest = sha2(trim(normalised_text), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def archive_revisits(spark: SparkSession, location: str) -> DataFrame:
    """Resolve the not-modified revisits in the WARC files at `location` to their original pages."""
    return resolve_revisits(read_archives(spark, location))


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and `kept` flag."""
    return (
        clean_lines(_read_texts(spark, source))
        .select("doc_id", *FIELDS)
        .drop("clean_text")
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarise each document."""
    output = output or new_temp_folder(spark)
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    write_tokens(_read_texts(spark, source), output, tokenizer_path, STORE_END_ID)
    checksum = list_crc32(col("ids")).alias("ids_crc32")
    with unless_set(spark, SMALL_BATCH_CONF):
        return checkpoint_and_release_shuffles(
            read_tokens(spark, output).select("doc_id", "start", "n_tokens", checksum)
        )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    clusters = near_duplicate_classes(
        _read_texts(spark, source), shingle_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    benchmark = read_table(spark, source, "benchmark")
    return find_contamination(_read_texts(spark, source), benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    documents = read_table(spark, source, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. The 20% marked `held_out` are excluded from training."""
    documents = _read_texts(spark, source)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
