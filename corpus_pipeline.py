"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
See each operator's docstring for how it handles nulls, duplicate rows, long texts and empty
tables. Extra columns pass through unchanged, regardless of their names.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from feedgauge.llm.corpus import SHUFFLE_CLEANUP_CONF, read_table
from feedgauge.llm.decontamination import find_contamination
from feedgauge.llm.jaccard import drop_near_duplicates
from feedgauge.llm.packing import split_into_pieces, pack
from feedgauge.llm.quality import clean_lines
from feedgauge.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from feedgauge.llm.substrings import remove_repeated_passages
from feedgauge.llm.tokens import tokenize, resolve_tokenizer_path
from feedgauge.session import unless_set
from feedgauge.sources.folders import Folder
from feedgauge.sources.workspace import new_temp_folder

MARKER = "_CORPUS_PIPELINE"


def keep_prose(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _unwrap_with_text(
        clean_lines(_wrap_documents(docs)).filter("kept"), "clean_text"
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and drop documents that lose all their words."""
    deduped_df = remove_repeated_passages(_wrap_documents(docs), window=20)
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _unwrap_with_text(deduped_df.filter(~all_words_removed), "kept_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that share a 10-word span with an item in the source's benchmark table."""
    flagged_df = find_contamination(
        _wrap_documents(docs), read_table(spark, source, "benchmark"), window=10
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a packed sequence."""
    tokenized_df = tokenize(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    pieces_df = split_into_pieces(tokenized_df.select("doc_id", "ids"), SEQUENCE_TOKENS)
    return pack(pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a source folder and return the final result.

    Each stage writes Parquet to `<output>/<stage>`, which the next stage reads. Rerunning with
    the same `output` resumes an interrupted run after its last completed stage.
    Nothing is overwritten: an incomplete stage is retried in `<stage>-1`, and so on.
    """
    output = output or new_temp_folder(spark)
    if Folder(spark, output).claim(MARKER, sf_dir) != sf_dir:
        raise ValueError(f"{output} holds the results for another source")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_folders = (
            Folder(spark, f"{output}/{name}{-attempt or ''}") for attempt in count()
        )
        folder = next(
            f for f in attempt_folders if not f.exists() or f.holds("_SUCCESS")
        )
        if not folder.exists():
            with unless_set(spark, SHUFFLE_CLEANUP_CONF):
                stage(spark, docs, sf_dir).write.parquet(folder.location)
        docs = spark.read.parquet(folder.location)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select an operator's inputs, nesting the full row so its columns can't be overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _unwrap_with_text(wrapped_df: DataFrame, text: str) -> DataFrame:
    """Restore the original rows with text from the given column, updating `n_chars` if present."""
    document = col("document").withField("text", col(text))
    if "n_chars" in wrapped_df.schema["document"].dataType.names:
        document = document.withField("n_chars", length(text).cast("long"))
    return wrapped_df.select(document.alias("document")).select("document.*")
