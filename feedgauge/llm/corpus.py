"""Corpus table schemas and Spark helpers shared by several operators."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    transform,
)

from feedgauge.session import unless_set
from feedgauge.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}
# Sentinel that makes rows with a null id sort last.
MAX_DOC_ID = 2**63 - 1
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CorpusStats(NamedTuple):
    """Corpus statistics that operators need to plan their shuffles."""

    text_bytes: int
    ids_are_unique: bool

    @property
    def key(self) -> Column:
        """An (id, variant) struct key shared by rows with the same id and text.

        If ids are unique, the variant is a constant and takes no space in a compressed shuffle.
        """
        variant = lit(0) if self.ids_are_unique else F.hash(text_or_empty())
        return struct(_doc_id_or_max().alias("id"), variant.alias("variant"))


def compute_corpus_stats(documents: DataFrame) -> CorpusStats:
    """Compute the total text size and check id uniqueness in a single scan."""
    sum_bytes = F.sum(octet_length(text_or_empty())).alias("bytes")
    per_id_df = documents.groupBy(_doc_id_or_max()).agg(
        count("*").alias("rows"), sum_bytes
    )
    max_rows_per_id, text_bytes = per_id_df.agg(F.max("rows"), F.sum("bytes")).first()
    return CorpusStats(text_bytes or 0, (max_rows_per_id or 0) <= 1)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read `<source>/<table>.parquet`. The benchmark's schema is inferred as its id type varies."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{source}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names.

    Using a generator evaluates the struct once: the optimizer would otherwise inline the whole
    expression into every downstream filter on one of its fields.
    """
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` in `body` so it is evaluated once, not for every element that references it."""
    return transform(array(value), body)[0]


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder and clean up its upstream shuffle files."""
    with unless_set(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        # The setting is read when a plan is created, so force a new plan with `select`.
        return materialize(df.select("*"))


def _doc_id_or_max() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
