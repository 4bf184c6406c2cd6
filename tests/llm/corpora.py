"""Small test corpora and related helpers. All texts are synthetic."""

import random
import uuid

import pyarrow.parquet as pq

WHITESPACE_SEPARATORS = [" "] * 12 + ["\n", "  ", "\t", "\r\n", " \x0b\x0c"]
# Edge cases that every operator must handle. Some are intentionally malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "\x00",
    "日本語 😀 É é x \x1c",
    "x" * 5_000,
]


def generate_words(seed, count, vocabulary=5_000):
    """Return a seeded list of `count` random words."""
    randrange = random.Random(seed).randrange
    return [f"w{randrange(vocabulary)}" for _ in range(count)]


def join_with_random_whitespace(words, seed=0):
    """Join the words with randomly chosen whitespace separators."""
    choice = random.Random(seed).choice
    return (
        choice(["", "", " "])
        + "".join(word + choice(WHITESPACE_SEPARATORS) for word in words)[:-1]
    )


def table(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def mount_folder(spark, folder):
    """Return a new session and a ViewFs URI for the folder that only its readers can resolve."""
    session = spark.newSession()
    mount_table = f"store{uuid.uuid4().hex}"
    session.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./files", folder.as_uri())
    return session, f"viewfs://{mount_table}/files"


def read_sample_rows(source, name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{source}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_sorted_tuples(rows, *columns):
    """Return the rows of a DataFrame or list as tuples in a deterministic, null-safe order."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(map(tuple, rows), key=repr)
