"""Access files in formats that Spark can't split or stream: list with Spark, then read in tasks.

Tasks read incrementally through PyArrow. File systems that PyArrow doesn't support fall back to
Spark's own reader, which loads each file in full and rejects files of 2 GB or more.
"""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems PyArrow supports.
ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
}


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the `path`, `length` and `content` of a file, or all files under a directory or glob.

    Files are only opened if `content` is selected.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(location).select("path", "length", "content")


def tasks_can_open(files: DataFrame) -> bool:
    """Return whether `open_file` supports the file system of the listed files."""
    first_file = files.select("path").first()
    return first_file is None or first_file.path.partition(":")[0] in ARROW_SCHEMES


def arrow_uri(path: str) -> str:
    """Convert a path from `list_files` to a PyArrow URI."""
    scheme, _, rest = path.partition(":")
    return f"{ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"


def open_file(path: str) -> pa.NativeFile:
    """Open a path from `list_files` for random access."""
    fs, fs_path = FileSystem.from_uri(arrow_uri(path))
    return fs.open_input_file(fs_path)
