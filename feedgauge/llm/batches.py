"""Run vectorised text transforms on executors, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.llm.corpus import text_or_empty, with_struct_fields

# A transform receives at most this many bytes of text per call, plus one whole document.
SLICE_BYTES = 2 << 20
# By default Spark sends Python batches of up to 64 MB, which both sides hold outside the JVM heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

BatchTransform = Callable[..., Sequence[Any]]


def annotate(
    documents: DataFrame,
    fields: str,
    make_transform: Callable[[], BatchTransform],
    *extra_cols: Column
) -> DataFrame:
    """Add the columns in the DDL schema `fields`, computed from each row's text without a shuffle.

    Each task calls `make_transform` once. The transform takes Arrow arrays for the text and
    `extra_cols`, and returns one array per field. Null text is passed as an empty string, and
    invalid UTF-8 bytes as replacement characters. No other column is sent to Python.
    """
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in split_batches(map(pa.RecordBatch.from_struct_array, batches)):
            transform = transform or make_transform()
            yield pa.record_batch(
                list(transform(*batch.columns)), schema=arrow_schema
            ).to_struct_array()

    inputs = struct(make_valid_utf8(text_or_empty()).alias("text"), *extra_cols)
    return with_struct_fields(documents, compute_fields(inputs), spark_schema.names)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about `SLICE_BYTES` of `text`, preserving order."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        starts = np.flatnonzero(run_start_mask(offsets[:-1] // SLICE_BYTES))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array by slicing `data` at the given offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def build_struct_lists(offsets: np.ndarray, **fields: Any) -> pa.Array:
    """Build an Arrow list-of-struct array by slicing the field arrays at the given offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
