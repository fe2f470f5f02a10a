"""Convert between Spark columns, Arrow batches and NumPy arrays in size-bounded batches."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Bytes of text per batch, small enough for the derived arrays to stay in the CPU cache.
BYTES_PER_BATCH = 1 << 20


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [table[name].to_numpy() for name in names]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into a byte array and offsets, treating nulls as empty."""
    binary = whole(texts.cast(pa.large_binary()).fill_null(b""))
    offsets = lengths_to_offsets(pc.binary_length(binary).to_numpy())
    if offsets[-1] == 0:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = binary.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64)[binary.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span into a binary array. Spans may overlap."""
    lengths = ends - starts
    chunks = [
        data[concat_ranges(starts[lo:hi], lengths[lo:hi])]
        for lo, hi in portions(lengths)
    ]
    return binary_array(
        np.concatenate([data[:0], *chunks]), lengths_to_offsets(lengths)
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists into values and offsets, treating nulls as empty; inverts ``list_array``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def portions(
    sizes: np.ndarray, limit: int = BYTES_PER_BATCH
) -> Iterator[tuple[int, int]]:
    """Split rows into index ranges whose total size is at most ``limit`` plus one row."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def text_sizes(texts: pa.Array | pa.ChunkedArray, per_row: int = 16) -> np.ndarray:
    """Return the byte length of each text plus ``per_row`` bytes of overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + per_row


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[str], Column]:
    """Create a column function that applies ``func`` to batches of text as an Arrow UDF.

    ``func`` receives nulls as empty strings and invalid UTF-8 as replacement characters.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        sizes = text_sizes(texts, per_row=512)
        return pa.concat_arrays([func(texts[lo:hi]) for lo, hi in portions(sizes)])

    text_udf = F.arrow_udf(apply_in_batches, return_type)
    return lambda col_name: text_udf(F.make_valid_utf8(F.coalesce(col_name, F.lit(""))))


class _PickleByValue:
    """A wrapper that unpickles to the wrapped value, even where this package isn't installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded model or index so that each executor receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def row_key() -> Column:
    """Hash a document's ID and text to distinguish rows even when IDs are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def rebatch_by_group(
    batches: Iterable[pa.Table],
    keys: Sequence[str],
    size_fn: Callable[[pa.Table], np.ndarray],
    limit: int = BYTES_PER_BATCH,
) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by ``keys`` into tables of about ``limit`` bytes.

    Groups are never split. Batching many small groups is much cheaper than one call per group.
    """
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_tables([buffer, batch])
        starts = run_offsets(*columns_to_numpy(buffer, *keys))[:-1]
        split_points = starts[
            is_run_start(lengths_to_offsets(size_fn(buffer))[starts] // limit)
        ]
        yield from (buffer[start:end] for start, end in pairwise(split_points))
        buffer = buffer[split_points[-1] :]
    if buffer is not None:
        yield buffer
