"""Utilities for processing a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Keep batches small: a task's intermediate arrays use about twenty times the memory of the input text.
MAX_BATCH_BYTES = 4 << 20
MAX_BATCH_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields dicts of columns, which are converted to ``schema``.

    Input batches are non-empty and have at most ``MAX_BATCH_ROWS`` rows. Sets the session's Arrow batch size limit to
    ``MAX_BATCH_BYTES`` unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch.slice(start, MAX_BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), MAX_BATCH_ROWS)
        )
        for columns in func(slices):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` yields one tuple per row."""
    col_names = StructType.fromDDL(schema).names

    def batch_rows(batches: Batches) -> Iterator[dict]:
        buffer, buffer_size = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_size += sum(
                len(value)
                for value in row
                if isinstance(value, (str, bytes, list, np.ndarray))
            )
            if buffer_size >= MAX_BATCH_BYTES or len(buffer) == MAX_BATCH_ROWS:
                yield dict(zip(col_names, zip(*buffer)))
                buffer, buffer_size = [], 0
        if buffer:
            yield dict(zip(col_names, zip(*buffer)))

    return map_batches(df, batch_rows, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but row by row: ``func`` consumes and yields tuples."""

    def apply_to_rows(batches: Batches) -> Iterable[tuple]:
        return func(
            row
            for batch in batches
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )

    return map_batches_to_rows(df, apply_to_rows, schema)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split on whitespace and return a flat array of words and the offsets of each text's words."""
    word_lists = pc.utf8_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_list_ids(id_lists: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``id_lists`` with the elements of that row of ``lookup``."""
    expanded = lookup.take(id_lists.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(id_lists.offsets), expanded.values
    )


def array_from_buffer(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a zero-copy string or binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
