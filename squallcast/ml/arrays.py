"""Vectors in tasks: moving batches between Arrow and NumPy, and adding up what all tasks computed from theirs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as one row each, without touching single rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The reverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_ones(matrix: np.ndarray) -> np.ndarray:
    """Put a column of ones in front, whose coefficient is the intercept."""
    return np.column_stack([np.ones(len(matrix)), matrix])


def to_probability(margin: np.ndarray) -> np.ndarray:
    """The sigmoid, in a form that cannot overflow."""
    return np.exp(-np.logaddexp(0, -margin))


def sum_over_tasks(
    rows: DataFrame, summarize: Callable[[Batches], dict[int, np.ndarray]]
) -> dict[int, np.ndarray]:
    """One pass over the rows: each task reduces its batches to numbered vectors, and a shuffle adds these up.

    What comes back is one vector per number, however many rows and tasks there are.
    """

    def as_elements(batches: Batches) -> Batches:
        for number, vector in summarize(batches).items():
            places = np.arange(len(vector))
            yield pa.record_batch(
                {
                    "number": np.full_like(places, number),
                    "place": places,
                    "value": vector,
                }
            )

    elements = rows.mapInArrow(as_elements, "number bigint, place bigint, value double")
    totals = (
        elements.groupBy("number", "place").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = totals.sort_by([("number", "ascending"), ("place", "ascending")])
    numbers, starts = np.unique(totals["number"].to_numpy(), return_index=True)
    return dict(zip(numbers.tolist(), np.split(totals["value"].to_numpy(), starts[1:])))
