"""Shared code for both tree ensembles: cached training blocks with one byte per feature, and the tree representation.

Rows stay distributed, and each task aggregates histograms over its own blocks. The sums are exact and a row's random
draws depend only on its key, so the fitted models are independent of partitioning.
"""

import base64
import io
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from squallcast.ml.arrays import Batches, to_matrix

MAX_BINS = 32

# As in MLlib, bin edges are quantiles of a sample of this size. Splits are then chosen among them using all rows.
_BIN_SAMPLE_ROWS = 10_000
_MIN_BLOCK_ROWS, _MAX_BLOCK_ROWS = 20_000, 500_000

# Process this many rows at a time so that intermediate arrays fit in the CPU cache.
SLICE_ROWS = 16_000

# A tree's top splits are evaluated on all rows at once: one split per hundred rows, capped before the levels get wide.
_ROWS_PER_TOP_SPLIT, _MAX_TOP_SPLITS = 100, 40

# A tree is an array of split nodes, root first. A row takes branch 1 if its bin for ``feature`` exceeds ``cut``.
# The branch's ``next`` is the child node index, or 0 for a leaf, in which case ``value`` is the prediction.
SPLIT_DTYPE = np.dtype(
    [("feature", "i2"), ("cut", "u1"), ("next", "i4", 2), ("value", "f4", 2)]
)


class Block(NamedTuple):
    """The training rows of one partition. ``bins`` has shape ``(num_features, num_rows)``."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray

    def part(self, row_slice: slice) -> "Block":
        """Return a view of a contiguous range of rows."""
        return Block(*(values[..., row_slice] for values in self))

    def draws(self, *seed: int) -> np.ndarray:
        """Return a uniform random number in [0, 1) for each row, determined only by its key and the seed."""
        multiplier = np.random.default_rng(seed).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        return (self.keys.view(np.uint64) * multiplier >> np.uint64(11)).view(
            np.int64
        ) * 2.0**-53


def make_row_slices(num_rows: int) -> list[slice]:
    """Split ``num_rows`` rows into consecutive slices of at most ``SLICE_ROWS``."""
    return [
        slice(start, start + SLICE_ROWS) for start in range(0, num_rows, SLICE_ROWS)
    ]


def compute_bin_edges(df: DataFrame) -> list[np.ndarray]:
    """Compute the bin edges for each feature in the vector ``x``, sampling rows by their random ``key``."""
    max_sample_key = (
        df.select("key")
        .orderBy("key")
        .limit(_BIN_SAMPLE_ROWS)
        .groupBy()
        .max("key")
        .first()[0]
    )
    sample_df = (
        df.where(df["key"] <= max_sample_key)
        .orderBy("key", "x")
        .limit(_BIN_SAMPLE_ROWS)
    )
    return [
        _compute_feature_edges(values)
        for values in to_matrix(sample_df.select("x").toArrow()["x"]).T
    ]


def to_bins(x: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert a feature matrix to bin indices of shape ``(num_features, num_rows)``."""
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, x.T)
        ],
        np.uint8,
    )


def to_blocks(df: DataFrame, edges: Sequence[np.ndarray], num_rows: int) -> RDD[Block]:
    """Pack about ``num_rows`` rows of ``x``, ``label`` and ``key`` into size-bounded blocks, balanced across cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(num_rows / _MIN_BLOCK_ROWS),
        num_cores * math.ceil(num_rows / num_cores / _MAX_BLOCK_ROWS),
    )
    record_dtype = np.dtype(
        [("bins", "u1", (len(edges),)), ("labels", "u1"), ("keys", "i8")]
    )

    def pack_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            packed = np.empty(len(batch), record_dtype)
            packed["bins"] = to_bins(to_matrix(batch["x"]), edges).T
            packed["labels"], packed["keys"] = (
                batch["label"].to_numpy(),
                batch["key"].to_numpy(),
            )
            yield pa.record_batch({"packed": [packed.tobytes()]})

    def merge_into_block(chunks: Iterator[Row]) -> Iterator[Block]:
        packed = np.frombuffer(b"".join(chunk.packed for chunk in chunks), record_dtype)
        if len(packed):
            yield Block(
                *(np.ascontiguousarray(packed[name].T) for name in Block._fields)
            )

    return (
        df.mapInArrow(pack_batches, "packed binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(merge_into_block)
    )


def find_exit_branches(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index of the branch through which each row exits a small tree, or the top of a larger one.

    At this size, evaluating every split on all rows is faster than partitioning the rows at each node.
    """
    splits = zip(*(tree[field].tolist() for field in ("feature", "cut", "next")))
    subtree_exits = {}
    for node, (feature, cut, children) in reversed(list(enumerate(splits))):
        left, right = (
            subtree_exits.pop(child, np.uint8(2 * node + branch))
            for branch, child in enumerate(children)
        )
        subtree_exits[node] = left ^ (left ^ right) * (bins[feature] > cut).view(
            np.uint8
        )
    return subtree_exits[0]


def sum_leaf_values(trees: Sequence[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """Return the sum of each row's leaf values across all trees."""
    num_rows = bins.shape[1]
    total = np.zeros(num_rows)
    num_top_splits = min(num_rows // _ROWS_PER_TOP_SPLIT + 1, _MAX_TOP_SPLITS)
    for tree in trees:
        feature_offsets = tree["feature"].astype(np.intp) * num_rows
        cuts = tree["cut"].copy()
        children = tree["next"].astype(np.intp).ravel()
        row_indices = np.arange(num_rows)
        branches = leaves = find_exit_branches(tree[:num_top_splits], bins).astype(
            np.intp
        )
        while len(active := np.flatnonzero((nodes := children.take(branches)) != 0)):
            row_indices = row_indices.take(active)
            nodes = nodes.take(active)
            leaves[row_indices] = branches = 2 * nodes + (
                bins.take(feature_offsets.take(nodes) + row_indices) > cuts.take(nodes)
            )
        total += tree["value"].take(leaves)
    return total


def serialize_trees(trees: Sequence[np.ndarray]) -> str:
    """Serialize the trees to a compressed base64 string that can be saved in a pipeline stage's settings."""
    archive = io.BytesIO()
    np.savez_compressed(archive, *trees)
    return base64.b64encode(archive.getvalue()).decode()


def deserialize_trees(encoded: str) -> list[np.ndarray]:
    """Load trees from a string produced by ``serialize_trees``."""
    with np.load(io.BytesIO(base64.b64decode(encoded))) as archive:
        return list(archive.values())


def _compute_feature_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if they fit ``MAX_BINS``, else those at evenly spaced quantiles."""
    distinct_values, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    midpoints = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(distinct_values) <= MAX_BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, MAX_BINS) * counts.sum() / MAX_BINS
    )
    return midpoints[np.unique(quantile_indices.clip(max=len(midpoints) - 1))]
