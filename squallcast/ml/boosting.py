"""Histogram-based gradient boosting with log loss that usually needs one data pass per tree instead of one per level.

Each pass groups rows into cells defined by the most recently used splits, and sums gradients and Hessians per cell,
feature and bin. A node whose ancestors all use those splits is a union of cells, so its histogram is already known.
At a low learning rate, consecutive trees mostly reuse the same splits; when a tree needs a new one, another pass is
run with it included. Either way, every split is optimal over all of the round's rows, and no tree needs more passes
than it has levels.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel

from squallcast.ml.trees import (
    MAX_BINS,
    SPLIT_DTYPE,
    Block,
    find_exit_branches,
    make_row_slices,
)

MAX_DEPTH = 4
LEARNING_RATE = 0.05
ROW_SAMPLE_RATE = COLUMN_SHARE = 0.85

# L2 regularization on leaf values, and the minimum Hessian sum per leaf.
L2_PENALTY = MIN_CURVATURE = 1.0

# Each split uses one bit of a one-byte cell ID. There must be enough bits for all splits above a tree's last level.
_CELL_SPLITS = 8

# Multiples of this step sum exactly in any order, for up to half a billion rows.
_QUANTIZATION_STEP = 2.0**-24

# Margins are re-cached after this many trees. In between, tasks apply the newer trees on the fly.
_TREES_PER_CACHE = 15
_SUMS_PER_MERGE = 24

# Two features share one scan of a block if it has at least this many rows per entry of their joint histogram.
_ROWS_PER_COUNTER = 2

_State = tuple[Block, np.ndarray]
_Split = tuple[int, int]

# Maps each cell to a feature-by-bin matrix of complex sums: real part for the gradient, imaginary for the Hessian.
_CellHistograms = dict[int, np.ndarray]


def fit_boosted_trees(
    blocks: RDD[Block], width: int, rounds: int, start: float, seed: int
) -> list[np.ndarray]:
    """Fit trees on ``width`` features. Their outputs plus the base margin ``start`` give the log odds of class 1."""
    rng = np.random.default_rng(seed)
    trees = []
    recent_splits = []
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE))
    )
    cached_rdds = [blocks.map(lambda block: (block, np.full(len(block.labels), start)))]
    try:
        for round_idx in range(rounds):
            state_rdd = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            pending_trees = trees[round_idx - round_idx % _TREES_PER_CACHE :]
            columns = np.sort(rng.permutation(width)[: math.ceil(width * COLUMN_SHARE)])
            tree = None
            while tree is None:
                histograms = state_rdd.map(
                    partial(
                        _compute_gradient_sums,
                        pending_trees,
                        recent_splits,
                        columns,
                        (seed, round_idx),
                    )
                ).treeReduce(_merge_histograms, reduce_depth)
                tree, required_splits = _grow_tree(histograms, recent_splits, columns)
                recent_splits = list(dict.fromkeys(required_splits + recent_splits))[
                    :_CELL_SPLITS
                ]
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if len(trees) % _TREES_PER_CACHE == 0:
                cached_rdds.append(
                    state_rdd.map(partial(_update_margins, trees[-_TREES_PER_CACHE:]))
                )
    finally:
        for state_rdd in cached_rdds:
            state_rdd.unpersist()
    return trees


def _update_margins(trees: Sequence[np.ndarray], state: _State) -> _State:
    block, margins = state[0], state[1].copy()
    for tree in trees:
        values = tree["value"].astype(float)
        exit_branches = find_exit_branches(tree, block.bins)
        for row_slice in make_row_slices(len(exit_branches)):
            margins[row_slice] += values.take(exit_branches[row_slice], mode="wrap")
    return block, margins


def _compute_gradient_sums(
    newer: Sequence[np.ndarray],
    splits: Sequence[_Split],
    columns: np.ndarray,
    seed: Sequence[int],
    state: _State,
) -> _CellHistograms:
    block, margins = _update_margins(newer, state)
    grad_hess, cell_ids = np.empty(len(margins), complex), np.zeros(
        len(margins), np.uint8
    )
    for row_slice in make_row_slices(len(margins)):
        sub_block = block.part(row_slice)
        out = grad_hess[row_slice]
        prob = 1 / (1 + np.exp(-margins[row_slice]))
        scaled_mask = (sub_block.draws(*seed) < ROW_SAMPLE_RATE) / _QUANTIZATION_STEP
        out.real, out.imag = np.rint((prob - sub_block.labels) * scaled_mask), np.rint(
            prob * (1 - prob) * scaled_mask
        )
    for bit, (feature, threshold) in enumerate(splits):
        cell_ids += (block.bins[feature] > threshold).view(np.uint8) * np.uint8(
            1 << bit
        )
    is_nonempty = (
        sum(
            np.bincount(cell_ids[row_slice], minlength=1 << len(splits))
            for row_slice in make_row_slices(len(cell_ids))
        )
        > 0
    )
    nonempty_cells = np.flatnonzero(is_nonempty).tolist()
    dense_ids = (is_nonempty.cumsum() - 1).astype(np.uint8)[cell_ids]
    return dict(
        zip(
            nonempty_cells,
            _build_histograms(
                block.bins, columns, dense_ids, len(nonempty_cells), grad_hess
            )
            * _QUANTIZATION_STEP,
        )
    )


def _build_histograms(
    bins: np.ndarray,
    columns: np.ndarray,
    cell_ids: np.ndarray,
    num_cells: int,
    grad_hess: np.ndarray,
) -> np.ndarray:
    """Sum gradients and Hessians per cell, column and bin. Paired columns use the marginals of a joint histogram."""
    cols_per_scan = (
        2 if len(grad_hess) >= _ROWS_PER_COUNTER * num_cells * MAX_BINS**2 else 1
    )
    joint_hist = np.empty(
        (num_cells, MAX_BINS ** (cols_per_scan - 1), MAX_BINS), complex
    )
    ones = np.ones(MAX_BINS, complex)
    cell_offsets = (
        cell_ids.astype(np.min_scalar_type(joint_hist.size)) * MAX_BINS**cols_per_scan
    )
    histograms = []
    for col_batch in batched(columns.tolist(), cols_per_scan):
        joint_hist.fill(0)
        for row_slice in make_row_slices(len(grad_hess)):
            flat_indices = cell_offsets[row_slice] + bins[col_batch[0], row_slice]
            if len(col_batch) == 2:
                flat_indices += bins[col_batch[1], row_slice] * np.uint16(MAX_BINS)
            np.add.at(
                joint_hist.ravel(), flat_indices.astype(np.intp), grad_hess[row_slice]
            )
        histograms += (
            [joint_hist.sum(axis=1)]
            if len(col_batch) == 1
            else [ones @ joint_hist, joint_hist @ ones]
        )
    return np.stack(histograms, axis=1)


def _merge_histograms(
    some: _CellHistograms, others: _CellHistograms
) -> _CellHistograms:
    return some | {
        cell: some.get(cell, 0) + histogram for cell, histogram in others.items()
    }


def _grow_tree(
    histograms: _CellHistograms, splits: list[_Split], columns: np.ndarray
) -> tuple[np.ndarray | None, list[_Split]]:
    """Return the best tree and the cell splits it requires. The tree is None if any are missing from ``splits``."""
    tree = np.zeros(2**MAX_DEPTH - 1, SPLIT_DTYPE)
    required_splits = []
    nodes = [(1, list(histograms))]
    for node_idx, (depth, cells) in enumerate(nodes):
        column, threshold, child_sums = _find_best_split(
            sum(histograms[cell] for cell in cells)
        )
        split = (int(columns[column]), threshold)
        tree[node_idx] = (
            *split,
            0,
            -LEARNING_RATE * child_sums.real / (child_sums.imag + L2_PENALTY),
        )
        for side in (
            np.flatnonzero(child_sums.imag >= 2 * MIN_CURVATURE)
            if depth < MAX_DEPTH and threshold < MAX_BINS - 1
            else ()
        ):
            required_splits.append(split)
            if split in splits:
                tree["next"][node_idx, side], bit = len(nodes), splits.index(split)
                nodes.append(
                    (depth + 1, [cell for cell in cells if cell >> bit & 1 == side])
                )
    return (
        tree[: len(nodes)] if set(required_splits) <= set(splits) else None
    ), required_splits


def _find_best_split(histogram: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Return the column and bin threshold with the highest gain, and both children's gradient and Hessian sums.

    A threshold at the last bin means the node is not split.
    """
    left_sums = histogram.cumsum(axis=1)
    child_sums = np.stack([left_sums, left_sums[:, -1:] - left_sums])
    gain = (child_sums.real**2 / (child_sums.imag + L2_PENALTY)).sum(axis=0)
    gain = np.where(child_sums.imag.min(axis=0) >= MIN_CURVATURE, gain - gain[0, -1], 0)
    column, threshold = divmod(
        int(gain.argmax()) if gain.max() > 0 else MAX_BINS - 1, MAX_BINS
    )
    return column, threshold, child_sums[:, column, threshold]
