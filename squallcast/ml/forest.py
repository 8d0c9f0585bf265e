"""A random forest grown level by level: tasks build per-node histograms, which are shuffled by tree and summed.

MLlib's forest visits every row for every tree at each of thirty levels, although most rows reach a leaf far earlier.
Here each level visits only the rows in a tree's bootstrap sample that are still in an active (non-leaf) node.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from squallcast.ml.trees import MAX_BINS, SPLIT_DTYPE, Block, make_row_slices

MAX_DEPTH = 30
MIN_SPLIT_ROWS, MIN_LEAF_ROWS = 5, 2

# Each tree being trained holds about three bytes of state per row.
_TREE_BATCH_SIZE = 100

# Rows per node in a block from which it is faster to build the node's histograms separately, and by feature pair.
_LARGE_NODE_ROWS = 1_000
_PAIRED_NODE_ROWS = 10_000

# While the average row is active in more trees than this, few rows have reached a leaf in every tree.
_FEW_VISITS_PER_ROW = 3

# PySpark records are already serialized. The default level would serialize and compress them again at every depth.
_DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# The number of times a row appears in a bootstrap sample follows a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])


class _ActiveNodes(NamedTuple):
    """A block's row indices in one tree's active nodes, ordered by node, with bootstrap counts and node sizes."""

    rows: np.ndarray
    times: np.ndarray
    sizes: np.ndarray


_State = tuple[Block, dict[int, _ActiveNodes]]

# A sparse histogram: a bitmap marking the non-zero counts, and the values of those counts.
_SparseCounts = tuple[np.ndarray, np.ndarray]


def fit_random_forest(
    blocks: RDD[Block], width: int, trees: int, weights: Sequence[float], seed: int
) -> list[np.ndarray]:
    """Fit trees on ``width`` features with the given class ``weights``. Leaves hold the weighted fraction of class 1."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree_batches = batched(range(trees), _TREE_BATCH_SIZE)
        return [
            tree
            for tree_ids in tree_batches
            for tree in _grow_tree_batch(blocks, width, tree_ids, weights, seed)
        ]
    finally:
        blocks.unpersist()


def _grow_tree_batch(
    blocks: RDD[Block],
    width: int,
    numbers: Sequence[int],
    weights: Sequence[float],
    seed: int,
) -> list[np.ndarray]:
    trees = {tree_id: np.empty(0, SPLIT_DTYPE) for tree_id in numbers}
    candidates = {
        tree_id: _sample_candidate_features(1, width, seed, tree_id, 0)
        for tree_id in numbers
    }
    cached_states = [blocks.map(partial(_bootstrap, numbers, seed))]
    try:
        for depth in range(1, MAX_DEPTH + 1):
            state = cached_states[-1].persist(_DESERIALIZED_STORAGE_LEVEL)
            histograms = state.flatMap(partial(_count, candidates)).groupByKey(
                blocks.getNumPartitions(), int
            )
            levels = histograms.map(
                partial(_choose_best_splits, candidates, weights, depth < MAX_DEPTH)
            ).collectAsMap()
            if len(cached_states) > 1:
                cached_states.pop(0).unpersist()
            for tree_id, level in levels.items():
                is_active, first_child_index = level["next"].T > 0, len(
                    trees[tree_id]
                ) + len(level)
                level["next"].T[is_active] = first_child_index + np.arange(
                    is_active.sum()
                )
                trees[tree_id] = np.concatenate([trees[tree_id], level])
            node_counts = {
                tree_id: np.count_nonzero(level["next"])
                for tree_id, level in levels.items()
            }
            candidates = {
                tree_id: _sample_candidate_features(count, width, seed, tree_id, depth)
                for tree_id, count in node_counts.items()
                if count
            }
            if not candidates:
                break
            cached_states.append(
                state.map(
                    partial(
                        _route_rows_to_children,
                        {tree_id: levels[tree_id] for tree_id in candidates},
                    )
                )
            )
    finally:
        for state in cached_states:
            state.unpersist()
    return list(trees.values())


def _sample_candidate_features(
    nodes: int, width: int, seed: int, number: int, depth: int
) -> np.ndarray:
    """Sample the candidate split features for each node."""
    shuffled = (
        np.random.default_rng([seed, number, depth + 1])
        .random((nodes, width))
        .argsort(axis=1)
    )
    return shuffled[:, : math.ceil(math.sqrt(width))].astype(np.int16)


def _bootstrap(numbers: Sequence[int], seed: int, block: Block) -> _State:
    roots = {}
    chunks = [block.part(row_slice) for row_slice in make_row_slices(len(block.keys))]
    for tree_id in numbers:
        exceeds_cdf = (
            chunk.draws(seed, tree_id) > _POISSON_CDF[:, None] for chunk in chunks
        )
        sample_counts = np.concatenate(
            [mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in exceeds_cdf]
        )
        rows = np.flatnonzero(sample_counts > 0)
        roots[tree_id] = _ActiveNodes(
            rows.astype(np.int32), sample_counts.take(rows), np.array([len(rows)])
        )
    return block, roots


def _count(
    offered: dict[int, np.ndarray], state: _State
) -> Iterator[tuple[int, _SparseCounts]]:
    """Yield each tree's histogram of a block's sampled rows by candidate feature, active node, class and bin."""
    block, nodes_by_tree = state
    cells = block.bins + block.labels * np.uint8(MAX_BINS)
    for tree_id, (rows, sample_counts, sizes) in nodes_by_tree.items():
        features = offered[tree_id]
        is_small = sizes < _LARGE_NODE_ROWS
        in_small_node = np.repeat(is_small, sizes)
        end_offsets = sizes.cumsum()
        counts = _build_batched_histograms(
            cells,
            features,
            _ActiveNodes(
                rows[in_small_node], sample_counts[in_small_node], sizes * is_small
            ),
        )
        for node in np.flatnonzero(~is_small):
            node_slice = slice(end_offsets[node] - sizes[node], end_offsets[node])
            build_histograms = (
                _build_paired_histograms
                if sizes[node] >= _PAIRED_NODE_ROWS
                else _build_node_histograms
            )
            counts[:, node] = build_histograms(
                cells,
                features[node].tolist(),
                rows[node_slice],
                sample_counts[node_slice],
            )
        is_nonzero = counts.ravel() > 0
        yield tree_id, (
            np.packbits(is_nonzero),
            counts.compress(is_nonzero).astype(np.min_scalar_type(counts.max())),
        )


def _build_node_histograms(
    cells: np.ndarray, features: list[int], rows: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """Build the histograms for one large node."""
    indices = rows.astype(np.intp)
    sample_counts = times.astype(float)
    # All indices are in bounds. mode="wrap" is used only because it is NumPy's fastest take mode.
    return np.array(
        [
            np.bincount(
                cells[feature].take(indices, mode="wrap"), sample_counts, 2 * MAX_BINS
            )
            for feature in features
        ]
    )


def _build_paired_histograms(
    cells: np.ndarray, features: list[int], rows: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """Build one large node's histograms in half the passes, as the marginals of a joint histogram per feature pair."""
    pairs = list(batched(features, 2))
    # Both cells of a pair include the class offset, which leaves an unused row between the two classes' histograms.
    joint_hists = np.zeros((len(pairs), 2 * (MAX_BINS + 1) * MAX_BINS))
    for row_slice in make_row_slices(len(rows)):
        indices, sample_counts = rows[row_slice].astype(np.intp), times[
            row_slice
        ].astype(float)
        for joint_hist, pair in zip(joint_hists, pairs):
            pair_cells = [cells[feature].take(indices, mode="wrap") for feature in pair]
            joint_hist += np.bincount(
                pair_cells[-1] * np.uint16(MAX_BINS) + pair_cells[0],
                sample_counts,
                len(joint_hist),
            )
    joint_hists = joint_hists.reshape(-1, 2, MAX_BINS + 1, MAX_BINS)[:, :, :MAX_BINS]
    ones = np.ones(MAX_BINS)
    return np.stack([ones @ joint_hists, joint_hists @ ones], axis=1).reshape(
        -1, 2 * MAX_BINS
    )[: len(features)]


def _build_batched_histograms(
    cells: np.ndarray, features: np.ndarray, nodes: _ActiveNodes
) -> np.ndarray:
    """Build the histograms for many small nodes at once."""
    rows, sample_counts, sizes = nodes
    offsets = np.repeat(np.arange(len(sizes)) * 2 * MAX_BINS, sizes)
    counts = np.empty((features.shape[1], len(sizes) * 2 * MAX_BINS), np.uint32)
    for histogram, node_features in zip(counts, features.T):
        histogram[:] = np.bincount(
            offsets + _select_by_node_feature(cells, node_features, rows, sizes),
            sample_counts,
            len(histogram),
        )
    return counts.reshape(-1, len(sizes), 2 * MAX_BINS)


def _choose_best_splits(
    offered: dict[int, np.ndarray],
    weights: Sequence[float],
    go_deeper: bool,
    counted: tuple[int, Iterable[_SparseCounts]],
) -> tuple[int, np.ndarray]:
    """Choose the split with the lowest Gini impurity for each active node of a tree.

    In the result, ``next`` only flags the children that stay active. The caller assigns their node indices.
    """
    tree_id, partial_histograms = counted
    num_nodes, num_candidates = offered[tree_id].shape
    counts = np.zeros(num_candidates * num_nodes * 2 * MAX_BINS)
    for bitmap, values in partial_histograms:
        counts[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += values
    left_counts = (
        counts.reshape(num_candidates, num_nodes, 2, MAX_BINS)
        .transpose(2, 1, 0, 3)
        .cumsum(axis=3)
    )
    negatives, positives = np.stack(
        [left_counts, left_counts[..., -1:] - left_counts], axis=1
    ).reshape(2, 2, num_nodes, -1)
    total_weight = np.maximum(
        negatives * weights[0] + positives * weights[1], np.finfo(float).tiny
    )
    impurity = (negatives * positives / total_weight).sum(axis=0)
    # A threshold at the last bin sends every row left, so it gives the impurity of the unsplit node.
    is_valid_split = ((negatives + positives).min(axis=0) >= MIN_LEAF_ROWS) & (
        impurity < impurity[:, -1:]
    )
    is_split = is_valid_split.any(axis=1)
    node_indices = np.arange(num_nodes)
    best = np.where(
        is_split,
        np.where(is_valid_split, impurity, np.inf).argmin(axis=1),
        MAX_BINS - 1,
    )
    negatives, positives, total_weight = (
        stat[:, node_indices, best].T for stat in (negatives, positives, total_weight)
    )
    level = np.empty(num_nodes, SPLIT_DTYPE)
    level["feature"], level["cut"] = (
        offered[tree_id][node_indices, best // MAX_BINS],
        best % MAX_BINS,
    )
    level["value"] = positives * weights[1] / total_weight
    level["next"] = (
        go_deeper
        & is_split[:, None]
        & (negatives > 0)
        & (positives > 0)
        & (negatives + positives >= MIN_SPLIT_ROWS)
    )
    return tree_id, level


def _route_rows_to_children(levels: dict[int, np.ndarray], state: _State) -> _State:
    """Route rows to the next level's nodes, ordered with all left children first. Rows that reach a leaf are dropped."""
    block, nodes_by_tree = state
    children_by_tree = {}
    for tree_id in levels.keys() & nodes_by_tree.keys():
        nodes = nodes_by_tree[tree_id]
        split_nodes = (
            _split_large_nodes
            if nodes.sizes.mean() >= _PAIRED_NODE_ROWS
            else _split_small_nodes
        )
        if len((children := split_nodes(block.bins, levels[tree_id], nodes)).rows):
            children_by_tree[tree_id] = children
    return _drop_finished_rows(block, children_by_tree)


def _drop_finished_rows(block: Block, nodes_by_tree: dict[int, _ActiveNodes]) -> _State:
    """Once few rows are active, drop those that reached a leaf in every tree, so deeper levels carry less data."""
    if sum(
        len(nodes.rows) for nodes in nodes_by_tree.values()
    ) > _FEW_VISITS_PER_ROW * len(block.labels):
        return block, nodes_by_tree
    is_active = np.zeros(len(block.labels), bool)
    for nodes in nodes_by_tree.values():
        is_active[nodes.rows] = True
    compacted = Block(*(values.compress(is_active, axis=-1) for values in block))
    new_indices = is_active.cumsum(dtype=np.int32) - 1
    return compacted, {
        tree_id: nodes._replace(rows=new_indices.take(nodes.rows))
        for tree_id, nodes in nodes_by_tree.items()
    }


def _split_large_nodes(
    bins: np.ndarray, level: np.ndarray, nodes: _ActiveNodes
) -> _ActiveNodes:
    """Split a few large nodes one at a time and return their active children."""
    children = ([], [])
    end_offsets = nodes.sizes.cumsum()
    for split, rows, sample_counts in zip(
        level, np.split(nodes.rows, end_offsets), np.split(nodes.times, end_offsets)
    ):
        is_right = bins[split["feature"]].take(rows, mode="wrap") > split["cut"]
        for side in np.flatnonzero(split["next"]):
            indices = np.flatnonzero(is_right if side else ~is_right)
            children[side].append(
                (
                    rows.take(indices, mode="wrap"),
                    sample_counts.take(indices, mode="wrap"),
                    [len(indices)],
                )
            )
    return _ActiveNodes(*map(np.concatenate, zip(*children[0], *children[1])))


def _split_small_nodes(
    bins: np.ndarray, level: np.ndarray, nodes: _ActiveNodes
) -> _ActiveNodes:
    """Split many small nodes at once and return their active children."""
    rows, sample_counts, sizes = nodes
    is_right = _select_by_node_feature(bins, level["feature"], rows, sizes) > np.repeat(
        level["cut"], sizes
    )
    side_indices, child_sizes = [], []
    for on_side, is_active in zip((~is_right, is_right), level["next"].T > 0):
        side_indices.append(np.flatnonzero(on_side & np.repeat(is_active, sizes)))
        child_sizes.append(
            np.diff(np.searchsorted(side_indices[-1], sizes.cumsum()), prepend=0)[
                is_active
            ]
        )
    indices = np.concatenate(side_indices)
    return _ActiveNodes(
        rows.take(indices, mode="wrap"),
        sample_counts.take(indices, mode="wrap"),
        np.concatenate(child_sizes),
    )


def _select_by_node_feature(
    matrix: np.ndarray, features: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each row's value in the feature-major ``matrix``, using the feature that ``features`` gives for its node."""
    flat_indices = np.repeat(features.astype(np.intp) * matrix.shape[1], sizes)
    flat_indices += rows
    return matrix.take(flat_indices, mode="wrap")
