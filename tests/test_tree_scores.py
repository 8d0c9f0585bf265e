"""Vectorized batch scoring matches row-by-row tree traversal."""

import numpy as np
import pytest

from squallcast.ml.trees import MAX_BINS, SPLIT_DTYPE, sum_leaf_values
from tests.test_footprint import recorded
from tests.trees import noisy_block


def random_tree(num_splits: int, num_features: int) -> np.ndarray:
    """Generate a random unbalanced decision tree."""
    rng = np.random.default_rng(num_splits)
    tree = np.zeros(num_splits, SPLIT_DTYPE)
    leaves = [(0, 0), (0, 1)]
    tree["feature"], tree["cut"] = rng.integers(
        num_features, size=num_splits
    ), rng.integers(MAX_BINS, size=num_splits)
    tree["value"] = rng.random((num_splits, 2))
    for node_index in range(1, num_splits):
        tree["next"][leaves.pop(rng.integers(len(leaves)))] = node_index
        leaves += [(node_index, 0), (node_index, 1)]
    return tree


def leaf_value(tree: np.ndarray, row: np.ndarray, node_index: int = 0) -> float:
    feature, threshold, children, values = tree[node_index]
    branch = int(row[feature] > threshold)
    return (
        leaf_value(tree, row, children[branch])
        if children[branch]
        else float(values[branch])
    )


@pytest.mark.parametrize("size", [1, 700, 14_000])
def test_batch_scores_match_row_traversal_for_any_batch_size(size):
    bins = noisy_block(size, width=20).bins
    trees = [random_tree(num_splits, 20) for num_splits in (1, 15, 128, 600)]
    step = size // 500 + 1
    expected = [sum(leaf_value(tree, row) for tree in trees) for row in bins.T[::step]]
    assert sum_leaf_values(trees, bins)[::step].tolist() == expected


def test_small_tree_does_not_partition_large_batch_at_each_level():
    bins = noisy_block(5_000, width=20).bins
    tree = random_tree(15, 20)
    with recorded(np, "flatnonzero") as partition_calls:
        sum_leaf_values([tree], bins)
    assert len(partition_calls) == 1
