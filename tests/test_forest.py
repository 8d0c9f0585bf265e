"""Tests that the random forest matches a brute-force split search and skips rows that have reached a leaf."""

import numpy as np
import pytest

from squallcast.ml import forest
from squallcast.ml.learners import random_forest, score
from squallcast.ml.trees import (
    MAX_BINS,
    SPLIT_DTYPE,
    compute_bin_edges,
    to_bins,
    to_blocks,
    sum_leaf_values,
)
from tests.test_footprint import points, recorded
from tests.trees import noisy_block, spread

WEIGHTS = np.array([0.7, 1.8])


def test_blocks_contain_each_row_exactly_once(spark):
    training = points(spark, "a > b")
    edges = compute_bin_edges(training.keyed)
    rows = training.keyed.orderBy("key").toPandas()
    blocks = to_blocks(training.keyed, edges, 3 * training.size).collect()
    bins, labels, keys = (np.concatenate(parts, axis=-1) for parts in zip(*blocks))
    assert (
        sorted(keys) == rows.key.tolist()
        and labels[keys.argsort()].tolist() == rows.label.tolist()
    )
    assert (bins[:, keys.argsort()] == to_bins(np.stack(rows.x), edges)).all()
    assert np.bincount(bins[0]) == pytest.approx(
        [training.size / MAX_BINS] * MAX_BINS, rel=0.2
    )


def test_splits_minimize_impurity_on_bootstrap_sample_across_blocks(spark):
    block = noisy_block(6_000, width=2)
    trees = forest.fit_random_forest(spread(spark, block, 3), 2, 2, WEIGHTS, seed=1)

    def impurity(rows):
        neg_weight, pos_weight = np.bincount(block.labels[rows], minlength=2) * WEIGHTS
        return neg_weight * pos_weight / (neg_weight + pos_weight) if len(rows) else 0

    def split_rows(rows, feature, threshold):
        return (
            rows[block.bins[feature, rows] <= threshold],
            rows[block.bins[feature, rows] > threshold],
        )

    def check_node(tree, node_index, rows):
        feature, threshold, children, _ = tree[node_index]
        splits = [split_rows(rows, *split) for split in np.ndindex(2, MAX_BINS)]
        valid_splits = [parts for parts in splits if min(map(len, parts)) >= 2]
        min_impurity = min(
            sum(map(impurity, parts)) for parts in [[rows], *valid_splits]
        )
        assert len(rows) >= 5 and sum(
            map(impurity, split_rows(rows, feature, threshold))
        ) == pytest.approx(min_impurity)
        for child_rows, child_index in zip(
            split_rows(rows, feature, threshold), children
        ):
            if child_index:
                check_node(tree, child_index, child_rows)
            elif len(child_rows):
                assert (
                    len(child_rows) < 5
                    or impurity(child_rows) == 0
                    or len(child_rows) == len(rows)
                )
                positive_rate = np.average(
                    block.labels[child_rows], weights=WEIGHTS[block.labels[child_rows]]
                )
                assert sum_leaf_values(
                    [tree], block.bins[:, child_rows]
                ) == pytest.approx(positive_rate)

    for tree, root in zip(
        trees, forest._bootstrap([0, 1], 1, block)[1].values(), strict=True
    ):
        check_node(tree, 0, np.repeat(root.rows, root.times))


def test_bootstrap_samples_are_full_sized_and_independent():
    first, second = forest._bootstrap([0, 1], 1, noisy_block(50_000, width=2))[
        1
    ].values()
    in_bag_fraction = 1 - 1 / np.e
    assert [first.times.sum(), len(first.rows)] == pytest.approx(
        [50_000, 50_000 * in_bag_fraction], rel=0.02
    )
    assert len(np.intersect1d(first.rows, second.rows)) == pytest.approx(
        50_000 * in_bag_fraction**2, rel=0.03
    )


def test_leaf_rows_are_not_revisited(spark, monkeypatch):
    training = points(spark, "hypot(a, b) > 1.3")
    visits = spark.sparkContext.accumulator(0)
    original_count = forest._count

    def count_spy(candidate_features, state):
        visits.add(sum(len(rows) for rows, *_ in state[1].values()))
        return original_count(candidate_features, state)

    monkeypatch.setattr(forest, "_count", count_spy)
    model = random_forest(training, trees=2)
    assert training.size < visits.value < 2 * 6 * training.size
    assert (
        score(model, training.rows)
        .where("int(probability > 0.5) != is_extreme")
        .count()
        < 300
    )


@pytest.mark.parametrize("features", [[4, 0, 2, 6, 1, 5, 3], [1, 0], [2]])
def test_large_node_histogram_is_exact_with_one_pass_per_feature_pair(features):
    block = noisy_block(60_000, width=7)
    state = forest._bootstrap([0], 1, block)
    with recorded(np, "bincount") as bincount_calls:
        ((_, (nonzero_mask, values)),) = forest._count({0: np.array([features])}, state)
    rows, sample_counts, _ = state[1][0]
    assert sum(len(indices) for indices, *_ in bincount_calls) == len(rows) * (
        (len(features) + 1) // 2
    )
    cells = block.bins[features][:, rows] + MAX_BINS * block.labels[rows]
    expected = np.concatenate(
        [
            np.bincount(feature_cells, sample_counts, 2 * MAX_BINS)
            for feature_cells in cells
        ]
    )
    assert (np.unpackbits(nonzero_mask) == (expected > 0)).all() and (
        values == expected[expected > 0]
    ).all()


@pytest.mark.parametrize("size", [500, 20_000])
def test_rows_that_reach_a_leaf_in_all_trees_are_dropped_from_block(size):
    block = noisy_block(size, width=2)
    state = forest._bootstrap([0, 1], 1, block)
    level = np.array([(0, 3, (1, 0), (0, 0))], SPLIT_DTYPE)
    remaining_block, routed = forest._route_rows_to_children(
        {0: level, 1: level}, state
    )
    assert remaining_block.bins[0].max() == 3
    for tree_id, (rows, sample_counts, _) in state[1].items():
        is_active = block.bins[0, rows] <= 3
        assert (
            remaining_block.keys[routed[tree_id].rows].tolist()
            == block.keys[rows[is_active]].tolist()
        )
        assert routed[tree_id].times.tolist() == sample_counts[is_active].tolist()
